"""Data sources and sinks: Parquet inputs, video directories, output tables and databases."""
