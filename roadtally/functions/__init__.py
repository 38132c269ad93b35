"""Column expressions that use only built-in Spark functions and work on both batch and streaming DataFrames."""
