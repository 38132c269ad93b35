"""End-to-end batch jobs. Each takes DataFrames, writes its tables under ``output`` and is idempotent."""
