"""Schema definitions and Parquet table I/O."""
