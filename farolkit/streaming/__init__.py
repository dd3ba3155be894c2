"""Structured Streaming jobs over extract lines landing as Parquet files."""
