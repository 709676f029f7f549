"""Structured Streaming jobs over Parquet file sources. Each resumes exactly where it stopped."""
