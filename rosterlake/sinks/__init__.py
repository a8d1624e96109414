"""Parquet table sinks and their overwrite and upsert strategies."""
