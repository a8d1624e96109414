"""Readers for the league's source tables in Parquet files or its database."""
