"""Readers and writers for Parquet, CSV, relational databases and the shared working directory."""
