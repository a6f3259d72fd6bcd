"""Readers and writers for landed files: CSV, JSON and Parquet."""
