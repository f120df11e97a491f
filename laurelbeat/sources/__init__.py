"""Readers and writers for CSV files, Parquet tables, databases and shared scratch space."""
