"""Readers and writers: raw Parquet tables, delivered CSV files, CSV outputs and stored tables."""
