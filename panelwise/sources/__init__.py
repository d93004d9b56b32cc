"""Readers and writers for Parquet tables, delivered text files, results and intermediate data."""
