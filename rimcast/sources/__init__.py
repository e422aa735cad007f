"""Readers and writers for Parquet tables, CSV files, raw API responses and saved HTML pages."""
