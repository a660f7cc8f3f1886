"""Readers and writers for Parquet tables, CSV folders and the daily counts file."""
