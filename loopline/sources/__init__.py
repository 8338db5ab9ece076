"""Readers and writers: Parquet tables, XML interval files, the readings table."""
