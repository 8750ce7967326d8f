"""Readers and writers: Parquet tables, CSV exports and the warehouse catalog tables."""
