"""Readers and writers: Parquet tables, CSV, landing tables and the catalog."""
