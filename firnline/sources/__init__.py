"""Readers and writers: landed feeds, lookups, CSV datasets, Parquet tables and SQL databases."""
