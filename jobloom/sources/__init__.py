"""Readers and writers: explicit schemas, Parquet, CSV and JSON files, scratch space and versioned outputs."""
