"""Readers: Parquet source tables, the landing zone, delimited and JSON text, packed records."""
