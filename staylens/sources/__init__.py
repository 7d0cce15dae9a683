"""Readers and writers for Parquet tables, delimited text and GeoJSON."""
