"""Readers and writers for Parquet tables, CSV files, GeoJSON and job outputs."""
