"""Readers and writers for GeoJSON, CSV snapshots and Parquet tables."""
