"""Readers and writers for claim tables: Parquet, CSV and the versioned output directories that jobs publish."""
