"""Readers and writers for landing files, Parquet extracts, change feeds and stored tables."""
