"""Data-quality reports on the landing files, the raw tables and their relationships."""
