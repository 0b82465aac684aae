"""A layered hospital data lake on PySpark: ingestion, data marts, audits, streaming and models."""

__version__ = "0.1.0"
