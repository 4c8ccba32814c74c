"""Workforce analytics on PySpark: HR data ingestion, modeling, validation and reporting."""

__version__ = "0.1.0"
