"""Flight-status ingestion, star schema, data quality checks and analytics on Spark."""

__version__ = "0.1.0"
