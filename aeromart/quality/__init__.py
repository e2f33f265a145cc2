"""Data quality checks for the marts and defect profiling for the raw records."""
