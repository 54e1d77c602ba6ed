"""Feed management: raw file ingestion, data quality checks and data retention."""
