"""An earthquake warehouse on Spark: incremental ingestion, star schema, data quality checks and analytics."""

__version__ = "0.1.0"
