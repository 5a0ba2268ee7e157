"""Feed ingestion into the raw tables, and the audit log that tracks each load's watermark."""
