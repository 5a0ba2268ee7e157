"""Data quality checks for each layer, and reports for diagnosing failures."""
