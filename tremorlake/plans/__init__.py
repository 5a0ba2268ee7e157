"""Build orchestration: table build order and handling of failed data quality checks."""
