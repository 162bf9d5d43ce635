"""Rule-based data quality checks for vendor rates, which are loaded without validation."""
