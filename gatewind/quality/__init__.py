"""Data quality checks for the models and monitoring for the feeds."""
