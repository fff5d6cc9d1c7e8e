"""Spark pipelines for flight and airport weather data: ingestion, modelling, data quality, analytics and prediction."""
