"""Landing layer: converts stored API responses to time-partitioned Parquet files."""
