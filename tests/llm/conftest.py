"""Spark settings that exercise large-input code paths with small test data."""

import pytest


@pytest.fixture
def fragmented(spark):
    """Use tiny Arrow batches and disable partition coalescing so that groups span batch and partition boundaries."""
    overrides = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    original_config = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_config.items():
        spark.conf.set(name, value)
