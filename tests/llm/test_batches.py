"""Tests for the batch size limits that bound Python worker memory."""

import numpy as np
import pyarrow as pa

from gatewind.llm.batches import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    map_batches,
    slice_by_size,
)
from tests.support import values

MAX_BYTES_PER_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_map_batches_limits_batch_size_for_large_rows(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    df = (
        spark.newSession()
        .range(200, numPartitions=1)
        .selectExpr("repeat('x', 100000) AS text")
    )
    batch_sizes = values(map_batches(df, get_batch_sizes, "size long"), "size")
    assert sum(batch_sizes) >= 20_000_000 and max(batch_sizes) < 1.1 * BATCH_BYTES


def test_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BYTES_PER_BATCH_KEY, "1000")
    limit_arrow_batch_size(session)
    assert session.conf.get(MAX_BYTES_PER_BATCH_KEY) == "1000"


def test_slices_cover_all_items_and_isolate_oversized_item():
    slices = slice_by_size(np.array([4, 0, 6, 1, 25, 0, 10]), limit=10)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 7),
    ]
