"""Shard rows so that a single shuffle both co-locates each key and limits the output files per period.

Each period gets a contiguous offset range sized by its row count, and the full range is split into equal shards.
A key's hash bucket determines its offset within its period. Small periods therefore share a task, large ones
span several, and the file count is at most the number of periods plus the number of shards.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from gatewind.operators.hints import with_join_hint

# Approximate maximum number of rows that one task sorts and writes.
SHARD_ROWS = 250_000

# Minimum number of rows that justifies the overhead of a separate task.
_LEAST_SHARD_ROWS = 10_000

# Number of hash buckets per period. A bucket is never split across shards.
_PLACES = 1024


class Sizes(NamedTuple):
    """Row counts keyed by period name, and an upper bound on the row count of any hash bucket."""

    periods: Mapping[str | None, int]
    fullest_place: int

    @property
    def total(self) -> int:
        """Total row count across all periods."""
        return sum(self.periods.values())

    @property
    def is_crowded(self) -> bool:
        """Whether a skewed key may exceed the per-task row limit."""
        return self.fullest_place > SHARD_ROWS

    def plus(self, other: "Sizes") -> "Sizes":
        """Return the combined sizes of both datasets."""
        names = {*self.periods, *other.periods}
        rows_per_period = {
            name: self.periods.get(name, 0) + other.periods.get(name, 0)
            for name in names
        }
        return Sizes(rows_per_period, self.fullest_place + other.fullest_place)


def compute_sizes(rows: DataFrame, keys: Sequence[str]) -> Sizes:
    """Compute the row count per period and the largest bucket size, reading only the `period` and key columns."""
    bucket_counts_df = rows.groupBy("period", expr(_hash_bucket_expr(keys))).count()
    stats = (
        bucket_counts_df.groupBy(col("period").cast("string"))
        .agg(F.sum("count"), F.max("count"))
        .collect()
    )
    return Sizes(
        {period: count for period, count, _ in stats},
        max((max_count for _, _, max_count in stats), default=0),
    )


def repartition_by_shard(
    rows: DataFrame, keys: Sequence[str], sizes: Sizes
) -> DataFrame:
    """Repartition by a new `_shard` column derived from `period` and the keys. `sizes` must describe `rows`."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        ceil(sizes.total / SHARD_ROWS),
        min(parallelism, sizes.total // _LEAST_SHARD_ROWS),
        1,
    )
    if num_shards == 1:
        return rows.withColumn("_shard", lit(0)).repartition(1)
    period_names = pa.array(list(sizes.periods), pa.string())
    row_counts = list(sizes.periods.values())
    offsets = pa.table(
        {
            "_name": period_names,
            "_length": row_counts,
            "_start": [0, *accumulate(row_counts[:-1])],
        }
    )
    same_period = col("period").eqNullSafe(
        col("_name").cast(rows.schema["period"].dataType)
    )
    shard_expr = f"int((_start + _length * {_hash_bucket_expr(keys)} div {_PLACES}) * {num_shards} div {sizes.total})"
    joined_df = rows.join(
        with_join_hint(rows.sparkSession.createDataFrame(offsets), len(offsets)),
        same_period,
        "left",
    )
    return joined_df.selectExpr(
        *rows.columns, f"{shard_expr} AS _shard"
    ).repartitionById(num_shards, "_shard")


def _hash_bucket_expr(keys: Sequence[str]) -> str:
    # Hash only the first key to co-locate a flight's or airport's rows for reads. If it is null, hash all keys instead.
    return f"pmod(IF({keys[0]} IS NULL, hash({', '.join(keys)}), hash({keys[0]})), {_PLACES})"
