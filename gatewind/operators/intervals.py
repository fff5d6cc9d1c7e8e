"""Aggregations over the time intervals that cover a timestamp, without a range join.

Both operators take `intervals` with the columns `key`, `since` (inclusive) and `until` (exclusive),
and add one struct per lookup. Their cost scales with the number of lookups plus intervals, whereas a
range join would scale with their product on a hot key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gatewind.functions.times import HOUR, MICROSECOND, period_index
from gatewind.operators.hints import with_optimizer_barrier
from gatewind.operators.timeline import (
    Aggregator,
    Lookup,
    resolve_lookups,
    aggregate_as_of,
    build_aggregate_columns,
)

# Width in microseconds of the time buckets used to find which levels each lookup must probe.
_BUCKET_MICROS = 6 * HOUR // MICROSECOND


def sum_covering_intervals(
    df: DataFrame,
    lookups: Mapping[str, Lookup],
    intervals: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Sum integer columns over the intervals that cover each lookup; null or 0 if there are none.

    Uses a running sum that adds an interval's values at its start and subtracts them at its end.
    """
    start_fields = ", ".join(["since AS at", *columns])
    end_fields = ", ".join(["until AS at", *(f"-{name} AS {name}" for name in columns)])
    events = intervals.filter("since < until").selectExpr(
        "key", f"inline(array(struct({start_fields}), struct({end_fields})))"
    )
    return aggregate_as_of(df, lookups, events, dict.fromkeys(columns, F.sum))


def aggregate_covering_intervals(
    df: DataFrame,
    lookups: Mapping[str, Lookup],
    intervals: DataFrame,
    aggregators: Mapping[str, Aggregator],
) -> DataFrame:
    """Aggregate columns over the intervals that cover each lookup; null if there are none.

    Aggregates such as max are not invertible, so this uses a disjoint sparse table decomposition. At level n,
    time is split into blocks of 2^n microseconds. An interval is assigned to the level of the highest bit in
    which its endpoints differ, where it spans a suffix of an even block and a prefix of the next. A running
    aggregate, forward through even blocks and backward through odd ones, therefore includes an endpoint of
    exactly those intervals that cover a point. Duplicate intervals should be pre-aggregated.
    """
    bounds = {
        "low": period_index("since", MICROSECOND),
        "high": period_index("until", MICROSECOND) - 1,
    }
    spans = with_optimizer_barrier(
        intervals.filter("key IS NOT NULL AND since < until")
        .withColumns(bounds)
        .selectExpr(
            "key", "low", "high", "length(bin(low ^ high)) - 1 AS level", *aggregators
        )
    )
    endpoints = spans.selectExpr(
        "key",
        "level",
        "explode(IF(low = high, array(low), array(low, high))) AS micros",
        *aggregators,
    )
    bucket_expr = f"explode(sequence(low div {_BUCKET_MICROS}, high div {_BUCKET_MICROS})) AS stretch"
    bucket_levels = spans.selectExpr("key", "level", bucket_expr).distinct()

    def aggregate_at_points(points: DataFrame) -> DataFrame:
        probes = (
            points.withColumn("micros", period_index("at", MICROSECOND))
            .withColumn("stretch", expr(f"micros div {_BUCKET_MICROS}"))
            .join(bucket_levels, ["key", "stretch"])
        )
        # Endpoints have a null `at`, so they sort before probes with the same timestamp.
        sweep_window = (
            Window.partitionBy("key", "level", expr("shiftright(micros, level)"))
            .orderBy(expr("IF(getbit(micros, level) = 0, micros, -micros)"), "at")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            probes.unionByName(endpoints, allowMissingColumns=True)
            .withColumns(
                {
                    name: agg_func(name).over(sweep_window)
                    for name, agg_func in aggregators.items()
                }
            )
            .filter("at IS NOT NULL")
            .groupBy("key", "at")
            .agg(*build_aggregate_columns(aggregators))
        )

    return resolve_lookups(df, lookups, aggregate_at_points)
