"""Approximate aggregations over the full cleaned history, using fixed-size sketches that need no deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from gatewind.analytics.delays import SCHED_DATE
from gatewind.rules import SKETCH_BITS

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def compute_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of all announced delays per airline."""
    percentiles_expr = f"percentile_approx(dep_delay_min, array(0.5, 0.9, 0.99), {_PERCENTILE_ACCURACY})"
    return (
        flights.groupBy("airline_iata")
        .agg(expr("count(*) AS row_count"), expr(f"{percentiles_expr} AS delays"))
        .selectExpr(
            "airline_iata",
            "row_count",
            "delays[0] AS p50_min",
            "delays[1] AS p90_min",
            "delays[2] AS p99_min",
        )
    )


def daily_traffic(flight_operations: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of flights and aircraft per airport and scheduled date."""
    return flight_operations.groupBy("departure_airport_iata", expr(SCHED_DATE)).agg(
        expr("count(*) AS row_count"),
        hll_sketch_agg("flight_key", SKETCH_BITS).alias("flights"),
        hll_sketch_agg("aircraft_reg", SKETCH_BITS).alias("aircraft"),
    )


def aggregate_traffic_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge `daily_traffic` sketches to estimate distinct flights and aircraft per airport by day, week and overall."""
    periods_expr = "stack(3, 'day', sched_date, 'week', trunc(sched_date, 'week'), 'all', NULL) AS (period_kind, period)"
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("flights", "aircraft")
    ]
    return (
        daily_sketches.selectExpr("*", periods_expr)
        .groupBy("departure_airport_iata", "period_kind", "period")
        .agg(
            expr("coalesce(period, min(sched_date)) AS period_start"),
            expr("sum(row_count) AS row_count"),
            *estimates,
        )
        .drop("period")
    )
