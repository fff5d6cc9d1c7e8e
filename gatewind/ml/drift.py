"""Measure drift in the delay model's input features relative to its training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from gatewind.functions.times import time_literal
from gatewind.ml.examples import TimeSplit, is_label_final
from gatewind.sources.scratch import materialize

NUMERIC_INPUTS = (
    "delay_so_far_min",
    "temp_c",
    "pressure_hpa",
    "humidity_pct",
    "wind_speed_mps",
    "visibility_m",
)
TEXT_INPUTS = (
    "departure_airport_iata",
    "arrival_airport_iata",
    "airline_iata",
    "status_at_cutoff",
    "condition_main",
)

# Distances below this threshold are treated as floating-point error.
_EPSILON = 1e-9


def compute_input_drift(training_rows: DataFrame, split: TimeSplit) -> DataFrame:
    """Compute each feature's `distance` from the training baseline for every cutoff date from the split onwards.

    Numeric features use the Kolmogorov-Smirnov distance and categorical features the total variation distance.
    Both are exact and ignore nulls. The distance is null if either side has no non-null values.

    Rows are first aggregated to counts per day and value, so downstream data size is bounded by the date range
    and the measurement resolution rather than the number of flights.
    """
    counts = materialize(_value_counts(training_rows, split), "value_counts")
    baseline_counts = counts.selectExpr(
        "feature_name", "value", "IF(cutoff_date IS NULL, n, 0) AS n"
    )
    # Values missing from the baseline are kept with a count of 0 so that every daily value has a match in the join.
    baseline = _compute_distribution(
        baseline_counts.groupBy("feature_name", "value").agg(F.sum("n").alias("n")),
        "baseline",
    )
    daily = _compute_distribution(
        counts.filter("cutoff_date IS NOT NULL"), "day", "cutoff_date"
    )

    # Only the baseline CDF increases between a day's consecutive values, so the maximum gap is at or just before one.
    ks_distance = """max(greatest(abs(day_through - baseline_through),
                                 abs(day_through - day_share - baseline_through + baseline_share)))"""
    tv_distance = (
        "1 - sum((day_share + baseline_share - abs(day_share - baseline_share)) / 2)"
    )
    count_cols = ["baseline_rows", "baseline_nulls", "day_rows", "day_nulls"]
    distances = (
        daily.join(baseline, ["feature_name", "value"])
        .groupBy("cutoff_date", "feature_name", *count_cols)
        .agg(
            expr(
                f"IF(feature_name IN {NUMERIC_INPUTS}, {ks_distance}, {tv_distance}) AS distance"
            )
        )
    )
    return distances.withColumn(
        "distance", expr(f"IF(distance < {_EPSILON}, 0, distance)")
    )


def _value_counts(training_rows: DataFrame, split: TimeSplit) -> DataFrame:
    """Return the row count `n` per feature, `value` and `cutoff_date`. Baseline rows have a null `cutoff_date`."""
    is_after_split = col("cutoff_ts_utc") >= time_literal(split.start)
    map_entries = [
        f"'{name}', struct(double({name}) AS number, string(NULL) AS text)"
        for name in NUMERIC_INPUTS
    ]
    map_entries += [
        f"'{name}', struct(double(NULL) AS number, {name} AS text)"
        for name in TEXT_INPUTS
    ]
    feature_values = training_rows.filter(
        is_after_split | is_label_final(split.start)
    ).select(
        when(is_after_split, expr("date(cutoff_ts_utc)")).alias("cutoff_date"),
        expr(f"explode(map({', '.join(map_entries)})) AS (feature_name, value)"),
    )
    return feature_values.groupBy(*feature_values.columns).agg(count("*").alias("n"))


def _compute_distribution(
    counts: DataFrame, prefix: str, *partition_cols: str
) -> DataFrame:
    """Compute each value's relative and cumulative frequency (null for null values), plus row and null counts."""
    partition_by = f"PARTITION BY {', '.join(['feature_name', *partition_cols])}"
    non_null_count = "IF(value.number IS NULL AND value.text IS NULL, NULL, n)"
    cumulative_count = (
        f"IF(known IS NULL, NULL, sum(known) OVER ({partition_by} ORDER BY value))"
    )
    return counts.withColumn("known", expr(non_null_count)).selectExpr(
        "feature_name",
        *partition_cols,
        "value",
        f"sum(n) OVER ({partition_by}) AS {prefix}_rows",
        f"sum(n - coalesce(known, 0)) OVER ({partition_by}) AS {prefix}_nulls",
        f"try_divide(known, sum(known) OVER ({partition_by})) AS {prefix}_share",
        f"try_divide({cumulative_count}, sum(known) OVER ({partition_by})) AS {prefix}_through",
    )
