"""Non-blocking monitors for loads and feeds. Checks that can fail a build are in `checks`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, lit

from gatewind.functions.times import (
    MICROSECOND,
    MINUTE,
    SECOND,
    period_index,
    periods_between,
)
from gatewind.operators.hints import with_optimizer_barrier
from gatewind.operators.reshape import union_with_labels
from gatewind.quality.checks import find_duplicate_keys
from gatewind.rules import FRESHNESS_LIMIT, RUN_INTERVAL, SKETCH_BITS


def load_stats(table: DataFrame) -> DataFrame:
    """Return one row with the `row_count` and `max_loaded_at` of a bronze or silver table."""
    loaded_at_col = "loaded_at" if "loaded_at" in table.columns else "loaded_at_ts_utc"
    return table.selectExpr(
        "count(*) AS row_count", f"max({loaded_at_col}) AS max_loaded_at"
    )


def load_audit(bronze_flights: DataFrame, bronze_weather: DataFrame) -> DataFrame:
    """Return the load statistics of both bronze tables."""
    return union_with_labels(
        "table_name",
        {"FLIGHTS": load_stats(bronze_flights), "WEATHER": load_stats(bronze_weather)},
    )


def load_latency(bronze_df: DataFrame, poll_time_col: str) -> DataFrame:
    """Compute poll-to-bronze latency per load date and count the rows that exceed `FRESHNESS_LIMIT`.

    Rows are pre-aggregated by load and file, so the two distinct counts run over files instead of individual rows.
    """
    file_stats = (
        bronze_df.withColumn(
            "latency", periods_between(poll_time_col, "loaded_at", MICROSECOND)
        )
        .groupBy("loaded_at", "source_file")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(latency) AS timed_rows"),
            expr("sum(double(latency)) AS total"),
            expr("max(latency) AS longest"),
            expr(f"count_if(latency > {FRESHNESS_LIMIT // MICROSECOND}) AS late_rows"),
        )
    )
    return file_stats.groupBy(expr("date(loaded_at) AS load_date")).agg(
        expr("sum(row_count) AS row_count"),
        expr("count(DISTINCT loaded_at) AS load_count"),
        expr("count(DISTINCT source_file) AS file_count"),
        expr(
            f"try_divide(sum(total), sum(timed_rows)) / {SECOND // MICROSECOND} AS mean_latency_s"
        ),
        expr(f"max(longest) / {SECOND // MICROSECOND} AS max_latency_s"),
        expr("sum(late_rows) AS late_rows"),
    )


def poll_gaps(polls: DataFrame, airport_col: str, time_col: str) -> DataFrame:
    """Find gaps longer than `RUN_INTERVAL` between an airport's consecutive polls.

    Such a gap cannot fit inside one time bucket of that length, so only each bucket's first and last polls are
    compared. This limits an airport's window partition to four rows per day, regardless of polling frequency.
    """
    buckets = (
        polls.filter(f"{airport_col} != '' AND {time_col} IS NOT NULL")
        .groupBy(
            expr(f"{airport_col} AS airport_iata"),
            period_index(time_col, RUN_INTERVAL).alias("slot"),
        )
        .agg(expr(f"min({time_col}) AS gap_end"), expr(f"max({time_col}) AS last_poll"))
    )
    return (
        buckets.withColumn(
            "gap_start",
            lag("last_poll").over(Window.partitionBy("airport_iata").orderBy("slot")),
        )
        .filter(expr("gap_end - gap_start") > lit(RUN_INTERVAL))
        .withColumn("gap_minutes", periods_between("gap_start", "gap_end", MINUTE))
        .select("airport_iata", "gap_start", "gap_end", "gap_minutes")
    )


def summarize_duplicate_keys(
    df: DataFrame, entity_col: str, time_col: str
) -> DataFrame:
    """Return duplicate (`entity`, `key_ts`) keys with their counts of rows, distinct hashes and distinct files.

    Two distinct counts triple the number of shuffled rows, so a semi join first filters to the duplicate keys.
    """
    keyed_df = df.selectExpr(
        f"{entity_col} AS entity", f"{time_col} AS key_ts", "row_hash", "source_file"
    )
    duplicate_keys = with_optimizer_barrier(
        find_duplicate_keys(keyed_df, ["entity", "key_ts"]).selectExpr(
            "entity AS _entity", "key_ts AS _key_ts"
        )
    )
    return (
        keyed_df.join(
            duplicate_keys,
            expr("entity <=> _entity AND key_ts <=> _key_ts"),
            "left_semi",
        )
        .groupBy("entity", "key_ts")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT row_hash) AS hash_count"),
            expr("count(DISTINCT source_file) AS file_count"),
        )
    )


def profile_columns(bronze_df: DataFrame) -> DataFrame:
    """Profile each string column per load date: null count, blank count, max length and approximate distinct count.

    All columns are profiled in a single scan; only a fixed-size HyperLogLog sketch per date and column is shuffled.
    """

    def build_profile_expr(column: str) -> str:
        # Hash the values first, because the sketch ignores empty strings.
        sketch = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
        return f"""struct(
            '{column}' AS column_name,
            count(*) AS row_count,
            count(*) - count({column}) AS null_count,
            count_if(trim({column}) = '') AS blank_count,
            max(length({column})) AS max_length,
            hll_sketch_estimate({sketch}) AS distinct_values)"""

    profile_exprs = ", ".join(
        build_profile_expr(name)
        for name, dtype in bronze_df.dtypes
        if dtype == "string"
    )
    daily_profiles = bronze_df.groupBy(expr("date(loaded_at) AS load_date")).agg(
        expr(f"array({profile_exprs}) AS profiles")
    )
    return daily_profiles.selectExpr("load_date", "inline(profiles)")
