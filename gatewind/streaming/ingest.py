"""Streaming ingestion jobs that load landed files and track airports in use."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gatewind.bronze.feeds import FLIGHTS, WEATHER, Feed
from gatewind.bronze.loads import exclude_files
from gatewind.landing.airports import filter_known_airports, explode_airport_codes
from gatewind.landing.responses import (
    decode_boards,
    extract_departure_rows,
    get_malformed_responses,
)
from gatewind.operators.reshape import union_batches
from gatewind.session import in_parallel
from gatewind.sources.inputs import read_input
from gatewind.sources.lakehouse import Lakehouse
from gatewind.sources.scratch import materialize
from gatewind.sources.table import Progress
from gatewind.streaming.runner import StreamInput, StreamJob


def get_file_outcomes(lake: Lakehouse, feed: Feed) -> DataFrame:
    """Return the outcome and the loaded, rejected and skipped row counts for each file seen by a feed's load job."""

    def count_rows_per_file(table_name: str, alias: str) -> DataFrame:
        return (
            lake.read(table_name)
            .groupBy("source_file")
            .agg(expr(f"count(*) AS {alias}"))
        )

    loaded_df = count_rows_per_file(feed.table, "loaded").join(
        lake.read(_preloaded_files_table_name(feed)), "source_file", "left_anti"
    )
    counts_df = union_batches(
        [
            lake.read(_arrived_files_table_name(feed)),
            loaded_df,
            count_rows_per_file(feed.quarantine, "rejected"),
        ]
    )
    file_stats_df = (
        counts_df.fillna(0)
        .groupBy("source_file")
        .agg(
            expr("sum(loaded) AS rows_loaded"),
            expr("sum(rejected) AS rows_rejected"),
            expr("sum(row_count - loaded - rejected) AS rows_skipped"),
            expr("max(last_landed_at) AS last_landed_at"),
        )
    )
    outcome_expr = """CASE WHEN rows_skipped > 0 THEN 'skipped'
                      WHEN rows_rejected = 0 THEN 'loaded'
                      WHEN rows_loaded = 0 THEN 'failed'
                      ELSE 'partial' END AS outcome"""
    return file_stats_df.filter("last_landed_at IS NOT NULL").selectExpr(
        "source_file",
        "rows_loaded",
        "rows_rejected",
        "rows_skipped",
        outcome_expr,
        "last_landed_at",
    )


def _preloaded_files_table_name(feed: Feed) -> str:
    return f"state.preloaded_{feed.subject}_files"


def _arrived_files_table_name(feed: Feed) -> str:
    return f"state.arrived_{feed.subject}_files"


def _load_batch(
    feed: Feed, lake: Lakehouse, progress: Progress, landed: DataFrame
) -> None:
    """Append valid landed rows to bronze and quarantine rejected rows, exactly once.

    A file's rows may span multiple micro-batches, so only files already in bronze before the job's first
    batch are skipped. That list is persisted during the first batch and survives restarts.
    """
    bronze_table = lake.table(feed.table)
    preloaded_table = lake.table(_preloaded_files_table_name(feed))
    first_batch_progress = dict.fromkeys(progress, 0)
    if not preloaded_table.version().covers(first_batch_progress):
        existing_df = bronze_table.read() if bronze_table.exists() else landed.limit(0)
        preloaded_table.overwrite(
            existing_df.select("source_file").distinct(), first_batch_progress
        )
    new_df = exclude_files(landed, preloaded_table.read())
    file_stats_df = landed.groupBy("source_file").agg(
        expr("count(*) AS row_count"), expr("max(landed_at) AS last_landed_at")
    )
    outputs = {
        feed.table: feed.accepted(new_df),
        feed.quarantine: feed.rejected(new_df),
        _arrived_files_table_name(feed): file_stats_df,
    }
    in_parallel(
        lake.spark,
        *(
            partial(lake.table(name).append, df, progress)
            for name, df in outputs.items()
        ),
    )


def _update_airports_in_use(
    lake: Lakehouse, progress: Progress, responses: DataFrame
) -> None:
    """Update the first and last seen times and response count of each mentioned airport in the airports dimension.

    Mentions are partitioned by poll time and deduplicated, so a redelivered response counts once. Subtotals are
    recomputed for the partitions affected by a batch, then rolled up into per-airport totals.
    """
    mentions_table = lake.table("state.airport_mentions")
    subtotals_table = lake.table("state.airport_totals")
    boards_df = materialize(decode_boards(responses), "boards")
    mentions_df = (
        explode_airport_codes(
            extract_departure_rows(boards_df), ["response_id", "polled_at"]
        )
        .drop("is_origin")
        .distinct()
    )
    in_parallel(
        lake.spark,
        partial(mentions_table.merge, mentions_df, lambda df: df.distinct(), progress),
        partial(
            lake.table("quarantine.streamed_responses").append,
            get_malformed_responses(boards_df),
            progress,
        ),
    )

    def aggregate_by_period(df: DataFrame) -> DataFrame:
        agg_exprs = [
            "min(polled_at) AS first_seen",
            "max(polled_at) AS last_seen",
            "count(*) AS responses",
        ]
        return (
            df.groupBy("airport_code", expr(f"{mentions_table.period} AS period"))
            .agg(*map(expr, agg_exprs))
            .drop("period")
        )

    subtotals_table.follow(mentions_table, aggregate_by_period)
    total_exprs = [
        "min(first_seen) AS first_seen",
        "max(last_seen) AS last_seen",
        "sum(responses) AS responses",
    ]
    totals_df = (
        subtotals_table.read().groupBy("airport_code").agg(*map(expr, total_exprs))
    )
    known_airports_df = filter_known_airports(
        totals_df, read_input(lake.spark, lake.root, "airports")
    )
    lake.save(
        "live.airports_in_use",
        known_airports_df.select("airport_code", "lat", "lon", *totals_df.columns[1:]),
    )


LOAD_FLIGHTS = StreamJob(
    "load_flights",
    [StreamInput(FLIGHTS.landed_input, "landed_at")],
    partial(_load_batch, FLIGHTS),
)
LOAD_WEATHER = StreamJob(
    "load_weather",
    [StreamInput(WEATHER.landed_input, "landed_at")],
    partial(_load_batch, WEATHER),
)
AIRPORTS_IN_USE = StreamJob(
    "airports_in_use",
    [StreamInput("departure_responses", "polled_at")],
    _update_airports_in_use,
)

JOBS = (LOAD_FLIGHTS, LOAD_WEATHER, AIRPORTS_IN_USE)
