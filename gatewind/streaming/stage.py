"""Incrementally ingest files from a landing directory and track the load outcome of each file."""

import re
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    replace,
    substr,
    timestamp_millis,
    url_decode,
)
from pyspark.sql.streaming import StreamingQuery

from gatewind.bronze.feeds import Feed
from gatewind.bronze.loads import load_drifting_files
from gatewind.functions.times import naive_utc, time_literal, to_utc_ntz
from gatewind.landing.stage import scan_stage
from gatewind.operators.reshape import union_batches
from gatewind.schemas import LANDING_LINEAGE
from gatewind.sources import files
from gatewind.sources.file_tree import FileTree
from gatewind.sources.lakehouse import Lakehouse
from gatewind.sources.table import Table, create_empty_df
from gatewind.streaming.runner import (
    create_file_stream_reader,
    get_checkpoint_dir,
    for_each_batch,
)

_SCHEME_AND_HOST = r"^[\w+.-]+:(//[^/]*)?"

_TALLIES = {
    "source_file": "string",
    "found_at": "timestamp_ntz",
    "unreadable": "boolean",
    "loaded": "boolean",
    "rejected": "boolean",
    "row_hash": "binary",
}


def watch_stage(
    lake: Lakehouse,
    feed: Feed,
    folder: str,
    every: timedelta | None = None,
    clock: datetime | None = None,
    relative_to: str | None = None,
) -> StreamingQuery:
    """Ingest a feed's Parquet files as they arrive in a directory, regardless of depth, extension or schema.

    Each row gets a load timestamp from `clock` (default: the time of its batch) and its source file's path
    relative to the ancestor directory `relative_to` (default: the file system root). A state table tracks
    discovered files, so each is read once no matter how long it stays in the directory. Names starting with
    `_` or `.` indicate incomplete files and are skipped.

    Listing and reading run on the executors, so no file names are collected to the driver. Only file systems
    that Arrow cannot open fall back to Spark's file stream source, which keeps all file names on the driver.
    """
    name = f"stage_{feed.subject}"
    location = files.qualify_path(lake.spark, folder)
    scheme_and_host = re.match(_SCHEME_AND_HOST, location)[0]
    tree = FileTree.open(scheme_and_host, location.removeprefix(scheme_and_host))
    root = (
        re.sub(
            _SCHEME_AND_HOST, "", files.qualify_path(lake.spark, relative_to)
        ).rstrip("/")
        if relative_to
        else ""
    )

    def with_relative_path(df: DataFrame, path_col: str) -> DataFrame:
        return df.withColumn(
            path_col,
            substr(regexp_replace(path_col, _SCHEME_AND_HOST, ""), lit(len(root) + 2)),
        )

    def load_batch(scanned_df: DataFrame, batch_id: int) -> None:
        now = naive_utc(clock)
        listing_df = with_relative_path(
            _read_batch_files(lake, name, batch_id), "source_file"
        )
        lake.table(_found_files_table_name(feed)).append_missing(
            listing_df.withColumn("found_at", time_literal(now)), ["source_file"]
        )
        load_drifting_files(
            lake, feed, with_relative_path(scanned_df, "file_path"), now, listing_df
        )

    def poll(_tick_df: DataFrame, _batch_id: int) -> None:
        now = naive_utc(clock)
        listing_df = with_relative_path(tree.files(lake.spark), "path").toDF(
            *LANDING_LINEAGE
        )
        _record_new_files(
            lake.table(_found_files_table_name(feed)),
            listing_df.withColumn("found_at", time_literal(now)),
        )
        pending_df, progress = lake.unseen(_found_files_table_name(feed), by=feed.table)
        if file_count := pending_df.count():
            paths_df = pending_df.selectExpr(
                "source_file AS file_path",
                f"'{feed.name}' AS feed",
                "landed_at AS modified_at",
            )
            scanned_df = tree.with_bytes(
                paths_df.withColumn("path", concat(lit(f"{root}/"), "file_path")),
                file_count,
            )
            load_drifting_files(lake, feed, scanned_df, now, pending_df, progress)

    if tree is None:
        return for_each_batch(
            scan_stage(create_file_stream_reader(lake.spark), folder, feed.name),
            lake,
            name,
            load_batch,
            every,
        )
    ticks_df = (
        lake.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return for_each_batch(ticks_df, lake, f"{name}_polls", poll, every)


def get_stage_outcomes(lake: Lakehouse, feed: Feed) -> DataFrame:
    """Return the load outcome of each file discovered by `watch_stage`, based on the current table contents.

    The `outcome` is 'unreadable', 'empty' (no records), 'loaded' (none rejected), 'failed' (none loaded) or
    'partial'. `loaded_at` is the timestamp of the load that first discovered the file.
    """
    exprs_by_table = {
        _found_files_table_name(feed): ["found_at"],
        feed.unreadable_files: ["true AS unreadable"],
        feed.table: ["true AS loaded", "row_hash"],
        feed.quarantine: ["true AS rejected"],
    }
    source_dfs = [
        lake.read(name).selectExpr("source_file", *exprs_by_table[name])
        for name in exprs_by_table
        if lake.table(name).exists()
    ]
    grouped_by_file = union_batches(
        [create_empty_df(lake.spark, _TALLIES), *source_dfs]
    ).groupBy("source_file")
    totals_df = grouped_by_file.agg(
        expr("min(found_at) AS loaded_at"),
        expr("count(unreadable) > 0 AS unreadable"),
        expr("count(loaded) AS rows_loaded"),
        expr("count(rejected) AS rows_rejected"),
        expr("max(row_hash) AS max_row_hash"),
    )
    outcome_expr = """CASE WHEN unreadable THEN 'unreadable'
                      WHEN rows_loaded + rows_rejected = 0 THEN 'empty'
                      WHEN rows_rejected = 0 THEN 'loaded'
                      WHEN rows_loaded = 0 THEN 'failed'
                      ELSE 'partial' END AS outcome"""
    metric_cols = ["rows_loaded", "rows_rejected", "loaded_at", "max_row_hash"]
    return totals_df.filter("loaded_at IS NOT NULL").selectExpr(
        "source_file AS file_path", f"'{feed.name}' AS feed", outcome_expr, *metric_cols
    )


def _found_files_table_name(feed: Feed) -> str:
    return f"state.found_{feed.subject}_files"


def _record_new_files(found: Table, listing_df: DataFrame) -> None:
    """Append files not yet in the table. A poll with no new files writes nothing, not even an empty directory."""
    if not found.exists():
        found.append(listing_df)
        return
    new_files_df = listing_df.join(
        found.read().select("source_file").hint("merge"), "source_file", "left_anti"
    )
    if not new_files_df.isEmpty():
        found.append(new_files_df)


def _read_batch_files(lake: Lakehouse, name: str, batch_id: int) -> DataFrame:
    """Read a batch's file list from the stream checkpoint. Unlike the batch itself, it includes zero-byte files."""
    # The log has a version line, then one JSON line per file. Every few batches it is compacted with all earlier logs.
    log_path = f"{get_checkpoint_dir(lake, name)}/sources/0/{batch_id}"
    log_path = log_path if files.exists(lake.spark, log_path) else f"{log_path}.compact"
    entries_df = lake.spark.read.schema(
        "path string, timestamp long, batchId long"
    ).json(log_path)
    return entries_df.filter(col("batchId") == batch_id).select(
        url_decode(replace("path", lit("+"), lit("%2B"))).alias("source_file"),
        to_utc_ntz(timestamp_millis("timestamp")).alias("landed_at"),
    )
