"""Append landed rows to the bronze tables, loading each file once and quarantining bad rows instead of failing."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gatewind.bronze.feeds import FEEDS, Feed
from gatewind.functions.times import naive_utc, time_literal
from gatewind.operators.hints import BROADCAST_ROW_LIMIT, with_join_hint
from gatewind.schemas import INPUT_TABLES, LANDING_LINEAGE, untyped
from gatewind.session import in_parallel
from gatewind.sources.inputs import read_input
from gatewind.sources.lakehouse import Lakehouse
from gatewind.sources.parquet_blobs import read_records
from gatewind.sources.scratch import materialize
from gatewind.sources.table import Progress

log = logging.getLogger(__name__)


def create_bronze(lake: Lakehouse) -> None:
    """Create any missing bronze tables as empty tables with their declared schemas."""
    for feed in FEEDS:
        if not lake.table(feed.table).exists():
            lake.table(feed.table).start_from([], INPUT_TABLES[feed.bronze_input])


def load_history(lake: Lakehouse, feed: Feed) -> DataFrame:
    """Update and return a feed's load history: `source_file`, `row_count` and `max_loaded_at` per file load.

    The history is updated incrementally, reading each bronze row once, so later loads avoid a full table scan.
    """
    new_rows, progress = lake.unseen(feed.table, by=feed.load_history)
    aggs = [expr("count(*) AS row_count"), expr("max(loaded_at) AS max_loaded_at")]
    lake.table(feed.load_history).append(
        new_rows.groupBy("source_file").agg(*aggs), progress
    )
    return lake.read(feed.load_history)


def exclude_files(landed: DataFrame, files: DataFrame) -> DataFrame:
    """Return the landed rows whose `source_file` is not in a persisted file list.

    A list too large to broadcast is first reduced to the file names present in the rows. These are usually
    few enough to broadcast, which avoids shuffling the wide rows by file.
    """
    names = files.select("source_file")
    count = files.count()
    if count > BROADCAST_ROW_LIMIT:
        names = materialize(
            landed.select("source_file")
            .distinct()
            .join(names, "source_file", "left_semi"),
            "files",
        )
        count = names.count()
    return landed.join(with_join_hint(names, count), "source_file", "left_anti")


def get_pending_rows(lake: Lakehouse, feed: Feed, landed: DataFrame) -> DataFrame:
    """Return the landed rows from files not yet loaded into the feed's bronze table."""
    return (
        exclude_files(landed, load_history(lake, feed))
        if lake.table(feed.table).version().folders
        else landed
    )


def load_files(
    lake: Lakehouse,
    feed: Feed,
    landed: DataFrame,
    progress: Progress | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Append the accepted rows of whole files in one commit, and return them read back from the table.

    The load time is `as_of` if given, otherwise the landing time. Rejected rows are quarantined before the
    commit and only once per file delivery, so a load that fails at any point is safe to retry.
    """
    return _append(
        lake,
        feed,
        _get_accepted_rows(feed, landed, as_of),
        feed.rejected(landed),
        progress,
    )


def load_new_files(lake: Lakehouse, feed: Feed, landed: DataFrame) -> DataFrame:
    """Load the files not yet in the bronze table, and return the appended rows."""
    return load_files(lake, feed, get_pending_rows(lake, feed, landed))


def load_waiting_files(
    lake: Lakehouse, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> list[DataFrame]:
    """Load the landed tables in `data_dir` in parallel, and return the appended rows per feed."""
    landed = {
        feed: read_input(lake.spark, data_dir, feed.landed_input) for feed in feeds
    }
    return in_parallel(
        lake.spark,
        *(partial(load_new_files, lake, feed, df) for feed, df in landed.items()),
    )


def load_due_rows(
    lake: Lakehouse, feed: Feed, landed: DataFrame, as_of: datetime
) -> DataFrame:
    """Load the pending rows that landed by `as_of`, using it as their load time, and return them read back.

    A file may arrive in several deliveries, identified by `landed_at`, and each is loaded once. A file is
    skipped entirely only if it was loaded into bronze through another ingestion path.
    """
    state_table = f"state.delivered_{feed.subject}_files"
    keys = list(LANDING_LINEAGE)
    due_rows = landed.filter(col("landed_at") <= time_literal(as_of))
    skipped_files = load_history(lake, feed)
    if lake.table(state_table).exists():
        skipped_files = skipped_files.join(
            lake.read(state_table), "source_file", "left_anti"
        )
    deliveries = (
        due_rows.select(*keys)
        .distinct()
        .join(skipped_files, "source_file", "left_anti")
    )
    lake.table(state_table).append_missing(deliveries, keys)
    pending, progress = lake.unseen(state_table, by=feed.table)
    return load_files(
        lake,
        feed,
        due_rows.join(with_join_hint(pending, pending.count()), keys, "left_semi"),
        progress,
        as_of,
    )


def load_drifting_files(
    lake: Lakehouse,
    feed: Feed,
    stage_files: DataFrame,
    as_of: datetime | None = None,
    listed_files: DataFrame | None = None,
    progress: Progress | None = None,
) -> DataFrame:
    """Load a feed's new staged files, tolerating schema drift, and return the appended rows.

    The load time is `as_of` if given, otherwise the time the file was written. Unreadable files are recorded
    with a `reason` in `quarantine.unreadable_<subject>` and do not fail the load. A filesystem scan skips
    zero-byte files, so they are detected as entries in `listed_files` that were not scanned.
    """
    staged = stage_files.filter(col("feed") == feed.name).withColumn(
        "source_file", col("file_path")
    )
    records = materialize(
        read_records(
            get_pending_rows(lake, feed, staged), untyped(feed.provider_fields)
        ),
        "records",
    )
    unreadable = records.filter("file_fault != 'no_records'").selectExpr(
        *LANDING_LINEAGE, "file_fault AS reason"
    )
    if listed_files is not None:
        scanned = records.select("source_file").distinct()
        unscanned = get_pending_rows(lake, feed, listed_files).join(
            scanned, "source_file", "left_anti"
        )
        unreadable = unreadable.union(
            unscanned.selectExpr(*LANDING_LINEAGE, "'zero_bytes'")
        )
    if count := unreadable.count():
        lake.table(feed.unreadable_files).append_missing(
            unreadable, list(LANDING_LINEAGE)
        )
        log.warning(
            "%d %s files are not readable Parquet; see %s",
            count,
            feed.name,
            feed.unreadable_files,
        )
    landed = records.filter("file_fault IS NULL AND undecodable IS NULL")
    rejected = feed.rejected(landed).unionByName(feed.undecodable(records))
    return _append(
        lake, feed, _get_accepted_rows(feed, landed, as_of), rejected, progress
    )


def reload_by_poll_time(lake: Lakehouse, feed: Feed, landed: DataFrame) -> None:
    """Overwrite a feed's bronze and quarantine tables by replaying landed rows, and reset its load history.

    Using the current time as the load time would put all historical polls after their cutoffs. Each row
    therefore uses its poll time, falling back to its landing time if the poll time cannot be parsed.
    """
    history = lake.table(feed.load_history)
    accepted = feed.accepted(
        landed, loaded_at=f"coalesce({feed.poll_time_field}, landed_at)"
    )
    outputs = {feed.table: accepted, feed.quarantine: feed.rejected(landed)}
    in_parallel(
        lake.spark,
        *(partial(lake.table(name).overwrite, df) for name, df in outputs.items()),
    )
    if history.exists():
        history.overwrite(history.read().limit(0))


def _get_accepted_rows(
    feed: Feed, landed: DataFrame, as_of: datetime | None
) -> DataFrame:
    return (
        feed.accepted(landed, f"TIMESTAMP_NTZ '{naive_utc(as_of)}'")
        if as_of
        else feed.accepted(landed)
    )


def _append(
    lake: Lakehouse,
    feed: Feed,
    accepted: DataFrame,
    rejected: DataFrame,
    progress: Progress | None,
) -> DataFrame:
    bronze = lake.table(feed.table)
    previous_version = bronze.version().number
    commit, _ = in_parallel(
        lake.spark,
        lambda: bronze.prepare_append(accepted, progress),
        lambda: lake.table(feed.quarantine).append_missing(
            rejected, list(LANDING_LINEAGE)
        ),
    )
    commit()
    return bronze.added_after(previous_version)
