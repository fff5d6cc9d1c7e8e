"""Scheduler entry points: the end-to-end pipeline, bronze loads with their downstream builds, and backfills."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gatewind.bronze import loads
from gatewind.bronze.feeds import FEEDS, FLIGHTS, WEATHER, Feed
from gatewind.functions.times import time_literal
from gatewind.landing import jobs as landing
from gatewind.landing.zone import MANIFEST, LandedFeed, LandingZone
from gatewind.operators.reshape import union_batches
from gatewind.plans import layers
from gatewind.plans.gate import GOLD_REPORT, SILVER_REPORT, write_gold_if_valid
from gatewind.plans.steps import Steps, run_steps
from gatewind.quality.checks import QualityError
from gatewind.quality.monitors import load_stats
from gatewind.session import in_parallel
from gatewind.sources import files
from gatewind.sources.lakehouse import Lakehouse
from gatewind.streaming.stage import watch_stage

LOAD_AUDIT = "quality.load_audit"
RUN_LOG = "quality.run_log"


def scheduled_run(
    lake: Lakehouse,
    departure_responses_df: DataFrame,
    weather_responses_df: DataFrame,
    airports_df: DataFrame,
    clock: datetime | None = None,
    run_id: str | None = None,
    retry_delay: timedelta = timedelta(0),
) -> DataFrame:
    """Process stored responses through landing, bronze, silver and the quality checks, and return the gold table.

    A row's load time is its poll time, so gold does not depend on when the job runs. Reruns are
    idempotent, and reusing a `run_id` skips completed steps. See `build_steps` for `clock` and
    for how failed checks are handled.
    """
    zone = LandingZone(lake, ingested_at=clock)

    def load_bronze() -> None:
        feeds = {FLIGHTS: landing.DEPARTURES, WEATHER: landing.WEATHER}
        in_parallel(
            lake.spark,
            *(
                partial(_load_new_files, zone, landed_feed, feed)
                for feed, landed_feed in feeds.items()
            ),
        )

    land_responses = partial(
        landing.poll_and_land,
        zone,
        departure_responses_df,
        weather_responses_df,
        airports_df,
    )
    run_steps(
        lake,
        {"land": land_responses, "load": load_bronze, **build_steps(lake, clock)},
        run_id,
        retry_delay=retry_delay,
    )
    return lake.read(layers.TRAINING_ROWS)


def run_scheduled_batch(
    lake: Lakehouse,
    landed_flights_df: DataFrame,
    landed_weather_df: DataFrame,
    clock: datetime,
) -> None:
    """Run one scheduled batch: load rows landed as of `clock`, then refresh and validate silver followed by gold.

    `clock` is both the load timestamp and the reference time for freshness checks. Every attempt appends a row
    to `RUN_LOG`, after which any failed check raises a QualityError. If a silver check fails, the last valid
    gold table stays published, and the next successful run catches up.
    """
    loads.create_bronze(lake)

    def load_feed(feed: Feed, landed: DataFrame) -> int:
        return loads.load_due_rows(lake, feed, landed, clock).count()

    loaded_counts = in_parallel(
        lake.spark,
        partial(load_feed, FLIGHTS, landed_flights_df),
        partial(load_feed, WEATHER, landed_weather_df),
    )
    layers.refresh_silver(lake, quarantine_keyless=True)
    failure_counts = write_gold_if_valid(lake, clock)

    report_tables = (
        [SILVER_REPORT, GOLD_REPORT]
        if "training_rows" in failure_counts
        else [SILVER_REPORT]
    )
    failed_checks_df = union_batches(map(lake.read, report_tables)).filter("NOT passed")
    log_entry_df = failed_checks_df.select(
        time_literal(clock).alias("run_at"),
        *(
            expr(f"bigint({count}) AS {feed.subject}_loaded")
            for feed, count in zip(FEEDS, loaded_counts)
        ),
        expr("count(*) AS failed_checks"),
        expr("IF(count(*) = 0, 'succeeded', 'failed') AS outcome"),
        expr(
            "sort_array(collect_list(concat_ws(' ', model, check_name, column_names))) AS failures"
        ),
    )
    lake.table(RUN_LOG).append(log_entry_df)
    _require_checks_passed(failure_counts)


def stage_steps(
    lake: Lakehouse,
    stage_dirs: Mapping[Feed, str],
    clock: datetime | None = None,
    relative_to: str | None = None,
) -> Steps:
    """Return the steps that load new, externally written Parquet files from each feed's staging directory.

    A missing directory is treated as empty. See `watch_stage` for the other arguments.
    """

    def load_feed(feed: Feed) -> None:
        if files.exists(lake.spark, stage_dirs[feed]):
            watch_stage(
                lake, feed, stage_dirs[feed], clock=clock, relative_to=relative_to
            ).awaitTermination()

    load_in_parallel = partial(
        in_parallel, lake.spark, *(partial(load_feed, feed) for feed in stage_dirs)
    )
    return {"create": partial(loads.create_bronze, lake), "load": load_in_parallel}


def load_steps(
    lake: Lakehouse, landed_flights_df: DataFrame, landed_weather_df: DataFrame
) -> Steps:
    """Return the steps that load the landed rows of pending files into bronze."""
    return {
        "load_flights": partial(loads.load_new_files, lake, FLIGHTS, landed_flights_df),
        "load_weather": partial(loads.load_new_files, lake, WEATHER, landed_weather_df),
    }


def silver_steps(
    lake: Lakehouse, quarantine_keyless: bool, rebuild: bool = False
) -> Steps:
    """Return the steps that publish and audit the bronze tables, then incrementally refresh or rebuild silver."""
    update_silver = layers.build_silver if rebuild else layers.refresh_silver
    return {
        "audit": partial(publish_bronze, lake),
        "silver": partial(update_silver, lake, quarantine_keyless=quarantine_keyless),
    }


def build_steps(
    lake: Lakehouse,
    clock: datetime | None = None,
    quarantine_keyless: bool = True,
    rebuild: bool = False,
) -> Steps:
    """Return the steps that build and validate silver and gold from the loaded bronze tables.

    `clock` is the reference time for freshness checks; to support historical data, it defaults to the earliest
    of the feeds' latest load times. The last step raises a QualityError if a check fails. Gold is not
    written if a silver check fails.
    """

    def run_quality_gate() -> None:
        _require_checks_passed(
            write_gold_if_valid(lake, clock or _get_load_watermark(lake))
        )

    return {**silver_steps(lake, quarantine_keyless, rebuild), "gold": run_quality_gate}


def publish_bronze(lake: Lakehouse) -> None:
    """Publish both bronze tables, and write their row counts and latest load times to `LOAD_AUDIT`."""

    def publish_and_audit(feed: Feed) -> DataFrame:
        lake.publish(feed.table)
        return loads.load_history(lake, feed).selectExpr(
            f"'{feed.subject.upper()}' AS table_name",
            "coalesce(sum(row_count), 0) AS row_count",
            "max(max_loaded_at) AS max_loaded_at",
        )

    audit_dfs = in_parallel(
        lake.spark, *(partial(publish_and_audit, feed) for feed in FEEDS)
    )
    lake.table(LOAD_AUDIT).overwrite(union_batches(audit_dfs))


def backfill(
    lake: Lakehouse, landed_flights_df: DataFrame, landed_weather_df: DataFrame
) -> DataFrame:
    """Rebuild bronze, silver and gold from landed rows, using poll time as load time, and return gold."""
    landed = {FLIGHTS: landed_flights_df, WEATHER: landed_weather_df}
    in_parallel(
        lake.spark,
        *(
            partial(loads.reload_by_poll_time, lake, feed, df)
            for feed, df in landed.items()
        ),
    )
    layers.build_silver(lake, quarantine_keyless=True)
    layers.build_gold(lake)
    return lake.read(layers.TRAINING_ROWS)


def _require_checks_passed(failure_counts: Mapping[str, int]) -> None:
    if failed_models := [model for model, count in failure_counts.items() if count]:
        raise QualityError(f"checks failed on: {', '.join(failed_models)}")


def _load_new_files(zone: LandingZone, landed: LandedFeed, feed: Feed) -> None:
    """Load the files added since the last manifest version that the bronze table processed."""
    bronze_version = zone.lake.table(feed.table).version()
    progress = {MANIFEST: zone.lake.table(MANIFEST).version().number}
    if not bronze_version.covers(progress):
        arrivals_df = zone.arrivals(landed, bronze_version.progress.get(MANIFEST, 0))
        landed_df = arrivals_df.withColumnsRenamed(
            {"file_path": "source_file", "polled_at": "landed_at"}
        )
        loads.load_files(zone.lake, feed, landed_df, progress=progress)


def _get_load_watermark(lake: Lakehouse) -> datetime | None:
    history_dfs = (lake.read(model.table) for model in layers.HISTORY_MODELS)
    return (
        union_batches(map(load_stats, history_dfs))
        .selectExpr("min(max_loaded_at)")
        .first()[0]
    )
