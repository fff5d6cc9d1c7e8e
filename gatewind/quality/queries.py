"""Data quality checks and monitors over a directory of bronze tables."""

import warnings
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gatewind.bronze.feeds import FEEDS, FLIGHTS, WEATHER, Feed
from gatewind.functions.text import normalize_code
from gatewind.models import silver
from gatewind.models.history import SilverHistory
from gatewind.operators.reshape import union_with_labels, to_export_types
from gatewind.quality import checks, monitors
from gatewind.quality.gold_audit import audit_training_rows
from gatewind.quality.reconciliation import reconcile_files
from gatewind.sources.inputs import read_input
from gatewind.sources.scratch import materialize

# Required bronze columns: if one is null, silver drops the row or cannot build its key.
_KEY_PARTS = {
    FLIGHTS: ("number", "departure_airport_iata", "movement__scheduledtime__utc"),
    WEATHER: ("airport_code", "obs_ts_utc"),
}


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest load time of both bronze tables."""
    return monitors.load_audit(*(_read_bronze(spark, data_dir, feed) for feed in FEEDS))


def freshness_check(
    spark: SparkSession, data_dir: str, clock: datetime | None = None
) -> DataFrame:
    """Check that both silver history tables contain a row loaded in the last 75 minutes.

    `clock` is the reference time and defaults to the latest load of either feed. Both rows are always returned.
    A stale model also emits a `StaleFeedWarning`, which makes the CLI exit with status 3.
    """
    history = SilverHistory(spark, data_dir)
    clock = clock or max(history.newest_loads(), default=None)
    # Deduplication keeps the latest row per key, so filtering first gives the same result and prunes the scan.
    is_recent = checks.is_recently_loaded(clock)
    flights = silver.select_flight_states(
        silver.clean_flights(_read_bronze(spark, data_dir, FLIGHTS))
    )
    histories = {
        "flight_snapshots": silver.flight_snapshots(flights.filter(is_recent)),
        "weather_observations": silver.weather_observations(
            history.readings().filter(is_recent)
        ),
    }
    report = materialize(checks.freshness(histories, clock), "freshness")
    try:
        checks.require_fresh(report)
    except checks.QualityError as error:
        warnings.warn(str(error), checks.StaleFeedWarning, stacklevel=2)
    return report


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bronze rows that silver drops or cannot build a key for because a required column is null."""

    def find_violations(feed: Feed, bronze_df: DataFrame) -> DataFrame:
        violations = checks.find_null_violations(bronze_df, _KEY_PARTS[feed])
        return violations.select("column_name", "source_file", "loaded_at", "row_hash")

    return to_export_types(_report_per_table(spark, data_dir, find_violations))


def duplicate_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate snapshot and observation keys in bronze."""
    flights = silver.clean_flights(_read_bronze(spark, data_dir, FLIGHTS))
    weather = _read_bronze(spark, data_dir, WEATHER).withColumn(
        "airport_iata", normalize_code("airport_code")
    )
    duplicates = {
        "bronze_flights": monitors.summarize_duplicate_keys(
            flights, "flight_key", "loaded_at_ts_utc"
        ),
        "bronze_weather": monitors.summarize_duplicate_keys(
            weather, "airport_iata", "obs_ts_utc"
        ),
    }
    return union_with_labels("table_name", duplicates)


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily poll-to-bronze latency and the number of late-arriving rows."""
    return _report_per_table(
        spark,
        data_dir,
        lambda feed, bronze_df: monitors.load_latency(bronze_df, feed.poll_time_field),
    )


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling gaps longer than the run interval for each feed and airport."""
    flights = silver.clean_flights(_read_bronze(spark, data_dir, FLIGHTS))
    gaps = {
        FLIGHTS.name: monitors.poll_gaps(
            flights, "departure_airport_iata", "window_start_ts_utc"
        ),
        WEATHER.name: monitors.poll_gaps(
            SilverHistory(spark, data_dir).readings(), "airport_iata", "obs_ts_utc"
        ),
    }
    return union_with_labels("feed", gaps)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of both bronze tables per load date to detect changed or dropped fields."""
    return _report_per_table(
        spark, data_dir, lambda _, bronze_df: monitors.profile_columns(bronze_df)
    )


def training_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per airport, flights missing from gold and gold rows with missing or late weather or unreliable labels."""
    history = SilverHistory(spark, data_dir)
    return audit_training_rows(
        history.snapshots(), history.observations(), history.clock()
    )


def source_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per source file, the rows silver dropped, deduplicated or kept, and the gold rows derived from them."""
    return reconcile_files(*(_read_bronze(spark, data_dir, feed) for feed in FEEDS))


def _read_bronze(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_input(spark, data_dir, feed.bronze_input)


def _report_per_table(
    spark: SparkSession, data_dir: str, report: Callable[[Feed, DataFrame], DataFrame]
) -> DataFrame:
    reports = {
        feed.bronze_input: report(feed, _read_bronze(spark, data_dir, feed))
        for feed in FEEDS
    }
    return union_with_labels("table_name", reports)
