"""Queries that replay stored tables through the streaming jobs, stopping and restarting halfway through.

Each query runs its job in a new scratch lakehouse and returns the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from gatewind.bronze.feeds import FLIGHTS, WEATHER
from gatewind.models.silver import filter_keyed
from gatewind.operators.reshape import to_export_types
from gatewind.sources.inputs import create_scratch_lakehouse
from gatewind.sources.lakehouse import Lakehouse
from gatewind.streaming import ingest, tables
from gatewind.streaming.runner import StreamJob, replay


def stream_load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load departure files as they arrive, and return each file's row counts and load outcome."""
    lake = create_scratch_lakehouse(
        spark, data_dir, "stream_load_flights", [FLIGHTS.bronze_input]
    )
    return ingest.get_file_outcomes(
        _replay_job(spark, data_dir, ingest.LOAD_FLIGHTS, lake), FLIGHTS
    )


def stream_load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weather files as they arrive, and return the updated bronze table."""
    lake = create_scratch_lakehouse(
        spark, data_dir, "stream_load_weather", [WEATHER.bronze_input]
    )
    return to_export_types(
        _replay_job(spark, data_dir, ingest.LOAD_WEATHER, lake).read(WEATHER.table)
    )


def stream_airports_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the list of airports to poll for weather as departure responses arrive."""
    lake = create_scratch_lakehouse(
        spark, data_dir, "stream_airports_in_use", ["airports"]
    )
    return _replay_job(spark, data_dir, ingest.AIRPORTS_IN_USE, lake).read(
        "live.airports_in_use"
    )


def stream_flight_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current state of every flight."""
    return to_export_types(
        _replay_job(spark, data_dir, tables.FLIGHT_LATEST).read("silver.flight_latest")
    )


def stream_weather_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current weather at every airport."""
    return to_export_types(
        _replay_job(spark, data_dir, tables.WEATHER_LATEST).read(
            "silver.weather_latest"
        )
    )


def stream_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update both silver history tables and the training rows from the two bronze streams."""
    return to_export_types(
        filter_keyed(
            _replay_job(spark, data_dir, tables.TRAINING_ROWS).read(
                "gold.training_rows"
            )
        )
    )


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every flight status change, correcting the log when late snapshots arrive."""
    return (
        _replay_job(spark, data_dir, tables.STATUS_CHANGES)
        .read("live.status_changes")
        .drop("sched_dep_ts_utc")
    )


def stream_disruption_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert when a flight is first reported delayed, and one when first reported cancelled."""
    return (
        _replay_job(spark, data_dir, tables.DISRUPTION_ALERTS)
        .read("live.disruption_alerts")
        .drop("sched_dep_ts_utc")
    )


def stream_airport_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of delayed and cancelled departures per airport."""
    return _replay_job(spark, data_dir, tables.AIRPORT_PUNCTUALITY).read(
        "live.airport_punctuality"
    )


def stream_weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weather extremes per airport over three-hour sliding windows."""
    return to_export_types(
        _replay_job(spark, data_dir, tables.WEATHER_WINDOWS).read(
            "live.weather_windows"
        )
    )


def _replay_job(
    spark: SparkSession, data_dir: str, job: StreamJob, lake: Lakehouse | None = None
) -> Lakehouse:
    lake = lake or Lakehouse.scratch(spark, f"stream_{job.name}")
    replay(job, lake, data_dir)
    return lake
