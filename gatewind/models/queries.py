"""Queries that build the silver and gold models from a directory of bronze tables.

The six full models are published as plain Parquet tables named `<prefix><layer>.<model>`, such as
`adhoc_silver.flight_latest`. Files are written under `root`, or to the checkpoint directory if it is not set.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from gatewind.models import gold, silver
from gatewind.models.history import SilverHistory
from gatewind.operators.latest import top_n_rows
from gatewind.operators.reshape import to_export_types
from gatewind.sources.catalog import publish_model
from gatewind.sources.inputs import read_input
from gatewind.sources.scratch import scratch_path

log = logging.getLogger(__name__)

# The default prefix avoids name collisions with the tables that a lakehouse publishes.
PREFIX = "adhoc_"

LEADS_MIN = (60, 180, 360)
PREVIEW_ROWS = 5


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize bronze flight rows and derive best departure time, delay and flight key."""
    return to_export_types(_read_clean_flights(spark, data_dir))


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the bronze weather readings that have an airport code and a timestamp."""
    return to_export_types(_read_clean_weather(spark, data_dir))


def flight_snapshots(
    spark: SparkSession, data_dir: str, root: str = "", prefix: str = PREFIX
) -> DataFrame:
    """Build the history of flight snapshots, one per flight and load."""
    df = silver.flight_snapshots(_read_clean_flights(spark, data_dir))
    return _publish_and_read(df, root, prefix, "silver.flight_snapshots")


def flight_latest(
    spark: SparkSession, data_dir: str, root: str = "", prefix: str = PREFIX
) -> DataFrame:
    """Build the current state of every flight."""
    df = silver.flight_latest(_read_clean_flights(spark, data_dir))
    return _publish_and_read(df, root, prefix, "silver.flight_latest")


def weather_observations(
    spark: SparkSession, data_dir: str, root: str = "", prefix: str = PREFIX
) -> DataFrame:
    """Build the weather history, keeping the most recently loaded version of each observation."""
    df = silver.weather_observations(_read_clean_weather(spark, data_dir))
    return _publish_and_read(df, root, prefix, "silver.weather_observations")


def weather_latest(
    spark: SparkSession, data_dir: str, root: str = "", prefix: str = PREFIX
) -> DataFrame:
    """Build the current weather at every airport."""
    df = silver.weather_latest(_read_clean_weather(spark, data_dir))
    return _publish_and_read(df, root, prefix, "silver.weather_latest")


def snapshot_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's state as of three hours before its scheduled departure."""
    return (
        SilverHistory(spark, data_dir)
        .flights_at_cutoff()
        .selectExpr(*gold.FLIGHT_FEATURES)
    )


def delay_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay labels for all flights seen by six hours after scheduled departure, even if absent from gold."""
    return gold.build_delay_labels(SilverHistory(spark, data_dir).snapshots())


def weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flights to their departure airport's latest observation as of the cutoff, dropping unmatched flights."""
    history = SilverHistory(spark, data_dir)
    joined_df = gold.with_cutoff_weather(
        history.flights_at_cutoff(), history.observations()
    )
    return to_export_types(
        joined_df.filter("wx_obs_ts_utc IS NOT NULL").selectExpr(
            "flight_key", *gold.WEATHER_FEATURES
        )
    )


def training_rows(
    spark: SparkSession, data_dir: str, root: str = "", prefix: str = PREFIX
) -> DataFrame:
    """Build training rows with features as of three hours before scheduled departure, plus the delay label."""
    snapshots = silver.flight_snapshots(
        silver.select_flight_states(_read_clean_flights(spark, data_dir))
    )
    df = gold.training_rows(snapshots, SilverHistory(spark, data_dir).observations())
    return _publish_and_read(df, root, prefix, "gold.training_rows")


def training_rows_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training rows for predictions one, three and six hours ahead."""
    history = SilverHistory(spark, data_dir)
    return to_export_types(
        gold.training_rows_by_lead(
            history.snapshots(), history.observations(), LEADS_MIN
        )
    )


def departure_facts(
    spark: SparkSession, data_dir: str, root: str = "", prefix: str = PREFIX
) -> DataFrame:
    """Build every flight's delay and cancellation indicators, with origin and destination weather."""
    history = SilverHistory(spark, data_dir)
    df = gold.departure_facts(history.latest_flights(), history.observations())
    return _publish_and_read(df, root, prefix, "gold.departure_facts")


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the weather history and log its schema."""
    observations = silver.weather_observations(_read_clean_weather(spark, data_dir))
    log.info(
        "weather_observations: %s",
        ", ".join(f"{name} {dtype}" for name, dtype in observations.dtypes),
    )
    return to_export_types(
        top_n_rows(observations, ["obs_ts_utc", "airport_iata"], PREVIEW_ROWS)
    )


def _read_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_flights(read_input(spark, data_dir, "bronze_flights"))


def _read_clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_weather(read_input(spark, data_dir, "bronze_weather"))


def _publish_and_read(rows: DataFrame, root: str, prefix: str, name: str) -> DataFrame:
    return to_export_types(
        publish_model(
            rows, root or scratch_path(rows.sparkSession, "models"), prefix, name
        )
    )
