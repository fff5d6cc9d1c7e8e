"""Feature tables built from a directory of bronze tables. Each joins to the training rows on `flight_key`."""

from pyspark.sql import DataFrame, SparkSession

from gatewind.features import traffic, weather
from gatewind.models import gold
from gatewind.models.history import SilverHistory
from gatewind.operators.reshape import to_export_types


def weather_known_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join only weather loaded by the cutoff, and flag rows where gold used late-arriving data."""
    history = SilverHistory(spark, data_dir)
    return to_export_types(
        weather.get_weather_as_of_cutoff(
            history.flights_at_cutoff(), history.readings()
        )
    )


def weather_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the six hours of weather before each flight's cutoff."""
    history = SilverHistory(spark, data_dir)
    return to_export_types(
        weather.compute_trend(history.flights_at_cutoff(), history.observations())
    )


def nearby_weather_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall back to the nearest airport with a recent observation for flights with missing or stale weather."""
    history = SilverHistory(spark, data_dir)
    return to_export_types(
        weather.get_nearby_fallback(
            history.flights_at_cutoff(), history.readings(), history.airports()
        )
    )


def recent_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each airport's and airline's delay rate over the past week, without look-ahead bias."""
    return traffic.compute_recent_delay_rates(
        gold.flights_at_cutoff(
            SilverHistory(spark, data_dir).snapshots(), gold.delay_label()
        )
    )


def congestion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other departures scheduled around each flight, and how many are already delayed."""
    return traffic.congestion(
        SilverHistory(spark, data_dir).early_snapshots(traffic.CONGESTION_WINDOW)
    )


def inbound_aircraft_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the status and delay of the aircraft's previous leg, as of each flight's cutoff."""
    return traffic.inbound_aircraft(
        SilverHistory(spark, data_dir).early_snapshots(
            traffic.INBOUND_WINDOW, operations=True
        )
    )
