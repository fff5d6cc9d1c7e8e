"""Access to a data directory's flight and weather history for reports, features and models."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gatewind.bronze.feeds import FEEDS, FLIGHTS, WEATHER, Feed
from gatewind.models import gold, silver
from gatewind.operators.reshape import union_batches
from gatewind.rules import PREDICTION_LEAD
from gatewind.sources.inputs import read_input
from gatewind.sources.lakehouse import Lakehouse


class SilverHistory:
    """Reader for the silver models of keyed flights and weather, projected to their state columns.

    If the directory is a lakehouse with an up-to-date silver table, that table is read. Otherwise the
    model is derived from bronze on the fly. `operations=True` adds the `silver.OPERATIONS` columns,
    which are only available from bronze.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def bronze(self, feed: Feed) -> DataFrame:
        """Read a feed's full bronze table."""
        return read_input(self.spark, self.data_dir, feed.bronze_input)

    def airports(self) -> DataFrame:
        """Read the airport dimension."""
        return read_input(self.spark, self.data_dir, "airports")

    def flight_rows(self, operations: bool = False) -> DataFrame:
        """Return cleaned flight rows, including duplicates."""
        flights = silver.clean_flights(
            self.bronze(FLIGHTS).filter(f"NOT {silver.IS_KEYLESS}"), operations
        )
        return flights if operations else silver.select_flight_states(flights)

    def snapshots(self) -> DataFrame:
        """Return one snapshot per flight and load."""
        return self._stored(
            "silver.flight_snapshots", FLIGHTS
        ) or silver.flight_snapshots(self.flight_rows())

    def early_snapshots(
        self, tolerance: timedelta = timedelta(0), operations: bool = False
    ) -> DataFrame:
        """Return snapshots loaded by their flight's cutoff minute plus `tolerance`, filtering before the shuffle."""
        offset = tolerance - PREDICTION_LEAD
        if not operations and (
            stored_df := self._stored("silver.flight_snapshots", FLIGHTS)
        ):
            return silver.filter_loaded_within(stored_df, offset)
        return silver.flight_snapshots(
            silver.filter_loaded_within(self.flight_rows(operations), offset)
        )

    def flights_at_cutoff(self) -> DataFrame:
        """Return the cutoff state of each flight in the training rows, without weather or label."""
        return gold.flights_at_cutoff(self.early_snapshots())

    def latest_flights(self, operations: bool = False) -> DataFrame:
        """Return the current state of each flight."""
        if not operations and (
            stored_df := self._stored("silver.flight_latest", FLIGHTS)
        ):
            return stored_df
        return silver.flight_latest(self.flight_rows(operations))

    def readings(self) -> DataFrame:
        """Return cleaned weather readings, including superseded versions."""
        return silver.select_weather_states(silver.clean_weather(self.bronze(WEATHER)))

    def observations(self) -> DataFrame:
        """Return one observation per airport and timestamp."""
        return self._stored(
            "silver.weather_observations", WEATHER
        ) or silver.weather_observations(self.readings())

    def current_weather(self) -> DataFrame:
        """Return the latest observation for each airport."""
        return self._stored("silver.weather_latest", WEATHER) or silver.weather_latest(
            self.readings()
        )

    def training_rows(self) -> DataFrame:
        """Build the gold training rows."""
        return gold.training_rows(self.snapshots(), self.observations())

    def clock(self) -> datetime | None:
        """Return the latest flight load time, used as the current time by jobs that run on stored history."""
        return self.bronze(FLIGHTS).selectExpr("max(loaded_at)").first()[0]

    def newest_loads(self) -> list[datetime]:
        """Return the latest load time of each non-empty feed."""
        latest_loads = union_batches(
            self.bronze(feed).selectExpr("max(loaded_at) AS load") for feed in FEEDS
        )
        return [row.load for row in latest_loads.collect() if row.load]

    def _stored(self, table: str, feed: Feed) -> DataFrame | None:
        lakehouse = Lakehouse(self.spark, self.data_dir)
        if (
            not lakehouse.table(table)
            .version()
            .covers({feed.table: lakehouse.table(feed.table).version().number})
        ):
            return None
        df = lakehouse.read(table)
        return (
            silver.select_flight_states(silver.filter_keyed(df))
            if feed is FLIGHTS
            else silver.select_weather_states(df)
        )
