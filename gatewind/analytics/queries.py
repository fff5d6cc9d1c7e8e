"""Report queries that run against a directory of bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from gatewind.analytics import (
    aircraft,
    delays,
    network,
    series,
    sketches,
    statuses,
    weather,
)
from gatewind.bronze.feeds import FLIGHTS
from gatewind.models import gold, silver
from gatewind.models.history import SilverHistory
from gatewind.operators.reshape import to_export_types
from gatewind.sources.lakehouse import Lakehouse


def delay_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize departure delays per airport."""
    return delays.aggregate_by_airport(SilverHistory(spark, data_dir).latest_flights())


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airline's top three routes by total delay minutes."""
    return delays.worst_routes(SilverHistory(spark, data_dir).latest_flights())


def delay_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays per airport by local day of week and hour."""
    return delays.aggregate_by_local_hour(
        SilverHistory(spark, data_dir).latest_flights(operations=True)
    )


def punctuality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays and cancellations for every combination of airport, airline and day."""
    return delays.punctuality_cube(SilverHistory(spark, data_dir).latest_flights())


def cancellation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's daily cancellation rate with its rate over the previous seven days."""
    return delays.cancellation_trend(SilverHistory(spark, data_dir).latest_flights())


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of announced delays per airline over the full history."""
    return sketches.compute_delay_percentiles(
        silver.clean_flights(SilverHistory(spark, data_dir).bronze(FLIGHTS))
    )


def approx_distinct_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily HyperLogLog sketches and use them to estimate distinct flights and aircraft per period."""
    daily_sketches = sketches.daily_traffic(
        SilverHistory(spark, data_dir).flight_rows(operations=True)
    )
    return sketches.aggregate_traffic_by_period(
        Lakehouse.scratch(spark, "traffic").save("gold.daily_traffic", daily_sketches)
    )


def physical_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate codeshare listings to one row per aircraft movement."""
    return aircraft.physical_departures(
        SilverHistory(spark, data_dir).latest_flights(operations=True)
    )


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each delayed departure through its aircraft's previous legs to the flight where the delay began."""
    return aircraft.build_delay_propagation_chains(physical_departures(spark, data_dir))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 status history with validity intervals from each flight's snapshots."""
    return statuses.status_history(SilverHistory(spark, data_dir).snapshots())


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flight status transitions per airport."""
    return statuses.status_transitions(SilverHistory(spark, data_dir).snapshots())


def delay_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revisions to each flight's announced delay and how much notice was given."""
    return statuses.delay_revisions(SilverHistory(spark, data_dir).snapshots())


def estimate_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error between announced and final delays by airline and lead time in hours."""
    return statuses.estimate_error_by_lead(SilverHistory(spark, data_dir).snapshots())


def board_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct point-in-time departure boards at the start of each hour, covering the next three hours."""
    return statuses.build_hourly_boards(SilverHistory(spark, data_dir).flight_rows())


def open_flights_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flights without a final status, joined with the current weather at origin and destination."""
    history = SilverHistory(spark, data_dir)
    flights = weather.get_open_flights(
        history.latest_flights(), history.current_weather(), history.clock()
    )
    return to_export_types(flights)


def weather_impact_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delay rates by the weather condition as of three hours before departure."""
    return weather.compute_impact_by_condition(
        SilverHistory(spark, data_dir).training_rows()
    )


def weather_impact_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays and cancellations by wind speed and visibility band."""
    return weather.compute_impact_by_band(_build_origin_facts(spark, data_dir))


def weather_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each airport's delays with temperature, wind speed and visibility."""
    return weather.compute_delay_correlation(_build_origin_facts(spark, data_dir))


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each airport's weather per day."""
    return to_export_types(
        weather.build_daily_summary(SilverHistory(spark, data_dir).observations())
    )


def bad_weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous periods of bad weather at each airport and count the flights disrupted during them."""
    history = SilverHistory(spark, data_dir)
    return weather.bad_weather_spells(history.observations(), history.latest_flights())


def delay_source_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by their contribution to delays in the route network."""
    return network.rank_delay_sources(SilverHistory(spark, data_dir).latest_flights())


def disruption_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, find the airports to which delays at the busiest airport could have propagated."""
    return network.disruption_reach(SilverHistory(spark, data_dir).latest_flights())


def storm_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring airports that have bad weather in the same hour."""
    history = SilverHistory(spark, data_dir)
    return network.find_storm_regions(history.observations(), history.airports())


def airport_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each airport's weather hourly, interpolating short gaps, and join it with hourly departure counts."""
    history = SilverHistory(spark, data_dir)
    return series.build_hourly_series(history.observations(), history.latest_flights())


def _build_origin_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    history = SilverHistory(spark, data_dir)
    return gold.departure_facts(
        history.latest_flights(), history.observations(), ["origin"]
    )
