"""Landing jobs that run on a directory of input tables. Each writes to a new scratch lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from gatewind.landing import airports, jobs, responses, stage
from gatewind.landing.zone import LandingZone
from gatewind.operators.reshape import to_export_types
from gatewind.schemas import FLIGHT_FIELDS, WEATHER_FIELDS
from gatewind.sources.inputs import read_as_stored, read_input, read_inputs
from gatewind.sources.lakehouse import Lakehouse


def land_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored departure responses, write them partitioned by minute and read them back."""
    zone = LandingZone(Lakehouse.scratch(spark, "land_departures"))
    landed_df = jobs.land_departures(
        zone, read_input(spark, data_dir, "departure_responses")
    )
    return to_export_types(landed_df.selectExpr(*FLIGHT_FIELDS, "folder"))


def land_airports_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the known airports of each departures file as the list to poll for weather."""
    zone = LandingZone(Lakehouse.scratch(spark, "land_airports_in_use"))
    flights = read_as_stored(spark, data_dir, "landed_flights")
    landed_df = jobs.land_airports_in_use(
        zone, flights, read_input(spark, data_dir, "airports")
    )
    return landed_df.select("source_file", "airport_code", "lat", "lon")


def land_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored weather responses, write them partitioned by minute and read them back."""
    zone = LandingZone(Lakehouse.scratch(spark, "land_weather"))
    landed_df = jobs.land_weather(
        zone, read_as_stored(spark, data_dir, "weather_responses")
    )
    return landed_df.selectExpr(*WEATHER_FIELDS, "folder")


def poll_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three landing tasks for every six-hourly run and return the written partitions with their lineage."""
    zone = LandingZone(Lakehouse.scratch(spark, "poll_and_land"))
    return jobs.poll_and_land(zone, *read_inputs(spark, data_dir, *jobs.RUN_INPUTS))


def response_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify departure responses as valid, empty or malformed."""
    return responses.validate_board_structure(
        read_input(spark, data_dir, "departure_responses")
    )


def weather_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify weather responses as valid or malformed."""
    decoded_df = responses.decode_weather(
        read_input(spark, data_dir, "weather_responses")
    )
    return decoded_df.select("response_id", "airport_code", "polled_at", "verdict")


def weather_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airports to request weather for: those referenced by landed flights that have both coordinates."""
    used_airports = airports.airports_in_use(
        *read_inputs(spark, data_dir, "landed_flights", "airports")
    )
    return responses.get_weather_targets(used_airports)


def airport_coords_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up coordinates for every airport code in the flight history, keeping codes missing from the dimension."""
    flights = read_input(spark, data_dir, "bronze_flights")
    return airports.lookup_airport_coords(
        flights, read_input(spark, data_dir, "airports")
    )


def stage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staged file with its size and time partition values."""
    return stage.list_files(read_input(spark, data_dir, "stage_files"))


def stage_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each staged file is readable, is non-empty and has the columns required downstream."""
    return stage.validate_files(read_input(spark, data_dir, "stage_files"))


def stage_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in each feed's files: how columns and types change over time."""
    return stage.detect_schema_drift(read_input(spark, data_dir, "stage_files"))


def landing_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every staged file back to its source departures file and detect broken lineage."""
    return stage.trace_lineage(read_input(spark, data_dir, "stage_files"))
