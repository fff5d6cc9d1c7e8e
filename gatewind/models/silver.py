"""Silver models: cleaned histories and current states of flights and weather.

Bronze has no unique keys, so each model deduplicates to one complete row per key. Ties on load time are
broken by the highest `row_hash`, then the highest `source_file`, with nulls first in both. Remaining
ties are broken by the value columns in descending order with nulls last, so the result is deterministic
regardless of partitioning.

If the input is already partitioned by columns that the key determines, pass them as `within` to avoid a shuffle.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, trim

from gatewind.functions import text
from gatewind.functions.times import MINUTE, floor_time, minutes_between, to_utc_ntz
from gatewind.operators.latest import latest_per_key, nulls_first_precedence
from gatewind.operators.timeline import Timeline

# Matches bronze rows for which no flight key can be derived, even with a scheduled time.
IS_KEYLESS = "(number IS NULL OR departure_airport_iata IS NULL)"

# Orders each flight's snapshots by load time.
SNAPSHOT_ORDER = Timeline(["flight_key"], ["loaded_at_ts_utc"])

LINEAGE = ("loaded_at_ts_utc", "source_file", "row_hash")

# The columns that most jobs read. They break ties before the other value columns, so a job that
# projects to these before its shuffle gets the same values as the full model.
FLIGHT_STATE = (
    "sched_dep_ts_utc",
    "dep_best_ts_utc",
    "dep_delay_min",
    "status_normalized",
    "departure_airport_iata",
    "arrival_airport_iata",
    "airline_iata",
    "flight_number_clean",
)
WEATHER_STATE = (
    "temp_c",
    "pressure",
    "humidity",
    "wind_speed_mps",
    "wind_deg",
    "visibility_m",
    "condition_main",
)

FLIGHT_DETAILS = (
    "airline_icao",
    "airline_name",
    "status_raw",
    "is_cargo",
    "source",
    "schema_version",
    "window_start_ts_utc",
    "window_end_ts_utc",
    "revised_dep_ts_utc",
    "runway_ts_utc",
)
WEATHER_DETAILS = (
    "airport_latitude",
    "airport_longitude",
    "feels_like_c",
    "condition_description",
    "city_id",
)
OPERATIONS = ("aircraft_reg", "is_operator", "sched_dep_ts_local")


@cache
def _flight_columns() -> tuple[Column, ...]:
    scheduled_ts = col("movement__scheduledtime__utc")
    revised_ts = col("movement__revisedtime__utc")
    best_ts = coalesce(revised_ts, scheduled_ts)
    airport_code = text.normalize_code("departure_airport_iata")
    flight_number = text.clean_flight_number("number")
    columns = {
        "departure_airport_iata": airport_code,
        "arrival_airport_iata": text.normalize_code("movement__airport__iata"),
        "flight_number_clean": flight_number,
        "airline_iata": text.normalize_code("airline__iata"),
        "airline_icao": text.normalize_code("airline__icao"),
        "airline_name": trim("airline__name"),
        "status_raw": text.title_status("status"),
        "status_normalized": text.normalize_status("status"),
        "is_cargo": col("iscargo"),
        "source": trim("source"),
        "schema_version": col("schema_version"),
        "window_start_ts_utc": col("window_start_utc"),
        "window_end_ts_utc": col("window_end_utc"),
        "sched_dep_ts_utc": scheduled_ts,
        "revised_dep_ts_utc": revised_ts,
        "runway_ts_utc": col("movement__runwaytime__utc"),
        "dep_best_ts_utc": best_ts,
        "dep_delay_min": minutes_between(scheduled_ts, best_ts),
        "loaded_at_ts_utc": col("loaded_at"),
        "source_file": col("source_file"),
        "row_hash": col("row_hash"),
        "flight_key": text.flight_key(airport_code, flight_number, scheduled_ts),
    }
    return tuple(column.alias(name) for name, column in columns.items())


@cache
def _operation_columns() -> tuple[Column, ...]:
    local_time = col("movement__scheduledtime__local")
    return (
        text.normalize_registration("aircraft__reg").alias("aircraft_reg"),
        expr("codesharestatus <=> 'IsOperator' AS is_operator"),
        (
            to_utc_ntz(local_time["instant"]) + local_time["offset_min"] * lit(MINUTE)
        ).alias("sched_dep_ts_local"),
    )


def clean_flights(bronze_flights: DataFrame, operations: bool = False) -> DataFrame:
    """Normalize the bronze rows that have a scheduled time, and derive their delay and flight key.

    The best departure time is the revised time, falling back to the scheduled time. `operations` adds the
    aircraft registration, the operating carrier flag, and the scheduled departure in airport local time.
    """
    columns = _flight_columns() + (_operation_columns() if operations else ())
    return bronze_flights.filter("movement__scheduledtime__utc IS NOT NULL").select(
        *columns
    )


def select_flight_states(flights: DataFrame) -> DataFrame:
    """Select the key, state and lineage columns of cleaned flight rows to reduce shuffle size."""
    return flights.selectExpr("flight_key", *FLIGHT_STATE, *LINEAGE)


def filter_keyed(flights: DataFrame) -> DataFrame:
    """Keep rows with a non-null flight key."""
    return flights.filter("flight_key IS NOT NULL")


def filter_loaded_within(flights: DataFrame, offset: timedelta) -> DataFrame:
    """Filter keyed flight rows to those loaded before the end of their scheduled minute plus `offset`.

    All duplicates of a snapshot pass or fail together, so the filter can run before or after deduplication.
    """
    return flights.filter(
        col("loaded_at_ts_utc") - floor_time("sched_dep_ts_utc", MINUTE)
        < lit(offset + MINUTE)
    )


def flight_precedence(flights: DataFrame) -> list[str]:
    """Return the sort expressions for deduplicating a flight's rows, highest priority first."""
    return _build_precedence(flights, (*FLIGHT_STATE, *FLIGHT_DETAILS, *OPERATIONS))


def flight_snapshots(flights: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate cleaned flight rows to one snapshot per flight and load. Null keys are grouped as one flight."""
    return latest_per_key(
        flights,
        ["flight_key", "loaded_at_ts_utc", *within],
        flight_precedence(flights)[1:],
    )


def flight_latest(flights: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the most recently loaded snapshot of each flight. Accepts cleaned rows or snapshots."""
    return latest_per_key(flights, ["flight_key", *within], flight_precedence(flights))


def clean_weather(bronze_weather: DataFrame) -> DataFrame:
    """Map the bronze readings that have an airport code and a timestamp to the silver schema. Units are unchanged."""
    return (
        bronze_weather.filter("airport_code IS NOT NULL AND obs_ts_utc IS NOT NULL")
        .withColumn("airport_iata", text.normalize_code("airport_code"))
        .selectExpr(
            "airport_iata",
            "lat AS airport_latitude",
            "lon AS airport_longitude",
            "obs_ts_utc",
            "loaded_at AS loaded_at_ts_utc",
            "temp_c",
            "feels_like_c",
            "pressure",
            "humidity",
            "wind_speed AS wind_speed_mps",
            "wind_deg",
            "visibility AS visibility_m",
            "weather_main AS condition_main",
            "weather_desc AS condition_description",
            "city_id",
            "source_file",
            "row_hash",
        )
    )


def select_weather_states(readings: DataFrame) -> DataFrame:
    """Select the key, measurement and lineage columns of cleaned readings."""
    return readings.selectExpr("airport_iata", "obs_ts_utc", *WEATHER_STATE, *LINEAGE)


def weather_precedence(readings: DataFrame) -> list[str]:
    """Return the sort expressions for deduplicating an airport's readings, highest priority first."""
    return [
        "obs_ts_utc",
        *_build_precedence(readings, (*WEATHER_STATE, *WEATHER_DETAILS)),
    ]


def weather_observations(readings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate readings by airport and timestamp, keeping the latest load with no limit on late arrival."""
    return latest_per_key(
        readings,
        ["airport_iata", "obs_ts_utc", *within],
        weather_precedence(readings)[1:],
    )


def weather_latest(readings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest observation for each airport. Accepts cleaned readings or observations."""
    return latest_per_key(
        readings, ["airport_iata", *within], weather_precedence(readings)
    )


def _build_precedence(df: DataFrame, value_cols: Sequence[str]) -> list[str]:
    present_cols = [name for name in value_cols if name in df.columns]
    return [
        "loaded_at_ts_utc",
        *nulls_first_precedence("row_hash"),
        *nulls_first_precedence("source_file"),
        *present_cols,
    ]
