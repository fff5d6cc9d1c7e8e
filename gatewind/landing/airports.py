"""Lookups for the airports referenced by flight rows, and their coordinates.

Codes are matched against the dimension exactly, without trimming or case folding. References are always
reduced to one row per code and group before joining, so busy airports do not cause join skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from gatewind.functions.geo import nan_to_null
from gatewind.functions.text import has_text
from gatewind.operators.guards import require_columns

ORIGIN, DESTINATION = CODE_COLUMNS = (
    "departure_airport_iata",
    "movement__airport__iata",
)


def get_coordinates(airports: DataFrame) -> DataFrame:
    """Select `airport_code`, `lat` and `lon` from the airport dimension, replacing NaN with null."""
    return airports.select(
        "airport_code", *(nan_to_null(name).alias(name) for name in ("lat", "lon"))
    )


def get_valid_positions(airports: DataFrame) -> DataFrame:
    """Return `airport_iata`, `lat` and `lon` for airports with finite coordinates."""
    valid_df = airports.filter("abs(lat) < double('inf') AND abs(lon) < double('inf')")
    return valid_df.selectExpr("airport_code AS airport_iata", "lat", "lon")


def explode_airport_codes(
    flights: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each flight row's origin and destination into two `airport_code` rows, flagged by `is_origin`."""
    require_columns(flights, CODE_COLUMNS, "flight rows")
    return flights.selectExpr(
        *passthrough_cols,
        f"stack(2, {ORIGIN}, true, {DESTINATION}, false) AS (airport_code, is_origin)",
    )


def filter_known_airports(codes: DataFrame, airports: DataFrame) -> DataFrame:
    """Keep rows whose `airport_code` is non-blank and exists in the dimension, and add its coordinates."""
    return codes.filter(has_text("airport_code")).join(
        get_coordinates(airports), "airport_code"
    )


def airports_in_use(
    flights: DataFrame, airports: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct known origin and destination airports for each `per` group, with coordinates."""
    codes = explode_airport_codes(flights, per).select(*per, "airport_code").distinct()
    return filter_known_airports(codes, airports).select(
        *per, "airport_code", "lat", "lon"
    )


def lookup_airport_coords(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each referenced airport code with its origin and destination counts, and its coordinates if known."""
    counts = (
        explode_airport_codes(flights)
        .filter("airport_code IS NOT NULL")
        .groupBy("airport_code")
        .agg(
            expr("count_if(is_origin) AS as_origin"),
            expr("count_if(NOT is_origin) AS as_destination"),
        )
    )
    known_airports = get_coordinates(airports).withColumn("is_listed", lit(True))
    return counts.join(known_airports, "airport_code", "left").selectExpr(
        "airport_code",
        "as_origin",
        "as_destination",
        "is_listed IS NOT NULL AS is_known",
        "lat",
        "lon",
    )
