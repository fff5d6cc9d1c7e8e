"""Declared schemas of the input tables, as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Fields = Mapping[str, str]

# A local timestamp. No Spark type preserves the UTC offset, so it is stored alongside the instant.
ZONED_TIME = "struct<instant:timestamp,offset_min:int>"

# The 30 fields of a departure with their bronze types, in the provider's original casing.
PROVIDER_FLIGHT_FIELDS: Fields = {
    "number": "string",
    "callSign": "string",
    "status": "string",
    "codeshareStatus": "string",
    "isCargo": "boolean",
    "departure_airport_iata": "string",
    "window_start_utc": "timestamp_ntz",
    "window_end_utc": "timestamp_ntz",
    "source": "string",
    "schema_version": "bigint",
    "sched_dep_date": "date",
    "movement__airport__icao": "string",
    "movement__airport__iata": "string",
    "movement__airport__name": "string",
    "movement__airport__timeZone": "string",
    "movement__scheduledTime__utc": "timestamp_ntz",
    "movement__scheduledTime__local": ZONED_TIME,
    "movement__revisedTime__utc": "timestamp_ntz",
    "movement__revisedTime__local": ZONED_TIME,
    "movement__runwayTime__utc": "timestamp_ntz",
    "movement__runwayTime__local": ZONED_TIME,
    "movement__terminal": "string",
    "movement__quality": "array<string>",
    "aircraft__reg": "string",
    "aircraft__modeS": "string",
    "aircraft__model": "string",
    "airline__name": "string",
    "airline__iata": "string",
    "airline__icao": "string",
    "movement__runway": "string",
}

FLIGHT_FIELDS: Fields = {
    name.lower(): dtype for name, dtype in PROVIDER_FLIGHT_FIELDS.items()
}

# The 14 fields of a weather reading with their bronze types.
WEATHER_FIELDS: Fields = {
    "airport_code": "string",
    "lat": "double",
    "lon": "double",
    "obs_ts_utc": "timestamp_ntz",
    "temp_c": "decimal(6,2)",
    "feels_like_c": "decimal(6,2)",
    "pressure": "decimal(4,0)",
    "humidity": "decimal(3,0)",
    "wind_speed": "decimal(4,2)",
    "wind_deg": "decimal(3,0)",
    "visibility": "decimal(5,0)",
    "weather_main": "string",
    "weather_desc": "string",
    "city_id": "bigint",
}

LANDING_LINEAGE: Fields = {"source_file": "string", "landed_at": "timestamp_ntz"}
BRONZE_LINEAGE: Fields = {
    "source_file": "string",
    "loaded_at": "timestamp_ntz",
    "row_hash": "binary",
}


def untyped(fields: Fields) -> Fields:
    """Return the landing schema for `fields`: arrays keep their type and all other fields become strings."""
    return {
        name: dtype if dtype.startswith("array") else "string"
        for name, dtype in fields.items()
    }


def to_ddl(fields: Fields) -> str:
    """Format the fields as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())


INPUT_TABLES: Mapping[str, Fields] = {
    "airports": {
        "airport_code": "string",
        "airport_name": "string",
        "time_zone": "string",
        "lat": "double",
        "lon": "double",
    },
    "departure_responses": {
        "response_id": "bigint",
        "airport": "string",
        "polled_at": "timestamp_ntz",
        "body": "string",
    },
    "weather_responses": {
        "response_id": "bigint",
        "airport_code": "string",
        "lat": "double",
        "lon": "double",
        "polled_at": "timestamp_ntz",
        "body": "string",
    },
    "stage_files": {
        "file_path": "string",
        "feed": "string",
        "modified_at": "timestamp_ntz",
        "parent_path": "string",
        "file_bytes": "binary",
    },
    "landed_flights": {**LANDING_LINEAGE, **untyped(FLIGHT_FIELDS)},
    "landed_weather": {**LANDING_LINEAGE, **untyped(WEATHER_FIELDS)},
    "bronze_flights": {**FLIGHT_FIELDS, **BRONZE_LINEAGE},
    "bronze_weather": {**WEATHER_FIELDS, **BRONZE_LINEAGE},
}
