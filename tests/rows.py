"""Row factories with valid defaults, so tests override only the relevant fields. All data is synthetic."""

import io
import json
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from gatewind.schemas import WEATHER_FIELDS

# DST starts on this Sunday in the test session's time zone: clocks skip from 02:00 to 03:00.
BASE_DATE = datetime(2026, 3, 8)

AIRPORTS = [
    {"airport_code": "BOS", "lat": 42.4, "lon": -71.0},
    {"airport_code": "JFK", "lat": 40.6, "lon": -73.8},
    {"airport_code": "PHL", "lat": 39.9, "lon": -75.2},
    {"airport_code": "RIC", "lat": 37.5, "lon": -77.3},
    {"airport_code": "DEN", "lat": 39.9, "lon": -104.7},
    {"airport_code": "NAN", "lat": float("nan"), "lon": 177.4},
]


def at(time_of_day: str, day_offset: int = 0) -> datetime:
    """Return the datetime at `time_of_day`, `day_offset` days after `BASE_DATE`."""
    return datetime.fromisoformat(f"{BASE_DATE.date()} {time_of_day}") + timedelta(
        days=day_offset
    )


def flight(
    number="XA1",
    scheduled=at("15:00"),
    loaded=at("06:00"),
    revised=None,
    airport="BOS",
    **fields,
) -> dict:
    """Build a bronze flight row."""
    return {
        "number": number,
        "status": "Expected",
        "departure_airport_iata": airport,
        "movement__airport__iata": "DEN",
        "airline__iata": "XA",
        "movement__scheduledtime__utc": scheduled,
        "movement__revisedtime__utc": revised,
        "window_start_utc": loaded,
        "source_file": f"departures_{loaded:%d%H%M%S}",
        "loaded_at": loaded,
        "row_hash": b"\x01",
        **fields,
    }


def make_bronze_reading(
    airport="BOS", observed=at("06:00"), loaded=None, **fields
) -> dict:
    """Build a bronze weather row."""
    row = {
        "airport_code": airport,
        "obs_ts_utc": observed,
        "temp_c": 1,
        "pressure": 1013,
        "humidity": 60,
        "wind_speed": 3,
        "visibility": 10000,
        "weather_main": "Clear",
        "city_id": 7,
        "source_file": f"weather_{loaded or observed:%d%H%M%S}",
        "loaded_at": loaded or observed,
        "row_hash": b"\x01",
        **fields,
    }
    decimal_columns = [
        name for name, type_ in WEATHER_FIELDS.items() if type_.startswith("decimal")
    ]
    return row | {
        name: Decimal(str(row[name]))
        for name in decimal_columns
        if row.get(name) is not None
    }


def make_landed_flight(source_file="a.parquet", **fields) -> dict:
    """Build a landing-zone departure row that has not been loaded yet."""
    return {
        "source_file": source_file,
        "landed_at": at("06:05"),
        "number": "XA 1",
        "status": "Expected",
        "iscargo": "false",
        "schema_version": "1.0",
        "departure_airport_iata": "BOS",
        "movement__airport__iata": "DEN",
        "window_start_utc": "2026-03-08 06:00:00",
        "movement__scheduledtime__utc": "2026-03-08 15:00Z",
        **fields,
    }


def make_landed_reading(source_file="a.parquet", **fields) -> dict:
    """Build a landing-zone weather row that has not been loaded yet."""
    return {
        "source_file": source_file,
        "landed_at": at("06:05"),
        "airport_code": "BOS",
        "lat": "42.4",
        "lon": "-71",
        "obs_ts_utc": "2026-03-08T06:00:00Z",
        "temp_c": "1.5",
        "city_id": "7",
        **fields,
    }


def make_departure_entry(
    number="XA 1", scheduled=at("15:00"), revised=None, destination="DEN", **fields
) -> dict:
    """Build one entry of a response's `departures` array."""
    movement = {
        "airport": {"iata": destination},
        "scheduledTime": {"utc": f"{scheduled:%Y-%m-%d %H:%M}Z"},
    }
    if revised:
        movement["revisedTime"] = {"utc": f"{revised:%Y-%m-%d %H:%M}Z"}
    return {
        "number": number,
        "status": "Expected",
        "isCargo": False,
        "movement": movement,
        **fields,
    }


def board(
    response_id: int, body: list | str | None, polled=at("06:00"), airport="BOS"
) -> dict:
    """Build a departure response row from a list of entries or a raw response body."""
    text = json.dumps({"departures": body}) if isinstance(body, list) else body
    return {
        "response_id": response_id,
        "airport": airport,
        "polled_at": polled,
        "body": text,
    }


def make_weather_response(
    response_id: int, body: dict | str | None, polled=at("06:00"), **request
) -> dict:
    """Build a weather response row from a dict of fields or a raw response body."""
    text = json.dumps({"id": 7, **body}) if isinstance(body, dict) else body
    return {
        "response_id": response_id,
        **AIRPORTS[0],
        "polled_at": polled,
        "body": text,
        **request,
    }


def to_parquet_bytes(columns: dict) -> bytes:
    """Serialize columns to Parquet bytes using the schema inferred by Arrow."""
    sink = io.BytesIO()
    pq.write_table(pa.table(columns), sink)
    return sink.getvalue()


def make_stage_file(
    path: str, content: dict | bytes, feed="weather", modified=at("06:05"), parent=None
) -> dict:
    """Build a staged file row from a dict of columns or raw bytes."""
    file_bytes = to_parquet_bytes(content) if isinstance(content, dict) else content
    return {
        "file_path": path,
        "feed": feed,
        "modified_at": modified,
        "parent_path": parent,
        "file_bytes": file_bytes,
    }
