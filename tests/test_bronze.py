"""Tests for casting, hashing and loading landed rows into bronze."""

import hashlib

import pytest

from gatewind.bronze import loads
from gatewind.bronze.feeds import FEEDS, FLIGHTS, WEATHER
from gatewind.operators.hints import BROADCAST_ROW_LIMIT
from gatewind.schemas import INPUT_TABLES
from gatewind.sources.table import Table
from tests.rows import at, make_landed_flight, make_landed_reading
from tests.support import table, values


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_accepted_rows_match_bronze_schema_regardless_of_input_columns(spark, feed):
    landed_df = table(spark, feed.landed_input, []).selectExpr(
        "landed_at", "source_file", "1 AS extra"
    )
    assert feed.accepted(landed_df).dtypes == list(
        INPUT_TABLES[feed.bronze_input].items()
    )


def test_rejected_row_reports_first_invalid_column(spark):
    cases = {
        "a": {"wind_speed": "99.995"},
        "b": {"temp_c": "NaN", "pressure": "10000"},
        "c": {"city_id": None},
        "d": {"lat": ""},
        "lenient time": {"obs_ts_utc": "never", "temp_c": None},
    }
    landed_df = table(
        spark,
        "landed_weather",
        [make_landed_reading(name, **fields) for name, fields in cases.items()],
    )
    assert values(WEATHER.accepted(landed_df), "source_file", "obs_ts_utc") == [
        ("lenient time", None)
    ]
    assert values(
        WEATHER.rejected(landed_df), "source_file", "bad_column", "raw_value", "reason"
    ) == [
        ("a", "wind_speed", "99.995", "overflow"),
        ("b", "temp_c", "NaN", "invalid"),
        ("c", "city_id", None, "missing"),
        ("d", "lat", "", "invalid"),
    ]


def test_flight_hash_uses_only_identity_columns(spark):
    rows = [
        make_landed_flight(),
        make_landed_flight(
            status="Delayed", callsign="", window_start_utc="2026-03-08T06:00Z"
        ),
    ]
    hash_input = b"XA 1||BOS|DEN|2026-03-08 15:00:00.000|2026-03-08 06:00:00.000|"
    hashes = values(FLIGHTS.accepted(table(spark, "landed_flights", rows)), "row_hash")
    assert hashes == [hashlib.sha256(hash_input).digest()] * 2


def test_weather_hash_formats_coordinates_to_six_decimals(spark):
    landed_df = table(
        spark, "landed_weather", [make_landed_reading(lat="-0.4999995", lon="1000")]
    )
    hash_input = b"BOS|2026-03-08 06:00:00.000|-0.500000|"
    assert values(WEATHER.accepted(landed_df), "row_hash") == [
        hashlib.sha256(hash_input).digest()
    ]


def test_each_file_is_loaded_once(spark, lake):
    def load(rows):
        return values(
            loads.load_new_files(lake, FLIGHTS, table(spark, "landed_flights", rows)),
            "source_file",
        )

    first_batch = [make_landed_flight("a")] * 2 + [
        make_landed_flight("a", iscargo="maybe"),
        make_landed_flight("b", schema_version="v2"),
    ]
    assert load(first_batch) == ["a", "a"]
    assert load(
        [
            *first_batch,
            make_landed_flight("a", landed_at=at("09:00")),
            make_landed_flight("c"),
        ]
    ) == ["c"]
    assert values(lake.read(FLIGHTS.table), "source_file") == ["a", "a", "c"]
    assert values(lake.read(FLIGHTS.quarantine), "source_file", "raw_value") == [
        ("a", "maybe"),
        ("b", "v2"),
    ]


def test_file_is_not_marked_loaded_until_rejects_are_quarantined(
    spark, lake, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("store unavailable")

    landed_df = table(
        spark,
        "landed_flights",
        [make_landed_flight(), make_landed_flight(iscargo="maybe")],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append_missing", raise_storage_error)
        loads.load_new_files(lake, FLIGHTS, landed_df)
    loads.load_new_files(lake, FLIGHTS, landed_df)
    assert (
        lake.read(FLIGHTS.table).count(),
        lake.read(FLIGHTS.quarantine).count(),
    ) == (1, 1)


def test_excludes_loaded_files_above_broadcast_limit(spark):
    loaded_files_df = spark.range(BROADCAST_ROW_LIMIT + 1).selectExpr(
        "string(id) AS source_file"
    )
    landed_df = table(
        spark,
        "landed_flights",
        [make_landed_flight(name) for name in ("7", "7", "new", "new")],
    )
    assert values(loads.exclude_files(landed_df, loaded_files_df), "source_file") == [
        "new",
        "new",
    ]


def test_reload_removes_replaced_files_from_load_history(spark, lake):
    loads.load_new_files(
        lake, WEATHER, table(spark, "landed_weather", [make_landed_reading("a")])
    )
    assert values(
        loads.load_history(lake, WEATHER), "source_file", "max_loaded_at"
    ) == [("a", at("06:05"))]
    loads.reload_by_poll_time(
        lake, WEATHER, table(spark, "landed_weather", [make_landed_reading("b")])
    )
    assert values(
        loads.load_history(lake, WEATHER), "source_file", "max_loaded_at"
    ) == [("b", at("06:00"))]
