"""Tests for staged files with schema drift. The corrupt files are synthetic."""

import io
from collections import defaultdict
from datetime import UTC
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gatewind.bronze import duckdb_sql, loads
from gatewind.bronze.feeds import FLIGHTS, WEATHER
from gatewind.landing import stage
from gatewind.queries import QUERIES
from tests.rows import at, to_parquet_bytes, make_stage_file
from tests.support import (
    assert_same_rows,
    run_sql,
    get_shared_data_dir,
    table,
    values,
    write_tables,
)

VALID_PARQUET = to_parquet_bytes({"city_id": list(range(500))})
UNREADABLE_FILES = {
    "zero": b"",
    "csv": b"a,b\n1,2\n",
    "cut": VALID_PARQUET[:-20],
    "scrambled": VALID_PARQUET[:4] + bytes(900) + VALID_PARQUET[904:],
}


def read_shared_files() -> list[tuple[dict, pa.Table]]:
    """Read each file in the shared stage individually, skipping unreadable files."""
    parsed_files = []
    for file in pq.read_table(
        f"{get_shared_data_dir('sf0.01')}/stage_files.parquet"
    ).to_pylist():
        try:
            parsed_files.append((file, pq.read_table(io.BytesIO(file["file_bytes"]))))
        except (pa.ArrowException, OSError):
            continue
    return parsed_files


def test_validate_files_assigns_first_matching_verdict(spark):
    wide_columns = {f"c{index}": [1] for index in range(31)}
    files = [
        make_stage_file(name, content) for name, content in UNREADABLE_FILES.items()
    ] + [
        make_stage_file("no rows", {"lat": pa.array([], pa.float64())}, "airports"),
        make_stage_file(
            "wrong case", {"LAT": [1.0], "airport_code": ["BOS"]}, "airports"
        ),
        make_stage_file(
            "all null",
            {"movement__airport__iata": [None], "departure_airport_iata": [None]},
            "departures",
        ),
        make_stage_file("wide", wide_columns, "other"),
    ]
    assert_same_rows(
        stage.validate_files(table(spark, "stage_files", files)).drop("feed"),
        [(name, "unreadable", None, None, None) for name in UNREADABLE_FILES]
        + [
            ("no rows", "empty", 0, "airport_code,lon", "lat"),
            ("wrong case", "missing_columns", 1, "lat,lon", "LAT,airport_code"),
            ("all null", "ok", 1, "", "movement__airport__iata,departure_airport_iata"),
            ("wide", "ok", 1, "", ",".join(list(wide_columns)[:30])),
        ],
    )


def test_schema_drift_counts_files_by_declared_type(spark):
    files = [
        make_stage_file("1", {"a": [1], "b": [None]}, modified=at("01:00")),
        make_stage_file(
            "2",
            {"a": pa.array([], pa.int8()), "A": pa.array([], pa.list_(pa.int8()))},
            modified=at("02:00"),
        ),
        make_stage_file(
            "3",
            {"a": pa.array(["x"]).dictionary_encode(), "b": [{"c": 1}]},
            modified=at("03:00"),
        ),
        make_stage_file("4", b"", modified=at("04:00")),
        make_stage_file("5", {"a": [at("01:00")]}, "airports", at("05:00")),
    ]
    drift_df = stage.detect_schema_drift(table(spark, "stage_files", files))
    assert values(
        drift_df, *drift_df.columns[:5], "hour(first_seen)", "hour(last_seen)"
    ) == [
        ("airports", "a", "timestamp", 1, 0, 5, 5),
        ("weather", "A", "list", 1, 2, 2, 2),
        ("weather", "a", "integer", 2, 0, 1, 2),
        ("weather", "a", "text", 1, 0, 3, 3),
        ("weather", "b", "other", 1, 1, 3, 3),
        ("weather", "b", "untyped", 1, 1, 1, 1),
    ]


def test_shared_stage_checks_and_schema_drift_match_pyarrow(spark):
    parsed_files = read_shared_files()
    data_dir = get_shared_data_dir("sf0.01")
    readable_df = QUERIES["stage_file_checks"](spark, data_dir).where(
        "verdict != 'unreadable'"
    )
    assert dict(values(readable_df, "file_path", "row_count")) == {
        file["file_path"]: len(arrow_table) for file, arrow_table in parsed_files
    }

    columns_per_feed = defaultdict(list)
    for file, arrow_table in parsed_files:
        columns_per_feed[file["feed"]].append(set(arrow_table.column_names))
    expected = [
        (
            feed,
            name,
            sum(name not in columns for columns in column_sets),
            sum(name in columns for columns in column_sets),
        )
        for feed, column_sets in columns_per_feed.items()
        for name in set.union(*column_sets)
    ]
    drift_df = QUERIES["stage_schema_drift"](spark, data_dir)
    assert_same_rows(
        drift_df.groupBy("feed", "column_name", "files_without").sum("file_count"),
        expected,
    )


def test_column_loads_consistently_across_physical_types(spark, lake):
    pressures = {
        "integer": [1013],
        "double": [1013.0],
        "text": ["1013"],
        "untyped": [None],
        "overflow": [10000],
    }
    files = [
        make_stage_file(
            name, {"pressure": pressures[name], "city_id": [7.0], "extra": [1]}
        )
        for name in pressures
    ]
    files += [
        make_stage_file(
            "absent", {"city_id": [7], "temp_c": [-1.005], "PRESSURE": [1]}
        ),
        make_stage_file("cut", VALID_PARQUET[:9]),
    ]
    staged_df = table(
        spark,
        "stage_files",
        [*files, make_stage_file("other feed", VALID_PARQUET, "airports")],
    )

    assert values(
        loads.load_drifting_files(lake, WEATHER, staged_df),
        "source_file",
        "pressure",
        "temp_c",
    ) == [
        ("absent", None, Decimal("-1.01")),
        ("double", 1013, None),
        ("integer", 1013, None),
        ("text", 1013, None),
        ("untyped", None, None),
    ]
    assert loads.load_drifting_files(lake, WEATHER, staged_df).isEmpty()
    assert values(lake.read(WEATHER.quarantine), "source_file", "reason") == [
        ("overflow", "overflow")
    ]
    assert values(lake.read("quarantine.unreadable_weather"), "source_file") == ["cut"]


def test_invalid_value_quarantines_only_its_row_and_is_not_coerced_to_null(spark, lake):
    flight_numbers = pa.array([b"XA1", b"\xff", b"XA3"])
    files = {
        "bytes": {"number": flight_numbers},
        "text": {"number": flight_numbers.view(pa.string())},
        "scalar": {"number": ["XA4", "XA5"], "movement__quality": ["Live", None]},
        "nested": {
            "number": [{"n": 6}, {"n": 7}],
            "isCargo": [None, [True]],
            "movement__quality": [[{"a": "é"}], []],
        },
    }
    staged_df = table(
        spark,
        "stage_files",
        [
            make_stage_file(name, columns, "departures")
            for name, columns in files.items()
        ],
    )
    assert values(
        loads.load_drifting_files(lake, FLIGHTS, staged_df),
        "source_file",
        "number",
        "movement__quality",
    ) == [
        ("bytes", "XA1", None),
        ("bytes", "XA3", None),
        ("nested", '{"n":6}', ['{"a":"é"}']),
        ("scalar", "XA4", ["Live"]),
        ("scalar", "XA5", None),
        ("text", "XA1", None),
        ("text", "XA3", None),
    ]
    assert values(
        lake.read(FLIGHTS.quarantine),
        "source_file",
        "bad_column",
        "raw_value",
        "reason",
    ) == [
        ("bytes", "number", "\\xff", "undecodable"),
        ("nested", "iscargo", "[true]", "invalid"),
        ("text", "number", "\\xff", "undecodable"),
    ]


def test_row_with_nested_measurement_is_quarantined(spark, lake):
    staged_df = table(
        spark,
        "stage_files",
        [make_stage_file("a", {"city_id": [1, 2], "temp_c": [None, {"value": 3}]})],
    )
    assert values(loads.load_drifting_files(lake, WEATHER, staged_df), "city_id") == [1]
    assert values(lake.read(WEATHER.quarantine), "raw_value", "reason") == [
        ('{"value":3}', "invalid")
    ]


def test_timestamps_are_normalized_to_utc_microseconds(spark, lake):
    columns = {
        "window_start_utc": pa.array(
            [pd.Timestamp("2026-03-08 02:30:00.123456789")], pa.timestamp("ns")
        ),
        "window_end_utc": pa.array(
            [at("05:30").replace(tzinfo=UTC)], pa.timestamp("ms", "Asia/Tokyo")
        ),
        "movement__terminal": [4],
        "isCargo": [True],
        "movement__quality": [[]],
    }
    staged_df = table(
        spark, "stage_files", [make_stage_file("a", columns, "departures")]
    )
    loaded_df = loads.load_drifting_files(lake, FLIGHTS, staged_df)
    assert values(loaded_df, *columns) == [
        (at("02:30:00.123456"), at("05:30"), "4", True, [])
    ]


@pytest.mark.parametrize(
    ("query", "feed", "accepted_sql"),
    [
        ("load_drifting_flight_files", FLIGHTS, duckdb_sql.accepted_flights),
        ("load_drifting_weather_files", WEATHER, duckdb_sql.accepted_weather),
    ],
)
def test_shared_stage_load_matches_reference_sql_on_stringified_records(
    spark, tmp_path, query, feed, accepted_sql
):
    def stringify(value):
        return value if value is None or isinstance(value, list) else str(value)

    landed_rows = [
        {"source_file": file["file_path"], "landed_at": file["modified_at"]}
        | {name.lower(): stringify(record.get(name)) for name in feed.provider_fields}
        for file, arrow_table in read_shared_files()
        if file["feed"] == feed.name
        for record in arrow_table.to_pylist()
    ]
    expected = run_sql(
        accepted_sql(feed.landed_input),
        write_tables(tmp_path, **{feed.landed_input: landed_rows}),
    )
    assert expected
    assert_same_rows(QUERIES[query](spark, get_shared_data_dir("sf0.01")), expected)


def test_list_files_reads_metadata_from_local_directory(spark, tmp_path):
    partition_dir = tmp_path / "dt=2026-03-08/hr=02"
    partition_dir.mkdir(parents=True)
    (partition_dir / "weather.PARQUET").write_bytes(VALID_PARQUET)
    listing_df = stage.list_files(
        stage.scan_stage(spark.read, str(tmp_path), "weather")
    )
    (file,) = listing_df.collect()
    assert (file.extension, file.size_bytes, file.folder_hour, file.folder_minute) == (
        "parquet",
        len(VALID_PARQUET),
        2,
        None,
    )
