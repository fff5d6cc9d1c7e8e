"""End-to-end tests for the command-line interface."""

import csv
import re

import pytest

from gatewind import cli
from gatewind.queries import QUERIES
from tests.rows import (
    AIRPORTS,
    at,
    board,
    make_departure_entry,
    flight,
    to_parquet_bytes,
    make_bronze_reading,
    make_weather_response,
)
from tests.support import values, write_file, write_tables


@pytest.fixture
def gatewind(spark, lake):
    def run(command, *args):
        lake_args = (
            []
            if command in ("query", "preview")
            else [lake.root, "--prefix", lake.prefix]
        )
        return cli.main([command, *lake_args, *map(str, args)], spark)

    return run


def read_csv_rows(directory):
    return [
        row
        for file in directory.glob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_end_to_end_from_landing_to_reports_and_scores(
    gatewind, lake, tmp_path, capsys
):
    departures = {
        "number": ["XA 1", None],
        "departure_airport_iata": ["BOS"] * 2,
        "movement__scheduledTime__utc": ["2999-01-01 15:00Z"] * 2,
    }
    readings = {
        "airport_code": ["BOS"],
        "obs_ts_utc": ["2026-03-08T06:00:00Z"],
        "temp_c": [2],
        "city_id": [7],
    }
    for feed, columns in {"flights": departures, "weather": readings}.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "poll.parquet").write_bytes(to_parquet_bytes(columns))
    write_file(tmp_path / "airports.parquet", "airports", AIRPORTS)
    input_args = ("--flights", tmp_path / "flights", "--weather", tmp_path / "weather")

    assert gatewind("init", "--airports", tmp_path / "airports.parquet") == 0
    assert (
        gatewind("load", *input_args, "--strict", "--retry-delay", 0)
        == cli.EXIT_CHECK_FAILED
    )
    assert not lake.table("gold.training_rows").exists()
    assert gatewind("build", "--rebuild", "--clock", "now", "--retry-delay", 0) == 0

    assert (
        gatewind(
            "sql",
            "SELECT flight_key, temp_c FROM " + lake.catalog_name("gold.training_rows"),
        )
        == 0
    )
    assert "|BOS|XA1|299901011500|  2.00|" in capsys.readouterr().out
    assert (
        gatewind(
            "query",
            "airport_coords_lookup",
            "--data",
            lake.root,
            "--csv",
            tmp_path / "report",
        )
        == 0
    )
    assert [
        (row["airport_code"], row["lat"]) for row in read_csv_rows(tmp_path / "report")
    ] == [("BOS", "42.4")]

    assert gatewind("train") == 0
    assert gatewind("score", "--parquet", tmp_path / "scores") == 0
    assert (
        gatewind("preview", tmp_path / "scores", "--csv", tmp_path / "scores.csv") == 0
    )
    assert [
        row["delay_probability"] for row in read_csv_rows(tmp_path / "scores.csv")
    ] == ["0.5"]


def test_run_fails_freshness_checks_with_later_reference_time(gatewind, lake, tmp_path):
    responses = {
        "departure_responses": [board(1, [make_departure_entry()])],
        "weather_responses": [make_weather_response(1, {})],
    }
    options = (
        "--data",
        write_tables(tmp_path, airports=AIRPORTS, **responses),
        "--run-id",
        "a",
        "--retry-delay",
        0,
    )
    assert (
        gatewind("run", *options, "--clock", "2026-03-08T07:16")
        == cli.EXIT_CHECK_FAILED
    )
    assert gatewind("run", *options, "--clock", "2026-03-08T02:15-05:00") == 0
    assert lake.read("gold.training_rows").count() == 1


@pytest.mark.parametrize(("last_reading", "status"), [("07:45", 0), ("07:44:59", 3)])
def test_freshness_query_reports_stale_feed_and_fails(
    gatewind, tmp_path, last_reading, status
):
    bronze_tables = {
        "bronze_flights": [flight(loaded=at("09:00"))],
        "bronze_weather": [make_bronze_reading(observed=at(last_reading))],
    }
    options = (
        "--data",
        write_tables(tmp_path, **bronze_tables),
        "--csv",
        tmp_path / "report",
    )
    assert gatewind("query", "freshness_check", *options) == status
    assert sorted(row["is_stale"] for row in read_csv_rows(tmp_path / "report")) == [
        "false",
        "true" if status else "false",
    ]


def test_stream_processes_available_files(gatewind, lake, tmp_path):
    write_file(tmp_path / "dt=2026-03-08/a.parquet", "bronze_flights", [flight()])
    assert gatewind("stream", "airport_punctuality", tmp_path) == 0
    assert values(
        lake.read("live.airport_punctuality"), "departure_airport_iata", "flights"
    ) == [("BOS", 1)]


def test_missing_prerequisites_are_reported_without_retrying(
    gatewind, tmp_path, caplog
):
    assert gatewind("build", "--retry-delay", 0) == cli.EXIT_USAGE_ERROR
    assert [message.partition(" at ")[0] for message in caplog.messages] == [
        "no table has been written"
    ]
    with pytest.raises(ValueError, match="bronze_flights, bronze_weather"):
        gatewind("stream", "training_rows", tmp_path)


def test_help_and_documentation_list_every_query(capsys, pytestconfig):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())
    documented_queries = re.findall(
        r"^\| `(\w+)`",
        (pytestconfig.rootpath / "docs/queries.md").read_text(),
        re.MULTILINE,
    )
    assert documented_queries == list(QUERIES)
