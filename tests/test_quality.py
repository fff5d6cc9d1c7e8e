"""Test that the data quality checks detect injected violations."""

import pytest

from gatewind.quality import checks, monitors, queries
from tests.rows import at, flight, make_bronze_reading
from tests.support import create_df, table, values, write_tables


def test_each_check_type_counts_injected_violations(spark):
    noon = at("12:00")
    snapshots = [
        ("a", noon),
        ("a", noon),
        ("a", noon),
        (None, None),
        (None, None),
        ("", noon),
    ]
    weather = [("BOS", noon), ("BOS", at("13:00")), (None, noon), (None, noon)]
    models = {
        "flight_snapshots": create_df(
            spark, "flight_key string, loaded_at_ts_utc timestamp_ntz", snapshots
        ),
        "weather_latest": create_df(
            spark, "airport_iata string, obs_ts_utc timestamp_ntz", weather
        ),
    }
    report = checks.run_checks(models, at("14:00"))
    assert values(
        report, "model", "check_name", "column_names", "failures", "passed"
    ) == [
        ("flight_snapshots", "freshness", "loaded_at_ts_utc", 1, False),
        ("flight_snapshots", "not_null", "flight_key", 2, False),
        ("flight_snapshots", "not_null", "loaded_at_ts_utc", 2, False),
        (
            "flight_snapshots",
            "unique_combination",
            "flight_key,loaded_at_ts_utc",
            2,
            False,
        ),
        ("weather_latest", "not_null", "airport_iata", 2, False),
        ("weather_latest", "not_null", "obs_ts_utc", 0, True),
        ("weather_latest", "unique", "airport_iata", 1, False),
        ("weather_latest", "unique_combination", "airport_iata,obs_ts_utc", 1, False),
    ]


def test_freshness_includes_boundary_and_future_timestamps(spark):
    load_times = {
        "exact": ["10:45"],
        "older": ["10:44:59.999999"],
        "future": ["23:00", "11:00"],
        "empty": [],
    }
    models = {
        name: create_df(
            spark, "loaded_at_ts_utc timestamp_ntz", [(at(time),) for time in times]
        )
        for name, times in load_times.items()
    }
    report = checks.freshness(models, at("12:00"))
    assert values(report, "model", "rows_last_75m") == [
        ("empty", 0),
        ("exact", 1),
        ("future", 2),
        ("older", 0),
    ]
    with pytest.raises(checks.QualityError, match="empty, older"):
        checks.require_fresh(report)


def test_freshness_query_uses_reference_time_and_warns_on_stale_feed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bronze_flights=[flight(loaded=at("09:00"))] * 2,
        bronze_weather=[make_bronze_reading()],
    )
    with pytest.warns(checks.StaleFeedWarning, match="weather_observations"):
        report = queries.freshness_check(spark, data_dir, clock=at("08:00"))
    assert values(report, "model", "rows_last_75m") == [
        ("flight_snapshots", 1),
        ("weather_observations", 0),
    ]


def test_load_audit_reports_zero_rows_for_empty_table(spark):
    audit = monitors.load_audit(
        table(spark, "bronze_flights", []),
        table(spark, "bronze_weather", [make_bronze_reading()] * 2),
    )
    assert values(audit, *audit.columns) == [
        ("FLIGHTS", 0, None),
        ("WEATHER", 2, at("06:00")),
    ]
