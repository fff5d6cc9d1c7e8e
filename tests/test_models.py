"""Test the silver and gold models on one day of handwritten boundary cases."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest

from gatewind.models import gold, silver
from gatewind.models.history import SilverHistory
from gatewind.plans import layers
from gatewind.sources.inputs import create_scratch_lakehouse
from tests.rows import at, flight, make_bronze_reading
from tests.support import assert_same_rows, table, values, write_tables

FLIGHTS = [
    flight("XA1", at("15:00"), loaded=at("06:00")),
    flight("XA1", at("15:00"), loaded=at("12:00"), revised=at("15:05")),
    flight("XA1", at("15:00"), loaded=at("18:00"), revised=at("15:15")),
    flight("XA1", at("15:00"), loaded=at("20:00"), revised=at("15:02")),
    flight("XB2", at("10:00"), loaded=at("06:00"), revised=at("09:55")),
    flight("XB2", at("10:00"), loaded=at("16:00"), revised=at("10:14")),
    flight("XB2", at("10:00"), loaded=at("16:00:01"), revised=at("11:00")),
    flight("XC3", at("08:00"), loaded=at("06:00"), revised=at("08:30")),
    flight("XD4", at("10:00:59"), loaded=at("06:00"), airport="DEN"),
    flight(
        "XD4", at("10:00:59"), loaded=at("16:00:59"), revised=at("10:15"), airport="DEN"
    ),
]
READINGS = [
    make_bronze_reading(
        "BOS", at("06:00"), loaded=at("06:01"), temp_c=1, visibility=10000
    ),
    make_bronze_reading(
        "BOS", at("12:00"), loaded=at("12:01"), temp_c=2, visibility=8000
    ),
    make_bronze_reading(
        " bos", at("12:00"), loaded=at("12:30"), temp_c=2.5, visibility=None
    ),
    make_bronze_reading(
        "BOS", at("12:00:01"), loaded=at("12:02"), temp_c=9, visibility=500
    ),
    make_bronze_reading(
        "DEN", at("09:00"), loaded=at("09:01"), temp_c=-4, visibility=9000
    ),
]


def cleaned(spark, flights=FLIGHTS):
    return silver.clean_flights(table(spark, "bronze_flights", flights))


def training_rows(spark, flights=FLIGHTS, **kwargs):
    observations = silver.weather_observations(
        silver.clean_weather(table(spark, "bronze_weather", READINGS))
    )
    return gold.training_rows(
        silver.flight_snapshots(cleaned(spark, flights)), observations, **kwargs
    )


def test_training_rows_use_features_as_of_cutoff(spark):
    columns = (
        "snapshot_loaded_at_ts_utc",
        "delay_so_far_min",
        "temp_c",
        "visibility_m",
        "sched_dep_dow_utc",
    )
    assert values(
        training_rows(spark), "flight_key", "cutoff_ts_utc", *columns, "is_delayed_15"
    ) == [
        (
            "BOS|XA1|202603081500",
            at("12:00"),
            at("12:00"),
            5,
            Decimal("2.5"),
            None,
            0,
            1,
        ),
        ("BOS|XB2|202603081000", at("07:00"), at("06:00"), -5, 1, 10000, 0, 0),
        ("DEN|XD4|202603081000", at("07:00:59"), at("06:00"), 0, None, None, 0, 1),
    ]


def test_snapshot_after_cutoff_changes_only_the_label(spark):
    late_snapshot = flight(
        "XB2",
        at("10:00"),
        at("07:00:00.000001"),
        at("12:00"),
        status="Delayed",
        airline__iata="XZ",
    )
    updated_df = training_rows(spark, [*FLIGHTS, late_snapshot])
    assert_same_rows(
        updated_df.drop("is_delayed_15"), training_rows(spark).drop("is_delayed_15")
    )
    assert values(updated_df, "is_delayed_15") == [1, 1, 1]


def test_lead_threshold_and_horizon_are_configurable(spark):
    df = training_rows(
        spark, lead=timedelta(hours=2), threshold_min=30, horizon=timedelta(hours=7)
    )
    assert values(df, "flight_number_clean", "is_delayed_15") == [
        ("XA1", 0),
        ("XB2", 1),
        ("XC3", 1),
        ("XD4", 0),
    ]


def test_null_key_rows_form_one_flight_without_weather_or_label(spark):
    null_key_rows = [
        flight(None, loaded=at("07:00"), revised=at("16:00")),
        flight(airport=None),
        flight(scheduled=None),
    ]
    columns = ("flight_key", "delay_so_far_min", "wx_obs_ts_utc", "is_delayed_15")
    assert values(training_rows(spark, null_key_rows), *columns) == [
        (None, 60, None, None)
    ]


def test_latest_models_keep_latest_record_per_key(spark):
    flights = silver.flight_latest(cleaned(spark))
    assert values(flights, "flight_number_clean", "dep_delay_min") == [
        ("XA1", 2),
        ("XB2", 60),
        ("XC3", 30),
        ("XD4", 15),
    ]
    weather = silver.weather_latest(
        silver.clean_weather(table(spark, "bronze_weather", READINGS))
    )
    assert values(weather, "airport_iata", "obs_ts_utc") == [
        ("BOS", at("12:00:01")),
        ("DEN", at("09:00")),
    ]


def test_deduplication_breaks_ties_by_hash_then_file_descending_nulls_first(spark):
    lineage_pairs = [
        (
            {"row_hash": b"\xf0", "source_file": "a"},
            {"row_hash": b"\x7f", "source_file": "b"},
        ),
        ({"row_hash": None}, {"row_hash": b"\xff"}),
        ({"source_file": "é"}, {"source_file": "z"}),
        ({"source_file": None}, {"source_file": "z"}),
    ]
    rows = [
        flight(f"XA{number}", status=status, **lineage)
        for number, pair in enumerate(lineage_pairs)
        for status, lineage in zip(("Arrived", "Expected"), pair)
    ]
    assert values(silver.flight_snapshots(cleaned(spark, rows)), "status_raw") == [
        "Arrived"
    ] * len(lineage_pairs)


def test_deduplication_of_fully_tied_rows_is_deterministic(spark):
    tied_rows = [
        flight(status=status, airline__name=name)
        for status, name in ["AZ", "BX", "BY", ("B", None)]
    ]
    for num_partitions in (1, 2, 4):
        df = cleaned(
            spark, random.Random(num_partitions).sample(tied_rows, len(tied_rows))
        ).repartition(num_partitions)
        assert values(silver.flight_snapshots(df), "status_raw", "airline_name") == [
            ("A", "Z")
        ]


@pytest.mark.parametrize(
    "model", ["snapshots", "latest_flights", "observations", "current_weather"]
)
def test_history_reads_stored_silver_only_when_up_to_date(spark, tmp_path, model):
    def read_model(root):
        return getattr(SilverHistory(spark, root), model)()

    data_dir = write_tables(
        tmp_path, bronze_flights=[*FLIGHTS, flight(None)], bronze_weather=READINGS
    )
    lake = create_scratch_lakehouse(spark, data_dir, "history")
    layers.build_silver(lake)
    assert all("/silver/" in path for path in read_model(lake.root).inputFiles())
    assert_same_rows(read_model(lake.root), read_model(data_dir))

    lake.table("bronze.flights").append(table(spark, "bronze_flights", [flight("XE5")]))
    lake.table("bronze.weather").append(
        table(spark, "bronze_weather", [make_bronze_reading("JFK")])
    )
    assert read_model(lake.root).count() == read_model(data_dir).count() + 1
