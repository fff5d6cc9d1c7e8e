"""Backlog merges from bronze into silver. Thresholds are lowered so that small inputs take the large-batch path."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import input_file_name

from gatewind.plans import layers
from gatewind.sources import shards
from tests.rows import at, flight, make_bronze_reading
from tests.support import assert_same_rows, table, values

SHARD_ROWS = 20


@pytest.fixture(autouse=True)
def low_limits(monkeypatch):
    monkeypatch.setattr(shards, "SHARD_ROWS", SHARD_ROWS)
    monkeypatch.setattr("gatewind.sources.table.BROADCAST_ROW_LIMIT", 0)


@pytest.fixture
def refresh(lake, monkeypatch, capsys):
    """Append bronze rows, refresh a model, assert it matches a full rebuild, and return the writes' physical plans."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    def run(model, rows):
        lake.table(model.source).append(
            table(lake.spark, model.source.replace(".", "_"), rows)
        )
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", explain_and_write)
            layers.refresh_silver(lake, [model])
        assert_same_rows(
            lake.read(model.table), model.reduce(model.clean(lake.read(model.source)))
        )
        return capsys.readouterr().out

    return run


def count_shuffles(plan):
    return len(re.findall(r"\bExchange\b", plan))


@pytest.mark.parametrize(
    "model",
    [layers.FLIGHT_SNAPSHOTS, layers.FLIGHT_LATEST],
    ids=lambda model: model.name,
)
def test_flight_merge_shuffles_once_and_rewrites_only_affected_partitions(
    lake, refresh, model
):
    def make_flights(days, **fields):
        numbers = [None, *(f"XA{number}" for number in range(15))]
        return 2 * [
            flight(number, at("15:00", day), at("06:00"), **fields)
            for day in days
            for number in numbers
        ]

    assert count_shuffles(refresh(model, make_flights([0, 1]))) == 1
    assert (
        count_shuffles(refresh(model, make_flights([1, 2], revised=at("16:00", 2))))
        == 1
    )
    assert lake.table(model.table).version().periods_changed_after(1) == {
        "2026-03-09",
        "2026-03-10",
        "none",
    }
    assert lake.spark.table(lake.catalog_name(model.table)).count() == 3 * 15 + 1


def test_weather_merge_with_hourly_partitions_shuffles_once(lake, refresh):
    def make_readings(times, **fields):
        return [
            make_bronze_reading(f"A{number}", at(time), **fields)
            for time in times
            for number in range(25)
        ]

    lake.split_by_hour()
    model = layers.WEATHER_OBSERVATIONS
    assert (
        count_shuffles(refresh(model, make_readings(["01:30", "02:30"], temp_c=1))) == 1
    )
    assert (
        count_shuffles(
            refresh(model, make_readings(["02:30"], loaded=at("06:00", 1), temp_c=2))
        )
        == 1
    )
    assert lake.table(model.table).version().periods_changed_after(1) == {
        "2026-03-08T02"
    }
    assert values(lake.read(model.table), "temp_c") == 25 * [1] + 25 * [2]


def test_skewed_partition_is_split_and_small_partitions_write_few_files(lake, refresh):
    skewed_rows = [
        flight(f"XA{number}", at("15:00")) for number in range(9 * SHARD_ROWS)
    ]
    other_rows = [
        flight(f"XA{number}", at("15:00", day))
        for day in range(1, 5)
        for number in range(5)
    ]
    refresh(layers.FLIGHT_SNAPSHOTS, skewed_rows + other_rows)
    rows_per_file = values(
        lake.read(layers.FLIGHT_SNAPSHOTS.table).groupBy(input_file_name()).count(),
        "count",
    )
    assert max(rows_per_file) <= 2 * SHARD_ROWS
    assert len(rows_per_file) <= 5 + 10


def test_hot_key_is_partially_deduplicated_before_shuffle(refresh):
    plan = refresh(
        layers.FLIGHT_SNAPSHOTS, [flight("XA2"), *3 * SHARD_ROWS * [flight("XA1")]]
    )
    assert re.search(
        r"Exchange hashpartitioning\(flight_key.*\n.*WindowGroupLimit .* Partial", plan
    )
