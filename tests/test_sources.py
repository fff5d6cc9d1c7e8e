"""Tests for versioned tables, the catalog, scratch directories and CSV I/O."""

from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gatewind.operators.reshape import to_export_types
from gatewind.sources import files
from gatewind.sources.csv import read_csv, write_csv
from gatewind.sources.inputs import read_input, create_scratch_lakehouse
from gatewind.sources.scratch import materialize, scratch_path
from gatewind.sources.table import Table
from tests.rows import flight
from tests.support import assert_same_rows, create_df, table, values, write_tables

MONDAY = date(2026, 3, 9)
TUESDAY = date(2026, 3, 10)


@pytest.fixture
def counts(spark):
    return lambda *rows: create_df(spark, "on_date date, amount bigint", rows)


@pytest.fixture
def daily(spark, tmp_path):
    return Table(spark, str(tmp_path / "daily"), "on_date", keys=["on_date"])


def summed(rows):
    return rows.groupBy("on_date").agg(F.sum("amount").alias("amount"))


def test_reading_missing_table_raises(daily):
    assert not daily.exists()
    with pytest.raises(FileNotFoundError):
        daily.read()


def test_failed_merge_leaves_previous_version_readable(daily, counts):
    daily.merge(counts((MONDAY, 1)), summed)
    with pytest.raises(PySparkException, match="stopped"):
        daily.merge(
            counts((MONDAY, 2)),
            lambda rows: summed(rows).filter(
                "assert_true(amount < 0, 'stopped') IS NULL"
            ),
        )
    assert values(daily.read(), "amount") == [1]
    daily.merge(counts((MONDAY, 2)), summed)
    assert values(daily.read(), "amount") == [3]


def test_merge_rewrites_only_affected_partitions(daily, counts):
    daily.merge(counts((MONDAY, 1), (TUESDAY, 1), (None, 1)), summed)
    previous_df = daily.read()
    daily.merge(counts((TUESDAY, 5), (None, 2)), summed)
    assert daily.version().periods_changed_after(1) == {"2026-03-10", "none"}
    assert values(daily.read(), "on_date", "amount") == [
        (None, 3),
        (MONDAY, 1),
        (TUESDAY, 6),
    ]
    assert values(previous_df, "amount") == [1, 1, 1]


def test_merge_after_overwrite_preserves_other_partitions(daily, counts):
    daily.overwrite(counts((MONDAY, 1), (TUESDAY, 1)))
    daily.merge(counts((TUESDAY, 5)), summed)
    daily.merge(counts(), summed)
    assert values(daily.read(), "on_date", "amount") == [(MONDAY, 1), (TUESDAY, 6)]


def test_batch_replay_is_idempotent(daily, counts):
    for _ in range(2):
        daily.append(counts((MONDAY, 1)), {"stream": 0})
        daily.merge(counts((MONDAY, 1)), summed, {"stream": 1})
    assert values(daily.read(), "amount") == [2]
    assert daily.version().number == 2


def test_version_returns_latest_commit(daily):
    daily.start_from([], {"amount": "bigint"})
    for version in range(2, 20):
        daily.advance({"stream": version})
        assert (daily.version().number, daily.version().progress) == (
            version,
            {"stream": version},
        )


def test_conflicting_concurrent_commit_fails(daily, counts):
    commit = daily.prepare_append(counts((MONDAY, 1)))
    daily.append(counts((MONDAY, 2)))
    with pytest.raises(FileExistsError):
        commit()
    assert values(daily.read(), "amount") == [2]


def test_downstream_table_drops_rows_that_no_longer_match_filter(
    spark, tmp_path, daily, counts
):
    downstream = Table(spark, str(tmp_path / "small"), "on_date")
    for changes_df in (counts((MONDAY, 1), (TUESDAY, 1)), counts((TUESDAY, 5))):
        daily.merge(changes_df, summed)
        downstream.follow(daily, lambda rows: rows.filter("amount < 3"))
    assert values(downstream.read(), "on_date") == [MONDAY]


def test_append_to_scratch_lakehouse_leaves_source_unchanged(spark, tmp_path):
    data_dir = write_tables(tmp_path, bronze_flights=[flight("XA1")])
    lake = create_scratch_lakehouse(spark, data_dir, "copy", ["bronze_flights"])
    lake.table("bronze.flights").append(table(spark, "bronze_flights", [flight("XA2")]))
    assert not lake.is_published("bronze.flights")
    lake.publish("bronze.flights")
    assert lake.table_names() == ["bronze.flights"]
    assert values(spark.table(lake.catalog_name("bronze.flights")), "number") == [
        "XA1",
        "XA2",
    ]
    assert values(read_input(spark, lake.root, "bronze_flights"), "number") == [
        "XA1",
        "XA2",
    ]
    assert values(read_input(spark, data_dir, "bronze_flights"), "number") == ["XA1"]


def test_publish_points_catalog_name_to_latest_version(spark, lake):
    name = "live.disruption_alerts"

    def read_published():
        return values(spark.table(lake.catalog_name(name)), "alert")

    def write(*rows, schema="sched_dep_ts_utc date, alert string"):
        lake.table(name).replace_periods(
            create_df(spark, schema, rows), {str(day) for day, _ in rows}
        )

    write()
    lake.publish(name)
    write((MONDAY, "a"), (TUESDAY, "b"))
    assert read_published() == []
    lake.publish(name)
    assert read_published() == ["a", "b"]
    write((TUESDAY, "c"))
    lake.publish(name)
    assert read_published() == ["a", "c"]
    (registry,) = (
        entry.name
        for entry in spark.catalog.listTables(lake.catalog_name("live"), "*_folders_*")
    )
    assert (
        spark.sql(f"SHOW PARTITIONS {lake.catalog_name('live')}.{registry}").count()
        == 2
    )
    write((MONDAY, 1), (TUESDAY, 2), schema="sched_dep_ts_utc date, alert int")
    lake.publish(name)
    assert read_published() == [1, 2]


def test_paths_to_glob_handles_special_characters(spark, tmp_path):
    for index, name in enumerate(["a,b", "deep/[c]", "a"]):
        spark.range(index, index + 1).write.parquet(str(tmp_path / name))
    pattern = files.paths_to_glob([f"{tmp_path}/a,b", f"{tmp_path}/deep/[c]"])
    assert values(spark.read.schema("id long").parquet(pattern), "id") == [0, 1]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert values(materialized_df, "id") == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "numbers")


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic strings that exercise CSV parser edge cases.
    edge_cases = [
        " a ",
        " ",
        "\t",
        "a,b",
        '"',
        '""',
        '"a" b',
        "\\",
        '\\"',
        "\n",
        "a\r\nb",
        "a\rb",
        "\r",
        "#a",
        "NULL",
    ]
    edge_cases += ["﻿a", "a\0b", "\0", "Ω✈ ", "x" * 50_000]
    timestamp = datetime(1500, 3, 8, 2, 30, 1, 123456)
    local_time = {"instant": timestamp.replace(tzinfo=UTC), "offset_min": -30}
    rows = [
        flight(
            text,
            timestamp,
            movement__runway=text,
            movement__quality=[text],
            movement__scheduledtime__local=local_time,
        )
        for text in edge_cases
    ]
    original_df = table(spark, "bronze_flights", [*rows, {}])
    path = str(tmp_path / "csv")
    assert_same_rows(
        read_csv(spark, path, write_csv(original_df, path)),
        to_export_types(original_df),
    )
