"""Tests that streaming jobs produce the same tables regardless of arrival order, restarts and batch replays."""

import os
import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from gatewind.bronze.feeds import FLIGHTS, WEATHER
from gatewind.operators.reshape import to_export_types
from gatewind.session import in_parallel
from gatewind.sources.inputs import create_scratch_lakehouse
from gatewind.sources.lakehouse import Lakehouse
from gatewind.sources.table import Table
from gatewind.streaming import duckdb_sql, ingest, runner, stage, tables
from tests import odd_tables
from tests.rows import (
    AIRPORTS,
    at,
    board,
    make_departure_entry,
    flight,
    make_landed_flight,
    to_parquet_bytes,
)
from tests.support import (
    assert_same_rows,
    run_sql,
    table,
    values,
    get_table_versions,
    write_file,
    write_tables,
)

# Job name -> (target table, projection, filter) for comparison with the reference SQL.
MAINTAINED_TABLES = {
    "flight_latest": ("silver.flight_latest", "*", "true"),
    "weather_latest": ("silver.weather_latest", "*", "true"),
    "training_rows": ("gold.training_rows", "*", "flight_key IS NOT NULL"),
    "status_changes": ("live.status_changes", "* EXCEPT (sched_dep_ts_utc)", "true"),
    "airport_punctuality": ("live.airport_punctuality", "*", "true"),
    "disruption_alerts": (
        "live.disruption_alerts",
        "* EXCEPT (sched_dep_ts_utc)",
        "true",
    ),
    "weather_windows": ("live.weather_windows", "*", "true"),
}


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that optionally adds a file to a single-input job's source, then processes all available data."""
    input_dir = tmp_path / "inbox"

    def run_job(job, lake, rows=None):
        if rows is not None:
            write_file(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
                job.inputs[0].table,
                rows,
            )
        runner.start(job, lake, [str(input_dir)]).awaitTermination()

    return run_job


@pytest.fixture(scope="module")
def shuffled(spark, tmp_path_factory):
    """Run each job on out-of-order edge-case rows with duplicates. Return the data directory and lakehouses by job."""
    data_dir = tmp_path_factory.mktemp("shuffled")
    rng = random.Random(4)
    for name, rows in odd_tables.build(seed=2).items():
        if name.startswith("bronze"):
            rng.shuffle(rows)
            for part in range(3):
                write_file(
                    data_dir / f"{name}.parquet/{part}.parquet",
                    name,
                    rows[part::3] + rows[:30],
                )

    def run_job(job):
        lake = Lakehouse.scratch(spark, job.name)
        input_paths = [f"{data_dir}/{source.table}.parquet" for source in job.inputs]
        runner.start(job, lake, input_paths, bytes_per_batch=1).awaitTermination()
        return job.name, lake

    return str(data_dir), dict(
        in_parallel(spark, *(partial(run_job, job) for job in tables.JOBS))
    )


@pytest.mark.parametrize("job", MAINTAINED_TABLES)
def test_output_is_unaffected_by_arrival_order_and_duplicates(shuffled, job):
    (data_dir, lakes), (name, columns, condition) = shuffled, MAINTAINED_TABLES[job]
    expected = run_sql(getattr(duckdb_sql, f"STREAM_{job.upper()}"), data_dir)
    assert_same_rows(
        to_export_types(lakes[job].read(name).filter(condition).selectExpr(columns)),
        expected,
    )


def test_late_snapshot_updates_and_deletes_status_changes(lake, deliver):
    def ingest_and_get_changes(*rows):
        deliver(tables.STATUS_CHANGES, lake, rows)
        return values(
            lake.read("live.status_changes"),
            "hour(changed_at)",
            "from_status",
            "to_status",
        )

    first = flight(loaded=at("06:00"))
    last = flight(loaded=at("12:00"), status="Delayed")
    assert ingest_and_get_changes(first, last) == [(12, "scheduled", "delayed")]
    assert ingest_and_get_changes(flight(loaded=at("09:00"), status="Delayed")) == [
        (9, "scheduled", "delayed")
    ]
    assert ingest_and_get_changes(first | {"status": "Delayed", "row_hash": None}) == []


def test_alert_is_emitted_immediately_and_updated_but_never_retracted(lake, deliver):
    def ingest_and_get_alerts(row):
        deliver(tables.DISRUPTION_ALERTS, lake, [row])
        return values(
            lake.read("live.disruption_alerts"),
            "alert_type",
            "hour(first_reported_at)",
            "dep_delay_min",
        )

    assert ingest_and_get_alerts(flight(loaded=at("13:00"))) == []
    assert ingest_and_get_alerts(flight(loaded=at("12:00"), revised=at("16:00"))) == [
        ("delayed", 12, 60)
    ]
    earlier_snapshot = flight(
        loaded=at("09:00"), revised=at("15:15"), status="Canceled"
    )
    assert ingest_and_get_alerts(earlier_snapshot) == [
        ("cancelled", 9, 15),
        ("delayed", 9, 15),
    ]


def test_retry_after_partial_write_does_not_duplicate_rows(
    spark, tmp_path, deliver, monkeypatch
):
    data_dir = write_tables(tmp_path, bronze_flights=[flight(source_file="known")])
    lake = create_scratch_lakehouse(spark, data_dir, "load", ["bronze_flights"])
    original_append = Table.append

    def fail_on_quarantine_append(table, rows, progress):
        if "quarantine" in table.path:
            raise OSError("store unavailable")
        original_append(table, rows, progress)

    cargo_flags = [("known", "?"), ("a", "no"), ("a", "?"), ("b", "?")]
    landed_rows = [make_landed_flight(file, iscargo=flag) for file, flag in cargo_flags]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", fail_on_quarantine_append)
        deliver(ingest.LOAD_FLIGHTS, lake, landed_rows)
    deliver(
        ingest.LOAD_FLIGHTS, lake, [make_landed_flight("a"), make_landed_flight("c")]
    )

    outcomes_df = ingest.get_file_outcomes(lake, FLIGHTS)
    assert values(outcomes_df, *outcomes_df.columns[:5]) == [
        ("a", 2, 1, 0, "partial"),
        ("b", 0, 1, 0, "failed"),
        ("c", 1, 0, 0, "loaded"),
        ("known", 0, 0, 1, "skipped"),
    ]
    versions_before = get_table_versions(lake, "")
    deliver(ingest.LOAD_FLIGHTS, lake)
    assert get_table_versions(lake, "") == versions_before


def test_restart_with_new_checkpoint_loads_each_file_exactly_once(
    lake, deliver, tmp_path, monkeypatch
):
    deliver(ingest.LOAD_FLIGHTS, lake, [make_landed_flight("a")])
    for_each_batch = runner.for_each_batch
    checkpoint_lake = Lakehouse(lake.spark, tmp_path / "elsewhere")
    monkeypatch.setattr(
        runner,
        "for_each_batch",
        lambda stream, _, *args: for_each_batch(stream, checkpoint_lake, *args),
    )
    deliver(ingest.LOAD_FLIGHTS, lake, [make_landed_flight("b")])
    assert values(lake.read(FLIGHTS.table), "source_file") == ["a", "b"]


def test_multi_file_table_is_replayed_in_place_regardless_of_file_age(lake, tmp_path):
    for index in range(3):
        write_file(
            tmp_path / f"bronze_flights.parquet/{index}.parquet",
            "bronze_flights",
            [flight(f"XA{index}")],
        )
    os.utime(tmp_path / "bronze_flights.parquet/2.parquet", (10**9, 10**9))
    runner.replay(tables.FLIGHT_LATEST, lake, str(tmp_path))
    assert values(lake.read("silver.flight_latest"), "flight_number_clean") == [
        "XA0",
        "XA1",
        "XA2",
    ]
    assert list(lake.table("silver.flight_latest").version().progress.values()) == [1]


@pytest.mark.parametrize("layout", ["time folders", "two loads"])
def test_nested_directories_and_lakehouse_tables_are_streamed_without_copying(
    spark, lake, tmp_path, monkeypatch, layout
):
    for hour in range(2):
        rows = [flight(f"XA{hour}")]
        if layout == "two loads":
            Lakehouse(spark, tmp_path).table(FLIGHTS.table).append(
                table(spark, "bronze_flights", rows)
            )
        else:
            write_file(
                tmp_path / f"bronze_flights.parquet/dt=2026-03-08/hr=0{hour}/a.parquet",
                "bronze_flights",
                rows,
            )
    monkeypatch.setattr(
        runner, "scratch_path", lambda *_: pytest.fail("the input was copied")
    )
    runner.replay(tables.FLIGHT_LATEST, lake, str(tmp_path))
    assert values(lake.read("silver.flight_latest"), "flight_number_clean") == [
        "XA0",
        "XA1",
    ]
    assert list(lake.table("silver.flight_latest").version().progress.values()) == [1]


def test_micro_batches_respect_byte_limit(lake, tmp_path):
    for index in range(4):
        write_file(
            tmp_path / f"{index}.parquet",
            "bronze_flights",
            [flight(f"XA{index}", status="Canceled")],
        )
    max_bytes = 2 * (tmp_path / "0.parquet").stat().st_size
    runner.start(
        tables.DISRUPTION_ALERTS, lake, [str(tmp_path)], bytes_per_batch=max_bytes
    ).awaitTermination()
    assert (
        lake.table("live.disruption_alerts").version().number,
        lake.read("live.disruption_alerts").count(),
    ) == (2, 4)


def test_redelivered_response_is_counted_once(spark, lake, deliver):
    lake.save("bronze.airports", table(spark, "airports", AIRPORTS))
    first_response = board(1, [make_departure_entry()])
    deliver(ingest.AIRPORTS_IN_USE, lake, [first_response])
    deliver(
        ingest.AIRPORTS_IN_USE,
        lake,
        [
            first_response,
            board(2, [make_departure_entry(destination="JFK")], at("06:00", 3)),
        ],
    )
    assert values(
        lake.read("live.airports_in_use"), "airport_code", "responses", "last_seen"
    ) == [
        ("BOS", 2, at("06:00", 3)),
        ("DEN", 1, at("06:00")),
        ("JFK", 1, at("06:00", 3)),
    ]


def test_watch_stage_loads_each_file_once_and_records_all_outcomes(spark, tmp_path):
    lake = Lakehouse.scratch(spark.newSession(), "stage")
    root = tmp_path / "the stage"
    # Force the file source log to compact the second batch together with the first.
    lake.spark.conf.set("spark.sql.streaming.fileSource.log.compactInterval", 2)

    def ingest_files(load_time, new_files):
        for name, content in new_files.items():
            (root / "weather" / name).parent.mkdir(parents=True, exist_ok=True)
            (root / "weather" / name).write_bytes(content)
        stage.watch_stage(
            lake, WEATHER, f"{root}/weather", clock=at(load_time), relative_to=str(root)
        ).awaitTermination()

    def make_city_parquet(*city_ids):
        return to_parquet_bytes({"city_id": list(city_ids)})

    ingest_files(
        "06:00",
        {
            "hr=0/a+b %é.dat": make_city_parquet(1, 1),
            "partial": make_city_parquet(2.0, None),
            "failed": make_city_parquet(None),
            "none": make_city_parquet(),
        },
    )
    ingest_files("12:00", {"hr=1/zero.parquet": b""})
    # Synthetic non-Parquet file.
    ingest_files("18:00", {"text.csv": b"city_id\n3\n"})
    outcomes_df = stage.get_stage_outcomes(lake, WEATHER)
    assert values(
        outcomes_df,
        "file_path",
        "outcome",
        "rows_loaded",
        "rows_rejected",
        "hour(loaded_at)",
    ) == [
        ("weather/failed", "failed", 0, 1, 6),
        ("weather/hr=0/a+b %é.dat", "loaded", 2, 0, 6),
        ("weather/hr=1/zero.parquet", "unreadable", 0, 0, 12),
        ("weather/none", "empty", 0, 0, 6),
        ("weather/partial", "partial", 1, 1, 6),
        ("weather/text.csv", "unreadable", 0, 0, 18),
    ]
    assert values(lake.read(WEATHER.table), "city_id", "loaded_at") == [
        (city_id, at("06:00")) for city_id in (1, 1, 2)
    ]
    assert values(lake.read(WEATHER.unreadable_files), "source_file", "reason") == [
        ("weather/hr=1/zero.parquet", "zero_bytes"),
        ("weather/text.csv", "not_parquet"),
    ]
    versions_before = get_table_versions(lake, "")
    ingest_files("23:00", {})
    assert get_table_versions(lake, "") == versions_before


def write_city_files(stage_dir, city_ids):
    for city_id in city_ids:
        path = (
            stage_dir
            / f"dt={city_id % 2}/hr={city_id % 5}/min={city_id}/weather.parquet.gz"
        )
        path.parent.mkdir(parents=True)
        path.write_bytes(to_parquet_bytes({"city_id": [city_id]}))


def test_watch_stage_avoids_per_file_tasks_and_driver_side_file_tracking(
    spark, tmp_path
):
    lake = Lakehouse(spark, tmp_path / "lake")
    stage_dir = tmp_path / "weather"
    write_city_files(stage_dir, range(150))
    for hidden_dir in ("_temporary", ".staging"):
        write_city_files(stage_dir / hidden_dir, [999])
    query = stage.watch_stage(lake, WEATHER, str(stage_dir))
    query.awaitTermination()
    assert values(lake.read(WEATHER.table), "city_id") == list(range(150))

    tracker = spark.sparkContext.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in tracker.getJobIdsForGroup(str(query.runId))
    ]
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(info.numTasks for info in stages if info) < 150
    checkpoint_files = [
        path for path in (tmp_path / "lake/_checkpoints").rglob("*") if path.is_file()
    ]
    assert checkpoint_files and not any(
        b"weather.parquet" in path.read_bytes() for path in checkpoint_files
    )


def test_watch_stage_retries_files_discovered_by_failed_run(
    lake, tmp_path, monkeypatch
):
    write_city_files(tmp_path, [1, 2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(stage, "load_drifting_files", lambda *_: 1 / 0)
        stage.watch_stage(lake, WEATHER, str(tmp_path)).awaitTermination()
    write_city_files(tmp_path, [3])
    stage.watch_stage(lake, WEATHER, str(tmp_path)).awaitTermination()
    assert values(lake.read(WEATHER.table), "city_id") == [1, 2, 3]


def test_watch_stage_falls_back_to_spark_file_source(spark, tmp_path, monkeypatch):
    lake = Lakehouse.scratch(spark.newSession(), "stage")
    lake.spark.conf.set("spark.sql.streaming.fileSource.log.compactInterval", 2)
    monkeypatch.setattr(stage.FileTree, "open", lambda *_: None)
    for name, content in {"a": to_parquet_bytes({"city_id": [1]}), "b": b""}.items():
        (tmp_path / name).write_bytes(content)
        stage.watch_stage(
            lake, WEATHER, str(tmp_path), relative_to=str(tmp_path)
        ).awaitTermination()
    assert values(stage.get_stage_outcomes(lake, WEATHER), "file_path", "outcome") == [
        ("a", "loaded"),
        ("b", "unreadable"),
    ]
