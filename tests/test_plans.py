"""Test pipeline steps, the quality gate, incremental refreshes and end-to-end runs."""

import pytest

from gatewind.landing.jobs import RUN_INPUTS
from gatewind.models import gold, silver
from gatewind.plans import gate, layers, runs
from gatewind.plans.steps import run_steps
from gatewind.quality.checks import QualityError
from gatewind.queries import QUERIES
from tests.rows import (
    AIRPORTS,
    at,
    board,
    make_departure_entry,
    flight,
    make_landed_flight,
    make_landed_reading,
    make_bronze_reading,
    make_weather_response,
)
from tests.support import (
    assert_same_rows,
    create_df,
    table,
    values,
    get_table_versions,
    write_tables,
)


def append(lake, flights=(), readings=()):
    lake.table("bronze.flights").append(table(lake.spark, "bronze_flights", flights))
    lake.table("bronze.weather").append(table(lake.spark, "bronze_weather", readings))


def step(calls, name, failures=0, error=OSError):
    def run():
        calls.append(name)
        if calls.count(name) <= failures:
            raise error(name)

    return run


def test_run_resumes_after_completed_steps(lake):
    calls = []
    steps = {name: step(calls, name) for name in "abc"}
    assert run_steps(lake, steps, "first", stop_after="a") == ["a"]
    assert run_steps(lake, steps, "first") == ["b", "c"]
    assert run_steps(lake, steps, "first") == []
    assert run_steps(lake, steps) == ["a", "b", "c"]


def test_failing_step_is_retried_twice_and_blocks_downstream_steps(lake):
    calls = []
    steps = {
        "a": step(calls, "a", failures=2),
        "b": step(calls, "b", failures=3),
        "c": step(calls, "c"),
    }
    with pytest.raises(OSError, match="b"):
        run_steps(lake, steps, "run")
    assert calls == list("aaabbb")
    assert run_steps(lake, steps, "run") == ["b", "c"]


def test_failed_quality_check_is_not_retried(lake):
    calls = []
    with pytest.raises(QualityError):
        run_steps(lake, {"a": step(calls, "a", failures=1, error=QualityError)})
    assert calls == ["a"]


def test_gold_write_is_blocked_until_stale_feed_recovers(lake):
    def build_and_get_failed_models(now):
        layers.refresh_silver(lake)
        return {
            model
            for model, failures in gate.write_gold_if_valid(lake, now).items()
            if failures
        }

    append(
        lake,
        [flight("XA1", loaded=at("09:00"))],
        [make_bronze_reading(observed=at("06:00"))],
    )
    assert build_and_get_failed_models(at("09:00")) == {"weather_observations"}
    assert not lake.table(layers.TRAINING_ROWS).exists()

    append(lake, readings=[make_bronze_reading(observed=at("09:00"))])
    assert build_and_get_failed_models(at("09:00")) == set()
    published_df = lake.spark.table(lake.catalog_name(layers.TRAINING_ROWS))
    assert values(published_df, "flight_number_clean", "wx_obs_ts_utc") == [
        ("XA1", at("09:00"))
    ]
    assert (
        lake.read(gate.SILVER_REPORT).count(),
        lake.read(gate.GOLD_REPORT).count(),
    ) == (16, 3)


def test_check_failure_is_reported_until_its_partition_is_fixed(spark, lake):
    def write_and_count_failures(day, keys):
        schema = "flight_key string, sched_dep_ts_utc timestamp_ntz, cutoff_ts_utc timestamp_ntz, is_delayed_15 int"
        df = create_df(
            spark,
            schema,
            [(key, at("15:00", day), at("12:00", day), 0) for key in keys],
        )
        target = lake.table(layers.TRAINING_ROWS)
        target.replace_periods(df, {lake.period_of(at("15:00", day))})
        return gate.check_layer(lake, gate.GOLD_REPORT, [layers.TRAINING_ROWS], None)[
            "training_rows"
        ]

    writes = [(0, ["a"]), (1, ["b", "b"]), (2, ["c"]), (1, ["b"])]
    assert [write_and_count_failures(*write) for write in writes] == [0, 1, 1, 0]
    assert lake.unseen(layers.TRAINING_ROWS, by=gate.GOLD_REPORT)[0].isEmpty()


def test_refresh_matches_rebuild_and_rewrites_only_affected_partitions(lake):
    target = lake.table(layers.TRAINING_ROWS)

    def append_and_refresh(flights=(), readings=()):
        version_before = target.version().number
        append(lake, flights, readings)
        layers.refresh_silver(lake, layers.HISTORY_MODELS)
        layers.refresh_gold(lake)
        snapshots = silver.flight_snapshots(
            silver.clean_flights(lake.read("bronze.flights"))
        )
        observations = silver.weather_observations(
            silver.clean_weather(lake.read("bronze.weather"))
        )
        assert_same_rows(target.read(), gold.training_rows(snapshots, observations))
        return {
            day[-2:] for day in target.version().periods_changed_after(version_before)
        }

    # The cutoff for a 01:00 flight falls on the previous day.
    daily_flights = [
        flight("XA1", at("01:00", day), loaded=at("12:00", day - 1))
        for day in (0, 5, 10, 15)
    ]
    assert append_and_refresh(
        daily_flights, [make_bronze_reading(observed=at("22:00", 9))]
    ) == {"08", "13", "18", "23"}
    assert append_and_refresh(
        readings=[
            make_bronze_reading(observed=at("06:00", -30), loaded=at("06:00", 20))
        ]
    ) == {"08", "13"}
    late_snapshot = flight("XA1", at("01:00"), loaded=at("02:00"), revised=at("02:00"))
    correction = make_bronze_reading(
        observed=at("22:00", 9), loaded=at("06:00", 21), temp_c=None
    )
    assert append_and_refresh([late_snapshot], [correction]) == {"08", "18", "23"}

    versions_before = get_table_versions(lake, "silver", "gold")
    layers.refresh_silver(lake, layers.HISTORY_MODELS)
    layers.refresh_gold(lake)
    assert get_table_versions(lake, "silver", "gold") == versions_before


@pytest.mark.parametrize(
    ("hourly", "period", "rows"), [(False, "2026-03-13", 3), (True, "2026-03-13T15", 2)]
)
def test_new_row_after_full_build_touches_only_its_partitions(
    lake, monkeypatch, hourly, period, rows
):
    if hourly:
        lake.split_by_hour()
    flights = [
        flight("XA1", at(time, day), at("06:00", day))
        for day in range(7)
        for time in ("15:00", "20:00")
    ]
    readings = [
        make_bronze_reading(observed=at(time, day))
        for day in range(7)
        for time in ("03:00", "12:10")
    ]
    append(
        lake,
        flights,
        [
            *readings,
            make_bronze_reading("JFK", at("01:00")),
            make_bronze_reading("JFK", at("01:30"), temp_c=9),
        ],
    )
    layers.build_silver(lake)
    layers.build_gold(lake)
    versions_before = get_table_versions(lake, "silver", "gold")
    weather_files = []
    real_training_rows = gold.training_rows

    def spy_training_rows(snapshots, observations):
        weather_files.extend(observations.inputFiles())
        return real_training_rows(snapshots, observations)

    monkeypatch.setattr(gold, "training_rows", spy_training_rows)
    append(lake, [flight("XA2", at("15:30", 5), at("07:00", 5), airport="JFK")])
    layers.refresh_silver(lake)
    layers.refresh_gold(lake)

    for name in (
        "silver.flight_snapshots",
        "silver.flight_latest",
        layers.TRAINING_ROWS,
    ):
        assert lake.table(name).version().periods_changed_after(
            versions_before[name]
        ) == {period}
        assert lake.table(name).added_after(versions_before[name]).count() == rows
    scanned_partitions = {
        path.split("/")[-2] for path in weather_files if "/silver/" in path
    }
    assert scanned_partitions == (
        {"period=2026-03-13T12"}
        if hourly
        else {"period=2026-03-12", "period=2026-03-13"}
    )
    assert values(
        lake.read(layers.TRAINING_ROWS).filter("flight_number_clean = 'XA2'"), "temp_c"
    ) == [9]
    assert_same_rows(
        lake.read(layers.TRAINING_ROWS),
        real_training_rows(
            *(lake.read(model.table) for model in layers.HISTORY_MODELS)
        ),
    )


def test_gold_drops_partitions_removed_by_silver_rebuild(lake):
    append(
        lake, [flight("XA1"), flight(None, loaded=at("07:00"))], [make_bronze_reading()]
    )
    for quarantine_keyless, expected_count in [(False, 2), (True, 1)]:
        layers.build_silver(lake, quarantine_keyless)
        layers.refresh_gold(lake)
        assert lake.read(layers.TRAINING_ROWS).count() == expected_count
    with pytest.raises(ValueError, match="daily folders"):
        lake.split_by_hour()


def test_stale_run_fails_without_changing_gold_and_next_run_catches_up(spark, lake):
    # File "a" lands in two batches.
    flights = [
        make_landed_flight("a"),
        make_landed_flight("a", number="XA2", landed_at=at("08:00")),
        make_landed_flight("b", iscargo="?"),
    ]
    flights += [
        make_landed_flight("c", number=None),
        make_landed_flight("d", number="XA3", landed_at=at("11:00")),
    ]
    readings = [
        make_landed_reading("a"),
        make_landed_reading("b", landed_at=at("08:00"), temp_c="5"),
    ]

    def run_batch(run_time, weather):
        runs.run_scheduled_batch(
            lake,
            table(spark, "landed_flights", flights),
            table(spark, "landed_weather", weather),
            at(run_time),
        )

    def read_published_rows():
        df = spark.table(lake.catalog_name(layers.TRAINING_ROWS))
        return values(
            df, "flight_number_clean", "hour(snapshot_loaded_at_ts_utc)", "temp_c"
        )

    run_batch("07:00", readings)
    with pytest.raises(QualityError, match="weather_observations"):
        run_batch("09:00", [])
    assert read_published_rows() == [("XA1", 7, 1.5)]
    run_batch("11:00", readings)
    assert read_published_rows() == [("XA1", 7, 5), ("XA2", 9, 5), ("XA3", 11, 5)]
    assert values(
        lake.read(runs.RUN_LOG),
        "hour(run_at)",
        "flights_loaded",
        "weather_loaded",
        "outcome",
        "failures",
    ) == [
        (7, 2, 1, "succeeded", []),
        (9, 1, 0, "failed", ["weather_observations freshness loaded_at_ts_utc"]),
        (11, 1, 1, "succeeded", []),
    ]
    assert [
        lake.read(f"quarantine.{name}").count()
        for name in ("landed_flights", "keyless_flights")
    ] == [1, 1]


def test_scheduled_runs_load_incrementally(spark, lake):
    departure_responses = [
        board(1, [make_departure_entry(), make_departure_entry(None)]),
        board(2, "{"),
    ]
    weather_responses = [
        make_weather_response(1, {"main": {"temp": 2}}),
        make_weather_response(2, {"wind": {"speed": 120}}),
    ]

    def run_pipeline():
        inputs = (
            table(spark, name, rows)
            for name, rows in zip(
                RUN_INPUTS, (departure_responses, weather_responses, AIRPORTS)
            )
        )
        return values(
            runs.scheduled_run(lake, *inputs),
            "flight_number_clean",
            "temp_c",
            "is_delayed_15",
        )

    assert run_pipeline() == [("XA1", 2, 0)]
    for name in ("departure_responses", "landed_weather", "keyless_flights"):
        assert lake.read(f"quarantine.{name}").count() == 1

    data_layers = ("landing.manifest", "bronze", "quarantine", "silver", "gold")
    versions_before = get_table_versions(lake, *data_layers)
    tables_before = {name: lake.read(name) for name in lake.table_names()}
    assert run_pipeline() == [("XA1", 2, 0)]
    assert get_table_versions(lake, *data_layers) == versions_before
    for name in lake.table_names():
        assert_same_rows(lake.read(name), tables_before[name])

    departure_responses.append(
        board(3, [make_departure_entry(revised=at("15:30"))], polled=at("14:00"))
    )
    assert run_pipeline() == [("XA1", 2, 1)]
    assert values(lake.read(runs.LOAD_AUDIT), "table_name", "row_count") == [
        ("FLIGHTS", 3),
        ("WEATHER", 1),
    ]


def test_run_without_weather_produces_no_training_rows(spark, tmp_path):
    inputs = dict(zip(RUN_INPUTS, ([board(1, [make_departure_entry()])], [], AIRPORTS)))
    df = QUERIES["responses_to_training_rows"](spark, write_tables(tmp_path, **inputs))
    assert (df.columns, df.count()) == (list(gold.TRAINING_COLUMNS), 0)


def test_backfill_uses_poll_time_as_load_time_and_overwrites_previous_backfill(
    spark, lake
):
    late_arrival = {"landed_at": at("06:00", 30)}
    readings = table(
        spark,
        "landed_weather",
        [make_landed_reading(**late_arrival), make_landed_reading(city_id=None)],
    )
    for number in ("XA1", "XA2"):
        flights = table(
            spark, "landed_flights", [make_landed_flight(number=number, **late_arrival)]
        )
        df = runs.backfill(lake, flights, readings)
        assert values(df, "flight_number_clean", "snapshot_loaded_at_ts_utc") == [
            (number, at("06:00"))
        ]
        assert lake.read("quarantine.landed_weather").count() == 1
