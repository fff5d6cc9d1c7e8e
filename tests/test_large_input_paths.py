"""Tests for code paths that the standard test tables are too small to exercise."""

from functools import partial

import pytest

from gatewind.analytics import duckdb_sql as analytics_sql
from gatewind.analytics import statuses
from gatewind.features import duckdb_sql as features_sql
from gatewind.features import traffic
from gatewind.models import silver
from gatewind.models.history import SilverHistory
from gatewind.queries import QUERIES
from gatewind.session import in_parallel
from tests import odd_tables
from tests.rows import at, flight, make_bronze_reading
from tests.support import assert_same_rows, run_sql, values, write_tables

# Jobs that process each flight's history, mapped to their reference SQL.
HISTORY_JOBS = {
    statuses.status_history: analytics_sql.STATUS_HISTORY,
    statuses.status_transitions: analytics_sql.STATUS_TRANSITIONS,
    statuses.delay_revisions: analytics_sql.DELAY_REVISIONS,
    traffic.congestion: features_sql.CONGESTION_FEATURES,
    traffic.inbound_aircraft: features_sql.INBOUND_AIRCRAFT_FEATURES,
}


@pytest.fixture(scope="module")
def sliced(spark, tmp_path_factory):
    """Return the data directory and each job's output rows when run on full flight histories."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("sliced"), **odd_tables.build(seed=3)
    )
    snapshots_df = silver.flight_snapshots(
        SilverHistory(spark, data_dir).flight_rows(operations=True)
    )

    def run_job(job):
        return job, job(snapshots_df).collect()

    return data_dir, dict(
        in_parallel(spark, *(partial(run_job, job) for job in HISTORY_JOBS))
    )


@pytest.mark.parametrize("job", HISTORY_JOBS)
def test_sliced_flight_histories_match_reference_sql(sliced, job):
    data_dir, results = sliced
    assert_same_rows(results[job], run_sql(HISTORY_JOBS[job], data_dir))


def test_weather_fallback_skips_any_number_of_stale_neighbours(spark, tmp_path):
    airports = [
        {"airport_code": f"A{i:02}", "lat": 0.0, "lon": i * 0.05} for i in range(95)
    ]
    stale_readings = [
        make_bronze_reading(airport["airport_code"], at("00:00", -9))
        for airport in airports
    ]
    donor_by_day = {0: "A03", 1: "A20", 2: "A89", 3: "A90"}
    data_dir = write_tables(
        tmp_path,
        airports=airports,
        bronze_flights=[
            flight(scheduled=at("15:00", day), airport="A00") for day in donor_by_day
        ],
        bronze_weather=stale_readings
        + [
            make_bronze_reading(code, at("06:00", day))
            for day, code in donor_by_day.items()
        ],
    )
    matches = values(
        QUERIES["nearby_weather_fallback"](spark, data_dir),
        "cutoff_ts_utc",
        "donor_iata",
    )
    # A90 is just outside the 500 km search radius.
    assert [donor for _, donor in matches] == ["A03", "A20", "A89", None]


def test_delay_propagates_across_multi_leg_path(spark, tmp_path):
    def make_leg(origin, destination, hour):
        return flight(
            f"XA{destination}",
            at(f"{hour:02}:00"),
            revised=at(f"{hour:02}:30"),
            airport=f"A{origin}",
            movement__airport__iata=f"A{destination}",
        )

    missed_connection_leg = make_leg(0, 4, 20)
    data_dir = write_tables(
        tmp_path,
        bronze_flights=[
            missed_connection_leg,
            *(make_leg(n, n + 1, n) for n in range(6)),
        ],
    )
    reach_df = QUERIES["disruption_reach"](spark, data_dir)
    assert values(reach_df, "hour(earliest_inbound_ts)", "fewest_legs") == list(
        enumerate([1, 2, 3, 1, 5, 6])
    )
