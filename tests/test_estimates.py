"""Compare approximate, sketch-based reports with exact results computed in plain Python."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from gatewind.queries import QUERIES
from gatewind.schemas import INPUT_TABLES
from tests.rows import at, flight, make_bronze_reading
from tests.support import write_tables


@pytest.fixture(scope="module")
def tables():
    rng, flights = random.Random(3), []
    for _ in range(30_000):
        scheduled = at("15:00", rng.choice([0, 0, 0, 1, 2, 9]))
        flights.append(
            flight(
                f"XA{rng.randrange(12_000)}",
                scheduled,
                loaded=scheduled,
                revised=scheduled
                + timedelta(minutes=int(rng.expovariate(1 / 300)) - 5),
                airport=rng.choice(["BOS"] * 9 + [""]),
                airline__iata=rng.choice(["XA"] * 8 + ["", None]),
                aircraft__reg=rng.choice([f"N{rng.randrange(3000)}", "", None]),
                status=rng.choice(["Ωk✈", "  ", "\t", "", None]),
            )
        )
    return {
        "bronze_flights": [*flights, flight(airport="DEN", airline__iata="XB")],
        "bronze_weather": [make_bronze_reading()],
    }


@pytest.fixture(scope="module")
def data_dir(spark, tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("estimates"), **tables)


def approx_count(distinct_values: set):
    return pytest.approx(len(distinct_values), rel=0.05)


def test_delay_percentiles_are_observed_values_within_rank_tolerance(
    spark, tables, data_dir
):
    delays = defaultdict(list)
    for row in tables["bronze_flights"]:
        scheduled = row["movement__scheduledtime__utc"]
        delay = (row["movement__revisedtime__utc"] or scheduled) - scheduled
        delays[row["airline__iata"]].append(delay // timedelta(minutes=1))

    report = QUERIES["approx_delay_percentiles"](spark, data_dir).collect()
    assert {row.airline_iata: row.row_count for row in report} == {
        code: len(airline_delays) for code, airline_delays in delays.items()
    }
    for airline, count, *estimates in report:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in delays[airline]
            assert (
                sum(delay < estimate for delay in delays[airline])
                <= (quantile + 0.002) * count + 1
            )
            assert (
                sum(delay <= estimate for delay in delays[airline])
                >= (quantile - 0.002) * count - 1
            )


def test_daily_sketches_roll_up_to_weekly_and_overall_counts(spark, tables, data_dir):
    groups = defaultdict(list)
    for row in tables["bronze_flights"]:
        day = row["movement__scheduledtime__utc"].date()
        period_starts = {
            "day": day,
            "week": day - timedelta(days=day.weekday()),
            "all": at("00:00").date(),
        }
        for period in period_starts.items():
            groups[row["departure_airport_iata"], *period].append(
                ((row["number"], day), row.get("aircraft__reg"))
            )

    report = QUERIES["approx_distinct_traffic"](spark, data_dir).collect()
    assert {row[:3]: row[3:] for row in report} == {
        group: (
            len(rows),
            approx_count({key for key, _ in rows}),
            approx_count({aircraft for _, aircraft in rows if aircraft}),
        )
        for group, rows in groups.items()
    }


def test_column_profiles_match_python_reference(spark, tables, data_dir):
    values_by_column = defaultdict(list)
    for table_name, rows in tables.items():
        for column in (
            column
            for column, data_type in INPUT_TABLES[table_name].items()
            if data_type == "string"
        ):
            for row in rows:
                values_by_column[table_name, row["loaded_at"].date(), column].append(
                    row.get(column)
                )

    def compute_profile(values):
        non_null_values = [value for value in values if value is not None]
        blank_count = sum(not value.strip(" ") for value in non_null_values)
        return (
            len(values),
            len(values) - len(non_null_values),
            blank_count,
            max(map(len, non_null_values), default=None),
            approx_count(set(non_null_values)),
        )

    report = QUERIES["bronze_column_profile"](spark, data_dir).collect()
    assert {row[:3]: row[3:] for row in report} == {
        key: compute_profile(values) for key, values in values_by_column.items()
    }
