"""Test queries on small synthetic datasets that cover boundary conditions, against hand-calculated results."""

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, timedelta
from typing import NamedTuple

import pytest

from gatewind.queries import QUERIES
from tests.rows import at, flight, make_bronze_reading
from tests.support import assert_same_rows, write_tables

FLIGHT_NUMBER_EXPR = "split(flight_key, '[|]')[1]"


class Example(NamedTuple):
    """A query test case: bronze input rows and the expected output after applying `where` and selecting `columns`."""

    columns: str
    expected: list[tuple]
    flights: Sequence[dict] = ()
    readings: Sequence[dict] = ()
    where: str = "true"


def leg(number, clock="15:00", delay=0, day=0, seen=None, **fields):
    """Build a flight snapshot delayed by `delay` minutes, loaded at `seen` that day or, by default, the day before."""
    scheduled_at = at(clock, day)
    loaded_at = at(seen, day) if seen else at("00:00", day - 1)
    return flight(
        number,
        scheduled_at,
        loaded_at,
        scheduled_at + timedelta(minutes=delay),
        **fields,
    )


def cancelled(number, clock="15:00", **fields):
    return leg(number, clock, delay=500, status="Canceled", **fields)


def make_reading_at(clock, day=0, airport="BOS", **fields):
    return make_bronze_reading(airport, at(clock, day), **fields)


def local(clock, offset_min):
    return {
        "movement__scheduledtime__local": {
            "instant": at(clock).replace(tzinfo=UTC),
            "offset_min": offset_min,
        }
    }


def make_aircraft_route_fields(registration, origin="BOS", destination="DEN"):
    return {
        "aircraft__reg": registration,
        "airport": origin,
        "movement__airport__iata": destination,
    }


STATUS_CHANGES = [
    leg("A", seen="06:00"),
    leg("A", seen="07:00", status="scheduled"),
    leg("A", seen="08:00:30", status="Delayed"),
    leg("A", seen="09:00"),
    leg("A", seen="09:30", status="Delayed"),
    leg("B", seen="06:00"),
    leg("B", seen="06:10", status="Cancelled"),
    leg("C", seen="06:00"),
]

EXAMPLES = {
    "delay_by_airport": Example(
        "*",
        [
            ("BOS", 5, 1, 2, 0.5, 16.0, 14.5, 32.5, 40),
            ("", 1, 1, 0, None, None, None, None, None),
        ],
        [
            leg("A", delay=-5),
            leg("B", delay=14),
            leg("C", delay=15),
            leg("D"),
            leg("D", delay=40, seen="09:00"),
        ]
        + [cancelled("E"), cancelled("F", airport=" "), leg(None, delay=99)],
    ),
    "worst_routes": Example(
        "route_rank, arrival_airport_iata, flights, delayed, delay_minutes",
        [(1, "RIC", 1, 1, 31), (2, "DEN", 3, 2, 30), (3, "JFK", 1, 1, 30)],
        [
            leg("A", delay=15),
            leg("B", delay=15),
            leg("C", delay=14),
            cancelled("D"),
            leg("E", delay=14, airline__iata="XB"),
        ]
        + [
            leg(code, delay=delay, movement__airport__iata=code)
            for code, delay in {"JFK": 30, "PHL": 30, "RIC": 31, "": 99}.items()
        ],
    ),
    "delay_by_local_hour": Example(
        "local_dow, local_hour, flights, delayed, mean_delay_min",
        [(6, 23, 2, 1, 5.0), (0, 0, 1, 0, 14.0), (1, 0, 1, 0, 0.0)],
        [
            leg("A", delay=15, **local("04:59", -300)),
            leg("B", delay=-5, **local("04:00", -300)),
        ]
        + [leg("C", delay=14, **local("05:00", -300)), leg("D", **local("18:15", 345))]
        + [
            leg("E", **local("05:00", None)),
            leg("F"),
            cancelled("G", **local("05:00", 0)),
        ],
    ),
    "punctuality_cube": Example(
        "total_level, airline_iata, flights, cancelled, delayed, mean_delay_min",
        [
            (level, *group)
            for level in (0, 1, 4, 5)
            for group in [(None, 2, 0, 1, 14.5), ("", 1, 1, 0, None)]
        ]
        + [(level, None, 3, 1, 1, 14.5) for level in (2, 3, 6, 7)],
        [
            leg("A", delay=15, airline__iata=None),
            leg("B", delay=14, airline__iata=None),
            cancelled("C", airline__iata=""),
        ],
    ),
    "cancellation_trend": Example(
        "day(sched_date), flights, cancelled, cancelled_share, prior_flights, prior_share, share_change",
        [
            (8, 2, 1, 0.5, 0, None, None),
            (15, 1, 0, 0.0, 2, 0.5, -0.5),
            (16, 1, 1, 1.0, 1, 0.0, 1.0),
        ],
        [
            leg("A", "00:00"),
            cancelled("B", "23:59"),
            leg("C", day=7),
            leg("D", day=8, status="CANCELLED"),
        ],
    ),
    "physical_departures": Example(
        f"{FLIGHT_NUMBER_EXPR}, aircraft_reg, dep_delay_min, listings, flight_numbers",
        [
            ("B", "N1", 7, 3, "A,B,C"),
            ("D", "N1", 0, 2, "D,E"),
            ("F", None, 0, 1, "F"),
            ("G", None, 0, 1, "G"),
        ],
        [
            leg("A", aircraft__reg=" n1"),
            leg("B", "15:00:59", 7, aircraft__reg="N1", codesharestatus="IsOperator"),
        ]
        + [leg("C", aircraft__reg="N1", codesharestatus="IsOperator")]
        + [leg(number, "15:01", aircraft__reg="N1") for number in "ED"]
        + [leg(number, aircraft__reg=" ") for number in "FG"],
    ),
    "knock_on_delay_chains": Example(
        f"{FLIGHT_NUMBER_EXPR}, split(root_flight_key, '[|]')[1], chain_position, chain_length, chain_delay_min",
        [
            ("A", "A", 1, 2, 35),
            ("B", "A", 2, 2, 35),
            ("C", "C", 1, 1, 30),
            ("D", "D", 1, 1, 40),
            ("F", "F", 1, 1, 50),
        ],
        [
            leg("A", "00:00", 15, **make_aircraft_route_fields("N1", "BOS", "DEN")),
            cancelled("X", "03:00", **make_aircraft_route_fields("N1", "DEN", "RIC")),
            leg("B", "06:00", 20, **make_aircraft_route_fields("N1", "DEN", "JFK")),
            leg("C", "12:01", 30, **make_aircraft_route_fields("N1", "JFK", "PHL")),
            leg("D", "13:00", 40, **make_aircraft_route_fields("N1", "RIC", "BOS")),
            leg("E", "14:00", 14, **make_aircraft_route_fields("N1", "BOS", "BOS")),
            leg("F", "15:00", 50, **make_aircraft_route_fields("N1", "BOS", "DEN")),
        ],
    ),
    "status_history": Example(
        "period_no, status_normalized, previous_status, valid_from, valid_to, snapshots",
        [
            (1, "scheduled", None, at("06:00"), at("08:00:30"), 2),
            (2, "delayed", "scheduled", at("08:00:30"), at("09:00"), 1),
            (3, "scheduled", "delayed", at("09:00"), at("09:30"), 1),
            (4, "delayed", "scheduled", at("09:30"), None, 1),
        ],
        STATUS_CHANGES,
        where=f"{FLIGHT_NUMBER_EXPR} = 'A'",
    ),
    "status_transitions": Example(
        "from_status, to_status, transitions, flights, transition_share, mean_minutes_before",
        [
            ("scheduled", "delayed", 2, 1, 2 / 3, (120.5 + 30) / 2),
            ("scheduled", "cancelled", 1, 1, 1 / 3, 10.0),
            ("delayed", "scheduled", 1, 1, 1.0, 59.5),
        ],
        STATUS_CHANGES,
    ),
    "delay_revisions": Example(
        f"{FLIGHT_NUMBER_EXPR}, * EXCEPT (flight_key)",
        [
            ("A", 4, 2, 0, 14, 15, at("12:00:59"), 180, True),
            ("B", 1, 0, 20, 20, 20, at("15:10"), -10, False),
            ("C", 1, 0, 14, 14, 14, None, None, False),
        ],
        [
            leg("A"),
            leg("A", delay=15, seen="12:00:59"),
            leg("A", delay=15, seen="13:00"),
            leg("A", delay=14, seen="14:00"),
        ]
        + [leg("B", delay=20, seen="15:10"), leg("C", delay=14)],
    ),
    "estimate_error_by_lead": Example(
        "* EXCEPT (airline_iata)",
        [(3, 1, -20.0, 20.0, 0.0), (2, 2, -0.5, 14.5, 0.5), (0, 1, 0.0, 0.0, 1.0)],
        [
            leg("A", delay=delay, seen=load_time)
            for load_time, delay in {
                "12:00": 0,
                "12:00:01": 5,
                "13:00": 34,
                "15:00": 20,
                "15:01": 9,
            }.items()
        ]
        + [
            leg("A", delay=20, seen="16:00", status="Departed"),
            leg("B", seen="12:00"),
            leg("B", delay=50, seen="16:00"),
        ],
    ),
    "board_as_of": Example(
        f"{FLIGHT_NUMBER_EXPR}, hour(board_at), dep_delay_min",
        [("A", 13, 0), ("A", 14, 5), ("A", 15, 9), ("B", 14, 500)],
        [
            leg("A"),
            leg("A", delay=5, seen="14:00"),
            leg("A", delay=9, seen="14:00:01"),
            leg("A", delay=99, seen="15:00:01"),
        ]
        + [cancelled("B", "14:59", seen="13:00:01")],
    ),
    "open_flights_with_weather": Example(
        f"{FLIGHT_NUMBER_EXPR}, is_overdue, origin_condition_main, dest_condition_main",
        [("A", True, "Rain", "Snow"), ("B", False, "Rain", None)],
        [
            leg("A", delay=9),
            leg("B", delay=10, status="?", movement__airport__iata=None),
            cancelled("C"),
        ]
        + [leg("D", seen="15:10", status="Departed")],
        [
            make_reading_at("01:00"),
            make_reading_at("02:00", weather_main="Rain"),
            make_reading_at("01:00", -90, "den ", weather_main="Snow"),
        ],
    ),
    "weather_impact_by_condition": Example(
        "*",
        [
            (False, None, 1, 0, 0.0, 0.0),
            (True, "Snow", 2, 1, 0.5, 1.0),
            (True, None, 1, 1, 1.0, 2.0),
        ],
        [
            leg("A", "14:59"),
            leg("B", "15:00", 15),
            leg("C", "15:59", 14),
            leg("D", "16:00", 30),
        ],
        [
            make_reading_at("12:00", weather_main="Snow"),
            make_reading_at("13:00", weather_main=None),
        ],
    ),
    "weather_impact_by_band": Example(
        "*",
        [
            (None, None, 1, 1.0, None, None),
            (0, 0, 1, 0.0, 0.0, 14.0),
            (5, 2000, 3, 1 / 3, 0.5, 5.0),
        ],
        [
            cancelled("A", "09:59"),
            leg("B", "10:00", 14),
            leg("C", "11:00", 15),
            leg("D", "11:00", -5),
            cancelled("E"),
        ],
        [
            make_reading_at("10:00", wind_speed=4.99, visibility=1999),
            make_reading_at("11:00", wind_speed=5, visibility=2000),
        ],
    ),
    "weather_delay_correlation": Example(
        "*",
        [
            ("BOS", "temp_c", 3, math.sqrt(3) / 2, 15.0),
            ("BOS", "wind_speed_mps", 3, None, None),
            ("BOS", "visibility_m", 2, None, 0.0),
        ],
        [leg("A", "10:00"), leg("B", "11:00"), leg("C", "12:00", 30), cancelled("D")],
        [
            make_reading_at("10:00", temp_c=0, visibility=10),
            make_reading_at("11:00", temp_c=1),
            make_reading_at("12:00", temp_c=2, visibility=None),
        ],
    ),
    "weather_daily_summary": Example(
        "day(obs_date), * EXCEPT (airport_iata, obs_date)",
        [
            (8, 3, -1.0, 1.5, 4.0, 9.0, 500.0, "Fog"),
            (9, 1, None, None, None, 3.0, 10000.0, None),
        ],
        readings=[
            make_reading_at("00:00", temp_c=99),
            make_reading_at(
                "00:00", loaded=at("09:00"), temp_c=-1, weather_main="Rain"
            ),
            *[make_reading_at("12:00", temp_c=4, wind_speed=9, weather_main="Snow")]
            * 2,
            make_reading_at(
                "23:59:59", temp_c=None, visibility=500, weather_main="Fog"
            ),
            make_reading_at("00:00", 1, temp_c=None, weather_main=None),
        ],
    ),
    "bad_weather_spells": Example(
        "* EXCEPT (airport_iata)",
        [
            (at("00:00"), at("07:00"), 2, 3, 1, 1),
            (at("08:00"), at("14:00"), 1, 0, 0, 0),
            (at("14:00:01"), at("20:00:01"), 1, 0, 0, 0),
        ],
        [
            leg("A", "00:00", 15),
            leg("B", "06:59", 14),
            cancelled("C", "03:00"),
            leg("D", "07:00"),
            leg("E", "14:00"),
        ],
        [
            make_reading_at("00:00", wind_speed=12),
            make_reading_at("06:00", visibility=1499),
            make_reading_at(
                "07:00", wind_speed=11.99, visibility=1500, weather_main="snow"
            ),
            make_reading_at("08:00", weather_main="Snow"),
            make_reading_at("14:00:01", weather_main="Fog"),
        ],
    ),
    "airport_hourly_series": Example(
        "day(hour_start), hour(hour_start), temp_c, flights, cancelled, delayed",
        [
            (8, 23, 1.0, 0, 0, 0),
            (9, 12, 50.0, 0, 0, 0),
            (11, 15, None, 3, 1, 1),
            (11, 16, None, 1, 0, 0),
        ]
        + [(9, hour, 3.0 + 2 * hour, 0, 0, 0) for hour in range(5)],
        [
            leg("A", "15:00", 15, 3),
            leg("B", "15:59", 14, 3),
            cancelled("C", day=3),
            leg("D", "16:00", day=3),
            leg("E", airport=""),
        ],
        [
            make_reading_at("16:29:59", temp_c=9),
            make_reading_at("22:30", temp_c=0),
            make_reading_at("01:00", 1, temp_c=None),
        ]
        + [
            make_reading_at("04:30", 1, temp_c=12),
            make_reading_at("12:00", 1, temp_c=50),
        ],
        where="temp_c IS NOT NULL OR flights > 0",
    ),
    "weather_known_at_cutoff": Example(
        f"{FLIGHT_NUMBER_EXPR}, wx_obs_ts_utc, temp_c, differs_from_gold",
        [
            ("A", None, None, False),
            ("B", at("10:00"), 1.0, True),
            ("C", at("11:00"), 2.0, True),
            ("D", at("11:00"), None, False),
        ],
        [leg("A", "12:59"), leg("B", "14:59"), leg("C", "15:00"), leg("D", "16:00")],
        [
            make_reading_at("10:00"),
            make_reading_at("11:00", loaded=at("12:00"), temp_c=2),
            make_reading_at("11:00", loaded=at("13:00"), temp_c=None),
        ],
    ),
    "weather_trend_features": Example(
        f"{FLIGHT_NUMBER_EXPR}, * EXCEPT (flight_key, cutoff_ts_utc)",
        [
            ("A", 3, 3.0, 8.0, 700.0, -10.0),
            ("B", 1, 99.0, 50.0, 10000.0, None),
            ("C", 0, None, None, None, None),
        ],
        [leg("A", "15:00"), leg("B", "09:00"), leg("C", "08:59")],
        [
            make_reading_at("06:00", temp_c=99, wind_speed=50),
            make_reading_at("06:00:01", temp_c=2, pressure=1010, wind_speed=8),
            make_reading_at("09:00", temp_c=None, pressure=1000, loaded=at("09:00", 5)),
            make_reading_at("12:00", temp_c=4, pressure=None, visibility=700),
            make_reading_at("12:00:01", temp_c=99, visibility=0),
        ],
    ),
    # A's label window closes at 12:00, which is C's cutoff and exactly one week before E's cutoff.
    "recent_delay_features": Example(
        f"{FLIGHT_NUMBER_EXPR}, * EXCEPT (flight_key, cutoff_ts_utc)",
        [
            ("A", 0, None, 0, None),
            ("B", 0, None, 0, None),
            ("C", 1, 1.0, 0, None),
            ("D", 3, 1 / 3, 2, 0.5),
            ("E", 2, 0.0, 1, 0.0),
        ],
        [
            leg("A", "06:00", 15),
            leg("B", "14:59"),
            leg("C", airline__iata=None),
            leg("D", "14:59", day=7),
            leg("E", day=7),
        ],
    ),
    "congestion_features": Example(
        "nearby_flights, nearby_delayed",
        [(3, 1)],
        [
            leg("A", delay=60),
            leg("B", "14:30", 15),
            leg("C", "15:30:59", 14),
            leg("D", "14:29:59"),
            leg("E", "15:31"),
        ]
        + [
            leg("F", seen="12:00"),
            leg("G", seen="12:00:01"),
            leg("F", delay=90, seen="12:00:01"),
            cancelled("H"),
        ]
        + [cancelled("B", "14:30", seen="12:00:01"), leg("I", airport="JFK")],
        where=f"{FLIGHT_NUMBER_EXPR} = 'A'",
    ),
    "inbound_aircraft_features": Example(
        "aircraft_reg, split(inbound_flight_key, '[|]')[1], inbound_status, inbound_delay_min",
        [
            ("N1", "B", "scheduled", 25),
            ("N2", None, None, None),
            ("N3", "F", "cancelled", 500),
        ],
        [leg(f"A{n}", aircraft__reg=f"n{n}") for n in (1, 2, 3)]
        + [
            leg("B", "03:00", 25, seen="12:00", aircraft__reg="N1"),
            leg("B", "03:00", 99, seen="12:00:01", aircraft__reg="N1"),
        ]
        + [
            leg("C", "02:59:59", aircraft__reg="N2"),
            leg("D", "15:00", aircraft__reg="N2"),
        ]
        + [
            leg("E", "10:00", aircraft__reg="N3"),
            cancelled("F", "14:59", aircraft__reg="N3"),
            leg("G", "14:59", aircraft__reg="N3"),
        ],
        where=f"{FLIGHT_NUMBER_EXPR} LIKE 'A_'",
    ),
    "departure_facts": Example(
        f"{FLIGHT_NUMBER_EXPR}, is_cancelled, is_delayed, origin_obs_ts_utc, origin_temp_c, dest_temp_c",
        [
            ("A", False, False, at("01:00", -50), 1.0, None),
            ("B", False, True, at("15:00"), None, 7.0),
            ("C", True, False, None, None, 7.0),
        ],
        [leg("A", "14:59", 14), leg("B", "15:00", 15), cancelled("C", airport="JFK")],
        [
            make_reading_at("01:00", -50),
            make_reading_at("15:00", temp_c=None, loaded=at("15:00", 9)),
            make_reading_at("15:00", airport="DEN", temp_c=7),
        ],
    ),
    "training_rows_by_lead": Example(
        f"{FLIGHT_NUMBER_EXPR}, lead_min, delay_so_far_min, temp_c, is_delayed_15",
        [
            ("A", 360, 1, None, 1),
            ("A", 180, 2, 5.0, 1),
            ("A", 60, 3, 6.0, 1),
            ("B", 60, 0, 6.0, 0),
        ],
        [
            leg("A", delay=delay, seen=load_time)
            for load_time, delay in {
                "09:00": 1,
                "12:00": 2,
                "14:00": 3,
                "14:00:01": 4,
                "21:00": 15,
            }.items()
        ]
        + [
            leg("B", seen="12:00:01"),
            leg("B", delay=15, seen="21:00:01"),
            leg("C", seen="14:00:01"),
        ],
        [make_reading_at("12:00", temp_c=5), make_reading_at("12:00:01", temp_c=6)],
    ),
    "training_rows_audit": Example(
        "*",
        [("BOS", 5, 1, 1, 2, 1, 1, 1)],
        [
            leg("A", seen="21:00"),
            leg("B", "10:00", 14),
            leg("C", "14:00", 15),
            leg("D", "15:00"),
            leg("E", "15:01", status="Canceled"),
        ],
        [make_reading_at("11:00", loaded=at("12:01"))],
    ),
    "dataset_preview": Example(
        "row_position, airport_iata, hour(obs_ts_utc)",
        [(1, "ZZZ", 1), (2, "", 2), (3, "BOS", 2), (4, "Z", 2), (5, "É", 2)],
        readings=[
            make_reading_at("02:00", airport=code)
            for code in ("é", "bos", "BOS", "z", " ", None)
        ]
        + [
            make_reading_at("01:00", airport="ZZZ"),
            make_reading_at("03:00", airport="AAA"),
        ],
    ),
    "load_latency": Example(
        "table_name, day(load_date), * EXCEPT (table_name, load_date)",
        [
            ("bronze_weather", 8, 4, 2, 1, 2250.125, 4500.5, 1),
            ("bronze_flights", 9, 2, 1, 1, None, None, 0),
        ],
        [leg("A", day=1, seen="00:00", window_start_utc=None)] * 2,
        [
            make_reading_at(obs_time, loaded=at("10:00"))
            for obs_time in ("08:45", "08:44:59.5", "10:01")
        ]
        + [make_reading_at("23:58", loaded=at("23:59"), source_file=None)],
    ),
    "poll_gaps": Example(
        "*",
        [
            ("weather", "BOS", at("06:00"), at("12:00:59"), 360),
            ("departures", "BOS", at("23:00"), at("06:00", 1), 420),
        ],
        [
            leg("A", seen="17:00"),
            leg("A", seen="23:00"),
            leg("B", seen="23:00"),
            leg("A", day=1, seen="06:00"),
        ],
        [
            make_reading_at("00:00"),
            make_reading_at("06:00"),
            make_reading_at("12:00:59"),
            make_reading_at("00:00", airport=""),
            make_reading_at("20:00", airport=""),
        ],
    ),
    "not_null_violations": Example(
        "table_name, column_name, row_hash",
        [
            ("bronze_flights", "number", "01"),
            ("bronze_flights", "departure_airport_iata", "01"),
        ]
        + [("bronze_weather", "airport_code", None)] * 2,
        [leg(None, airport=None), leg(" ", airport="")],
        [make_reading_at("01:00", airport=None, row_hash=None)] * 2
        + [make_reading_at("01:00", temp_c=None)],
    ),
    "duplicate_key_violations": Example(
        "entity, row_count, hash_count, file_count",
        [("BOS|A1|202603081500", 3, 2, 1), (None, 2, 1, 1), ("BOS", 2, 1, 2)],
        [
            leg("A1"),
            leg("a 1", row_hash=b"\x02"),
            leg("A1", row_hash=None, source_file=None),
            leg("A1", seen="06:00"),
        ]
        + [leg(None), leg(None, "16:00")],
        [
            make_reading_at("01:00"),
            make_reading_at("01:00", airport=" bos", loaded=at("09:00")),
            make_reading_at("01:00:01"),
        ],
    ),
    "source_file_reconciliation": Example(
        "* EXCEPT (table_name)",
        [
            ("a", 4, 1, 2, 1, 0, 1),
            (None, 2, 0, 0, 2, 2, 1),
            ("v", 2, 1, 1, 0, 0, 0),
            ("w", 2, 0, 0, 2, 1, 2),
        ],
        [leg("A", source_file="a")] * 2
        + [leg("B", source_file="a"), flight("C", None, source_file="a")]
        + [leg("B", source_file=None), leg("A", seen="12:00:01", source_file=None)],
        [
            make_reading_at("12:00", source_file="v"),
            make_reading_at("12:00", airport=None, source_file="v"),
        ]
        + [
            make_reading_at("12:00", source_file="w"),
            make_reading_at("12:00:01", source_file="w"),
        ],
    ),
    # The latest load, on the 15th, sets the split boundary at the start of the 8th. E falls between the two splits.
    "model_input_drift": Example(
        "day(cutoff_date), * EXCEPT (cutoff_date)",
        [
            (8, "delay_so_far_min", 4, 0, 2, 0, 0.75),
            (8, "airline_iata", 4, 1, 2, 0, 0.5),
            (8, "temp_c", 4, 4, 2, 0, None),
        ],
        [
            leg("A", "18:00", 0, -1),
            leg("B", "18:00", 1, -1),
            leg("C", "18:00", 2, -1, airline__iata="XB"),
        ]
        + [
            leg("D", "18:00", 9, -1, airline__iata=None),
            leg("E", "18:01", day=-1),
            leg("F", "03:00", 5),
        ]
        + [leg("G", "02:59", 9, 1, airline__iata=""), leg("H", day=7, seen="15:00")],
        [make_reading_at("00:00")],
        where="feature_name IN ('delay_so_far_min', 'airline_iata', 'temp_c')",
    ),
    "stream_weather_windows": Example(
        "hour(window_start), hour(window_end), min_temp_c, max_wind_speed_mps, last_obs_ts_utc",
        [(7, 10, -5.0, 3.0, at("09:59:59")), (10, 13, None, 9.0, at("10:00"))]
        + [(start, start + 3, -5.0, 9.0, at("10:00")) for start in (8, 9)],
        readings=[
            make_reading_at("09:59:59", temp_c=-5),
            make_reading_at("09:59:59", loaded=at("20:00")),
            make_reading_at("10:00", temp_c=None, wind_speed=9),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Yield futures for the selected examples by name. Small queries leave most cores idle, so run them in parallel."""

    def run_example(name, data_dir):
        example = EXAMPLES[name]
        result_df = QUERIES[name](
            spark,
            write_tables(
                data_dir,
                bronze_flights=example.flights,
                bronze_weather=example.readings,
            ),
        )
        return spark.sql(
            f"SELECT {example.columns} FROM {{rows}} WHERE {example.where}",
            rows=result_df,
        ).collect()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)
