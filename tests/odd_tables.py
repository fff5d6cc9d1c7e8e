"""Generate small input tables of schema-valid edge cases. All rows, including malformed values, are synthetic.

Values have low cardinality, so ties, boundary values and duplicate keys are common. The data is skewed: one flight
accounts for a third of the flight rows, and one airport for most of the flights.
"""

import random
from datetime import UTC, datetime, timedelta

from tests import rows
from tests.rows import BASE_DATE

_CODES = ["BOS"] * 8 + [
    "JFK",
    "JFK",
    "PHL",
    "RIC",
    "DEN",
    "NAN",
    "ZZZ",
    "",
    "  ",
    "\tBOS",
]
_STATUSES = [
    "Expected",
    " scheduled ",
    "DELAYED",
    "Departed",
    "Arrived",
    "Canceled",
    "cancelled",
    "gate  closed",
    None,
]
_DELAYS_S = [None, 0, -300, 14 * 60, 14 * 60 + 1, 15 * 60, 40 * 60, 200 * 60]
_LOAD_OFFSETS_MIN = [
    -900,
    -361,
    -360,
    -181,
    -180,
    -180,
    -179,
    -60,
    0,
    120,
    360,
    361,
    4000,
]
_TIME_FORMATS = [
    "%Y-%m-%d %H:%MZ",
    "%Y-%m-%dT%H:%M:%S",
    " %Y-%m-%d %H:%M:%S.1234567-05:00 ",
    "%Y-%m-%d %H:%M+05:45",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2026",
    "2026-02-30 10:00",
    "2026-03-08 24:00",
    "2026-03-08 10:00+19:00",
    "soon",
]
_NUMERIC_STRINGS = [
    "1013.0",
    "-1.005",
    " 1e1 ",
    "+.5",
    "99.995",
    "10000",
    "1e400",
    "NaN",
    "n/a",
    "",
    None,
]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"departures": [{"number"',
    "[]",
    "7",
    "null",
    "{} x",
]
_MALFORMED_DEPARTURE_BODIES = [
    "{}",
    '{"Departures": [{}]}',
    '{"departures": null}',
    '{"departures": {}}',
    [],
    [1],
    [{}, None],
]


def build(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    flights = _generate_bronze_flights(rng)
    readings = _generate_bronze_weather(rng)
    return {
        "airports": rows.AIRPORTS,
        "bronze_flights": flights,
        "bronze_weather": readings,
        "landed_flights": [
            _generate_landed_flight(rng, rng.choice(flights)) for _ in range(250)
        ],
        "landed_weather": [
            _generate_landed_reading(rng, rng.choice(readings)) for _ in range(200)
        ],
        "departure_responses": _generate_departure_responses(rng),
        "weather_responses": _generate_weather_responses(rng),
        "stage_files": _generate_stage_files(rng),
    }


def _sample_with_edge_cases(
    rng: random.Random, default: object, *edge_cases: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _random_timestamp(rng: random.Random, step_min: int = 30) -> datetime:
    day = _sample_with_edge_cases(rng, 0, -8, -7, -1, 1, 7)
    return BASE_DATE + timedelta(
        days=day,
        minutes=rng.randrange(0, 1440, step_min) + _sample_with_edge_cases(rng, 0, 1),
    )


def _random_lineage(rng: random.Random) -> dict:
    return {
        "row_hash": rng.choice([b"\x01", b"\xf0", None]),
        "source_file": rng.choice(["f1", "f2", "é", None]),
    }


def _generate_bronze_flights(rng: random.Random) -> list[dict]:
    schedule = [
        (
            f"XA {number}",
            rng.choice(_CODES),
            rng.choice(_CODES),
            _random_timestamp(rng),
            f"N{rng.randrange(4)}",
        )
        for number in range(160)
    ]
    records = []
    for number, airport, destination, scheduled_minute, aircraft in (
        schedule * 6 + schedule[:1] * 480
    ):
        scheduled = scheduled_minute + timedelta(
            seconds=_sample_with_edge_cases(rng, 0, 59, 0.000001)
        )
        delay = rng.choice(_DELAYS_S)
        loaded_at = scheduled_minute + timedelta(
            minutes=rng.choice(_LOAD_OFFSETS_MIN),
            seconds=_sample_with_edge_cases(rng, 0, 30, 59),
        )
        scheduled_local = {
            "instant": scheduled.replace(tzinfo=UTC),
            "offset_min": rng.choice([-300, 345, None]),
        }
        records.append(
            rows.flight(
                _sample_with_edge_cases(
                    rng, number, number.lower(), f" {number} ", None
                ),
                _sample_with_edge_cases(rng, scheduled, scheduled, None),
                loaded_at,
                None if delay is None else scheduled + timedelta(seconds=delay),
                _sample_with_edge_cases(
                    rng, airport, airport.lower(), f" {airport} ", None
                ),
                status=rng.choice(_STATUSES),
                codesharestatus=rng.choice(["IsOperator", "IsCodeshared", None]),
                movement__airport__iata=_sample_with_edge_cases(
                    rng, destination, "den", None
                ),
                movement__scheduledtime__local=_sample_with_edge_cases(
                    rng, scheduled_local, None
                ),
                movement__quality=rng.choice(
                    [["Basic", "Live"], [], [None, 'a"b'], None]
                ),
                aircraft__reg=_sample_with_edge_cases(rng, aircraft, " n1 ", "", None),
                airline__iata=_sample_with_edge_cases(rng, "XA", "xb", "", None),
                airline__name=_sample_with_edge_cases(
                    rng,
                    "Xa Air",
                    ' "Quoted", Ltd\\ ',
                    "two\r\nlines",
                    "Ωmega",
                    "",
                    None,
                ),
                window_start_utc=_sample_with_edge_cases(
                    rng,
                    loaded_at - timedelta(minutes=rng.choice([-1, 5, 75, 76])),
                    None,
                ),
                **_random_lineage(rng),
            )
        )
    return rng.sample(records, len(records)) + records[:20]


def _generate_bronze_weather(rng: random.Random) -> list[dict]:
    records = []
    for _ in range(260):
        airport = rng.choice(_CODES[4:])
        observed = _random_timestamp(rng, 90)
        records.append(
            rows.make_bronze_reading(
                _sample_with_edge_cases(
                    rng, airport, airport.lower(), f" {airport}", None
                ),
                _sample_with_edge_cases(
                    rng, observed, observed + timedelta(microseconds=1), None
                ),
                observed + timedelta(minutes=rng.choice([-5, 0, 0, 30, 3000])),
                temp_c=rng.choice([-1.5, 0, 1.5, None]),
                pressure=rng.choice([990, 1013, None]),
                wind_speed=rng.choice([0, 5, 11.99, 12, None]),
                visibility=rng.choice([1499, 1500, 2000, 10000, None]),
                weather_main=rng.choice(["Clear", "Rain", "Snow", "snow", "", None]),
                **_random_lineage(rng),
            )
        )
    return records + records[:10]


def _random_timestamp_string(
    rng: random.Random, timestamp: datetime | None
) -> str | None:
    return _sample_with_edge_cases(
        rng,
        timestamp and timestamp.strftime(rng.choice(_TIME_FORMATS)),
        *_INVALID_TIMESTAMPS,
    )


def _random_landing_metadata(rng: random.Random) -> dict:
    return {
        "source_file": rng.choice(["f1", "g1", "g2", f"h{rng.randrange(30)}"]),
        "landed_at": _random_timestamp(rng),
    }


def _generate_landed_flight(rng: random.Random, bronze_row: dict) -> dict:
    scheduled = _sample_with_edge_cases(
        rng, bronze_row["movement__scheduledtime__utc"], _random_timestamp(rng)
    )
    return rows.make_landed_flight(
        **_random_landing_metadata(rng),
        number=bronze_row["number"],
        status=rng.choice(_STATUSES),
        departure_airport_iata=bronze_row["departure_airport_iata"],
        movement__airport__iata=rng.choice(_CODES),
        iscargo=_sample_with_edge_cases(
            rng, "false", " YES ", "t", "0", "maybe", "", None
        ),
        schema_version=_sample_with_edge_cases(
            rng, "1.0", "1.5", "-2.5", "9223372036854775808", "v2", "", None
        ),
        sched_dep_date=_random_timestamp_string(rng, scheduled),
        window_start_utc=_random_timestamp_string(rng, _random_timestamp(rng)),
        movement__scheduledtime__utc=_random_timestamp_string(rng, scheduled),
        movement__scheduledtime__local=_random_timestamp_string(rng, scheduled),
        movement__revisedtime__utc=_random_timestamp_string(
            rng, scheduled and scheduled + timedelta(minutes=15)
        ),
        movement__quality=bronze_row["movement__quality"],
    )


def _generate_landed_reading(rng: random.Random, bronze_row: dict) -> dict:
    return rows.make_landed_reading(
        **_random_landing_metadata(rng),
        airport_code=bronze_row["airport_code"],
        obs_ts_utc=_random_timestamp_string(
            rng, rng.choice([bronze_row["obs_ts_utc"], _random_timestamp(rng)])
        ),
        **{
            name: _sample_with_edge_cases(rng, "7", *_NUMERIC_STRINGS)
            for name in ("lat", "temp_c", "pressure", "wind_speed", "city_id")
        },
    )


def _generate_departure_responses(rng: random.Random) -> list[dict]:
    def generate_entry() -> dict:
        hour = rng.randrange(24)
        scheduled = BASE_DATE + timedelta(hours=hour)
        revised = scheduled + timedelta(minutes=hour)
        return rows.make_departure_entry(
            _sample_with_edge_cases(rng, f"XA {hour}", hour, None),
            scheduled,
            revised,
            _CODES[hour % 18],
        )

    bodies = [[generate_entry() for _ in range(6)] for _ in range(30)] + [
        [{}],
        *_MALFORMED_BODIES,
        *_MALFORMED_DEPARTURE_BODIES,
    ]
    return [
        rows.board(response_id, body, _random_timestamp(rng, 180), rng.choice(_CODES))
        for response_id, body in enumerate(bodies)
    ]


def _generate_weather_responses(rng: random.Random) -> list[dict]:
    def generate_body() -> dict:
        return {
            "main": _sample_with_edge_cases(
                rng,
                {"temp": rng.choice([-1.005, 2, "3.5", "warm", None])},
                None,
                "gone",
            ),
            "wind": {"speed": _sample_with_edge_cases(rng, 4.5, 120)},
            "weather": _sample_with_edge_cases(
                rng,
                [{"main": "Rain", "description": "wet"}, {"main": "Fog"}],
                [],
                {"main": "Fog"},
            ),
        }

    return [
        rows.make_weather_response(
            response_id,
            body,
            _random_timestamp(rng, 180) + timedelta(seconds=response_id),
            airport_code=_sample_with_edge_cases(rng, rng.choice(_CODES), None),
            lat=_sample_with_edge_cases(rng, 42.4, None, float("nan")),
        )
        for response_id, body in enumerate(
            [generate_body() for _ in range(50)] + _MALFORMED_BODIES
        )
    ]


def _generate_stage_files(rng: random.Random) -> list[dict]:
    partition_dirs = [
        "dt=2026-03-08/hr=02/min=30/",
        "dt=2026-02-30/hr=24/min=60/",
        "DT=2026-03-08/hr=7/",
        "",
    ]
    paths = [
        f"{rng.choice(partition_dirs)}{i}{rng.choice(['.parquet', '.a.CSV', ''])}"
        for i in range(60)
    ]
    parents = paths + [None] * 6 + ["absent"] * 3
    feeds = ["departures", "airports", "weather"]
    return [
        rows.make_stage_file(
            path,
            bytes(rng.randrange(3)),
            rng.choice(feeds),
            _random_timestamp(rng),
            rng.choice(parents),
        )
        for path in paths
    ]
