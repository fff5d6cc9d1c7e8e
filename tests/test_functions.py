"""Test column expressions against expected values or a plain Python reference."""

import hashlib
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct, when

from gatewind.functions import geo, parsing, text, times
from tests.rows import at
from tests.support import create_df


def evaluate_column_function(spark, function, inputs, data_type="string") -> dict:
    df = create_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(df.select("value", function(col("value"))).collect())


def test_parse_utc_time_ignores_offset_and_rejects_invalid_input(spark):
    cases = {
        "2026-03-08 02:30Z": at("02:30"),
        "2026-03-08T14:30:05": at("14:30:05"),
        " 2026-03-08 14:30:05.1234569-05:00 ": at("14:30:05.123456"),
        "2026-03-08 14:30+18:00": at("14:30"),
        "2026-03-08": at("00:00"),
    }
    invalid_inputs = [
        "2026",
        "2026-3-8",
        "2026-02-30",
        "2026-03-08Z",
        "2026-03-08 24:00",
        "2026-03-08 14",
        "nope",
        "",
        None,
    ]
    cases |= dict.fromkeys(
        [
            *invalid_inputs,
            "2026-03-08 14:30+18:01",
            "2026-03-08 14:30:60",
            "2026-03-08\n",
            "\t2026-03-08",
        ]
    )
    assert evaluate_column_function(spark, parsing.parse_utc_time, cases) == cases


def test_parse_local_time_converts_to_utc_and_preserves_offset(spark):
    def parse_time_and_offset(value):
        parsed = parsing.parse_local_time(value)
        return when(
            parsed.isNotNull(),
            struct(times.to_utc_ntz(parsed["instant"]), parsed["offset_min"]),
        )

    cases = {
        "2026-03-08 09:30-05:00": (at("14:30"), -300),
        "2026-03-08 02:30:10+05:45 ": (at("20:45:10", -1), 345),
        "2026-03-08 09:30-00:30": (at("10:00"), -30),
        "2026-03-08 02:30": (at("02:30"), 0),
        "2026-03-08": (at("00:00"), 0),
        "2026-02-30 09:30-05:00": None,
        None: None,
    }
    assert evaluate_column_function(spark, parse_time_and_offset, cases) == cases


def test_parse_date_ignores_timezone(spark):
    cases = {
        "2026-03-08 23:30-05:00": date(2026, 3, 8),
        "2026-03-08": date(2026, 3, 8),
        "08/03/2026": None,
    }
    assert evaluate_column_function(spark, parsing.parse_date, cases) == cases


def test_parse_flag(spark):
    cases = {
        " YES ": True,
        "t": True,
        "1": True,
        "N": False,
        "False": False,
        "on": None,
        "1.0": None,
        "": None,
    }
    assert evaluate_column_function(spark, parsing.parse_flag, cases) == cases


def test_parse_bigint_rounds_half_away_from_zero(spark):
    cases = {
        "1.0": 1,
        "1.5": 2,
        "-2.5": -3,
        " 1e2 ": 100,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "v2": None,
    }
    assert evaluate_column_function(spark, parsing.parse_bigint, cases) == cases


def test_parse_decimal_rounds_exactly_and_rejects_overflow_or_invalid_input(spark):
    cases = {
        "-1.005": Decimal("-1.01"),
        "99.994": Decimal("99.99"),
        "+.5": Decimal("0.5"),
        "5.": 5,
    }
    cases |= dict.fromkeys(["1e-999", "1e-99999999999", "0e99", "0e99999999999"], 0)
    cases |= dict.fromkeys(
        ["99.995", "1e99999999999", "NaN", "1,5", "0x1", "\t1", ".", ""]
    )
    assert (
        evaluate_column_function(
            spark, lambda value: parsing.parse_decimal(value, "decimal(4,2)"), cases
        )
        == cases
    )


def test_parse_double_accepts_only_finite_numbers(spark):
    cases = {
        " -7.25e1 ": -72.5,
        "1e400": None,
        "Infinity": None,
        "NaN": None,
        "1d": None,
    }
    assert evaluate_column_function(spark, parsing.parse_double, cases) == cases


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.normalize_code,
            {" bos ": "BOS", "\tbos": "\tBOS", "  ": "", "åäö": "ÅÄÖ", None: None},
        ),
        (text.normalize_registration, {" n1 ": "N1", "  ": None}),
        (
            text.clean_flight_number,
            {" xa 12 3 ": "XA123", "xa\t1": "XA\t1", None: None},
        ),
        (
            text.title_status,
            {
                " gate-closed ": "Gate-closed",
                "GATE  CLOSED": "Gate  Closed",
                "a\tb": "A\tb",
            },
        ),
        (
            text.normalize_status,
            {
                " Canceled ": "cancelled",
                "Expected": "scheduled",
                "Gone": "other",
                None: "other",
            },
        ),
        (text.has_text, {" x": True, " \t ": False, "": False, None: None}),
    ],
)
def test_text_normalization(spark, function, cases):
    assert evaluate_column_function(spark, function, cases) == cases


def test_flight_key_is_null_if_any_component_is_null(spark):
    cases = {"XA1": "BOS|XA1|202603080230", "": "BOS||202603080230", None: None}
    scheduled = times.time_literal(at("02:30:59"))
    assert (
        evaluate_column_function(
            spark, lambda number: text.flight_key(lit("BOS"), number, scheduled), cases
        )
        == cases
    )


def test_identity_hash_treats_null_as_empty_string(spark):
    cases = {
        value: hashlib.sha256(f"é|{value or ''}".encode()).digest()
        for value in ("a", "", None)
    }
    assert (
        evaluate_column_function(
            spark, lambda value: text.identity_hash(lit("é"), value), cases
        )
        == cases
    )


def test_delay_counts_minute_boundaries(spark):
    cases = {
        at("10:15"): 15,
        at("10:14:59.999999"): 14,
        at("10:00"): 0,
        at("09:59:59"): -1,
    }
    scheduled = times.time_literal(at("10:00:59"))
    assert (
        evaluate_column_function(
            spark,
            lambda departure_ts: times.minutes_between(scheduled, departure_ts),
            cases,
            "timestamp_ntz",
        )
        == cases
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@example(
    moments=[
        at("02:30"),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime.min,
        datetime.max,
    ]
)
@given(moments=st.lists(st.datetimes(), min_size=50, max_size=50))
def test_time_functions_match_python_datetime(spark, moments):
    def derive_time_fields(ts_col):
        return struct(
            times.floor_time(ts_col, times.HOUR),
            times.weekday_from_sunday(ts_col),
            times.format_iso_seconds(ts_col),
            times.millisecond_text(ts_col),
            times.to_utc_ntz(times.from_utc_ntz(ts_col)),
        )

    assert evaluate_column_function(
        spark, derive_time_fields, moments, "timestamp_ntz"
    ) == {
        ts: (
            ts.replace(minute=0, second=0, microsecond=0),
            ts.isoweekday() % 7,
            ts.isoformat("T", "seconds") + "Z",
            ts.isoformat(" ", "milliseconds"),
            ts,
        )
        for ts in moments
    }


def test_naive_utc_converts_timezone_aware_datetime():
    assert times.naive_utc(
        at("23:30").replace(tzinfo=timezone(timedelta(hours=-5)))
    ) == at("04:30", 1)


def test_haversine_handles_antimeridian_crossing(spark):
    def distance_from_179_east(lon):
        return geo.haversine_km(lit(0), lit(179), lit(0), lon)

    cases = {179.0: 0, -179.0: 222.39, -1.0: 20015.09}
    assert evaluate_column_function(
        spark, distance_from_179_east, cases, "double"
    ) == pytest.approx(cases, abs=0.01)
