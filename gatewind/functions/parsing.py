"""Parsers for raw provider strings. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    left,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    right,
    rtrim,
    struct,
    trim,
    when,
)

from gatewind.functions.times import MINUTE, from_utc_ntz, periods_between
from gatewind.schemas import ZONED_TIME

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
# Captures the timestamp without its UTC offset. An offset may follow a time of day, but not a bare date.
_TIMESTAMP_PATTERN = (
    rf"^ *({_DATE_PATTERN}(?:{_TIME_PATTERN}|(?= *\z)))(?:{_UTC_OFFSET_PATTERN})? *\z"
)

_MANTISSA_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMERIC_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE][+-]?\d++)? *\z"
# A decimal cast cannot handle extreme exponents. Such a value overflows unless it is zero or rounds to zero.
_CASTABLE_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})? *\z"
_ZERO_OR_UNDERFLOW_PATTERN = rf"(?:^ *[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++|{_MANTISSA_PATTERN}[eE]-0*+\d{{5,}}) *\z"


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO-style string as `timestamp_ntz`, truncated to microseconds. Any offset is dropped, not applied.

    Unlike a plain cast, this accepts timestamps without seconds, such as `2026-01-05 14:30Z`, and
    rejects a bare year.
    """
    return nullif(regexp_extract(text, _TIMESTAMP_PATTERN, 1), lit("")).try_cast(
        "timestamp_ntz"
    )


def parse_date(text: Column) -> Column:
    """Parse the date part of an ISO-style string."""
    return parse_utc_time(text).cast("date")


def parse_local_time(text: Column) -> Column:
    """Parse an ISO-style string into a struct of `instant` and `offset_min` from UTC. The offset defaults to 0."""
    local_ts = parse_utc_time(text)
    utc_ts = local_ts - _offset_minutes(text) * lit(MINUTE)
    fields = {
        "instant": from_utc_ntz(utc_ts),
        "offset_min": periods_between(utc_ts, local_ts, MINUTE).cast("int"),
    }
    # Both fields are null for invalid input. Unlike a CASE, this form lets Spark parse the string only once.
    all_null_struct = expr(
        "struct(timestamp(NULL) AS instant, int(NULL) AS offset_min)"
    )
    return nullif(
        struct(*(value.alias(name) for name, value in fields.items())), all_null_struct
    )


def _offset_minutes(text: Column) -> Column:
    suffix = right(rtrim(text), lit(len("+HH:mm")))
    is_offset = left(suffix, lit(1)).isin("+", "-") & text.contains(":")
    hhmm = when(is_offset, replace(suffix, lit(":")).try_cast("int")).otherwise(0)
    return (hhmm / 100).cast("int") * 60 + hhmm % 100


def parse_flag(text: Column) -> Column:
    """Parse one of `TRUE_VALUES` or `FALSE_VALUES` as a boolean, ignoring case and surrounding spaces."""
    normalized = lower(trim(text))
    return when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )


def is_numeric(text: Column) -> Column:
    """Check whether a string is a decimal number. Sign, exponent and surrounding spaces are allowed; NaN is not."""
    return text.rlike(_NUMERIC_PATTERN)


def parse_double(text: Column) -> Column:
    """Parse a numeric string as a finite double."""
    value = when(is_numeric(text), text.try_cast("double"))
    return when(F.abs(value) < float("inf"), value)


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a numeric string as `decimal_type`, rounding half away from zero. Return null on overflow."""
    value = when(text.rlike(_CASTABLE_PATTERN), text.try_cast(decimal_type))
    return coalesce(
        value, when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), lit(0).cast(decimal_type))
    )


def parse_bigint(text: Column) -> Column:
    """Parse a numeric string as a 64-bit integer, rounding half away from zero, so `1.0` parses as 1."""
    return parse_decimal(text, "decimal(19,0)").try_cast("bigint")


_PARSERS = {
    "timestamp_ntz": parse_utc_time,
    "date": parse_date,
    "boolean": parse_flag,
    "double": parse_double,
    "bigint": parse_bigint,
}


def parse_as(text: Column, data_type: str) -> Column:
    """Convert a string to a bronze column type using the parser for that type."""
    if data_type in ("string", "array<string>"):
        return text
    if data_type == ZONED_TIME:
        return parse_local_time(text)
    if data_type.startswith("decimal"):
        return parse_decimal(text, data_type)
    return _PARSERS[data_type](text)
