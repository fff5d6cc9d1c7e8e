"""Normalization of departure board codes, flight numbers and statuses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    create_map,
    initcap,
    lit,
    lower,
    nullif,
    replace,
    sha2,
    trim,
    try_element_at,
    unhex,
    upper,
)

from gatewind.functions.times import as_column, format_compact_minute

# Maps each normalized status to the provider's lowercase aliases for it.
STATUS_ALIASES = {
    "scheduled": ("expected", "scheduled"),
    "delayed": ("delayed",),
    "departed": ("departed",),
    "arrived": ("arrived",),
    "cancelled": ("cancelled", "canceled"),
}
OTHER_STATUS = "other"


def normalize_code(code: Column | str) -> Column:
    """Trim and uppercase a code. Tabs are preserved, and a blank code becomes an empty string."""
    return upper(trim(as_column(code)))


def normalize_registration(registration: Column | str) -> Column:
    """Trim and uppercase an aircraft registration. Blank values become null."""
    return nullif(normalize_code(registration), lit(""))


def clean_flight_number(number: Column | str) -> Column:
    """Uppercase a flight number and remove all spaces."""
    return replace(upper(as_column(number)), lit(" "))


def title_status(status: Column | str) -> Column:
    """Trim a status and capitalize each space-separated word."""
    return initcap(trim(as_column(status)))


def normalize_status(status: Column | str) -> Column:
    """Normalize a status using `STATUS_ALIASES`. Unrecognized values and nulls map to 'other'."""
    pairs = [
        (alias, name) for name, aliases in STATUS_ALIASES.items() for alias in aliases
    ]
    # A map lookup lowercases the string once, whereas a CASE chain would do so for every branch.
    status_map = create_map(*(lit(item) for pair in pairs for item in pair))
    return coalesce(
        try_element_at(status_map, lower(trim(as_column(status)))), lit(OTHER_STATUS)
    )


def flight_key(
    airport: Column | str, number: Column | str, scheduled_ts: Column | str
) -> Column:
    """Build a composite flight key, e.g. BOS|XA1|202601041500. Return null if any part is null."""
    separator = lit("|")
    return concat(
        as_column(airport),
        separator,
        as_column(number),
        separator,
        format_compact_minute(scheduled_ts),
    )


def has_text(value: Column | str) -> Column:
    """Check whether a value contains a non-whitespace character. Return null for null input."""
    return as_column(value).rlike(r"(?U)\S")


def identity_hash(*cols: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the pipe-delimited values, treating nulls as empty strings."""
    return unhex(sha2(array_join(array(*cols), "|", ""), 256))
