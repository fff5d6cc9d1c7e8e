"""Parsing, hashing and validation of each feed's landed rows for the bronze layer.

Timestamps and dates are parsed leniently: unparseable values become null and the row is kept. Booleans and
numbers are parsed strictly: a value that is unparseable or overflows its type rejects the row with a reason.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from gatewind.functions.parsing import is_numeric, parse_as, parse_decimal
from gatewind.functions.text import identity_hash
from gatewind.functions.times import millisecond_text
from gatewind.operators.hints import with_optimizer_barrier
from gatewind.schemas import (
    LANDING_LINEAGE,
    PROVIDER_FLIGHT_FIELDS,
    WEATHER_FIELDS,
    Fields,
    untyped,
)

_NUMERIC_TYPES = ("bigint", "double", "decimal")

# Coordinates are hashed with six decimal places.
_HASH_COORDINATE_TYPE = "decimal(9,6)"


@dataclass(frozen=True, eq=False)
class Feed:
    """Schema, table names and validation rules for one of the two source feeds.

    `identity` lists the fields used to compute `row_hash`. They exclude status and measurements, so the
    hash identifies the same poll of the same entity; it cannot be used for change detection.
    """

    name: str
    subject: str
    provider_fields: Fields
    identity: tuple[str, ...]
    airport_field: str
    poll_time_field: str
    required: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        """Name of the feed's bronze table in the lakehouse."""
        return f"bronze.{self.subject}"

    @property
    def quarantine(self) -> str:
        """Name of the lakehouse table for the feed's rejected rows."""
        return f"quarantine.landed_{self.subject}"

    @property
    def unreadable_files(self) -> str:
        """Name of the lakehouse table that lists the feed's unreadable files."""
        return f"quarantine.unreadable_{self.subject}"

    @property
    def load_history(self) -> str:
        """Name of the lakehouse table that tracks the feed's loaded files."""
        return f"state.loaded_{self.subject}_files"

    @property
    def landed_input(self) -> str:
        """Name of the input table with the feed's rows awaiting ingestion."""
        return f"landed_{self.subject}"

    @property
    def bronze_input(self) -> str:
        """Name of the input table with the feed's already loaded rows."""
        return f"bronze_{self.subject}"

    @cached_property
    def fields(self) -> Fields:
        """Mapping of lowercase field names to their bronze types."""
        return {name.lower(): type_ for name, type_ in self.provider_fields.items()}

    def parsed(self, landed: DataFrame) -> DataFrame:
        """Parse landed rows into their bronze types, keeping each strict field's raw string as `raw_<name>`.

        Fields are selected by name: missing fields are null, and extra columns are ignored.
        """
        return self._as_text(landed).select(*LANDING_LINEAGE, *self._typed)

    def hashed(self, parsed: DataFrame) -> DataFrame:
        """Add the `row_hash` to parsed rows."""
        return parsed.withColumn("row_hash", self._row_hash)

    def accepted(self, landed: DataFrame, loaded_at: str = "landed_at") -> DataFrame:
        """Return the valid rows in the bronze schema. `loaded_at` is SQL over `landed_at` and the typed fields."""
        conditions = [
            f"({name} IS NOT NULL OR raw_{name} IS NULL)"
            for name in self._strict_fields
        ]
        conditions += [f"{name} IS NOT NULL" for name in self.required]
        valid_rows = self.hashed(
            with_optimizer_barrier(self.parsed(landed)).filter(" AND ".join(conditions))
        )
        return valid_rows.selectExpr(
            *self.fields, "source_file", f"{loaded_at} AS loaded_at", "row_hash"
        )

    def rejected(self, landed: DataFrame) -> DataFrame:
        """Return the invalid rows with their raw values intact, plus `bad_column`, `raw_value` and `reason`."""
        flagged = with_optimizer_barrier(
            self._as_text(landed).withColumn("fault", self._first_fault)
        )
        return flagged.filter("fault IS NOT NULL").selectExpr(
            *LANDING_LINEAGE, *self.fields, "fault.*"
        )

    def undecodable(self, records: DataFrame) -> DataFrame:
        """Return the staged records that have an `undecodable` field, in the same schema as rejected rows."""
        cases = " ".join(f"WHEN '{name}' THEN string({name})" for name in self.fields)
        error_exprs = [
            "undecodable AS bad_column",
            f"CASE undecodable {cases} END AS raw_value",
            "'undecodable' AS reason",
        ]
        return records.filter("undecodable IS NOT NULL").selectExpr(
            *LANDING_LINEAGE, *self.fields, *error_exprs
        )

    @property
    def _strict_fields(self) -> list[str]:
        return [
            name
            for name, type_ in self.fields.items()
            if type_.startswith(("boolean", *_NUMERIC_TYPES))
        ]

    def _as_text(self, landed: DataFrame) -> DataFrame:
        source_columns = {name.lower(): name for name in landed.columns}
        fields = untyped(self.fields).items()
        cast_exprs = [
            f"CAST({source_columns.get(name, 'NULL')} AS {type_}) AS {name}"
            for name, type_ in fields
        ]
        return landed.selectExpr(*LANDING_LINEAGE, *cast_exprs)

    @cached_property
    def _typed(self) -> list[Column]:
        parsed_columns = [
            parse_as(col(name), type_).alias(name)
            for name, type_ in self.fields.items()
        ]
        return [
            *parsed_columns,
            *(col(name).alias(f"raw_{name}") for name in self._strict_fields),
        ]

    @cached_property
    def _row_hash(self) -> Column:
        formatters: dict[str, Callable[[str], Column]] = {
            "string": col,
            "timestamp_ntz": millisecond_text,
            "double": lambda name: parse_decimal(
                col(f"raw_{name}"), _HASH_COORDINATE_TYPE
            ).cast("string"),
        }
        return identity_hash(
            *(formatters[self.fields[name]](name) for name in self.identity)
        )

    @cached_property
    def _first_fault(self) -> Column:
        def build_check(name: str) -> Column:
            raw, type_ = col(name), self.fields[name]
            is_overflow = (
                is_numeric(raw) if type_.startswith(_NUMERIC_TYPES) else lit(False)
            )
            reason = (
                when(raw.isNull(), "missing")
                .when(is_overflow, "overflow")
                .otherwise("invalid")
            )
            error_struct = struct(
                lit(name).alias("bad_column"),
                raw.alias("raw_value"),
                reason.alias("reason"),
            )
            must_parse = raw.isNotNull() | lit(name in self.required)
            return when(must_parse & parse_as(raw, type_).isNull(), error_struct)

        return coalesce(*map(build_check, self._strict_fields))


FLIGHTS = Feed(
    name="departures",
    subject="flights",
    provider_fields=PROVIDER_FLIGHT_FIELDS,
    identity=(
        "number",
        "callsign",
        "departure_airport_iata",
        "movement__airport__iata",
        "movement__scheduledtime__utc",
        "window_start_utc",
        "window_end_utc",
    ),
    airport_field="departure_airport_iata",
    poll_time_field="window_start_utc",
)

WEATHER = Feed(
    name="weather",
    subject="weather",
    provider_fields=WEATHER_FIELDS,
    identity=("airport_code", "obs_ts_utc", "lat", "lon"),
    airport_field="airport_code",
    poll_time_field="obs_ts_utc",
    required=("city_id",),
)

FEEDS = (FLIGHTS, WEATHER)
