"""Independent DuckDB SQL implementation of the bronze loads over the input tables, used to verify Spark in tests."""

from gatewind.schemas import FLIGHT_FIELDS, WEATHER_FIELDS, ZONED_TIME, Fields

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?"
_NUMERIC_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def _utc_offset_sql(name: str) -> str:
    offset = rf"regexp_extract({name}, '([+-]\d\d:\d\d) *$', 1)"
    minutes = f"TRY_CAST({offset}[2:3] AS INT) * 60 + TRY_CAST({offset}[5:6] AS INT)"
    return f"ifnull(if({offset}[1] = '-', -1, 1) * ({minutes}), 0)"


def _parse_timestamp_sql(name: str) -> str:
    local_time = rf"regexp_extract(trim({name}, ' '), '^.{{10}}(.\d\d:\d\d(:\d\d(\.\d{{1,6}})?)?)?')"
    is_valid = f"regexp_full_match(trim({name}, ' '), '{_TIMESTAMP_PATTERN}') AND abs({_utc_offset_sql(name)}) <= 18 * 60"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({local_time} AS TIMESTAMP) END"


def _value(name: str, type_: str) -> str:
    if type_ in ("string", "array<string>"):
        return name
    if type_ in ("timestamp_ntz", "date"):
        return f"({_parse_timestamp_sql(name)})::{type_.removesuffix('_ntz')}"
    if type_ == "boolean":
        normalized = f"lower(trim({name}, ' '))"
        return f"""CASE WHEN regexp_full_match({normalized}, 'true|t|yes|y|1') THEN true
                        WHEN regexp_full_match({normalized}, 'false|f|no|n|0') THEN false END"""
    is_finite_number = f"regexp_full_match({name}, '{_NUMERIC_PATTERN}') AND isfinite(TRY_CAST({name} AS DOUBLE))"
    return f"CASE WHEN {is_finite_number} THEN TRY_CAST({name} AS {type_}) END"


def _output_column_sql(name: str, type_: str) -> str:
    if type_ == ZONED_TIME:
        return f"""{_parse_timestamp_sql(name)} - to_minutes({_utc_offset_sql(name)}) AS {name}__instant,
            if({_parse_timestamp_sql(name)} IS NULL, NULL, {_utc_offset_sql(name)}) AS {name}__offset_min"""
    if type_.startswith("array"):
        return f"to_json({name})::VARCHAR AS {name}"
    return f"({_value(name, type_)}){'::DOUBLE' if type_.startswith('decimal') else ''} AS {name}"


def _hash_sql(*parts: str) -> str:
    return "sha256(" + " || '|' || ".join(f"ifnull({part}, '')" for part in parts) + ")"


def _format_time_for_hash(name: str) -> str:
    return f"strftime({_parse_timestamp_sql(name)}, '%Y-%m-%d %H:%M:%S.%g')"


def _first_fault(fields: Fields) -> str:
    def build_check(name: str, type_: str) -> str:
        must_parse = "true" if name == "city_id" else f"{name} IS NOT NULL"
        is_overflow = (
            "false"
            if type_ == "boolean"
            else f"regexp_full_match({name}, '{_NUMERIC_PATTERN}')"
        )
        reason = f"CASE WHEN {name} IS NULL THEN 'missing' WHEN {is_overflow} THEN 'overflow' ELSE 'invalid' END"
        error_struct = f"{{bad_column: '{name}', raw_value: {name}, reason: {reason}}}"
        return (
            f"WHEN {must_parse} AND ({_value(name, type_)}) IS NULL THEN {error_struct}"
        )

    strict_types = ("boolean", "bigint", "double", "decimal")
    return f"CASE {' '.join(build_check(name, type_) for name, type_ in fields.items() if type_.startswith(strict_types))} END"


_FLIGHT_HASH = _hash_sql(
    "number",
    "callsign",
    "departure_airport_iata",
    "movement__airport__iata",
    *map(
        _format_time_for_hash,
        ("movement__scheduledtime__utc", "window_start_utc", "window_end_utc"),
    ),
)
_WEATHER_HASH = _hash_sql(
    "airport_code",
    _format_time_for_hash("obs_ts_utc"),
    *(f"({_value(name, 'decimal(9,6)')})::VARCHAR" for name in ("lat", "lon")),
)


def _accepted_rows_sql(
    fields: Fields, row_hash: str, landed: str, loaded_at: str
) -> str:
    columns = ", ".join(
        _output_column_sql(name, type_) for name, type_ in fields.items()
    )
    return f"""
    SELECT {columns}, source_file, {loaded_at} AS loaded_at, {row_hash} AS row_hash
    FROM {landed}
    WHERE ({_first_fault(fields)}) IS NULL"""


def accepted_flights(landed: str, by_poll: bool = False) -> str:
    """Build SQL for the valid rows of a landed flights relation, with the landing or poll time as `loaded_at`."""
    loaded_at = (
        f"ifnull({_parse_timestamp_sql('window_start_utc')}, landed_at)"
        if by_poll
        else "landed_at"
    )
    return _accepted_rows_sql(FLIGHT_FIELDS, _FLIGHT_HASH, landed, loaded_at)


def accepted_weather(landed: str, by_poll: bool = False) -> str:
    """Build SQL for the valid rows of a landed weather relation, with the landing or poll time as `loaded_at`."""
    loaded_at = (
        f"ifnull({_parse_timestamp_sql('obs_ts_utc')}, landed_at)"
        if by_poll
        else "landed_at"
    )
    return _accepted_rows_sql(WEATHER_FIELDS, _WEATHER_HASH, landed, loaded_at)


def as_bronze(load_sql: str) -> str:
    """Wrap a load query as a subquery that the models can read as a bronze table."""
    return f"(SELECT * REPLACE (unhex(row_hash) AS row_hash) FROM ({load_sql}))"


def _pending_rows_sql(subject: str) -> str:
    return f"(SELECT * FROM landed_{subject} ANTI JOIN bronze_{subject} USING (source_file))"


def _export_column_sql(name: str, type_: str) -> str:
    if type_ == ZONED_TIME:
        return f"timezone('UTC', {name}.instant) AS {name}__instant, {name}.offset_min AS {name}__offset_min"
    if type_.startswith("array"):
        return f"to_json({name})::VARCHAR AS {name}"
    return f"nullif({name}, '') AS {name}" if type_ == "string" else name


LOAD_BRONZE_FLIGHTS = accepted_flights(_pending_rows_sql("flights"))
LOAD_BRONZE_WEATHER = accepted_weather(_pending_rows_sql("weather"))

LOAD_REJECTS = f"""
    SELECT feed, source_file, landed_at, airport_code, fault.*
    FROM (
        SELECT 'departures' AS feed, source_file, landed_at, departure_airport_iata AS airport_code,
               {_first_fault(FLIGHT_FIELDS)} AS fault
        FROM {_pending_rows_sql("flights")}
        UNION ALL
        SELECT 'weather', source_file, landed_at, airport_code, {_first_fault(WEATHER_FIELDS)}
        FROM {_pending_rows_sql("weather")})
    WHERE fault IS NOT NULL"""

_TIME_COLUMNS = ", ".join(
    _output_column_sql(name, type_)
    for name, type_ in FLIGHT_FIELDS.items()
    if type_ in ("timestamp_ntz", "date", ZONED_TIME)
)
PARSE_FLIGHT_TIMES = f"SELECT source_file, number, {_TIME_COLUMNS} FROM landed_flights"

LANDED_ROW_HASHES = f"""
    SELECT feed, row_hash, count(*) AS row_count, count(DISTINCT source_file) AS file_count
    FROM (
        SELECT 'departures' AS feed, {_FLIGHT_HASH} AS row_hash, source_file FROM landed_flights
        UNION ALL
        SELECT 'weather', {_WEATHER_HASH}, source_file FROM landed_weather)
    GROUP BY ALL"""

CSV_EXPORT = f"""
    SELECT {", ".join(_export_column_sql(name, type_) for name, type_ in FLIGHT_FIELDS.items())},
           nullif(source_file, '') AS source_file, loaded_at, lower(hex(row_hash)) AS row_hash
    FROM bronze_flights"""
