"""DuckDB reference queries over the input tables, used by tests to verify the output of the multi-step Spark jobs."""

from gatewind.bronze import duckdb_sql as bronze
from gatewind.landing.duckdb_sql import DEPARTURE_ROWS, RUN_WEATHER_ROWS
from gatewind.models import duckdb_sql as models
from gatewind.quality.duckdb_sql import LAST_LOADS
from gatewind.schemas import FLIGHT_FIELDS, WEATHER_FIELDS, Fields

_FLIGHTS_AFTER_LOAD = f"(FROM bronze_flights UNION ALL BY NAME FROM {bronze.as_bronze(bronze.LOAD_BRONZE_FLIGHTS)})"
_WEATHER_AFTER_LOAD = f"(FROM bronze_weather UNION ALL BY NAME FROM {bronze.as_bronze(bronze.LOAD_BRONZE_WEATHER)})"

# Columns to check for each model, grouped by check type.
_CHECKS = {
    "flight_snapshots": {
        "not_null": ("flight_key", "loaded_at_ts_utc"),
        "unique_combination": ("flight_key,loaded_at_ts_utc",),
        "freshness": ("loaded_at_ts_utc",),
    },
    "flight_latest": {
        "not_null": (
            "flight_key",
            "departure_airport_iata",
            "sched_dep_ts_utc",
            "loaded_at_ts_utc",
        ),
        "unique": ("flight_key",),
    },
    "weather_observations": {
        "not_null": ("airport_iata", "obs_ts_utc"),
        "freshness": ("loaded_at_ts_utc",),
    },
    "weather_latest": {
        "not_null": ("airport_iata", "obs_ts_utc"),
        "unique": ("airport_iata",),
        "unique_combination": ("airport_iata,obs_ts_utc",),
    },
    "training_rows": {
        "not_null": ("flight_key", "is_delayed_15"),
        "unique_combination": ("flight_key,cutoff_ts_utc",),
    },
}

_FAILURE_COUNT_SQL = {
    "not_null": "SELECT count(*) FROM {model} WHERE {columns} IS NULL",
    "unique": "SELECT count({columns}) FROM (SELECT {columns} FROM {model} GROUP BY {columns} HAVING count(*) > 1)",
    "unique_combination": "SELECT count(*) FROM (SELECT 1 FROM {model} GROUP BY {columns} HAVING count(*) > 1)",
    "freshness": "SELECT (count(*) = 0)::BIGINT FROM {model} WHERE {columns} >= {clock} - INTERVAL 75 MINUTE",
}


def _model_ctes_sql(flights: str, weather: str) -> str:
    return f"""
    WITH flight_snapshots AS ({models.flight_snapshots(flights)}),
    flight_latest AS ({models.flight_latest(flights)}),
    weather_observations AS ({models.weather_observations(weather)}),
    weather_latest AS (SELECT DISTINCT ON (airport_iata) * FROM weather_observations ORDER BY obs_ts_utc DESC),
    training_rows AS ({models.training_rows(flights, weather)})"""


def _quality_report_sql(clock: str) -> str:
    checks_sql = " UNION ALL ".join(
        f"""SELECT '{model}' AS model, '{check_name}' AS check_name, '{columns}' AS column_names,
            ({_FAILURE_COUNT_SQL[check_name].format(model=model, columns=columns, clock=clock)}) AS failures"""
        for model, model_checks in _CHECKS.items()
        for check_name, column_groups in model_checks.items()
        for columns in column_groups
    )
    return f"SELECT *, failures = 0 AS passed FROM ({checks_sql})"


def _gated_build_sql(mode: str, flights: str) -> str:
    row_counts_sql = " UNION ALL ".join(
        f"SELECT '{model}' AS model, count(*) AS size FROM {model}" for model in _CHECKS
    )
    return f"""(
    {_model_ctes_sql(flights, "bronze_weather")},
    report AS ({_quality_report_sql(f"least({LAST_LOADS})")})
    SELECT '{mode}' AS run_mode, model, published, if(published, size, NULL) AS row_count,
           if(published, failed, NULL) AS failed_checks
    FROM (
        SELECT model, count(*) FILTER (NOT passed) AS failed,
               model != 'training_rows' OR (SELECT bool_and(passed) FROM report WHERE model != 'training_rows')
                   AS published
        FROM report
        GROUP BY model)
    JOIN ({row_counts_sql}) USING (model))"""


def _change_type_sql(before_sql: str, after_sql: str, *keys: str) -> str:
    return f"""
    SELECT later.*, CASE WHEN earlier IS NULL THEN 'inserted'
                         WHEN earlier IS DISTINCT FROM later THEN 'updated'
                         ELSE 'unchanged' END AS change_type
    FROM ({after_sql}) later
    LEFT JOIN (SELECT stored AS earlier FROM ({before_sql}) AS stored)
        ON {" AND ".join(f"earlier.{key} IS NOT DISTINCT FROM later.{key}" for key in keys)}"""


def _as_landed(relation: str, fields: Fields) -> str:
    columns = ", ".join(f"{name}::VARCHAR AS {name}" for name in fields)
    return f"(SELECT 'landed' AS source_file, polled_at AS landed_at, {columns} FROM {relation})"


def _keyed_gold_sql(loaded_flights: str, loaded_weather: str) -> str:
    training_rows_sql = models.training_rows(
        bronze.as_bronze(loaded_flights), bronze.as_bronze(loaded_weather)
    )
    return f"SELECT * FROM {models.filter_keyed(training_rows_sql)}"


QUALITY_REPORT = f"{_model_ctes_sql('bronze_flights', 'bronze_weather')} {_quality_report_sql(f'greatest({LAST_LOADS})')}"

# Maps each published table to its DuckDB relation and column count.
_LAYER_TABLES = {
    "bronze.flights": ("bronze_flights", 33),
    "bronze.weather": ("bronze_weather", 17),
    "silver.flight_snapshots": ("flight_snapshots", 22),
    "silver.flight_latest": ("flight_latest", 22),
    "silver.weather_observations": ("weather_observations", 17),
    "silver.weather_latest": ("weather_latest", 17),
    "gold.training_rows": ("training_rows", 21),
}
LAYER_TABLES = _model_ctes_sql("bronze_flights", "bronze_weather") + " UNION ALL".join(
    f" SELECT '{table}' AS table_name, {column_count} AS column_count, count(*) AS row_count FROM {relation}"
    for table, (relation, column_count) in _LAYER_TABLES.items()
)

_KEYABLE_FLIGHTS = "(FROM bronze_flights WHERE number IS NOT NULL AND departure_airport_iata IS NOT NULL)"
GATED_GOLD_BUILD = f"{_gated_build_sql('strict', 'bronze_flights')} UNION ALL {_gated_build_sql('quarantine', _KEYABLE_FLIGHTS)}"

RESPONSES_TO_TRAINING_ROWS = _keyed_gold_sql(
    bronze.accepted_flights(_as_landed(DEPARTURE_ROWS, FLIGHT_FIELDS)),
    bronze.accepted_weather(_as_landed(RUN_WEATHER_ROWS, WEATHER_FIELDS)),
)

BACKFILL_TRAINING_ROWS = _keyed_gold_sql(
    bronze.accepted_flights("landed_flights", by_poll=True),
    bronze.accepted_weather("landed_weather", by_poll=True),
)

RESUME_INTERRUPTED_RUN = f"""
    {_model_ctes_sql(_FLIGHTS_AFTER_LOAD, _WEATHER_AFTER_LOAD)}
    SELECT 'bronze_flights' AS table_name, count(*) AS row_count, max(loaded_at) AS max_loaded_at
    FROM {_FLIGHTS_AFTER_LOAD}
    UNION ALL SELECT 'bronze_weather', count(*), max(loaded_at) FROM {_WEATHER_AFTER_LOAD}
    UNION ALL SELECT 'flight_snapshots', count(*), max(loaded_at_ts_utc) FROM flight_snapshots
    UNION ALL SELECT 'flight_latest', count(*), max(loaded_at_ts_utc) FROM flight_latest
    UNION ALL SELECT 'weather_observations', count(*), max(loaded_at_ts_utc) FROM weather_observations
    UNION ALL SELECT 'weather_latest', count(*), max(loaded_at_ts_utc) FROM weather_latest"""

LATE_DATA_REFRESH = _change_type_sql(
    models.TRAINING_ROWS,
    models.training_rows(_FLIGHTS_AFTER_LOAD, _WEATHER_AFTER_LOAD),
    "flight_key",
)

MERGE_FLIGHT_LATEST = _change_type_sql(
    models.FLIGHT_LATEST, models.flight_latest(_FLIGHTS_AFTER_LOAD), "flight_key"
)

MERGE_WEATHER_OBSERVATIONS = _change_type_sql(
    models.WEATHER_OBSERVATIONS,
    models.weather_observations(_WEATHER_AFTER_LOAD),
    "airport_iata",
    "obs_ts_utc",
)
