"""Independent DuckDB SQL implementations of the monitors, used by the tests to verify the Spark results."""

from gatewind.models import duckdb_sql as models

LAST_LOADS = "(SELECT max(loaded_at) FROM bronze_flights), (SELECT max(loaded_at) FROM bronze_weather)"

LOAD_AUDIT = """
    SELECT 'FLIGHTS' AS table_name, count(*) AS row_count, max(loaded_at) AS max_loaded_at FROM bronze_flights
    UNION ALL SELECT 'WEATHER', count(*), max(loaded_at) FROM bronze_weather"""

FRESHNESS_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, checked_at, recent AS rows_last_75m, recent = 0 AS is_stale
    FROM (
        SELECT checked_at,
               (SELECT count(*) FROM ({model_sql}) WHERE loaded_at_ts_utc >= checked_at - INTERVAL 75 MINUTE) AS recent
        FROM (SELECT greatest({LAST_LOADS}) AS checked_at))"""
    for model, model_sql in {
        "flight_snapshots": models.FLIGHT_SNAPSHOTS,
        "weather_observations": models.WEATHER_OBSERVATIONS,
    }.items()
)

NOT_NULL_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, source_file, loaded_at,
           lower(hex(row_hash)) AS row_hash
    FROM {table}
    WHERE {column} IS NULL"""
    for table, columns in {
        "bronze_flights": (
            "number",
            "departure_airport_iata",
            "movement__scheduledtime__utc",
        ),
        "bronze_weather": ("airport_code", "obs_ts_utc"),
    }.items()
    for column in columns
)

DUPLICATE_KEY_VIOLATIONS = f"""
    SELECT table_name, entity, key_ts, count(*) AS row_count, count(DISTINCT row_hash) AS hash_count,
           count(DISTINCT source_file) AS file_count
    FROM (
        SELECT 'bronze_flights' AS table_name, flight_key AS entity, loaded_at_ts_utc AS key_ts, row_hash,
               source_file
        FROM ({models.CLEAN_FLIGHTS})
        UNION ALL
        SELECT 'bronze_weather', upper(trim(airport_code, ' ')), obs_ts_utc, hex(row_hash), source_file
        FROM bronze_weather)
    GROUP BY ALL
    HAVING count(*) > 1"""

LOAD_LATENCY = """
    SELECT table_name, loaded_at::DATE AS load_date, count(*) AS row_count,
           count(DISTINCT loaded_at) AS load_count, count(DISTINCT source_file) AS file_count,
           avg(epoch_us(loaded_at) - epoch_us(polled_at)) / 1e6 AS mean_latency_s,
           max(epoch_us(loaded_at) - epoch_us(polled_at)) / 1e6 AS max_latency_s,
           count(*) FILTER (loaded_at > polled_at + INTERVAL 75 MINUTE) AS late_rows
    FROM (
        SELECT 'bronze_flights' AS table_name, loaded_at, source_file, window_start_utc AS polled_at
        FROM bronze_flights
        UNION ALL SELECT 'bronze_weather', loaded_at, source_file, obs_ts_utc FROM bronze_weather)
    GROUP BY ALL"""

POLL_GAPS = f"""
    SELECT feed, airport_iata, lag(polled_at) OVER (PARTITION BY feed, airport_iata ORDER BY polled_at) AS gap_start,
           polled_at AS gap_end, date_sub('minute', gap_start, gap_end) AS gap_minutes
    FROM (
        SELECT 'departures' AS feed, departure_airport_iata AS airport_iata, window_start_ts_utc AS polled_at
        FROM ({models.CLEAN_FLIGHTS})
        UNION SELECT 'weather', airport_iata, obs_ts_utc FROM ({models.WEATHER_OBSERVATIONS}))
    WHERE airport_iata != '' AND polled_at IS NOT NULL
    QUALIFY gap_end > gap_start + INTERVAL 6 HOUR"""

TRAINING_ROWS_AUDIT = f"""
    SELECT l.departure_airport_iata, count(*) AS flights,
           count(*) FILTER (t.flight_key IS NULL) AS not_in_gold,
           count(t.flight_key) FILTER (wx_obs_ts_utc IS NULL) AS no_weather,
           count(*) FILTER (w.loaded_at_ts_utc > cutoff_ts_utc) AS weather_loaded_late,
           count(*) FILTER (delay_so_far_min >= 15) AS label_known_at_cutoff,
           count(*) FILTER (t.sched_dep_ts_utc + INTERVAL 6 HOUR > (SELECT max(loaded_at) FROM bronze_flights))
               AS label_still_open,
           count(*) FILTER (is_delayed_15 = 0 AND status_normalized = 'cancelled') AS cancelled_as_on_time
    FROM {models.filter_keyed(models.FLIGHT_LATEST)} l
    LEFT JOIN ({models.TRAINING_ROWS}) t ON t.flight_key = l.flight_key
    LEFT JOIN ({models.WEATHER_OBSERVATIONS}) w
        ON w.airport_iata = t.departure_airport_iata AND w.obs_ts_utc = t.wx_obs_ts_utc
    GROUP BY l.departure_airport_iata"""


def _reconciliation_sql(
    table: str,
    drop_condition: str,
    history_sql: str,
    current_sql: str,
    join_condition: str,
) -> str:
    def count_sql(query: str) -> str:
        return f"(SELECT count(*) FROM ({query}) r WHERE r.source_file IS NOT DISTINCT FROM b.source_file)"

    gold_sql = f"SELECT h.source_file FROM {models.filter_keyed(models.TRAINING_ROWS)} g JOIN ({history_sql}) h ON {join_condition}"
    return f"""
    SELECT '{table}' AS table_name, b.*, bronze_rows - dropped_rows - {count_sql(history_sql)} AS replaced_rows,
           {count_sql(history_sql)} AS history_rows, {count_sql(current_sql)} AS current_rows, {count_sql(gold_sql)} AS gold_rows
    FROM (SELECT source_file, count(*) AS bronze_rows, count(*) FILTER ({drop_condition}) AS dropped_rows
          FROM {table} GROUP BY source_file) b"""


_RECONCILED_FLIGHTS = _reconciliation_sql(
    "bronze_flights",
    "movement__scheduledtime__utc IS NULL",
    models.FLIGHT_SNAPSHOTS,
    models.FLIGHT_LATEST,
    "g.flight_key = h.flight_key AND snapshot_loaded_at_ts_utc = loaded_at_ts_utc",
)
_RECONCILED_WEATHER = _reconciliation_sql(
    "bronze_weather",
    "airport_code IS NULL OR obs_ts_utc IS NULL",
    models.WEATHER_OBSERVATIONS,
    models.WEATHER_LATEST,
    "departure_airport_iata = airport_iata AND wx_obs_ts_utc = obs_ts_utc",
)
SOURCE_FILE_RECONCILIATION = f"{_RECONCILED_FLIGHTS} UNION ALL {_RECONCILED_WEATHER}"
