"""DuckDB reference queries over the input tables. Tests check that the streaming jobs converge to these results."""

from gatewind.analytics.duckdb_sql import COUNTS, LATEST_FLIGHTS, SNAPSHOTS
from gatewind.bronze.duckdb_sql import LOAD_BRONZE_FLIGHTS, LOAD_BRONZE_WEATHER
from gatewind.landing.duckdb_sql import DEPARTURE_ROWS, airports_in_use
from gatewind.models import duckdb_sql as models

STREAM_FLIGHT_LATEST = models.FLIGHT_LATEST
STREAM_WEATHER_LATEST = models.WEATHER_LATEST
STREAM_TRAINING_ROWS = f"SELECT * FROM {models.filter_keyed(models.TRAINING_ROWS)}"

STREAM_LOAD_FLIGHTS = f"""
    SELECT source_file, ifnull(accepted, 0) AS rows_loaded, if(is_known, 0, total - rows_loaded) AS rows_rejected,
           if(is_known, total, 0) AS rows_skipped,
           CASE WHEN is_known THEN 'skipped' WHEN rows_loaded = total THEN 'loaded'
                WHEN rows_loaded = 0 THEN 'failed' ELSE 'partial' END AS outcome,
           last_landed_at
    FROM (
        SELECT source_file, count(*) AS total, max(landed_at) AS last_landed_at,
               source_file IN (SELECT source_file FROM bronze_flights) AS is_known
        FROM landed_flights
        GROUP BY source_file)
    LEFT JOIN (SELECT source_file, count(*) AS accepted FROM ({LOAD_BRONZE_FLIGHTS}) GROUP BY 1) USING (source_file)"""

STREAM_LOAD_WEATHER = f"""
    SELECT * REPLACE (lower(hex(row_hash)) AS row_hash) FROM bronze_weather UNION ALL ({LOAD_BRONZE_WEATHER})"""

STREAM_AIRPORTS_IN_USE = f"""
    SELECT airport_code, lat, lon, min(polled_at) AS first_seen, max(polled_at) AS last_seen, count(*) AS responses
    FROM ({airports_in_use(DEPARTURE_ROWS, "response_id, polled_at")})
    GROUP BY ALL"""

STREAM_STATUS_CHANGES = f"""
    SELECT flight_key, loaded_at_ts_utc AS changed_at, lag(status_normalized) OVER flight AS from_status,
           status_normalized AS to_status, lag(loaded_at_ts_utc) OVER flight AS previous_at, dep_delay_min
    FROM {SNAPSHOTS}
    WINDOW flight AS (PARTITION BY flight_key ORDER BY loaded_at_ts_utc)
    QUALIFY from_status != to_status"""

STREAM_DISRUPTION_ALERTS = f"""
    WITH reports AS {models.filter_keyed(models.CLEAN_FLIGHTS)}
    SELECT DISTINCT ON (flight_key, alert_type) flight_key, alert_type, loaded_at_ts_utc AS first_reported_at,
           dep_delay_min
    FROM (
        SELECT *, 'delayed' AS alert_type FROM reports WHERE dep_delay_min >= 15
        UNION ALL SELECT *, 'cancelled' FROM reports WHERE status_normalized = 'cancelled')
    ORDER BY loaded_at_ts_utc, dep_delay_min DESC"""

STREAM_AIRPORT_PUNCTUALITY = f"""
    SELECT departure_airport_iata, date_trunc('hour', sched_dep_ts_utc) AS sched_hour, {COUNTS},
           ifnull(sum(dep_delay_min) FILTER (is_delayed), 0)::BIGINT AS delay_minutes
    FROM {LATEST_FLIGHTS}
    GROUP BY 1, 2"""

STREAM_WEATHER_WINDOWS = f"""
    SELECT airport_iata, window_start, window_start + INTERVAL 3 HOUR AS window_end, min(temp_c) AS min_temp_c,
           max(wind_speed_mps) AS max_wind_speed_mps, min(visibility_m) AS min_visibility_m,
           max(obs_ts_utc) AS last_obs_ts_utc
    FROM (
        SELECT *, date_trunc('hour', obs_ts_utc) - to_hours(unnest([0, 1, 2])) AS window_start
        FROM ({models.clean_weather()}))
    GROUP BY 1, 2"""
