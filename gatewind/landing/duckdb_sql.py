"""Independent DuckDB SQL reference implementations of the landing jobs, used to verify Spark results in tests."""

from gatewind.schemas import PROVIDER_FLIGHT_FIELDS

# Detect NaN via a string cast, because DuckDB evaluates `isnan` from Parquet statistics, which omit NaN.
_COORDINATES = ", ".join(
    f"if(contains({name}::VARCHAR, 'nan'), NULL, {name}) AS {name}"
    for name in ("lat", "lon")
)
_DOCUMENT = "CASE WHEN json_valid(body) THEN body::JSON END AS document"

# Flight fields that are not extracted as plain strings from an element of the departures array.
_SPECIAL_FIELDS = {
    "isCargo": "TRY_CAST(element ->> '$.isCargo' AS BOOLEAN)",
    "departure_airport_iata": "airport",
    "window_start_utc": "polled_at",
    "window_end_utc": "polled_at + INTERVAL 3 HOUR",
    "source": "'boardfeed'",
    "schema_version": "'1.0'",
    "sched_dep_date": "strftime(polled_at, '%Y-%m-%d')",
}


def _flight_field_sql(name: str) -> str:
    expr = _SPECIAL_FIELDS.get(name) or f"element ->> '$.{name.replace('__', '.')}'"
    return f"{expr} AS {name.lower()}"


def _json_double_sql(path: str) -> str:
    return f"TRY_CAST(document ->> '$.{path}' AS DOUBLE)"


def _partition_path_sql(feed_expr: str, time_expr: str) -> str:
    return f"'bronze/' || {feed_expr} || strftime({time_expr}, '/dt=%Y-%m-%d/hr=%H/min=%M')"


def airports_in_use(flights: str, per: str) -> str:
    """Build SQL for the distinct origin and destination airports found in the airport dimension, per group."""
    return f"""
    SELECT DISTINCT {per}, airport_code, {_COORDINATES}
    FROM (SELECT {per}, unnest([departure_airport_iata, movement__airport__iata]) AS airport_code FROM {flights})
    JOIN airports USING (airport_code)
    WHERE regexp_matches(airport_code, '\\S')"""


RESPONSE_SHAPE_CHECK = f"""
    SELECT response_id, airport, polled_at,
           CASE WHEN document IS NULL THEN 'unreadable'
                WHEN json_type(document) != 'OBJECT' THEN 'not_object'
                WHEN json_type(document, '$.departures') IS NULL THEN 'empty'
                WHEN json_type(document, '$.departures') != 'ARRAY' THEN 'not_list'
                WHEN json_array_length(document, '$.departures') = 0 THEN 'empty'
                WHEN list_distinct(json_type(document, '$.departures[*]')) != ['OBJECT'] THEN 'bad_element'
                ELSE 'ok' END AS verdict,
           CASE WHEN verdict = 'empty' THEN 0
                WHEN verdict IN ('ok', 'bad_element') THEN json_array_length(document, '$.departures')
           END::BIGINT AS element_count
    FROM (SELECT *, {_DOCUMENT} FROM departure_responses)"""

WEATHER_RESPONSE_CHECK = f"""
    SELECT response_id, airport_code, polled_at,
           CASE WHEN document IS NULL THEN 'unreadable'
                WHEN json_type(document) = 'OBJECT' THEN 'ok'
                ELSE 'not_object' END AS verdict
    FROM (SELECT *, {_DOCUMENT} FROM weather_responses)"""

_RUN_START = "time_bucket(INTERVAL 6 HOUR, polled_at) AS run_start"

DEPARTURE_ROWS = f"""(
    SELECT {", ".join(map(_flight_field_sql, PROVIDER_FLIGHT_FIELDS))}, response_id, polled_at, {_RUN_START}
    FROM (
        SELECT response_id, airport, polled_at, unnest(json_extract(document, '$.departures[*]')) AS element
        FROM (SELECT *, {_DOCUMENT} FROM departure_responses)
        WHERE response_id IN (SELECT response_id FROM ({RESPONSE_SHAPE_CHECK}) WHERE verdict = 'ok')))"""

_WEATHER_ROWS = f"""(
    SELECT airport_code, lat, lon, strftime(polled_at, '%Y-%m-%dT%H:%M:%SZ') AS obs_ts_utc,
           {_json_double_sql("main.temp")} AS temp_c, {_json_double_sql("main.feels_like")} AS feels_like_c,
           {_json_double_sql("main.pressure")} AS pressure, {_json_double_sql("main.humidity")} AS humidity,
           {_json_double_sql("wind.speed")} AS wind_speed, {_json_double_sql("wind.deg")} AS wind_deg,
           {_json_double_sql("visibility")} AS visibility,
           document ->> '$.weather[0].main' AS weather_main,
           document ->> '$.weather[0].description' AS weather_desc,
           TRY_CAST(document ->> '$.id' AS BIGINT) AS city_id, polled_at, {_RUN_START}
    FROM (SELECT *, {_DOCUMENT} FROM weather_responses)
    WHERE json_type(document) = 'OBJECT' AND NOT contains(lat::VARCHAR || lon::VARCHAR, 'nan')
      AND ifnull(regexp_matches(airport_code, '\\S'), true))"""

_RUN_AIRPORTS = f"({airports_in_use(DEPARTURE_ROWS, 'run_start')})"
RUN_WEATHER_ROWS = f"(SELECT * FROM {_WEATHER_ROWS} SEMI JOIN {_RUN_AIRPORTS} USING (run_start, airport_code))"

LAND_DEPARTURES = f"""
    SELECT * EXCLUDE (response_id, polled_at, run_start), {_partition_path_sql("'departures'", "polled_at")} AS folder
    FROM {DEPARTURE_ROWS}"""

LAND_WEATHER = f"""
    SELECT * EXCLUDE (polled_at, run_start), {_partition_path_sql("'weather'", "polled_at")} AS folder FROM {_WEATHER_ROWS}"""

LAND_AIRPORTS_IN_USE = airports_in_use("landed_flights", "source_file")

WEATHER_TARGETS = f"""
    SELECT DISTINCT airport_code, lat, lon FROM ({LAND_AIRPORTS_IN_USE}) WHERE lat + lon IS NOT NULL"""

POLL_AND_LAND = f"""
    SELECT run_start, feed, {_partition_path_sql("feed", "run_start")} AS folder, count(*) AS row_count,
           {_partition_path_sql("parent", "run_start")} AS parent_folder
    FROM (
        SELECT run_start, 'departures' AS feed, NULL AS parent FROM {DEPARTURE_ROWS}
        UNION ALL SELECT run_start, 'airports', 'departures' FROM {_RUN_AIRPORTS}
        UNION ALL SELECT run_start, 'weather', 'airports' FROM {RUN_WEATHER_ROWS})
    GROUP BY run_start, feed, parent"""

AIRPORT_COORDS_LOOKUP = f"""
    SELECT code AS airport_code, sum(origin)::BIGINT AS as_origin, sum(1 - origin)::BIGINT AS as_destination,
           a.airport_code IS NOT NULL AS is_known, {_COORDINATES}
    FROM (
        SELECT departure_airport_iata AS code, 1 AS origin FROM bronze_flights
        UNION ALL SELECT movement__airport__iata, 0 FROM bronze_flights)
    LEFT JOIN airports a ON a.airport_code = code
    WHERE code IS NOT NULL
    GROUP BY ALL"""

STAGE_LISTING = r"""
    SELECT file_path, feed, split(file_path, '/')[-1] AS file_name,
           if(contains(file_name, '.'), lower(split(file_name, '.')[-1]), NULL) AS extension,
           octet_length(file_bytes) AS size_bytes, modified_at,
           TRY_CAST([f[4:] FOR f IN folders IF regexp_full_match(f, 'dt=\d{4}-\d\d-\d\d')][1] AS DATE) AS folder_date,
           if(hours < 24, hours, NULL) AS folder_hour, if(minutes < 60, minutes, NULL) AS folder_minute
    FROM (
        SELECT *, split(file_path, '/')[:-2] AS folders,
               [f[4:] FOR f IN folders IF regexp_full_match(f, 'hr=\d\d')][1]::INT AS hours,
               [f[5:] FOR f IN folders IF regexp_full_match(f, 'min=\d\d')][1]::INT AS minutes
        FROM stage_files)"""

LANDING_LINEAGE = """
    WITH RECURSIVE walks AS (
        SELECT file_path AS origin, [file_path] AS trail, parent_path FROM stage_files
        UNION ALL
        SELECT origin, list_append(trail, f.file_path), f.parent_path
        FROM walks JOIN stage_files f ON f.file_path = walks.parent_path
        WHERE NOT list_contains(trail, f.file_path)),
    ends AS (
        SELECT DISTINCT ON (origin) origin, if(list_contains(trail, parent_path), NULL, trail) AS route
        FROM walks
        ORDER BY len(trail) DESC)
    SELECT f.file_path, f.feed, r.file_path AS root_path, (len(route) - 1)::INT AS depth,
           CASE WHEN route IS NULL THEN 'cycle'
                WHEN r.parent_path IS NOT NULL THEN 'broken'
                WHEN r.feed = 'departures' THEN 'complete'
                ELSE 'unrooted' END AS lineage_state,
           date_diff('microsecond', r.modified_at, f.modified_at) / 1e6 AS lag_seconds
    FROM ends
    JOIN stage_files f ON f.file_path = origin
    LEFT JOIN stage_files r ON r.file_path = route[-1]"""
