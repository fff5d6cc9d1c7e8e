"""Independent DuckDB SQL implementations of the models over the input tables, used by tests to verify Spark output."""

from gatewind.models.gold import FLIGHT_FEATURES
from gatewind.models.silver import (
    FLIGHT_DETAILS,
    FLIGHT_STATE,
    OPERATIONS,
    WEATHER_DETAILS,
    WEATHER_STATE,
)


def _order_desc_sql(*columns: str) -> str:
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns)


_LOAD_ORDER = (
    "loaded_at_ts_utc DESC, row_hash DESC NULLS FIRST, source_file DESC NULLS FIRST"
)
WEATHER_ORDER = f"obs_ts_utc DESC, {_LOAD_ORDER}, {_order_desc_sql(*WEATHER_STATE, *WEATHER_DETAILS)}"

_OPERATION_COLUMNS = """,
    nullif(upper(trim(aircraft__reg, ' ')), '') AS aircraft_reg,
    ifnull(codesharestatus = 'IsOperator', false) AS is_operator,
    timezone('UTC', movement__scheduledtime__local.instant)
        + to_minutes(movement__scheduledtime__local.offset_min) AS sched_dep_ts_local"""

CUTOFF_WEATHER_COLUMNS = """w.obs_ts_utc AS wx_obs_ts_utc, w.temp_c, w.pressure AS pressure_hpa,
    w.humidity AS humidity_pct, w.wind_speed_mps, w.wind_deg, w.visibility_m, w.condition_main"""


def clean_flights(
    bronze_table: str = "bronze_flights", operations: bool = False
) -> str:
    """Return SQL that cleans a bronze flights relation."""
    return f"""
    SELECT upper(trim(b.departure_airport_iata, ' ')) AS departure_airport_iata,
           upper(trim(movement__airport__iata, ' ')) AS arrival_airport_iata,
           upper(replace(number, ' ', '')) AS flight_number_clean,
           upper(trim(airline__iata, ' ')) AS airline_iata,
           upper(trim(airline__icao, ' ')) AS airline_icao,
           trim(airline__name, ' ') AS airline_name,
           array_to_string([upper(word[1]) || word[2:] FOR word IN split(lower(trim(status, ' ')), ' ')], ' ')
               AS status_raw,
           CASE WHEN status_raw IN ('Expected', 'Scheduled') THEN 'scheduled'
                WHEN status_raw IN ('Canceled', 'Cancelled') THEN 'cancelled'
                WHEN status_raw IN ('Delayed', 'Departed', 'Arrived') THEN lower(status_raw)
                ELSE 'other' END AS status_normalized,
           iscargo AS is_cargo,
           trim(b.source, ' ') AS source,
           schema_version,
           window_start_utc AS window_start_ts_utc,
           window_end_utc AS window_end_ts_utc,
           movement__scheduledtime__utc AS sched_dep_ts_utc,
           movement__revisedtime__utc AS revised_dep_ts_utc,
           movement__runwaytime__utc AS runway_ts_utc,
           ifnull(movement__revisedtime__utc, movement__scheduledtime__utc) AS dep_best_ts_utc,
           date_diff('minute', sched_dep_ts_utc, dep_best_ts_utc) AS dep_delay_min,
           loaded_at AS loaded_at_ts_utc,
           source_file,
           lower(hex(b.row_hash)) AS row_hash,
           upper(trim(b.departure_airport_iata, ' ')) || '|' || flight_number_clean || '|'
               || strftime(sched_dep_ts_utc, '%Y%m%d%H%M') AS flight_key
           {_OPERATION_COLUMNS if operations else ""}
    FROM {bronze_table} b
    WHERE movement__scheduledtime__utc IS NOT NULL"""


def flight_snapshots(
    bronze_table: str = "bronze_flights", operations: bool = False
) -> str:
    """Return SQL that deduplicates cleaned flights by flight key and load time."""
    return f"""
    SELECT DISTINCT ON (flight_key, loaded_at_ts_utc) * FROM ({clean_flights(bronze_table, operations)})
    ORDER BY {_LOAD_ORDER}, {_order_desc_sql(*FLIGHT_STATE, *FLIGHT_DETAILS, *(OPERATIONS if operations else ()))}"""


def flight_latest(
    bronze_table: str = "bronze_flights", operations: bool = False
) -> str:
    """Return SQL that selects the most recently loaded snapshot of each flight."""
    return f"""
    SELECT DISTINCT ON (flight_key) * FROM ({flight_snapshots(bronze_table, operations)})
    ORDER BY loaded_at_ts_utc DESC"""


def clean_weather(bronze_table: str = "bronze_weather") -> str:
    """Return SQL that cleans a bronze weather relation."""
    return f"""
    SELECT upper(trim(airport_code, ' ')) AS airport_iata, lat AS airport_latitude, lon AS airport_longitude,
           obs_ts_utc, loaded_at AS loaded_at_ts_utc, temp_c::DOUBLE AS temp_c,
           feels_like_c::DOUBLE AS feels_like_c, pressure::DOUBLE AS pressure, humidity::DOUBLE AS humidity,
           wind_speed::DOUBLE AS wind_speed_mps, wind_deg::DOUBLE AS wind_deg,
           visibility::DOUBLE AS visibility_m, weather_main AS condition_main,
           weather_desc AS condition_description, city_id, source_file, lower(hex(row_hash)) AS row_hash
    FROM {bronze_table}
    WHERE airport_code IS NOT NULL AND obs_ts_utc IS NOT NULL"""


def weather_observations(bronze_table: str = "bronze_weather") -> str:
    """Return SQL that deduplicates cleaned weather by airport and observation time."""
    return f"""
    SELECT DISTINCT ON (airport_iata, obs_ts_utc) * FROM ({clean_weather(bronze_table)}) ORDER BY {WEATHER_ORDER}"""


def training_rows(
    flights: str = "bronze_flights",
    weather: str = "bronze_weather",
    lead_min: int = 180,
) -> str:
    """Return SQL that builds training rows, with an as-of join for weather and a correlated subquery for the label."""
    return f"""
    WITH history AS MATERIALIZED ({flight_snapshots(flights)}),
    known AS (
        SELECT DISTINCT ON (flight_key) *, sched_dep_ts_utc - INTERVAL {lead_min} MINUTE AS cutoff_ts_utc
        FROM history
        WHERE loaded_at_ts_utc <= cutoff_ts_utc
        ORDER BY loaded_at_ts_utc DESC)
    SELECT flight_key, departure_airport_iata, arrival_airport_iata, airline_iata, flight_number_clean,
           status_normalized AS status_at_cutoff, sched_dep_ts_utc, cutoff_ts_utc,
           k.loaded_at_ts_utc AS snapshot_loaded_at_ts_utc, dep_delay_min AS delay_so_far_min,
           hour(sched_dep_ts_utc)::INT AS sched_dep_hour_utc,
           dayofweek(sched_dep_ts_utc)::INT AS sched_dep_dow_utc,
           {CUTOFF_WEATHER_COLUMNS},
           (SELECT bool_or(h.dep_delay_min >= 15)::INT FROM history h
            WHERE h.flight_key = k.flight_key
              AND h.loaded_at_ts_utc <= h.sched_dep_ts_utc + INTERVAL 6 HOUR) AS is_delayed_15
    FROM known k
    ASOF LEFT JOIN ({weather_observations(weather)}) w
        ON if(flight_key IS NULL, NULL, departure_airport_iata) = w.airport_iata
        AND cutoff_ts_utc >= w.obs_ts_utc"""


def filter_keyed(flights: str) -> str:
    """Return a subquery that filters the `flights` query to rows with a non-null flight key."""
    return f"(SELECT * FROM ({flights}) WHERE flight_key IS NOT NULL)"


CLEAN_FLIGHTS = clean_flights()
CLEAN_WEATHER = clean_weather()
FLIGHT_SNAPSHOTS = flight_snapshots()
FLIGHT_LATEST = flight_latest()
WEATHER_OBSERVATIONS = weather_observations()
WEATHER_LATEST = f"SELECT DISTINCT ON (airport_iata) * FROM ({WEATHER_OBSERVATIONS}) ORDER BY obs_ts_utc DESC"
TRAINING_ROWS = training_rows()

SNAPSHOT_AT_CUTOFF = (
    f"SELECT {', '.join(FLIGHT_FEATURES)} FROM {filter_keyed(TRAINING_ROWS)}"
)

DELAY_LABEL = f"""
    SELECT flight_key, (max(dep_delay_min) >= 15)::INT AS is_delayed_15
    FROM {filter_keyed(FLIGHT_SNAPSHOTS)}
    WHERE loaded_at_ts_utc - sched_dep_ts_utc <= INTERVAL 6 HOUR
    GROUP BY flight_key"""

WEATHER_ASOF = f"""
    SELECT flight_key, {CUTOFF_WEATHER_COLUMNS}
    FROM ({SNAPSHOT_AT_CUTOFF})
    ASOF JOIN ({WEATHER_OBSERVATIONS}) w ON departure_airport_iata = airport_iata AND cutoff_ts_utc >= obs_ts_utc"""

TRAINING_ROWS_BY_LEAD = " UNION ALL ".join(
    f"SELECT {lead} AS lead_min, * FROM {filter_keyed(training_rows(lead_min=lead))}"
    for lead in (60, 180, 360)
)

DEPARTURE_FACTS = f"""
    WITH weather AS ({WEATHER_OBSERVATIONS})
    SELECT flight_key, departure_airport_iata, arrival_airport_iata, airline_iata, sched_dep_ts_utc,
           dep_delay_min, status_normalized = 'cancelled' AS is_cancelled,
           NOT is_cancelled AND dep_delay_min >= 15 AS is_delayed,
           o.obs_ts_utc AS origin_obs_ts_utc, o.condition_main AS origin_condition_main,
           o.temp_c AS origin_temp_c, o.wind_speed_mps AS origin_wind_speed_mps,
           o.visibility_m AS origin_visibility_m,
           d.obs_ts_utc AS dest_obs_ts_utc, d.condition_main AS dest_condition_main,
           d.temp_c AS dest_temp_c, d.wind_speed_mps AS dest_wind_speed_mps,
           d.visibility_m AS dest_visibility_m
    FROM {filter_keyed(FLIGHT_LATEST)}
    ASOF LEFT JOIN weather o ON departure_airport_iata = o.airport_iata AND sched_dep_ts_utc >= o.obs_ts_utc
    ASOF LEFT JOIN weather d ON arrival_airport_iata = d.airport_iata AND sched_dep_ts_utc >= d.obs_ts_utc"""

DATASET_PREVIEW = f"""
    SELECT (row_number() OVER (ORDER BY obs_ts_utc, airport_iata))::INT AS row_position, *
    FROM ({WEATHER_OBSERVATIONS})
    QUALIFY row_position <= 5"""
