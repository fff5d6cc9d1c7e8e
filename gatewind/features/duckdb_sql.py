"""Reference DuckDB SQL for the features, using plain range joins on the input tables. Tests compare Spark against it."""

from gatewind.analytics.duckdb_sql import OBSERVATIONS, AIRPORT_POSITIONS, distance_km
from gatewind.models import duckdb_sql as models

_EXAMPLES_CTE = f"examples AS MATERIALIZED {models.filter_keyed(models.TRAINING_ROWS)}"
_STATES_CTE = f"""states AS MATERIALIZED (
    SELECT *, lead(loaded_at_ts_utc, 1, 'infinity') OVER (PARTITION BY flight_key ORDER BY loaded_at_ts_utc)
        AS replaced_at
    FROM {models.filter_keyed(models.flight_snapshots(operations=True))})"""
_IS_KNOWN_STATE = """s.flight_key != f.flight_key
    AND s.loaded_at_ts_utc <= cutoff_ts_utc AND cutoff_ts_utc < s.replaced_at"""

WEATHER_KNOWN_AT_CUTOFF = f"""
    WITH {_EXAMPLES_CTE},
    flagged AS (
        SELECT flight_key, departure_airport_iata, cutoff_ts_utc,
               ifnull(loaded_at_ts_utc > cutoff_ts_utc, false) AS differs_from_gold
        FROM examples
        LEFT JOIN {OBSERVATIONS} ON airport_iata = departure_airport_iata AND obs_ts_utc = wx_obs_ts_utc)
    SELECT DISTINCT ON (flight_key) flight_key, cutoff_ts_utc, {models.CUTOFF_WEATHER_COLUMNS},
           loaded_at_ts_utc AS wx_loaded_at, differs_from_gold
    FROM flagged
    LEFT JOIN ({models.clean_weather()}) w
        ON airport_iata = departure_airport_iata AND obs_ts_utc <= cutoff_ts_utc AND loaded_at_ts_utc <= cutoff_ts_utc
    ORDER BY {models.WEATHER_ORDER}"""

WEATHER_TREND_FEATURES = f"""
    WITH {_EXAMPLES_CTE}
    SELECT flight_key, cutoff_ts_utc, count(obs_ts_utc) AS observations,
           avg(w.temp_c::DECIMAL(6, 2)) AS mean_temp_c, max(w.wind_speed_mps) AS max_wind_speed_mps,
           min(w.visibility_m) AS min_visibility_m,
           if(count(pressure) > 1, arg_max(pressure, obs_ts_utc) - arg_min(pressure, obs_ts_utc), NULL)
               AS pressure_change_hpa
    FROM examples
    LEFT JOIN {OBSERVATIONS} w
        ON airport_iata = departure_airport_iata
        AND obs_ts_utc > cutoff_ts_utc - INTERVAL 6 HOUR AND obs_ts_utc <= cutoff_ts_utc
    GROUP BY 1, 2"""

NEARBY_WEATHER_FALLBACK = f"""
    WITH {_EXAMPLES_CTE},
    needy AS (
        SELECT flight_key, departure_airport_iata, cutoff_ts_utc FROM examples
        WHERE wx_obs_ts_utc IS NULL OR wx_obs_ts_utc < cutoff_ts_utc - INTERVAL 6 HOUR),
    offers AS (
        SELECT DISTINCT ON (flight_key) flight_key, w.airport_iata AS donor_iata,
               {distance_km("here", "there")} AS distance_km, {models.CUTOFF_WEATHER_COLUMNS}
        FROM needy
        JOIN {AIRPORT_POSITIONS} here ON here.airport_iata = departure_airport_iata
        JOIN {OBSERVATIONS} w ON obs_ts_utc BETWEEN cutoff_ts_utc - INTERVAL 6 HOUR AND cutoff_ts_utc
        JOIN {AIRPORT_POSITIONS} there ON there.airport_iata = w.airport_iata
        WHERE donor_iata != departure_airport_iata AND distance_km <= 500
        ORDER BY distance_km, donor_iata, obs_ts_utc DESC)
    SELECT * FROM needy LEFT JOIN offers USING (flight_key)"""


def _past_week_delays_sql(prefix: str, join_key: str) -> str:
    return f"""(
    SELECT f.flight_key, f.cutoff_ts_utc, count(h.flight_key) AS {prefix}_flights,
           avg(h.is_delayed_15) AS {prefix}_delayed_share
    FROM examples f
    LEFT JOIN examples h
        ON h.{join_key} = f.{join_key}
        AND h.sched_dep_ts_utc + INTERVAL 6 HOUR > f.cutoff_ts_utc - INTERVAL 7 DAY
        AND h.sched_dep_ts_utc + INTERVAL 6 HOUR <= f.cutoff_ts_utc
    GROUP BY 1, 2)"""


RECENT_DELAY_FEATURES = f"""
    WITH {_EXAMPLES_CTE}
    SELECT * FROM {_past_week_delays_sql("airport", "departure_airport_iata")}
    JOIN {_past_week_delays_sql("airline", "airline_iata")} USING (flight_key, cutoff_ts_utc)"""

CONGESTION_FEATURES = f"""
    WITH {_EXAMPLES_CTE}, {_STATES_CTE}
    SELECT f.flight_key, cutoff_ts_utc, count(s.flight_key) AS nearby_flights,
           count(*) FILTER (dep_delay_min >= 15) AS nearby_delayed
    FROM examples f
    LEFT JOIN states s
        ON {_IS_KNOWN_STATE} AND s.departure_airport_iata = f.departure_airport_iata
        AND status_normalized != 'cancelled'
        AND abs(date_diff('minute', s.sched_dep_ts_utc, f.sched_dep_ts_utc)) <= 30
    GROUP BY 1, 2"""

INBOUND_AIRCRAFT_FEATURES = f"""
    WITH {_EXAMPLES_CTE}, {_STATES_CTE}
    SELECT DISTINCT ON (f.flight_key) f.flight_key, cutoff_ts_utc, own.aircraft_reg,
           s.flight_key AS inbound_flight_key, s.status_normalized AS inbound_status,
           s.dep_delay_min AS inbound_delay_min
    FROM examples f
    JOIN states own ON own.flight_key = f.flight_key AND own.loaded_at_ts_utc = snapshot_loaded_at_ts_utc
    LEFT JOIN states s
        ON {_IS_KNOWN_STATE} AND s.aircraft_reg = own.aircraft_reg
        AND date_diff('minute', s.sched_dep_ts_utc, f.sched_dep_ts_utc) BETWEEN 1 AND 720
    ORDER BY date_trunc('minute', s.sched_dep_ts_utc) DESC, s.flight_key"""
