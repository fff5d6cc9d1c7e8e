"""Independent DuckDB SQL implementations of the reports over the input tables, used in tests to verify Spark output."""

from gatewind.models import duckdb_sql as models

SNAPSHOTS = models.filter_keyed(models.FLIGHT_SNAPSHOTS)
OBSERVATIONS = f"({models.WEATHER_OBSERVATIONS})"
LATEST_FLIGHTS = f"""(
    SELECT *, sched_dep_ts_utc::DATE AS sched_date, status_normalized = 'cancelled' AS is_cancelled,
           NOT is_cancelled AND dep_delay_min >= 15 AS is_delayed, if(is_cancelled, NULL, dep_delay_min) AS flown_delay
    FROM {models.filter_keyed(models.flight_latest(operations=True))})"""
AIRPORT_POSITIONS = "(SELECT airport_code AS airport_iata, lat, lon FROM airports WHERE isfinite(lat) AND isfinite(lon))"

COUNTS = """count(flight_key) AS flights, count(*) FILTER (is_cancelled) AS cancelled,
    count(*) FILTER (is_delayed) AS delayed"""

_IS_BAD_WEATHER = """ifnull(
    condition_main IN ('Thunderstorm', 'Snow', 'Fog') OR wind_speed_mps >= 12 OR visibility_m < 1500, false)"""


def distance_km(left: str, right: str) -> str:
    """Return a SQL expression for the great-circle distance in km between the coordinates of two table aliases."""
    return f"""2 * 6371 * asin(least(1, sqrt(sin(radians({left}.lat - {right}.lat) / 2) ** 2
        + cos(radians({left}.lat)) * cos(radians({right}.lat)) * sin(radians({left}.lon - {right}.lon) / 2) ** 2)))"""


DELAY_BY_AIRPORT = f"""
    SELECT departure_airport_iata, {COUNTS}, avg((flown_delay >= 15)::INT) AS delayed_share,
           avg(flown_delay) AS mean_delay_min, quantile_cont(flown_delay, 0.5) AS median_delay_min,
           quantile_cont(flown_delay, 0.9) AS p90_delay_min, max(flown_delay) AS max_delay_min
    FROM {LATEST_FLIGHTS}
    GROUP BY ALL"""

WORST_ROUTES = f"""
    SELECT airline_iata,
           (row_number() OVER (PARTITION BY airline_iata
               ORDER BY delay_minutes DESC, departure_airport_iata, arrival_airport_iata))::INT AS route_rank,
           departure_airport_iata, arrival_airport_iata, flights, delayed, delay_minutes
    FROM (
        SELECT airline_iata, departure_airport_iata, arrival_airport_iata, {COUNTS},
               (sum(dep_delay_min) FILTER (is_delayed))::BIGINT AS delay_minutes
        FROM {LATEST_FLIGHTS}
        WHERE NOT is_cancelled AND '' NOT IN (airline_iata, departure_airport_iata, arrival_airport_iata)
        GROUP BY ALL)
    WHERE delayed > 0
    QUALIFY route_rank <= 3"""

DELAY_BY_LOCAL_HOUR = f"""
    SELECT departure_airport_iata, dayofweek(sched_dep_ts_local)::INT AS local_dow,
           hour(sched_dep_ts_local)::INT AS local_hour,
           count(*) AS flights, count(*) FILTER (is_delayed) AS delayed, avg(dep_delay_min) AS mean_delay_min
    FROM {LATEST_FLIGHTS}
    WHERE NOT is_cancelled AND sched_dep_ts_local IS NOT NULL
    GROUP BY ALL"""

PUNCTUALITY_CUBE = f"""
    SELECT grouping(departure_airport_iata, airline_iata, sched_date)::INT AS total_level,
           departure_airport_iata, airline_iata, sched_date, {COUNTS}, avg(flown_delay) AS mean_delay_min
    FROM {LATEST_FLIGHTS}
    GROUP BY CUBE (departure_airport_iata, airline_iata, sched_date)
    HAVING count(*) > 0"""

CANCELLATION_TREND = f"""
    WITH daily AS (SELECT departure_airport_iata, sched_date, {COUNTS} FROM {LATEST_FLIGHTS} GROUP BY ALL)
    SELECT d.departure_airport_iata, d.sched_date, d.flights, d.cancelled,
           d.cancelled / d.flights AS cancelled_share, ifnull(sum(p.flights), 0)::BIGINT AS prior_flights,
           sum(p.cancelled) / sum(p.flights) AS prior_share, cancelled_share - prior_share AS share_change
    FROM daily d
    LEFT JOIN daily p
        ON p.departure_airport_iata = d.departure_airport_iata AND d.sched_date - p.sched_date BETWEEN 1 AND 7
    GROUP BY d.departure_airport_iata, d.sched_date, d.flights, d.cancelled"""

PHYSICAL_DEPARTURES = f"""
    SELECT flight_key, aircraft_reg, departure_airport_iata, arrival_airport_iata, sched_dep_ts_utc,
           status_normalized, dep_delay_min, count(*) OVER movement AS listings,
           array_to_string(list_sort(list(flight_number_clean) OVER movement), ',') AS flight_numbers
    FROM {LATEST_FLIGHTS}
    WINDOW movement AS (
        PARTITION BY departure_airport_iata, date_trunc('minute', sched_dep_ts_utc), ifnull(aircraft_reg, flight_key))
    QUALIFY row_number() OVER (movement ORDER BY is_operator DESC, flight_key) = 1"""

KNOCK_ON_DELAY_CHAINS = f"""
    WITH RECURSIVE legs AS (
        SELECT flight_key, aircraft_reg, dep_delay_min,
               CASE WHEN lag(dep_delay_min) OVER flown >= 15
                     AND lag(sched_dep_ts_utc) OVER flown >= sched_dep_ts_utc - INTERVAL 6 HOUR
                     AND lag(arrival_airport_iata) OVER flown = nullif(departure_airport_iata, '')
                    THEN lag(flight_key) OVER flown END AS continues
        FROM ({PHYSICAL_DEPARTURES})
        WHERE aircraft_reg IS NOT NULL AND status_normalized != 'cancelled'
        WINDOW flown AS (PARTITION BY aircraft_reg ORDER BY sched_dep_ts_utc, flight_key)
        QUALIFY dep_delay_min >= 15),
    chains AS (
        SELECT *, flight_key AS root_flight_key, 1 AS chain_position FROM legs WHERE continues IS NULL
        UNION ALL
        SELECT legs.*, root_flight_key, chain_position + 1 FROM legs JOIN chains ON legs.continues = chains.flight_key)
    SELECT * EXCLUDE (continues), (count(*) OVER whole)::INT AS chain_length,
           (sum(dep_delay_min) OVER whole)::BIGINT AS chain_delay_min
    FROM chains
    WINDOW whole AS (PARTITION BY root_flight_key)"""

STATUS_HISTORY = f"""
    SELECT flight_key, (row_number() OVER flight)::INT AS period_no, status_normalized,
           lag(status_normalized) OVER flight AS previous_status, valid_from,
           lead(valid_from) OVER flight AS valid_to, snapshots
    FROM (
        SELECT flight_key, status_normalized, island, min(loaded_at_ts_utc) AS valid_from, count(*) AS snapshots
        FROM (
            SELECT *, row_number() OVER (PARTITION BY flight_key ORDER BY loaded_at_ts_utc)
                - row_number() OVER (PARTITION BY flight_key, status_normalized ORDER BY loaded_at_ts_utc) AS island
            FROM {SNAPSHOTS})
        GROUP BY ALL)
    WINDOW flight AS (PARTITION BY flight_key ORDER BY valid_from)"""

STATUS_TRANSITIONS = f"""
    WITH periods AS ({STATUS_HISTORY})
    SELECT departure_airport_iata, a.status_normalized AS from_status, b.status_normalized AS to_status,
           count(*) AS transitions, count(DISTINCT a.flight_key) AS flights,
           count(*) / sum(count(*)) OVER (PARTITION BY departure_airport_iata, a.status_normalized)
               AS transition_share,
           avg(epoch_us(a.valid_to) - epoch_us(a.valid_from)) / 60e6 AS mean_minutes_before
    FROM periods a
    JOIN periods b ON b.flight_key = a.flight_key AND b.period_no = a.period_no + 1
    JOIN {LATEST_FLIGHTS} l ON l.flight_key = a.flight_key
    GROUP BY 1, 2, 3"""

DELAY_REVISIONS = f"""
    SELECT flight_key, len(delays) AS snapshots,
           len([i FOR i IN range(1, len(delays)) IF delays[i] != delays[i + 1]]) AS revisions,
           delays[1] AS first_delay_min, delays[-1] AS last_delay_min, list_max(delays) AS max_delay_min,
           first_delayed_at, date_diff('minute', first_delayed_at, scheduled) AS notice_min,
           max_delay_min >= 15 AND last_delay_min < 15 AS recovered
    FROM (
        SELECT flight_key, list(dep_delay_min ORDER BY loaded_at_ts_utc) AS delays,
               min(loaded_at_ts_utc) FILTER (dep_delay_min >= 15) AS first_delayed_at,
               min(sched_dep_ts_utc) AS scheduled
        FROM {SNAPSHOTS}
        GROUP BY flight_key)"""

ESTIMATE_ERROR_BY_LEAD = f"""
    SELECT l.airline_iata, date_sub('hour', s.loaded_at_ts_utc, s.sched_dep_ts_utc) AS lead_hours,
           count(*) AS estimates, avg(s.dep_delay_min - l.dep_delay_min) AS mean_error_min,
           avg(abs(s.dep_delay_min - l.dep_delay_min)) AS mean_abs_error_min,
           avg((abs(s.dep_delay_min - l.dep_delay_min) < 15)::INT) AS within_15_share
    FROM {SNAPSHOTS} s
    JOIN {LATEST_FLIGHTS} l USING (flight_key)
    WHERE l.status_normalized IN ('departed', 'arrived')
      AND s.loaded_at_ts_utc != l.loaded_at_ts_utc AND s.loaded_at_ts_utc <= s.sched_dep_ts_utc
    GROUP BY 1, 2"""

BOARD_AS_OF = f"""
    WITH history AS {SNAPSHOTS},
    hours AS (
        SELECT DISTINCT flight_key, date_trunc('hour', sched_dep_ts_utc) - to_hours(unnest(range(-1, 5))) AS board_at
        FROM history)
    SELECT board_at, s.flight_key, departure_airport_iata, arrival_airport_iata, sched_dep_ts_utc,
           status_normalized, dep_delay_min, loaded_at_ts_utc
    FROM hours
    ASOF JOIN history s ON s.flight_key = hours.flight_key AND board_at >= loaded_at_ts_utc
    WHERE sched_dep_ts_utc >= board_at AND sched_dep_ts_utc < board_at + INTERVAL 3 HOUR"""

OPEN_FLIGHTS_WITH_WEATHER = f"""
    WITH weather AS ({models.WEATHER_LATEST})
    SELECT flight_key, departure_airport_iata, arrival_airport_iata, status_normalized, dep_best_ts_utc,
           dep_best_ts_utc < (SELECT max(loaded_at) FROM bronze_flights) AS is_overdue,
           o.obs_ts_utc AS origin_obs_ts_utc, o.condition_main AS origin_condition_main,
           o.wind_speed_mps AS origin_wind_speed_mps, o.visibility_m AS origin_visibility_m,
           d.obs_ts_utc AS dest_obs_ts_utc, d.condition_main AS dest_condition_main,
           d.wind_speed_mps AS dest_wind_speed_mps, d.visibility_m AS dest_visibility_m
    FROM {LATEST_FLIGHTS}
    LEFT JOIN weather o ON o.airport_iata = departure_airport_iata
    LEFT JOIN weather d ON d.airport_iata = arrival_airport_iata
    WHERE status_normalized IN ('scheduled', 'delayed', 'other')"""

WEATHER_IMPACT_BY_CONDITION = f"""
    WITH examples AS {models.filter_keyed(models.TRAINING_ROWS)}
    SELECT wx_obs_ts_utc IS NOT NULL AS has_weather, condition_main, count(*) AS flights,
           sum(is_delayed_15)::BIGINT AS delayed, avg(is_delayed_15) AS delayed_share,
           avg(is_delayed_15) / (SELECT nullif(avg(is_delayed_15), 0) FROM examples) AS lift
    FROM examples
    GROUP BY 1, 2"""

WEATHER_IMPACT_BY_BAND = f"""
    SELECT (floor(origin_wind_speed_mps / 5) * 5)::INT AS wind_from_mps,
           (floor(origin_visibility_m / 2000) * 2000)::INT AS visibility_from_m,
           count(*) AS flights, avg(is_cancelled::INT) AS cancelled_share,
           avg(is_delayed::INT) FILTER (NOT is_cancelled) AS delayed_share,
           avg(dep_delay_min) FILTER (NOT is_cancelled) AS mean_delay_min
    FROM ({models.DEPARTURE_FACTS})
    GROUP BY 1, 2"""

WEATHER_DELAY_CORRELATION = f"""
    SELECT departure_airport_iata, measure_name, pairs, if(abs(r) <= 1e-9, 0, r) AS correlation,
           if(abs(b) <= 1e-9, 0, b) AS slope
    FROM (
        SELECT departure_airport_iata, measure_name, count(x) AS pairs,
               if(count(DISTINCT x) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1, corr(y, x), NULL) AS r,
               if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS b
        FROM (
            SELECT departure_airport_iata, dep_delay_min AS y,
                   unnest(['temp_c', 'wind_speed_mps', 'visibility_m']) AS measure_name,
                   unnest([origin_temp_c, origin_wind_speed_mps, origin_visibility_m]) AS x
            FROM ({models.DEPARTURE_FACTS})
            WHERE NOT is_cancelled)
        GROUP BY 1, 2)"""

WEATHER_DAILY_SUMMARY = f"""
    SELECT airport_iata, obs_date, count(*) AS observations, min(temp_c) AS min_temp_c,
           avg(temp_c::DECIMAL(6, 2)) AS mean_temp_c, max(temp_c) AS max_temp_c,
           max(wind_speed_mps) AS max_wind_speed_mps, min(visibility_m) AS min_visibility_m,
           first(condition_main ORDER BY alike DESC, condition_main) AS main_condition
    FROM (
        SELECT *, obs_ts_utc::DATE AS obs_date,
               count(condition_main) OVER (PARTITION BY airport_iata, obs_date, condition_main) AS alike
        FROM {OBSERVATIONS})
    GROUP BY 1, 2"""

BAD_WEATHER_SPELLS = f"""
    WITH bad AS (
        SELECT airport_iata, obs_ts_utc,
               least(obs_ts_utc + INTERVAL 6 HOUR,
                     lead(obs_ts_utc) OVER (PARTITION BY airport_iata ORDER BY obs_ts_utc)) AS holds_until
        FROM {OBSERVATIONS}
        WHERE airport_iata != ''
        QUALIFY {_IS_BAD_WEATHER}),
    starts AS (
        SELECT a.airport_iata, a.obs_ts_utc AS started_at
        FROM bad a ANTI JOIN bad b ON a.airport_iata = b.airport_iata AND a.obs_ts_utc = b.holds_until),
    spells AS (
        SELECT bad.airport_iata, started_at, max(holds_until) AS ended_at, count(*) AS observations
        FROM bad ASOF JOIN starts ON bad.airport_iata = starts.airport_iata AND obs_ts_utc >= started_at
        GROUP BY ALL)
    SELECT spells.*, {COUNTS}
    FROM spells
    LEFT JOIN {LATEST_FLIGHTS}
        ON departure_airport_iata = airport_iata AND sched_dep_ts_utc >= started_at AND sched_dep_ts_utc < ended_at
    GROUP BY ALL"""

DELAY_SOURCE_RANK = f"""
    WITH RECURSIVE late AS (
        SELECT departure_airport_iata AS origin, arrival_airport_iata AS destination, dep_delay_min,
               dep_delay_min / sum(dep_delay_min) OVER (PARTITION BY arrival_airport_iata) AS part
        FROM {LATEST_FLIGHTS}
        WHERE is_delayed AND departure_airport_iata != arrival_airport_iata
          AND '' NOT IN (departure_airport_iata, arrival_airport_iata)),
    nodes AS (
        SELECT airport_iata, 1 / count(*) OVER () AS even
        FROM (SELECT origin AS airport_iata FROM late UNION SELECT destination FROM late)),
    scores AS (
        SELECT 0 AS step, airport_iata, even, even AS score FROM nodes
        UNION ALL
        SELECT step + 1, s.airport_iata, even, 0.15 * even + 0.85 * (ifnull(received, 0) + even * (
            SELECT ifnull(sum(score), 0) FROM scores WHERE airport_iata NOT IN (SELECT destination FROM late)))
        FROM scores s
        LEFT JOIN (
            SELECT origin, sum(part * score) AS received
            FROM late JOIN scores ON airport_iata = destination
            GROUP BY origin) ON origin = s.airport_iata
        WHERE step < 20)
    SELECT airport_iata,
           (SELECT ifnull(sum(dep_delay_min), 0) FROM late WHERE origin = airport_iata)::BIGINT AS delay_sent_min,
           score
    FROM scores
    WHERE step = 20"""

DISRUPTION_REACH = f"""
    WITH RECURSIVE routed AS (FROM {LATEST_FLIGHTS} WHERE '' NOT IN (departure_airport_iata, arrival_airport_iata)),
    hub AS (SELECT departure_airport_iata AS hub_iata FROM routed GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
    paths AS (
        SELECT sched_date, arrival_airport_iata AS airport_iata, hub_iata, 1 AS legs, dep_best_ts_utc AS inbound
        FROM routed JOIN hub ON departure_airport_iata = hub_iata
        WHERE is_delayed
        UNION
        SELECT p.sched_date, arrival_airport_iata, hub_iata, legs + 1, dep_best_ts_utc
        FROM paths p JOIN routed f ON f.sched_date = p.sched_date AND departure_airport_iata = airport_iata
        WHERE is_delayed AND dep_best_ts_utc >= inbound + INTERVAL 60 MINUTE)
    SELECT sched_date, airport_iata, hub_iata, min(legs) AS fewest_legs, min(inbound) AS earliest_inbound_ts
    FROM paths
    WHERE airport_iata != hub_iata
    GROUP BY ALL"""

STORM_REGIONS = f"""
    WITH RECURSIVE hits AS (
        SELECT DISTINCT date_trunc('hour', obs_ts_utc) AS obs_hour, airport_iata, lat, lon
        FROM {OBSERVATIONS} JOIN {AIRPORT_POSITIONS} USING (airport_iata)
        WHERE {_IS_BAD_WEATHER}),
    links AS (
        SELECT obs_hour, a.airport_iata, b.airport_iata AS other
        FROM hits a JOIN hits b USING (obs_hour)
        WHERE {distance_km("a", "b")} <= 500),
    connected AS (
        FROM links
        UNION
        SELECT c.obs_hour, c.airport_iata, l.other
        FROM connected c JOIN links l ON l.obs_hour = c.obs_hour AND l.airport_iata = c.other)
    SELECT obs_hour, airport_iata, min(other) AS region_id, count(*) AS region_size FROM connected GROUP BY ALL"""


def _interpolation_join_sql(name: str) -> str:
    non_null_subquery = f"(FROM observations WHERE {name} IS NOT NULL)"
    return f"""
    JOIN (
        SELECT g.*, CASE WHEN a.obs_ts_utc = hour_start THEN a.{name}
                         WHEN a.obs_ts_utc - b.obs_ts_utc <= INTERVAL 6 HOUR
                         THEN (b.{name} * epoch(a.obs_ts_utc - hour_start)
                               + a.{name} * epoch(hour_start - b.obs_ts_utc))
                              / epoch(a.obs_ts_utc - b.obs_ts_utc) END AS {name}
        FROM grid g
        ASOF LEFT JOIN {non_null_subquery} b ON g.airport_iata = b.airport_iata AND hour_start >= b.obs_ts_utc
        ASOF LEFT JOIN {non_null_subquery} a ON g.airport_iata = a.airport_iata AND hour_start <= a.obs_ts_utc
    ) USING (airport_iata, hour_start)"""


AIRPORT_HOURLY_SERIES = f"""
    WITH observations AS MATERIALIZED {OBSERVATIONS},
    traffic AS (
        SELECT departure_airport_iata AS airport_iata, date_trunc('hour', sched_dep_ts_utc) AS hour_start, {COUNTS}
        FROM {LATEST_FLIGHTS}
        GROUP BY ALL),
    grid AS MATERIALIZED (
        SELECT airport_iata, on_date + to_hours(hours) AS hour_start
        FROM (SELECT airport_iata, obs_ts_utc::DATE AS on_date FROM observations
              UNION SELECT airport_iata, hour_start::DATE FROM traffic), range(24) AS clock(hours)
        WHERE airport_iata != '')
    SELECT * REPLACE (ifnull(flights, 0) AS flights, ifnull(cancelled, 0) AS cancelled, ifnull(delayed, 0) AS delayed)
    FROM grid {"".join(map(_interpolation_join_sql, ("temp_c", "pressure", "humidity", "wind_speed_mps", "visibility_m")))}
    LEFT JOIN traffic USING (airport_iata, hour_start)"""
