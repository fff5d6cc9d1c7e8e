"""Gold models: point-in-time training rows and the departure fact table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, hour, lit, struct, when

from gatewind.functions.times import MINUTE, weekday_from_sunday
from gatewind.models.silver import filter_keyed
from gatewind.operators.timeline import asof_join
from gatewind.rules import (
    DELAY_THRESHOLD_MIN,
    IS_CANCELLED,
    IS_DELAYED,
    LABEL_HORIZON,
    PREDICTION_LEAD,
)

# Maps each weather feature column to its source column in the observations.
WEATHER_FEATURES = {
    "wx_obs_ts_utc": "obs_ts_utc",
    "temp_c": "temp_c",
    "pressure_hpa": "pressure",
    "humidity_pct": "humidity",
    "wind_speed_mps": "wind_speed_mps",
    "wind_deg": "wind_deg",
    "visibility_m": "visibility_m",
    "condition_main": "condition_main",
}

# Flight feature columns of a training row.
FLIGHT_FEATURES = (
    "flight_key",
    "departure_airport_iata",
    "arrival_airport_iata",
    "airline_iata",
    "flight_number_clean",
    "status_at_cutoff",
    "sched_dep_ts_utc",
    "cutoff_ts_utc",
    "snapshot_loaded_at_ts_utc",
    "delay_so_far_min",
    "sched_dep_hour_utc",
    "sched_dep_dow_utc",
)

TRAINING_COLUMNS = (*FLIGHT_FEATURES, *WEATHER_FEATURES, "is_delayed_15")

_FACT_WEATHER = (
    "obs_ts_utc",
    "condition_main",
    "temp_c",
    "wind_speed_mps",
    "visibility_m",
)


def state_at_cutoff(
    lead: timedelta = PREDICTION_LEAD, carry: Sequence[str] = ()
) -> Column:
    """Return an aggregate for a flight's latest snapshot loaded at least `lead` before scheduled departure.

    The result is null for a flight first seen after the cutoff. `carry` lists additional columns to include.
    """
    state_exprs = [
        "loaded_at_ts_utc AS snapshot_loaded_at_ts_utc",
        "departure_airport_iata",
        "arrival_airport_iata",
        "airline_iata",
        "flight_number_clean",
        "status_normalized AS status_at_cutoff",
        "sched_dep_ts_utc",
        "dep_delay_min AS delay_so_far_min",
        *carry,
    ]
    is_loaded_by_cutoff = expr("sched_dep_ts_utc - loaded_at_ts_utc") >= lit(lead)
    return F.max(when(is_loaded_by_cutoff, expr(f"struct({', '.join(state_exprs)})")))


def ever_reported(condition: str, horizon: timedelta = LABEL_HORIZON) -> Column:
    """Return a per-flight aggregate: 1 if any snapshot loaded within the horizon meets `condition`, else 0.

    A later recovery does not reset the flag. Rows with a null key do not identify a single flight and get null.
    """
    is_within_horizon = expr("loaded_at_ts_utc - sched_dep_ts_utc") <= lit(horizon)
    return F.max(
        when(
            is_within_horizon,
            expr(f"IF(flight_key IS NULL, NULL, CAST({condition} AS int))"),
        )
    )


def delay_label(
    threshold_min: int = DELAY_THRESHOLD_MIN, horizon: timedelta = LABEL_HORIZON
) -> Column:
    """Return an aggregate that computes the `is_delayed_15` label from a flight's snapshots."""
    return ever_reported(f"dep_delay_min >= {threshold_min}", horizon).alias(
        "is_delayed_15"
    )


def build_delay_labels(snapshots: DataFrame) -> DataFrame:
    """Compute the delay label for each keyed flight with a snapshot within the label horizon."""
    return (
        snapshots.groupBy("flight_key")
        .agg(delay_label())
        .filter("is_delayed_15 IS NOT NULL")
    )


def final_state() -> Column:
    """Return an aggregate for a flight's most recently loaded snapshot, as the `final` struct."""
    return expr(
        "max(struct(loaded_at_ts_utc, status_normalized, dep_delay_min, departure_airport_iata)) AS final"
    )


def flights_at_cutoff(
    snapshots: DataFrame,
    *outcome_aggs: Column,
    lead: timedelta = PREDICTION_LEAD,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per flight known at its cutoff, with its cutoff state and the given outcome aggregates.

    State and outcomes are computed in one groupBy with map-side partial aggregation, which avoids a join.
    """
    flights = snapshots.groupBy("flight_key").agg(
        state_at_cutoff(lead, carry).alias("state"), *outcome_aggs
    )
    return flatten_state(flights.filter("state IS NOT NULL"), lit(lead))


def flatten_state(flights: DataFrame, lead: Column) -> DataFrame:
    """Flatten the `state` struct and derive the cutoff timestamp and calendar features."""
    scheduled_ts = expr("sched_dep_ts_utc")
    derived_columns = {
        "cutoff_ts_utc": scheduled_ts - lead,
        "sched_dep_hour_utc": hour(scheduled_ts),
        "sched_dep_dow_utc": weekday_from_sunday(scheduled_ts),
    }
    return flights.selectExpr("*", "state.*").drop("state").withColumns(derived_columns)


def with_cutoff_weather(flights: DataFrame, observations: DataFrame) -> DataFrame:
    """Add the departure airport's latest observation at or before the cutoff, and its `wx_loaded_at`.

    The as-of join uses observation time only, regardless of staleness or load time. Null keys get no weather.
    """
    weather_history = observations.selectExpr(
        "airport_iata", *WEATHER_FEATURES.values(), "loaded_at_ts_utc"
    )
    lookup = ("IF(flight_key IS NULL, NULL, departure_airport_iata)", "cutoff_ts_utc")
    joined_df = asof_join(
        flights, {"weather": lookup}, weather_history, "airport_iata", "obs_ts_utc"
    )
    loaded_at_expr = "weather.loaded_at_ts_utc AS wx_loaded_at"
    return joined_df.selectExpr(
        *flights.columns, *weather_feature_exprs("weather"), loaded_at_expr
    )


def weather_feature_exprs(observation_col: str) -> list[str]:
    """Return SQL expressions that flatten an observation struct into the weather feature columns."""
    return [
        f"{observation_col}.{source} AS {name}"
        for name, source in WEATHER_FEATURES.items()
    ]


def training_rows(
    snapshots: DataFrame,
    observations: DataFrame,
    lead: timedelta = PREDICTION_LEAD,
    threshold_min: int = DELAY_THRESHOLD_MIN,
    horizon: timedelta = LABEL_HORIZON,
) -> DataFrame:
    """Build training rows with flight and weather features as of the cutoff, plus the delay label.

    Snapshots loaded after the cutoff affect only the label. Flights first seen after the cutoff are excluded.
    """
    flights = flights_at_cutoff(
        snapshots, delay_label(threshold_min, horizon), lead=lead
    )
    return with_cutoff_weather(flights, observations).selectExpr(*TRAINING_COLUMNS)


def training_rows_by_lead(
    snapshots: DataFrame, observations: DataFrame, leads_min: Sequence[int]
) -> DataFrame:
    """Build training rows for keyed flights at several lead times, in one pass over both histories."""
    states = [
        struct(
            lit(minutes).alias("lead_min"),
            state_at_cutoff(minutes * MINUTE).alias("state"),
        )
        for minutes in leads_min
    ]
    flights = (
        filter_keyed(snapshots)
        .groupBy("flight_key")
        .agg(array(*states).alias("states"), delay_label())
        .selectExpr("flight_key", "is_delayed_15", "inline(states)")
        .filter("state IS NOT NULL")
    )
    cutoff_states = flatten_state(flights, col("lead_min") * lit(MINUTE))
    return with_cutoff_weather(cutoff_states, observations).selectExpr(
        "lead_min", *TRAINING_COLUMNS
    )


def departure_facts(
    latest_flights: DataFrame,
    observations: DataFrame,
    airport_roles: Sequence[str] = ("origin", "dest"),
) -> DataFrame:
    """Return each keyed flight's outcome, with the weather for each airport role as of scheduled departure."""
    flights = filter_keyed(latest_flights).selectExpr(
        "flight_key",
        "departure_airport_iata",
        "arrival_airport_iata",
        "airline_iata",
        "sched_dep_ts_utc",
        "dep_delay_min",
        f"{IS_CANCELLED} AS is_cancelled",
        f"{IS_DELAYED} AS is_delayed",
    )
    airport_cols = {"origin": "departure_airport_iata", "dest": "arrival_airport_iata"}
    lookups = {role: (airport_cols[role], "sched_dep_ts_utc") for role in airport_roles}
    weather_history = observations.selectExpr("airport_iata", *_FACT_WEATHER)
    joined_df = asof_join(
        flights, lookups, weather_history, "airport_iata", "obs_ts_utc"
    )
    weather_exprs = [
        f"{role}.{name} AS {role}_{name}"
        for role in airport_roles
        for name in _FACT_WEATHER
    ]
    return joined_df.selectExpr(*flights.columns, *weather_exprs)
