"""Features derived from other flights, using only data loaded by each flight's cutoff.

Each input row contributes to a single contiguous interval of cutoffs, so the features aggregate over
the intervals that cover each cutoff, which avoids a pairwise self-join of flights.
Snapshots loaded more than a feature's window after their own cutoff affect no flight and can be filtered out.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from gatewind.functions.times import MINUTE, WEEK, floor_time
from gatewind.models.gold import flights_at_cutoff
from gatewind.models.silver import FLIGHT_STATE, SNAPSHOT_ORDER
from gatewind.operators.hints import with_optimizer_barrier
from gatewind.operators.intervals import (
    aggregate_covering_intervals,
    sum_covering_intervals,
)
from gatewind.rules import IS_CANCELLED, IS_LATE, LABEL_HORIZON, PREDICTION_LEAD
from gatewind.sources.scratch import materialize

HISTORY_WINDOW = WEEK

# Departures within this window before or after a flight's scheduled minute count towards its congestion.
CONGESTION_WINDOW = 30 * MINUTE

# An aircraft's previous leg is scheduled at most this long before the flight.
INBOUND_WINDOW = 720 * MINUTE


def compute_recent_delay_rates(labelled_flights: DataFrame) -> DataFrame:
    """Compute airport and airline delay rates over flights whose label became final in the week up to each cutoff."""
    flights = with_optimizer_barrier(
        labelled_flights.withColumn(
            "since", col("sched_dep_ts_utc") + LABEL_HORIZON
        ).selectExpr(
            "flight_key",
            "cutoff_ts_utc",
            "'airport ' || departure_airport_iata AS airport_key",
            "'airline ' || airline_iata AS airline_key",
            "since",
            "is_delayed_15 AS delayed",
        )
    )
    intervals = flights.withColumn("until", col("since") + HISTORY_WINDOW).selectExpr(
        "explode(array(airport_key, airline_key)) AS key",
        "since",
        "until",
        "1 AS flights",
        "delayed",
    )
    lookups = {
        "airport": ("airport_key", "cutoff_ts_utc"),
        "airline": ("airline_key", "cutoff_ts_utc"),
    }
    return sum_covering_intervals(
        flights, lookups, intervals, ["flights", "delayed"]
    ).selectExpr(
        "flight_key",
        "cutoff_ts_utc",
        "coalesce(airport.flights, 0) AS airport_flights",
        "try_divide(airport.delayed, airport.flights) AS airport_delayed_share",
        "coalesce(airline.flights, 0) AS airline_flights",
        "try_divide(airline.delayed, airline.flights) AS airline_delayed_share",
    )


def congestion(snapshots: DataFrame) -> DataFrame:
    """Count the other departures scheduled around each flight at its airport, and how many were delayed.

    Sums all states that apply to an airport and cutoff, then subtracts the flight's own contribution.
    """
    state_changes = _get_state_changes(snapshots)
    states = (
        _with_cutoff_range(state_changes, -CONGESTION_WINDOW, CONGESTION_WINDOW)
        .filter(f"NOT {IS_CANCELLED}")
        .selectExpr(
            "flight_key AS own_key",
            "own_cutoff",
            "departure_airport_iata AS key",
            "since",
            "until",
            "1 AS planned",
            f"int({IS_LATE}) AS late",
        )
    )
    own_cutoff_states = states.filter(
        "since < own_cutoff + INTERVAL 1 MINUTE AND own_cutoff < until"
    )
    is_own_state = expr("""own_key = flight_key AND key = departure_airport_iata
                             AND since <= cutoff_ts_utc AND cutoff_ts_utc < until""")
    lookups = {"around": ("departure_airport_iata", "cutoff_ts_utc")}
    flights = flights_at_cutoff(state_changes).select("flight_key", *lookups["around"])
    return (
        sum_covering_intervals(flights, lookups, states, ["planned", "late"])
        .join(own_cutoff_states, is_own_state, "left")
        .selectExpr(
            "flight_key",
            "cutoff_ts_utc",
            "coalesce(around.planned, 0) - coalesce(planned, 0) AS nearby_flights",
            "coalesce(around.late, 0) - coalesce(late, 0) AS nearby_delayed",
        )
    )


def inbound_aircraft(snapshot_operations: DataFrame) -> DataFrame:
    """Return the status and delay of the aircraft's previous scheduled leg, as of each flight's cutoff.

    Aircraft can be swapped, so a leg matches only while its latest known state has the same registration.
    Selects the leg with the latest scheduled minute, breaking ties by the smallest flight key.
    """
    state_changes = _get_state_changes(snapshot_operations, "aircraft_reg")
    leg_expr = "struct(TIMESTAMP_NTZ '1970-01-01' - own_cutoff AS age, flight_key, status_normalized, dep_delay_min)"
    states = (
        _with_cutoff_range(state_changes, MINUTE, INBOUND_WINDOW)
        .groupBy(expr("aircraft_reg AS key"), "since", "until")
        .agg(expr(f"min({leg_expr}) AS leg"))
    )
    lookups = {"inbound": ("aircraft_reg", "cutoff_ts_utc")}
    flights = flights_at_cutoff(state_changes, carry=["aircraft_reg"]).select(
        "flight_key", *lookups["inbound"]
    )
    return aggregate_covering_intervals(
        flights, lookups, states, {"leg": F.min}
    ).selectExpr(
        "flight_key",
        "cutoff_ts_utc",
        "aircraft_reg",
        "inbound.leg.flight_key AS inbound_flight_key",
        "inbound.leg.status_normalized AS inbound_status",
        "inbound.leg.dep_delay_min AS inbound_delay_min",
    )


def _get_state_changes(snapshots: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the snapshots that changed their flight's state, with `replaced_at` set to the next change's load time."""
    state_cols = [*FLIGHT_STATE, *extra_cols]
    projected_df = snapshots.selectExpr("flight_key", "loaded_at_ts_utc", *state_cols)
    has_changed = f"previous IS DISTINCT FROM struct({', '.join(state_cols)})"
    changes = SNAPSHOT_ORDER.with_adjacent(projected_df, state_cols).filter(has_changed)
    with_next_df = SNAPSHOT_ORDER.with_adjacent(changes, ["loaded_at_ts_utc"])
    return materialize(
        with_next_df.selectExpr(
            *projected_df.columns, "next.loaded_at_ts_utc AS replaced_at"
        ),
        "state_changes",
    )


def _with_cutoff_range(
    states: DataFrame, earliest_offset: timedelta, latest_offset: timedelta
) -> DataFrame:
    """Add the half-open range of cutoffs [`since`, `until`) in which a state applies to another flight.

    The state must be its flight's latest at the cutoff, and the other flight's scheduled minute must lie
    between the two offsets (inclusive) from the state's scheduled minute. Empty ranges are dropped.
    """
    bounds = {
        "since": greatest("loaded_at_ts_utc", col("own_cutoff") + earliest_offset),
        "until": least("replaced_at", col("own_cutoff") + (latest_offset + MINUTE)),
    }
    return (
        states.withColumn(
            "own_cutoff", floor_time("sched_dep_ts_utc", MINUTE) - lit(PREDICTION_LEAD)
        )
        .withColumns(bounds)
        .filter("since < until")
    )
