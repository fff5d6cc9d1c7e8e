"""Changes between consecutive flight snapshots. The functions take the snapshots of flights with a `flight_key`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, lit

from gatewind.functions.times import (
    HOUR,
    MINUTE,
    elapsed,
    floor_time,
    minutes_between,
    periods_between,
)
from gatewind.models.silver import SNAPSHOT_ORDER, flight_precedence
from gatewind.operators.hints import with_optimizer_barrier
from gatewind.operators.latest import latest_per_key, top_n_per_key
from gatewind.rules import (
    DELAY_THRESHOLD_MIN,
    IS_CANCELLED,
    IS_COMPLETED,
    IS_LATE,
    POLL_WINDOW,
)

_IS_PERIOD_START = "(previous.status_normalized IS DISTINCT FROM status_normalized)"


def _with_adjacent_snapshots(snapshots: DataFrame, *columns: str) -> DataFrame:
    adjacent_cols = ["status_normalized", "loaded_at_ts_utc"]
    return SNAPSHOT_ORDER.with_adjacent(
        snapshots.selectExpr("flight_key", *adjacent_cols, *columns), adjacent_cols
    )


def status_history(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots with the same status into one row, with a validity interval in load time."""
    flagged = _with_adjacent_snapshots(snapshots).selectExpr(
        "flight_key",
        "loaded_at_ts_utc",
        "status_normalized",
        f"int({_IS_PERIOD_START}) AS period_no",
        "nullif(previous.status_normalized, status_normalized) AS previous_status",
        "IF(next.status_normalized != status_normalized, next.loaded_at_ts_utc, NULL) AS valid_to",
    )
    return (
        SNAPSHOT_ORDER.running(flagged, {"period_no": F.sum})
        .groupBy("flight_key", expr("int(period_no) AS period_no"), "status_normalized")
        .agg(
            expr("max(previous_status) AS previous_status"),
            expr("min(loaded_at_ts_utc) AS valid_from"),
            expr("max(valid_to) AS valid_to"),
            expr("count(*) AS snapshots"),
        )
    )


def status_changes(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots whose status differs from the flight's previously loaded snapshot."""
    return (
        _with_adjacent_snapshots(snapshots, "dep_delay_min", "sched_dep_ts_utc")
        .filter("previous.status_normalized != status_normalized")
        .selectExpr(
            "flight_key",
            "loaded_at_ts_utc AS changed_at",
            "previous.status_normalized AS from_status",
            "status_normalized AS to_status",
            "previous.loaded_at_ts_utc AS previous_at",
            "dep_delay_min",
            "sched_dep_ts_utc",
        )
    )


def status_transitions(snapshots: DataFrame) -> DataFrame:
    """Compute the frequency of each status transition per airport, and the mean time spent in the prior status."""
    # Keep the last snapshot even if it does not start a period, because it determines the flight's airport.
    starts = _with_adjacent_snapshots(snapshots, "departure_airport_iata").filter(
        f"{_IS_PERIOD_START} OR next IS NULL"
    )
    per_flight = (
        _with_adjacent_snapshots(starts, "departure_airport_iata")
        .withColumn(
            "minutes", elapsed("previous.loaded_at_ts_utc", "loaded_at_ts_utc", MINUTE)
        )
        .withColumns(
            {
                "from_status": col("previous.status_normalized"),
                "to_status": col("status_normalized"),
            }
        )
        .groupBy("flight_key", "from_status", "to_status")
        .agg(
            expr("count(*) AS moves"),
            expr("sum(minutes) AS minutes"),
            expr("max(IF(next IS NULL, departure_airport_iata, NULL)) AS last_airport"),
        )
        .withColumn(
            "departure_airport_iata",
            expr("max(last_airport) OVER (PARTITION BY flight_key)"),
        )
    )
    per_airport = (
        per_flight.filter("from_status != to_status")
        .groupBy("departure_airport_iata", "from_status", "to_status")
        .agg(
            expr("sum(moves) AS transitions"),
            expr("count(*) AS flights"),
            expr("sum(minutes) AS minutes"),
        )
    )
    return per_airport.selectExpr(
        "* EXCEPT (minutes)",
        "transitions / sum(transitions) OVER (PARTITION BY departure_airport_iata, from_status) AS transition_share",
        "minutes / transitions AS mean_minutes_before",
    )


def delay_revisions(snapshots: DataFrame) -> DataFrame:
    """Summarize the revisions to each flight's announced delay and how much notice of a delay was given."""
    reported_late_at = f"IF({IS_LATE}, loaded_at_ts_utc, NULL)"
    return (
        SNAPSHOT_ORDER.with_adjacent(snapshots, ["dep_delay_min"])
        .withColumn(
            "notice_min", minutes_between("loaded_at_ts_utc", "sched_dep_ts_utc")
        )
        .groupBy("flight_key")
        .agg(
            expr("count(*) AS snapshots"),
            expr("count_if(previous.dep_delay_min != dep_delay_min) AS revisions"),
            expr("min_by(dep_delay_min, loaded_at_ts_utc) AS first_delay_min"),
            expr("max_by(dep_delay_min, loaded_at_ts_utc) AS last_delay_min"),
            expr("max(dep_delay_min) AS max_delay_min"),
            expr(f"min({reported_late_at}) AS first_delayed_at"),
            expr(f"min_by(notice_min, {reported_late_at}) AS notice_min"),
        )
        .withColumn(
            "recovered",
            expr(
                f"first_delayed_at IS NOT NULL AND last_delay_min < {DELAY_THRESHOLD_MIN}"
            ),
        )
    )


def estimate_error_by_lead(snapshots: DataFrame) -> DataFrame:
    """Compare announced delays with the final delays of completed flights, by airline and whole hours of lead time."""
    cols = (
        "flight_key",
        "loaded_at_ts_utc",
        "sched_dep_ts_utc",
        "dep_delay_min",
        "status_normalized",
        "airline_iata",
    )
    history = with_optimizer_barrier(snapshots.selectExpr(*cols))
    final_delays = (
        latest_per_key(history, ["flight_key"], ["loaded_at_ts_utc"])
        .filter(IS_COMPLETED)
        .selectExpr(
            "flight_key",
            "airline_iata",
            "dep_delay_min AS final_delay",
            "loaded_at_ts_utc AS final_load",
        )
    )
    return (
        history.filter("loaded_at_ts_utc <= sched_dep_ts_utc")
        .drop("airline_iata")
        .join(with_optimizer_barrier(final_delays), "flight_key")
        .filter("loaded_at_ts_utc < final_load")
        .withColumn("error", expr("dep_delay_min - final_delay"))
        .groupBy(
            "airline_iata",
            periods_between("loaded_at_ts_utc", "sched_dep_ts_utc", HOUR).alias(
                "lead_hours"
            ),
        )
        .agg(
            expr("count(*) AS estimates"),
            expr("avg(error) AS mean_error_min"),
            expr("avg(abs(error)) AS mean_abs_error_min"),
            expr(f"avg(int(abs(error) < {DELAY_THRESHOLD_MIN})) AS within_15_share"),
        )
    )


def build_hourly_boards(flights: DataFrame) -> DataFrame:
    """Build hourly departure boards with each flight's state as of that hour. Accepts cleaned rows or snapshots.

    A flight can only appear on the boards of the few hours before its scheduled departure, so each row is
    exploded over those hours instead of being joined to a calendar table.
    """
    hour_offsets = explode(
        array(*(lit(hours * HOUR) for hours in range(POLL_WINDOW // HOUR)))
    )
    candidates = (
        flights.filter("loaded_at_ts_utc <= sched_dep_ts_utc")
        .withColumn("sched_hour", floor_time("sched_dep_ts_utc", HOUR))
        .withColumn("back", hour_offsets)
        .withColumn("board_at", expr("sched_hour - back"))
        .filter("loaded_at_ts_utc <= board_at")
    )
    return latest_per_key(
        candidates, ["flight_key", "board_at"], flight_precedence(flights)
    ).selectExpr(
        "board_at",
        "flight_key",
        "departure_airport_iata",
        "arrival_airport_iata",
        "sched_dep_ts_utc",
        "status_normalized",
        "dep_delay_min",
        "loaded_at_ts_utc",
    )


def build_disruption_reports(flights: DataFrame) -> DataFrame:
    """Return one row for each alert that a cleaned flight row triggers: 'delayed', 'cancelled' or both."""
    triggers = f"stack(2, 'delayed', {IS_LATE}, 'cancelled', {IS_CANCELLED}) AS (alert_type, triggered)"
    reports = flights.selectExpr(
        "flight_key",
        triggers,
        "loaded_at_ts_utc AS first_reported_at",
        "dep_delay_min",
        "sched_dep_ts_utc",
    )
    return reports.filter("triggered").drop("triggered")


def first_reports(reports: DataFrame) -> DataFrame:
    """Return the earliest report per flight and alert type, breaking ties by the longest delay."""
    order_by = ["first_reported_at", desc("dep_delay_min")]
    return top_n_per_key(
        reports, ["flight_key", "alert_type"], order_by, 1, "position"
    ).drop("position")
