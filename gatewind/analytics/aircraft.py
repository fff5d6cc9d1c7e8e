"""Aircraft-level reports, built from the latest flight records including their operations columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from gatewind.functions.times import HOUR, MINUTE, period_index
from gatewind.operators.hints import with_optimizer_barrier
from gatewind.operators.timeline import Timeline
from gatewind.rules import IS_CANCELLED, IS_LATE

# Maximum gap between scheduled departures for a delay to count as propagating to the next leg.
MAX_PROPAGATION_GAP = 6 * HOUR

_LEAD_COLUMNS = (
    "arrival_airport_iata",
    "sched_dep_ts_utc",
    "status_normalized",
    "dep_delay_min",
)


def physical_departures(latest_operations: DataFrame) -> DataFrame:
    """Deduplicate codeshares to one row per aircraft movement, preferring the operating carrier, then the smallest key.

    Listings are grouped by departure airport, scheduled minute and aircraft. Listings with a null
    aircraft registration are never merged.
    """
    return (
        latest_operations.groupBy(
            "aircraft_reg",
            "departure_airport_iata",
            period_index("sched_dep_ts_utc", MINUTE).alias("minute"),
            expr("IF(aircraft_reg IS NULL, flight_key, NULL) AS alone"),
        )
        .agg(
            expr(
                f"min(struct(NOT is_operator AS is_codeshare, flight_key, {', '.join(_LEAD_COLUMNS)})) AS lead"
            ),
            expr("count(*) AS listings"),
            expr(
                "array_join(sort_array(collect_list(flight_number_clean)), ',') AS flight_numbers"
            ),
        )
        .selectExpr(
            "lead.flight_key",
            "aircraft_reg",
            "departure_airport_iata",
            *(f"lead.{name}" for name in _LEAD_COLUMNS),
            "listings",
            "flight_numbers",
        )
    )


def build_delay_propagation_chains(departures: DataFrame) -> DataFrame:
    """Return each delayed physical departure with its position in the aircraft's chain of consecutive delayed legs.

    This is a gaps-and-islands problem: running counts of legs and chain starts per aircraft give each
    leg its chain and position without iteration, regardless of chain length.
    """
    partition_cols = ["aircraft_reg"]
    order_cols = ["sched_dep_ts_utc", "flight_key"]
    timeline = Timeline(partition_cols, order_cols)
    legs = departures.filter(
        f"aircraft_reg IS NOT NULL AND NOT {IS_CANCELLED}"
    ).selectExpr(
        *partition_cols,
        *order_cols,
        "departure_airport_iata",
        "arrival_airport_iata",
        "dep_delay_min",
        f"{IS_LATE} AS is_late",
    )
    continues_chain = expr(
        "previous.is_late AND previous.arrival_airport_iata = departure_airport_iata AND departure_airport_iata != ''"
    ) & (
        expr("sched_dep_ts_utc - previous.sched_dep_ts_utc") <= lit(MAX_PROPAGATION_GAP)
    )
    delayed_legs = (
        timeline.with_adjacent(
            legs, ["is_late", "arrival_airport_iata", "sched_dep_ts_utc"]
        )
        .filter("is_late")
        .withColumn("chain", when(continues_chain, 0).otherwise(1))
        .selectExpr(*partition_cols, *order_cols, "dep_delay_min", "chain", "1 AS leg")
    )
    numbered_legs = with_optimizer_barrier(
        timeline.running(delayed_legs, {"chain": F.sum, "leg": F.sum})
    )
    chain_stats = numbered_legs.groupBy(*partition_cols, "chain").agg(
        expr("min_by(flight_key, leg) AS root_flight_key"),
        expr("min(leg) AS first_leg"),
        expr("int(count(*)) AS chain_length"),
        expr("sum(dep_delay_min) AS chain_delay_min"),
    )
    return numbered_legs.join(
        with_optimizer_barrier(chain_stats), [*partition_cols, "chain"]
    ).selectExpr(
        "flight_key",
        "aircraft_reg",
        "dep_delay_min",
        "root_flight_key",
        "int(leg - first_leg + 1) AS chain_position",
        "chain_length",
        "chain_delay_min",
    )
