"""Graph analysis of delay propagation and bad weather across airports."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from gatewind.analytics.delays import SCHED_DATE
from gatewind.functions.times import HOUR, floor_time
from gatewind.landing.airports import get_valid_positions
from gatewind.operators.graphs import page_rank
from gatewind.operators.proximity import cluster_by_distance
from gatewind.rules import IS_BAD_WEATHER, IS_DELAYED, NEIGHBOUR_RADIUS_KM
from gatewind.sources.scratch import materialize

RANK_ITERATIONS = 20

# Minimum gap between the inbound and onward flights' departure times for a delay to propagate.
MIN_CONNECTION_TIME = HOUR


def _select_route_flights(latest: DataFrame) -> DataFrame:
    return latest.selectExpr(
        "departure_airport_iata AS origin",
        "arrival_airport_iata AS destination",
        SCHED_DATE,
        "dep_best_ts_utc",
        "dep_delay_min",
        f"{IS_DELAYED} AS is_delayed",
    ).filter("origin != '' AND destination != ''")


def rank_delay_sources(latest: DataFrame) -> DataFrame:
    """Score airports by their direct and indirect contribution to delays in the route network.

    Runs PageRank on the reversed route graph: edges point from each airport to the origins of its
    delayed inbound flights, weighted by total delay minutes.
    """
    delayed_flights = _select_route_flights(latest).filter(
        "is_delayed AND origin != destination"
    )
    by_route = delayed_flights.groupBy(
        expr("destination AS source"), expr("origin AS target")
    )
    edges = materialize(
        by_route.agg(expr("sum(dep_delay_min) AS weight")), "delayed_routes"
    )
    outbound_delays = edges.groupBy(expr("target AS node")).agg(
        expr("sum(weight) AS minutes")
    )
    return (
        page_rank(edges, RANK_ITERATIONS)
        .join(outbound_delays, "node", "left")
        .selectExpr(
            "node AS airport_iata", "coalesce(minutes, 0) AS delay_sent_min", "score"
        )
    )


def disruption_reach(latest: DataFrame) -> DataFrame:
    """Find the airports reachable each day from the busiest airport through connecting delayed flights.

    Uses breadth-first search over all days at once, without enumerating paths. An airport's earliest inbound
    flight dominates all later ones, so each iteration expands only airports whose earliest inbound time just improved.
    """
    flights = materialize(_select_route_flights(latest), "routed_flights")
    busiest_airport = (
        flights.groupBy("origin").count().orderBy(desc("count"), "origin").first()
    )
    hub = lit(busiest_airport and busiest_airport.origin).cast("string")
    delayed_flights = flights.filter("is_delayed").filter(col("destination") != hub)

    leg_flights = delayed_flights.filter(col("origin") == hub)
    reached_airports = None
    for leg_number in itertools.count(1):
        reached_airports = materialize(
            _update_reached_airports(leg_flights, leg_number, reached_airports),
            "reached",
        )
        frontier = reached_airports.filter("improved")
        if frontier.isEmpty():
            break
        earliest_departure = (col("earliest_inbound_ts") + MIN_CONNECTION_TIME).alias(
            "ready_at"
        )
        next_origins = frontier.select(
            "sched_date", expr("airport_iata AS origin"), earliest_departure
        )
        leg_flights = delayed_flights.join(
            next_origins, ["sched_date", "origin"]
        ).filter("dep_best_ts_utc >= ready_at")
    return reached_airports.select(
        "sched_date",
        "airport_iata",
        hub.alias("hub_iata"),
        "fewest_legs",
        "earliest_inbound_ts",
    )


def _update_reached_airports(
    leg_flights: DataFrame, leg_number: int, reached_airports: DataFrame | None
) -> DataFrame:
    """Merge the destinations of `leg_flights` into `reached_airports`, flagging new or earlier inbound times."""
    arrivals = leg_flights.selectExpr(
        "sched_date",
        "destination AS airport_iata",
        f"{leg_number} AS fewest_legs",
        "dep_best_ts_utc AS earliest_inbound_ts",
        "CAST(NULL AS timestamp_ntz) AS known",
    )
    if reached_airports is not None:
        arrivals = arrivals.unionByName(
            reached_airports.drop("improved").withColumn(
                "known", col("earliest_inbound_ts")
            )
        )
    return arrivals.groupBy("sched_date", "airport_iata").agg(
        expr("min(fewest_legs) AS fewest_legs"),
        expr("min(earliest_inbound_ts) AS earliest_inbound_ts"),
        expr("min(earliest_inbound_ts) IS DISTINCT FROM min(known) AS improved"),
    )


def find_storm_regions(observations: DataFrame, airports: DataFrame) -> DataFrame:
    """Cluster airports with bad weather in the same hour into connected components by distance.

    Observations are deduplicated by airport and hour, so each hour's row count is bounded by the airport dimension.
    """
    bad_weather = observations.filter(IS_BAD_WEATHER).select(
        floor_time("obs_ts_utc", HOUR).alias("obs_hour"), "airport_iata"
    )
    affected_airports = bad_weather.distinct().join(
        get_valid_positions(airports), "airport_iata"
    )
    return cluster_by_distance(
        affected_airports, ["obs_hour"], "airport_iata", NEIGHBOUR_RADIUS_KM
    )
