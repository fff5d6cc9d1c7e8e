"""Delay and cancellation reports. Unless noted otherwise, the input is the latest record per flight key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit, try_divide, unix_date

from gatewind.functions.times import HOUR, floor_time, weekday_from_sunday
from gatewind.operators.latest import top_n_per_key
from gatewind.rules import IS_CANCELLED, IS_DELAYED

SCHED_DATE = "date(sched_dep_ts_utc) AS sched_date"

# Exclude cancelled flights from delay statistics, since their delay is not meaningful.
_NON_CANCELLED_DELAY = f"IF({IS_CANCELLED}, NULL, dep_delay_min)"

_METRICS = {
    "flights": "count(*)",
    "cancelled": f"count_if({IS_CANCELLED})",
    "delayed": f"count_if({IS_DELAYED})",
    "delay_minutes": f"sum(IF({IS_DELAYED}, dep_delay_min, 0))",
    "net_delay_minutes": f"sum({_NON_CANCELLED_DELAY})",
    "cancelled_share": f"avg(int({IS_CANCELLED}))",
    "delayed_share": f"try_divide(count_if({IS_DELAYED}), count({_NON_CANCELLED_DELAY}))",
    "mean_delay_min": f"avg({_NON_CANCELLED_DELAY})",
    "max_delay_min": f"max({_NON_CANCELLED_DELAY})",
    # Exact percentiles store one counter per distinct delay value, not one value per flight.
    "percentiles": f"percentile({_NON_CANCELLED_DELAY}, array(0.5, 0.9))",
}


def get_metric_columns(*names: str) -> list[Column]:
    """Return aggregate expressions for the named punctuality metrics, so all reports share the same definitions."""
    return [expr(f"{_METRICS[name]} AS {name}") for name in names]


def aggregate_by_airport(latest: DataFrame) -> DataFrame:
    """Compute flight counts, delay rate and delay distribution per departure airport."""
    base_metrics = (
        "flights",
        "cancelled",
        "delayed",
        "delayed_share",
        "mean_delay_min",
    )
    return (
        latest.groupBy("departure_airport_iata")
        .agg(*get_metric_columns(*base_metrics, "percentiles", "max_delay_min"))
        .selectExpr(
            "departure_airport_iata",
            *base_metrics,
            "percentiles[0] AS median_delay_min",
            "percentiles[1] AS p90_delay_min",
            "max_delay_min",
        )
    )


def worst_routes(latest: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` routes per airline by total delay minutes."""
    route_cols = ["departure_airport_iata", "arrival_airport_iata"]
    metrics = ["flights", "delayed", "delay_minutes"]
    route_stats = (
        latest.filter(
            " AND ".join(
                [
                    f"NOT {IS_CANCELLED}",
                    *(f"{name} != ''" for name in ["airline_iata", *route_cols]),
                ]
            )
        )
        .groupBy("airline_iata", *route_cols)
        .agg(*get_metric_columns(*metrics))
        .filter("delayed > 0")
    )
    top_routes = top_n_per_key(
        route_stats,
        ["airline_iata"],
        [desc("delay_minutes"), *route_cols],
        top_n,
        "route_rank",
    )
    return top_routes.selectExpr("airline_iata", "route_rank", *route_cols, *metrics)


def aggregate_by_local_hour(latest_operations: DataFrame) -> DataFrame:
    """Aggregate delays per airport by day of week and hour in the airport's local time."""
    return (
        latest_operations.filter(
            f"NOT {IS_CANCELLED} AND sched_dep_ts_local IS NOT NULL"
        )
        .groupBy(
            "departure_airport_iata",
            weekday_from_sunday("sched_dep_ts_local").alias("local_dow"),
            expr("hour(sched_dep_ts_local) AS local_hour"),
        )
        .agg(*get_metric_columns("flights", "delayed", "mean_delay_min"))
    )


def hourly_punctuality(latest: DataFrame) -> DataFrame:
    """Compute flight counts and total delay minutes per airport and scheduled UTC hour."""
    by_hour = latest.groupBy(
        "departure_airport_iata",
        floor_time("sched_dep_ts_utc", HOUR).alias("sched_hour"),
    )
    return by_hour.agg(
        *get_metric_columns("flights", "cancelled", "delayed", "delay_minutes")
    )


def punctuality_cube(latest: DataFrame) -> DataFrame:
    """Build a cube of punctuality metrics over airport, airline and day.

    `total_level` is the grouping ID bitmask of the rolled-up dimensions: airport = 4, airline = 2, day = 1.
    Flights are pre-aggregated to the finest grain, so the cube's 8x row expansion applies only to aggregated rows.
    """
    dimensions = ["departure_airport_iata", "airline_iata", "sched_date"]
    count_cols = ["flights", "cancelled", "delayed"]
    daily_stats = (
        latest.selectExpr("*", SCHED_DATE)
        .groupBy(*dimensions)
        .agg(*get_metric_columns(*count_cols, "net_delay_minutes"))
    )
    sum_exprs = [F.sum(name).alias(name) for name in [*count_cols, "net_delay_minutes"]]
    return (
        daily_stats.cube(*dimensions)
        .agg(expr("int(grouping_id()) AS total_level"), *sum_exprs)
        .withColumn(
            "mean_delay_min", expr("try_divide(net_delay_minutes, flights - cancelled)")
        )
        .select("total_level", *dimensions, *count_cols, "mean_delay_min")
    )


def cancellation_trend(latest: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compare each airport's daily cancellation rate with its pooled rate over the preceding calendar days."""
    airport_window = Window.partitionBy("departure_airport_iata").orderBy(
        unix_date("sched_date")
    )
    lookback_window = airport_window.rangeBetween(-lookback_days, -1)
    return (
        latest.groupBy("departure_airport_iata", expr(SCHED_DATE))
        .agg(*get_metric_columns("flights", "cancelled", "cancelled_share"))
        .withColumn(
            "prior_flights", coalesce(F.sum("flights").over(lookback_window), lit(0))
        )
        .withColumn(
            "prior_share",
            try_divide(F.sum("cancelled").over(lookback_window), "prior_flights"),
        )
        .withColumn("share_change", expr("cancelled_share - prior_share"))
    )
