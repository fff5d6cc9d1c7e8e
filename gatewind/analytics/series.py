"""Hourly time series of weather and departures per airport."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when

from gatewind.analytics.delays import get_metric_columns
from gatewind.functions.times import DAY, HOUR, elapsed, floor_time, period_index
from gatewind.operators.hints import with_optimizer_barrier
from gatewind.rules import OBSERVATION_LIFETIME

MEASUREMENTS = ("temp_c", "pressure", "humidity", "wind_speed_mps", "visibility_m")

_COUNTS = ("flights", "cancelled", "delayed")
_KEY = ["airport_iata", "hour_start"]


def build_hourly_series(observations: DataFrame, latest: DataFrame) -> DataFrame:
    """Return 24 hourly rows for each airport and date with an observation or flight, excluding empty airport codes.

    Each measurement is linearly interpolated at the start of the hour from the previous and next non-null values,
    or is null if those are more than `OBSERVATION_LIFETIME` apart. Observations and flights are pre-aggregated
    by hour, so each window partition is bounded by the date range regardless of the airport's traffic.
    """
    first_last_exprs = [
        expr(
            f"{agg_func}(IF({name} IS NULL, NULL, struct(obs_ts_utc AS at, double({name}) AS value))) AS {agg_func}_{name}"
        )
        for name in MEASUREMENTS
        for agg_func in ("min", "max")
    ]
    weather = observations.groupBy(
        "airport_iata", floor_time("obs_ts_utc", HOUR).alias("hour_start")
    ).agg(*first_last_exprs)
    departures = latest.withColumnRenamed("departure_airport_iata", "airport_iata")
    by_hour = departures.groupBy(
        "airport_iata", floor_time("sched_dep_ts_utc", HOUR).alias("hour_start")
    )
    traffic = by_hour.agg(*get_metric_columns(*_COUNTS))
    hourly_stats = with_optimizer_barrier(
        weather.join(traffic, _KEY, "full").filter("airport_iata != ''")
    )

    dates = hourly_stats.select(
        "airport_iata", floor_time("hour_start", DAY).alias("midnight")
    ).distinct()
    hours = array(*(col("midnight") + hour * HOUR for hour in range(DAY // HOUR)))
    grid = dates.select("airport_iata", explode(hours).alias("hour_start")).join(
        hourly_stats, _KEY, "left"
    )
    indexed_grid = grid.fillna(0, _COUNTS).withColumn(
        "hour_number", period_index("hour_start", HOUR)
    )
    return indexed_grid.select(*_KEY, *map(_interpolate, MEASUREMENTS), *_COUNTS)


def _interpolate(name: str) -> Column:
    airport_window = Window.partitionBy("airport_iata").orderBy("hour_number")
    max_gap_hours = OBSERVATION_LIFETIME // HOUR
    prev_obs = F.max(f"max_{name}").over(
        airport_window.rangeBetween(-max_gap_hours, -1)
    )
    next_obs = F.min(f"min_{name}").over(airport_window.rangeBetween(0, max_gap_hours))
    weight = elapsed(prev_obs["at"], "hour_start", HOUR) / elapsed(
        prev_obs["at"], next_obs["at"], HOUR
    )
    interpolated = prev_obs["value"] + (next_obs["value"] - prev_obs["value"]) * weight
    within_max_gap = next_obs["at"] - prev_obs["at"] <= lit(OBSERVATION_LIFETIME)
    value = when(next_obs["at"] == col("hour_start"), next_obs["value"]).when(
        within_max_gap, interpolated
    )
    return when(F.abs(value) <= 1e-9, 0.0).otherwise(value).alias(name)
