"""Summaries of airport weather and its impact on delays."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, try_divide, when, window

from gatewind.analytics.delays import get_metric_columns
from gatewind.functions.times import DAY, time_literal
from gatewind.operators.hints import with_join_hint
from gatewind.operators.timeline import Timeline, build_aggregate_columns
from gatewind.rules import (
    IS_BAD_WEATHER,
    IS_CANCELLED,
    IS_COMPLETED,
    OBSERVATION_LIFETIME,
)
from gatewind.sources.scratch import materialize

WIND_BAND_MPS = 5
VISIBILITY_BAND_M = 2000

# Floating-point noise below this is reported as zero.
_EPSILON = 1e-9

_CURRENT_WEATHER_COLUMNS = (
    "obs_ts_utc",
    "condition_main",
    "wind_speed_mps",
    "visibility_m",
)
_CORRELATION_COLUMNS = ("temp_c", "wind_speed_mps", "visibility_m")


def get_open_flights(
    latest_flights: DataFrame, current_weather: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Return flights without a final status, with an overdue flag and the origin and destination weather."""
    lookup = materialize(
        current_weather.select("airport_iata", *_CURRENT_WEATHER_COLUMNS),
        "current_weather",
    )
    string_bytes_sql = (
        "coalesce(sum(octet_length(concat_ws('', airport_iata, condition_main))), 0)"
    )
    size_stats = lookup.selectExpr("count(*)", string_bytes_sql).first()
    flights = latest_flights.filter(
        f"NOT {IS_CANCELLED} AND NOT {IS_COMPLETED}"
    ).selectExpr(
        "flight_key",
        "departure_airport_iata",
        "arrival_airport_iata",
        "status_normalized",
        "dep_best_ts_utc",
    )
    flights = flights.withColumn(
        "is_overdue", col("dep_best_ts_utc") < time_literal(as_of)
    )
    for prefix, join_key in {
        "origin": "departure_airport_iata",
        "dest": "arrival_airport_iata",
    }.items():
        weather = with_join_hint(
            lookup.withColumnsRenamed(
                {name: f"{prefix}_{name}" for name in _CURRENT_WEATHER_COLUMNS}
            ),
            *size_stats,
        )
        flights = flights.join(
            weather, F.expr(f"{join_key} = airport_iata"), "left"
        ).drop("airport_iata")
    return flights


def compute_impact_by_condition(training_rows: DataFrame) -> DataFrame:
    """Compute the share of delayed flights per weather condition at the cutoff, and its `lift` over the overall share."""
    grouped = training_rows.groupBy(
        F.expr("wx_obs_ts_utc IS NOT NULL AS has_weather"), "condition_main"
    )
    totals = grouped.agg(
        F.expr("count(*) AS flights"), F.expr("sum(is_delayed_15) AS delayed")
    )
    counts = materialize(totals, "conditions")
    overall_share = counts.selectExpr("sum(delayed) / sum(flights)").scalar()
    shares = counts.withColumn("delayed_share", F.expr("delayed / flights"))
    return shares.withColumn("lift", try_divide("delayed_share", overall_share))


def compute_impact_by_band(facts: DataFrame) -> DataFrame:
    """Aggregate cancellations and delays by wind and visibility band at the scheduled departure."""
    return facts.groupBy(
        F.expr(
            f"int(floor(origin_wind_speed_mps / {WIND_BAND_MPS}) * {WIND_BAND_MPS}) AS wind_from_mps"
        ),
        F.expr(
            f"int(floor(origin_visibility_m / {VISIBILITY_BAND_M}) * {VISIBILITY_BAND_M}) AS visibility_from_m"
        ),
    ).agg(
        F.expr("count(*) AS flights"),
        F.expr("avg(int(is_cancelled)) AS cancelled_share"),
        F.expr("avg(int(is_delayed)) FILTER (WHERE NOT is_cancelled) AS delayed_share"),
        F.expr("avg(dep_delay_min) FILTER (WHERE NOT is_cancelled) AS mean_delay_min"),
    )


def compute_delay_correlation(facts: DataFrame) -> DataFrame:
    """Compute the Pearson correlation with delay and the least-squares slope per airport and weather measure.

    Constant series are detected by comparing min and max, because a computed variance is rarely exactly 0.
    """
    stack_args = ", ".join(
        f"'{name}', double(origin_{name})" for name in _CORRELATION_COLUMNS
    )
    unpivot_sql = (
        f"stack({len(_CORRELATION_COLUMNS)}, {stack_args}) AS (measure_name, x)"
    )
    moments = (
        facts.filter("NOT is_cancelled")
        .selectExpr("departure_airport_iata", "dep_delay_min", unpivot_sql)
        .withColumn("y", F.expr("IF(x IS NULL, NULL, double(dep_delay_min))"))
        .groupBy("departure_airport_iata", "measure_name")
        .agg(
            F.expr("count(x) AS pairs"),
            F.expr("IF(min(x) < max(x), var_pop(x), NULL) AS x_variance"),
            F.expr("IF(min(y) < max(y), var_pop(y), NULL) AS y_variance"),
            F.expr("IF(min(y) < max(y), covar_pop(x, y), 0) AS covariance"),
        )
    )
    metrics = {
        "correlation": "covariance / sqrt(x_variance * y_variance)",
        "slope": "covariance / x_variance",
    }
    metric_exprs = [
        f"IF(abs({expr}) <= {_EPSILON}, 0D, {expr}) AS {name}"
        for name, expr in metrics.items()
    ]
    return moments.selectExpr(
        "departure_airport_iata", "measure_name", "pairs", *metric_exprs
    )


def build_daily_summary(observations: DataFrame) -> DataFrame:
    """Summarize weather per airport and UTC day, with the most frequent condition (ties broken alphabetically)."""
    by_condition = observations.groupBy(
        "airport_iata", F.expr("date(obs_ts_utc) AS obs_date"), "condition_main"
    ).agg(
        F.expr("count(*) AS seen"),
        F.expr("min(temp_c) AS min_temp_c"),
        F.expr("sum(temp_c) AS temp_sum"),
        F.expr("count(temp_c) AS temp_count"),
        F.expr("max(temp_c) AS max_temp_c"),
        F.expr("max(wind_speed_mps) AS max_wind_speed_mps"),
        F.expr("min(visibility_m) AS min_visibility_m"),
    )
    mode_sql = "min(IF(condition_main IS NULL, NULL, struct(-seen AS rarity, condition_main))).condition_main"
    return by_condition.groupBy("airport_iata", "obs_date").agg(
        F.expr("sum(seen) AS observations"),
        F.expr("min(min_temp_c) AS min_temp_c"),
        F.expr("try_divide(double(sum(temp_sum)), sum(temp_count)) AS mean_temp_c"),
        F.expr("max(max_temp_c) AS max_temp_c"),
        F.expr("max(max_wind_speed_mps) AS max_wind_speed_mps"),
        F.expr("min(min_visibility_m) AS min_visibility_m"),
        F.expr(f"{mode_sql} AS main_condition"),
    )


def bad_weather_spells(observations: DataFrame, flights: DataFrame) -> DataFrame:
    """Find each airport's continuous periods of bad weather and count the flights scheduled during them.

    An observation is valid until the next one, for at most `OBSERVATION_LIFETIME`. To avoid a join, bad-weather
    observations and flights are unioned into one timeline and the current period's bounds are forward-filled.
    """
    keys = ["airport_iata"]
    lifetime = lit(OBSERVATION_LIFETIME)
    metrics = ("flights", "cancelled", "delayed")
    series = observations.filter("airport_iata != ''").selectExpr(
        *keys, "obs_ts_utc AS at", f"{IS_BAD_WEATHER} AS is_bad"
    )
    is_continuation = F.expr("previous.is_bad") & (
        F.expr("at - previous.at") <= lifetime
    )
    bad_weather = (
        Timeline(keys, ["at"], DAY)
        .with_adjacent(series, ["at", "is_bad"])
        .filter("is_bad")
        .withColumn("started_at", when(is_continuation, None).otherwise(col("at")))
        .withColumn("ended_at", least("next.at", col("at") + lifetime))
        .drop("previous", "next")
    )
    departures = flights.groupBy(
        F.expr("departure_airport_iata AS airport_iata"),
        F.expr("sched_dep_ts_utc AS at"),
    )
    events = bad_weather.unionByName(
        departures.agg(*get_metric_columns(*metrics)), allowMissingColumns=True
    )
    # `flights` is null for observations, so they sort before flights with the same timestamp.
    return (
        Timeline(keys, ["at", "flights"], DAY)
        .running(events, {"started_at": F.max, "ended_at": F.max})
        .filter("at < ended_at")
        .groupBy(*keys, "started_at")
        .agg(
            F.expr("max(ended_at) AS ended_at"),
            F.expr("count(is_bad) AS observations"),
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics),
        )
    )


def assign_readings_to_windows(readings: DataFrame) -> DataFrame:
    """Assign readings to three-hour windows that slide hourly, using the `window_extremes` schema."""
    return readings.withColumn(
        "window", window("obs_ts_utc", "3 hours", "1 hour")
    ).selectExpr(
        "airport_iata",
        "window.start AS window_start",
        "window.end AS window_end",
        "temp_c AS min_temp_c",
        "wind_speed_mps AS max_wind_speed_mps",
        "visibility_m AS min_visibility_m",
        "obs_ts_utc AS last_obs_ts_utc",
    )


def window_extremes(windows: DataFrame) -> DataFrame:
    """Aggregate min/max values per airport and window. Duplicates have no effect, so results can be re-aggregated."""
    aggs = {
        "min_temp_c": F.min,
        "max_wind_speed_mps": F.max,
        "min_visibility_m": F.min,
        "last_obs_ts_utc": F.max,
    }
    return windows.groupBy("airport_iata", "window_start", "window_end").agg(
        *build_aggregate_columns(aggs)
    )
