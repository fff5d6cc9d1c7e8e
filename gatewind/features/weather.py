"""Weather features at each flight's cutoff. `flights` are rows of `gold.flights_at_cutoff` or training rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from gatewind.functions.times import HOUR, period_index
from gatewind.landing.airports import get_valid_positions
from gatewind.models.gold import WEATHER_FEATURES, weather_feature_exprs
from gatewind.models.silver import weather_observations, weather_precedence
from gatewind.operators.intervals import aggregate_covering_intervals
from gatewind.operators.proximity import neighbours
from gatewind.operators.timeline import asof_join, aggregate_as_of
from gatewind.rules import NEIGHBOUR_RADIUS_KM, OBSERVATION_LIFETIME
from gatewind.sources.scratch import materialize

TREND_WINDOW = 6 * HOUR

# Number of nearest neighbours searched in the first pass, and the growth factor for each later pass.
_NEIGHBOUR_BATCH_SIZE = 8

_CUTOFF_KEY = ("departure_airport_iata", "cutoff_ts_utc")


def get_weather_as_of_cutoff(flights: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the latest weather loaded by each cutoff, and flag rows where gold used a later load.

    Takes cleaned readings before deduplication, because a superseded version may be the only one available
    at the cutoff. Each reading emits two events: at observation time (as in gold) and when it became available.
    """
    precedence_expr = f"struct({', '.join(weather_precedence(readings))})"
    events = readings.selectExpr(
        "airport_iata AS key",
        f"""stack(2, greatest(obs_ts_utc, loaded_at_ts_utc), {precedence_expr}, NULL,
                     obs_ts_utc, NULL, struct(obs_ts_utc, loaded_at_ts_utc)) AS (at, known, in_gold)""",
    )
    flight_cutoffs = flights.select("flight_key", *_CUTOFF_KEY)
    return aggregate_as_of(
        flight_cutoffs,
        {"weather": _CUTOFF_KEY},
        events,
        {"known": F.max, "in_gold": F.max},
    ).selectExpr(
        "flight_key",
        "cutoff_ts_utc",
        *weather_feature_exprs("weather.known"),
        "weather.known.loaded_at_ts_utc AS wx_loaded_at",
        "coalesce(weather.in_gold.loaded_at_ts_utc > cutoff_ts_utc, false) AS differs_from_gold",
    )


def compute_trend(flights: DataFrame, observations: DataFrame) -> DataFrame:
    """Aggregate the observations in the `TREND_WINDOW` ending at each cutoff."""
    pressure_expr = "IF(pressure IS NULL, NULL, struct(obs_ts_utc, pressure))"
    agg_specs = {
        "observations": (F.sum, "1L"),
        "temp_hundredths": (F.sum, "bigint(temp_c * 100)"),
        "temp_count": (F.sum, "bigint(temp_c IS NOT NULL)"),
        "wind": (F.max, "wind_speed_mps"),
        "visibility": (F.min, "visibility_m"),
        "oldest": (F.min, pressure_expr),
        "newest": (F.max, pressure_expr),
    }
    intervals = observations.selectExpr(
        "airport_iata AS key",
        "obs_ts_utc AS since",
        *(f"{expr} AS {name}" for name, (_, expr) in agg_specs.items()),
    ).withColumn("until", col("since") + TREND_WINDOW)
    agg_fns = {name: agg_fn for name, (agg_fn, _) in agg_specs.items()}
    flight_cutoffs = flights.select("flight_key", *_CUTOFF_KEY)
    return aggregate_covering_intervals(
        flight_cutoffs, {"span": _CUTOFF_KEY}, intervals, agg_fns
    ).selectExpr(
        "flight_key",
        "cutoff_ts_utc",
        "coalesce(span.observations, 0) AS observations",
        "try_divide(span.temp_hundredths, span.temp_count * 100) AS mean_temp_c",
        "span.wind AS max_wind_speed_mps",
        "span.visibility AS min_visibility_m",
        "IF(span.oldest < span.newest, span.newest.pressure - span.oldest.pressure, NULL) AS pressure_change_hpa",
    )


def get_nearby_fallback(
    flights: DataFrame, readings: DataFrame, airports: DataFrame
) -> DataFrame:
    """For flights with missing or stale weather, return a recent observation from the nearest airport that has one.

    Takes cleaned readings. Matching flights to fallback (donor) airports needs only the reading timestamps,
    so deduplication is applied only when joining the measurements.
    """
    coverage = materialize(_compute_coverage(readings), "coverage")
    origin_coverage = _with_coverage_flag(
        flights.withColumn("donor_iata", col("departure_airport_iata")), coverage
    )
    uncovered_flights = materialize(
        origin_coverage.filter("NOT is_covered").select("flight_key", *_CUTOFF_KEY),
        "needy",
    )
    donors = _find_nearest_donors(
        uncovered_flights.select(*_CUTOFF_KEY).distinct(),
        coverage,
        get_valid_positions(airports),
    )
    observations = weather_observations(readings).selectExpr(
        "airport_iata", *WEATHER_FEATURES.values()
    )
    fallback_df = asof_join(
        donors,
        {"weather": ("donor_iata", "cutoff_ts_utc")},
        observations,
        "airport_iata",
        "obs_ts_utc",
    )
    joined_df = uncovered_flights.join(fallback_df, list(_CUTOFF_KEY), "left")
    return joined_df.selectExpr(
        "flight_key",
        *_CUTOFF_KEY,
        "donor_iata",
        "distance_km",
        *weather_feature_exprs("weather"),
    )


def _find_nearest_donors(
    requests: DataFrame, coverage: DataFrame, positions: DataFrame
) -> DataFrame:
    """Find the nearest donor airport for each (airport, cutoff) request, or nulls if there is none.

    Most requests match one of the nearest few neighbours. Only unmatched requests are retried against the
    next, larger batch, until every neighbour within the radius has been searched.
    """
    origins = positions.join(
        requests.selectExpr("departure_airport_iata AS airport_iata").distinct(),
        "airport_iata",
    )
    reporting_airports = positions.join(
        coverage.selectExpr("donor_iata AS airport_iata").distinct(), "airport_iata"
    )
    distance_window = Window.partitionBy("departure_airport_iata").orderBy(
        "distance_km", "donor_iata"
    )
    pairs = neighbours(origins, reporting_airports, "airport_iata", NEIGHBOUR_RADIUS_KM)
    pairs = pairs.toDF("departure_airport_iata", "donor_iata", "distance_km")
    ranked_df = materialize(
        pairs.withColumn("rank", row_number().over(distance_window)), "neighbours"
    )
    max_rank = ranked_df.selectExpr("max(rank)").first()[0] or 0

    rank_limit = _NEIGHBOUR_BATCH_SIZE
    matches = materialize(
        _match_requests_to_donors(
            requests, ranked_df.filter(f"rank <= {rank_limit}"), coverage
        ),
        "donors",
    )
    while rank_limit < max_rank:
        batch = ranked_df.filter(
            f"rank > {rank_limit} AND rank <= {rank_limit * _NEIGHBOUR_BATCH_SIZE}"
        )
        batch_matches = _match_requests_to_donors(
            matches.filter("donor_iata IS NULL").select(*_CUTOFF_KEY), batch, coverage
        )
        matches = materialize(
            matches.filter("donor_iata IS NOT NULL").unionByName(batch_matches),
            "donors",
        )
        rank_limit *= _NEIGHBOUR_BATCH_SIZE
    return matches


def _compute_coverage(readings: DataFrame) -> DataFrame:
    """Compute when each airport has a recent observation, with one row per `OBSERVATION_LIFETIME` time bucket.

    A bucket (`block`) is covered up to `covered_until` by the previous bucket's observations, and from
    `covered_from` by its own.
    """
    stack_expr = "stack(2, own, obs_ts_utc, NULL, own + 1, NULL, expires) AS (block, since, until)"
    return (
        readings.withColumn("own", period_index("obs_ts_utc", OBSERVATION_LIFETIME))
        .withColumn("expires", col("obs_ts_utc") + OBSERVATION_LIFETIME)
        .selectExpr("airport_iata AS donor_iata", stack_expr)
        .groupBy("donor_iata", "block")
        .agg(
            F.expr("max(until) AS covered_until"), F.expr("min(since) AS covered_from")
        )
    )


def _with_coverage_flag(candidates: DataFrame, coverage: DataFrame) -> DataFrame:
    """Add `is_covered`: whether `donor_iata` has a recent observation at the cutoff."""
    is_covered = "coalesce(cutoff_ts_utc <= covered_until OR cutoff_ts_utc >= covered_from, false)"
    return (
        candidates.withColumn(
            "block", period_index("cutoff_ts_utc", OBSERVATION_LIFETIME)
        )
        .join(coverage, ["donor_iata", "block"], "left")
        .withColumn("is_covered", F.expr(is_covered))
    )


def _match_requests_to_donors(
    requests: DataFrame, candidates: DataFrame, coverage: DataFrame
) -> DataFrame:
    return (
        _with_coverage_flag(
            requests.join(candidates, "departure_airport_iata"), coverage
        )
        .groupBy(*_CUTOFF_KEY)
        .agg(
            F.expr(
                "min(IF(is_covered, struct(distance_km, donor_iata), NULL)) AS nearest"
            )
        )
        .select(*_CUTOFF_KEY, "nearest.*")
    )
