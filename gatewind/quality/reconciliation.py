"""Row count reconciliation for each source file across bronze, silver and gold."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gatewind.models import gold, silver
from gatewind.operators.hints import with_optimizer_barrier
from gatewind.operators.reshape import union_with_labels
from gatewind.operators.timeline import asof_join


def reconcile_files(bronze_flights: DataFrame, bronze_weather: DataFrame) -> DataFrame:
    """Reconcile `bronze_rows` with downstream row counts for each bronze table and `source_file`, including null.

    Each row is dropped by the silver filter, replaced during deduplication, or kept in the history table.
    `current_rows` counts the history rows that are the latest for their flight or airport. `gold_rows` counts
    the training rows whose snapshot or observation comes from the file.
    """
    flights = silver.select_flight_states(silver.clean_flights(bronze_flights))
    readings = silver.select_weather_states(silver.clean_weather(bronze_weather))
    snapshots = with_optimizer_barrier(silver.flight_snapshots(flights))
    observations = with_optimizer_barrier(silver.weather_observations(readings))

    cutoff_df = gold.flights_at_cutoff(
        silver.filter_keyed(snapshots), carry=["source_file"]
    )
    cutoff_df = with_optimizer_barrier(
        cutoff_df.select("source_file", "departure_airport_iata", "cutoff_ts_utc")
    )
    lookup = {"weather": ("departure_airport_iata", "cutoff_ts_utc")}
    weather_sources = observations.select("airport_iata", "obs_ts_utc", "source_file")
    matched_df = asof_join(
        cutoff_df, lookup, weather_sources, "airport_iata", "obs_ts_utc"
    ).filter("weather IS NOT NULL")

    stages_by_table = {
        "bronze_flights": (
            bronze_flights,
            flights,
            snapshots,
            silver.flight_latest(snapshots),
            cutoff_df,
        ),
        "bronze_weather": (
            bronze_weather,
            readings,
            observations,
            silver.weather_latest(observations),
            matched_df.select("weather.source_file"),
        ),
    }
    stage_names = ("bronze", "cleaned", "history", "current", "gold")
    return union_with_labels(
        "table_name",
        {
            table: _count_rows_per_file(dict(zip(stage_names, dfs)))
            for table, dfs in stages_by_table.items()
        },
    )


def _count_rows_per_file(stages: Mapping[str, DataFrame]) -> DataFrame:
    combined_df = union_with_labels(
        "stage", {name: df.select("source_file") for name, df in stages.items()}
    )
    counts = combined_df.groupBy("source_file").agg(
        *(expr(f"count_if(stage = '{name}') AS {name}_rows") for name in stages)
    )
    return counts.selectExpr(
        "source_file",
        "bronze_rows",
        "bronze_rows - cleaned_rows AS dropped_rows",
        "cleaned_rows - history_rows AS replaced_rows",
        "history_rows",
        "current_rows",
        "gold_rows",
    )
