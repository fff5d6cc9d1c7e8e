"""Full builds and incremental refreshes of a lakehouse's silver and gold tables.

Every table records the last input versions it processed. A refresh reads only newer data and
rewrites only the affected period partitions. It is a no-op when there is no new data.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from gatewind.bronze.feeds import FLIGHTS, WEATHER
from gatewind.functions.times import MICROSECOND
from gatewind.models import gold, silver
from gatewind.operators.changes import with_change_type
from gatewind.operators.latest import latest_per_key
from gatewind.rules import PREDICTION_LEAD
from gatewind.session import in_parallel
from gatewind.sources.lakehouse import Lakehouse
from gatewind.sources.table import NO_PERIOD, Table, TableVersion


class SilverModel(NamedTuple):
    """A silver table definition: its bronze source and its cleaning and deduplication functions."""

    name: str
    source: str
    clean: Callable[[DataFrame], DataFrame]
    reduce: Callable[..., DataFrame]

    @property
    def table(self) -> str:
        """The model's qualified table name in the lakehouse."""
        return f"silver.{self.name}"


FLIGHT_SNAPSHOTS = SilverModel(
    "flight_snapshots", FLIGHTS.table, silver.clean_flights, silver.flight_snapshots
)
FLIGHT_LATEST = SilverModel(
    "flight_latest", FLIGHTS.table, silver.clean_flights, silver.flight_latest
)
WEATHER_OBSERVATIONS = SilverModel(
    "weather_observations",
    WEATHER.table,
    silver.clean_weather,
    silver.weather_observations,
)
WEATHER_LATEST = SilverModel(
    "weather_latest", WEATHER.table, silver.clean_weather, silver.weather_latest
)
SILVER_MODELS = (FLIGHT_SNAPSHOTS, FLIGHT_LATEST, WEATHER_OBSERVATIONS, WEATHER_LATEST)

# The models that gold is built from.
HISTORY_MODELS = (FLIGHT_SNAPSHOTS, WEATHER_OBSERVATIONS)

TRAINING_ROWS = "gold.training_rows"
LAST_OBSERVATIONS = "state.last_observations"
KEYLESS_FLIGHTS = "quarantine.keyless_flights"


def build_silver(lake: Lakehouse, quarantine_keyless: bool = False) -> None:
    """Rebuild and publish the four silver models from all of bronze.

    `quarantine_keyless` quarantines flight rows missing a flight number or airport, so that no key is null.
    """

    def build_table(
        table: str, source: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        version = lake.table(source).existing_version()
        bronze_df = lake.table(source).read_folders(version, version.folders)
        lake.table(table).overwrite(transform(bronze_df), {source: version.number})

    def build_model(model: SilverModel) -> None:
        build_table(
            model.table,
            model.source,
            lambda bronze_df: model.reduce(
                _clean_bronze(model, bronze_df, quarantine_keyless)
            ),
        )
        lake.publish(model.table)

    jobs = [partial(build_model, model) for model in SILVER_MODELS]
    if quarantine_keyless:
        jobs.append(
            partial(
                build_table,
                KEYLESS_FLIGHTS,
                FLIGHTS.table,
                lambda bronze_df: bronze_df.filter(silver.IS_KEYLESS),
            )
        )
    in_parallel(lake.spark, *jobs)


def refresh_silver(
    lake: Lakehouse,
    models: Sequence[SilverModel] = SILVER_MODELS,
    quarantine_keyless: bool = False,
) -> None:
    """Merge unprocessed bronze rows into each silver model and publish it."""

    def refresh_model(model: SilverModel) -> None:
        new_df, progress = lake.unseen(model.source, by=model.table)
        lake.table(model.table).merge_backlog(
            _clean_bronze(model, new_df, quarantine_keyless), model.reduce, progress
        )
        lake.publish(model.table)

    def quarantine_flights() -> None:
        new_df, progress = lake.unseen(FLIGHTS.table, by=KEYLESS_FLIGHTS)
        lake.table(KEYLESS_FLIGHTS).append(new_df.filter(silver.IS_KEYLESS), progress)

    jobs = [partial(refresh_model, model) for model in models]
    in_parallel(
        lake.spark, *jobs, *([quarantine_flights] if quarantine_keyless else [])
    )


def build_gold(lake: Lakehouse) -> None:
    """Rebuild and publish the training rows from all of silver."""
    progress = _get_history_versions(lake)
    training_df = gold.training_rows(
        lake.read(FLIGHT_SNAPSHOTS.table), lake.read(WEATHER_OBSERVATIONS.table)
    )
    lake.table(TRAINING_ROWS).overwrite(training_df, progress)
    lake.publish(TRAINING_ROWS)


def refresh_gold(lake: Lakehouse) -> None:
    """Recompute the training rows for periods that new snapshots or observations may affect, and publish the table."""
    target = lake.table(TRAINING_ROWS)
    progress = _get_history_versions(lake)
    gold_version = target.version()
    if not gold_version.covers(progress):
        stale_periods = (
            _find_stale_gold_periods(lake, gold_version)
            if gold_version.number
            else None
        )
        observations_df = (
            lake.read(WEATHER_OBSERVATIONS.table)
            if stale_periods is None
            else read_weather_for_periods(lake, stale_periods)
        )
        training_df = gold.training_rows(
            lake.table(FLIGHT_SNAPSHOTS.table).read(stale_periods), observations_df
        )
        target.replace_periods(training_df, stale_periods, progress)
    lake.publish(TRAINING_ROWS)


def read_weather_for_periods(lake: Lakehouse, periods: set[str]) -> DataFrame:
    """Read the weather observations that flights in the given periods can match.

    Full history is read only for the periods containing the flights' cutoffs. Earlier periods are read from
    `LAST_OBSERVATIONS`, which holds only the latest observation per airport and period.
    """
    history_table = lake.table(WEATHER_OBSERVATIONS.table)
    summary_table = lake.table(LAST_OBSERVATIONS)
    keys = ["airport_iata", expr(history_table.period_value)]
    summary_table.follow(
        history_table, lambda df: latest_per_key(df, keys, ["obs_ts_utc"])
    )
    period_starts = [
        max(datetime.fromisoformat(period), datetime.min + PREDICTION_LEAD)
        for period in periods - {NO_PERIOD}
    ]
    cutoff_offsets = (
        -PREDICTION_LEAD,
        lake.period_length - MICROSECOND - PREDICTION_LEAD,
    )
    cutoff_periods = {
        lake.period_of(start + offset)
        for start in period_starts
        for offset in cutoff_offsets
    }
    latest_period = max(cutoff_periods, default="")
    earlier_periods = {
        folder.period
        for folder in summary_table.version().folders
        if folder.period < latest_period
    } - cutoff_periods
    return history_table.read(cutoff_periods).unionByName(
        summary_table.read(earlier_periods)
    )


def get_changes_since(
    table: Table, base_version: TableVersion, keys: Sequence[str]
) -> DataFrame:
    """Return the table's current rows with their `change_type` relative to `base_version`.

    Only rewritten folders are compared; rows in the others are unchanged by construction.
    """
    current_version = table.version()
    unchanged_folders = set(current_version.folders) & set(base_version.folders)
    replaced_df = table.read_folders(
        base_version,
        [folder for folder in base_version.folders if folder not in unchanged_folders],
    )
    diff_df = with_change_type(
        table.read_folders(
            current_version, current_version.added_after(base_version.number)
        ),
        replaced_df,
        keys,
    )
    return diff_df.unionByName(
        table.read_folders(current_version, unchanged_folders).withColumn(
            "change_type", lit("unchanged")
        )
    )


def _clean_bronze(
    model: SilverModel, bronze_df: DataFrame, drop_keyless: bool
) -> DataFrame:
    if drop_keyless and model.source == FLIGHTS.table:
        bronze_df = bronze_df.filter(f"NOT {silver.IS_KEYLESS}")
    return model.clean(bronze_df)


def _get_history_versions(lake: Lakehouse) -> dict[str, int]:
    return {
        model.table: lake.table(model.table).version().number
        for model in HISTORY_MODELS
    }


def _find_stale_gold_periods(
    lake: Lakehouse, gold_version: TableVersion
) -> set[str] | None:
    """Return the gold periods invalidated by silver changes, or None for all periods (e.g. after a silver rebuild)."""
    flight_periods, weather_periods = (
        lake.table(model.table)
        .version()
        .periods_changed_after(gold_version.progress.get(model.table, 0))
        for model in HISTORY_MODELS
    )
    if (
        flight_periods is None
        or weather_periods is None
        or not all(folder.period for folder in gold_version.folders)
    ):
        return None
    if not weather_periods:
        return flight_periods
    remaining_folders = [
        folder for folder in gold_version.folders if folder.period not in flight_periods
    ]
    candidate_folders = [
        folder for folder in remaining_folders if folder.period >= min(weather_periods)
    ]
    observations_df, _ = lake.unseen(WEATHER_OBSERVATIONS.table, by=TRAINING_ROWS)
    training_df = lake.table(TRAINING_ROWS).read_folders(
        gold_version, candidate_folders
    )
    return flight_periods | _find_affected_periods(lake, training_df, observations_df)


def _find_affected_periods(
    lake: Lakehouse, training_df: DataFrame, observations_df: DataFrame
) -> set[str]:
    """Return the periods containing a flight whose as-of weather match the observations may change.

    A match can change only if an observation falls between the flight's current match and its cutoff.
    Both sides are aggregated to one time range per airport and period before the join.
    """
    observation_ranges_df = observations_df.groupBy(
        "airport_iata", expr(lake.table(WEATHER_OBSERVATIONS.table).period_value)
    ).agg(expr("min(obs_ts_utc) AS first_obs"), expr("max(obs_ts_utc) AS last_obs"))
    flight_ranges_df = (
        silver.filter_keyed(training_df)
        .groupBy(
            "departure_airport_iata",
            expr(f"{lake.table(TRAINING_ROWS).period} AS period"),
        )
        .agg(
            expr(
                "IF(count(wx_obs_ts_utc) = count(*), min(wx_obs_ts_utc), NULL) AS oldest_match"
            ),
            expr("max(cutoff_ts_utc) AS last_cutoff"),
        )
    )
    overlap_condition = expr(
        """departure_airport_iata = airport_iata AND first_obs <= last_cutoff
                        AND (oldest_match IS NULL OR last_obs >= oldest_match)"""
    )
    return {
        row.period
        for row in flight_ranges_df.join(
            observation_ranges_df, overlap_condition, "left_semi"
        )
        .select("period")
        .distinct()
        .collect()
    }
