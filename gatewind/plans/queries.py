"""Multi-step jobs over a folder of input tables. Each runs in a fresh scratch lakehouse."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gatewind.bronze.feeds import FEEDS, FLIGHTS, WEATHER, Feed
from gatewind.bronze.loads import load_waiting_files
from gatewind.landing.jobs import RUN_INPUTS
from gatewind.models import gold
from gatewind.models.history import SilverHistory
from gatewind.operators.reshape import union_with_labels, to_export_types
from gatewind.plans import gate, layers, runs
from gatewind.plans.steps import run_steps
from gatewind.quality.checks import QualityError, run_checks
from gatewind.quality.monitors import load_stats
from gatewind.schemas import INPUT_TABLES
from gatewind.session import in_parallel
from gatewind.sources import files
from gatewind.sources.catalog import publish_model, register_parquet
from gatewind.sources.inputs import (
    resolve_input_paths,
    read_input,
    read_inputs,
    create_scratch_lakehouse,
)
from gatewind.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


def responses_to_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job end to end, from stored responses to gold. Return no rows if a quality check fails."""
    lake = Lakehouse.scratch(spark, "scheduled_run")
    try:
        return to_export_types(
            runs.scheduled_run(lake, *read_inputs(spark, data_dir, *RUN_INPUTS))
        )
    except QualityError as error:
        log.error("no training rows: %s", error)
        return to_export_types(
            gold.training_rows(
                *(lake.read(model.table) for model in layers.HISTORY_MODELS)
            ).limit(0)
        )


def layer_tables(
    spark: SparkSession, data_dir: str, root: str = "", prefix: str | None = None
) -> DataFrame:
    """Publish the bronze, silver and gold tables in the catalog, and read them back for row and column counts.

    All are plain Parquet tables named `<prefix><layer>.<table>`, and each layer is built from the previous layer's
    catalog tables. `root` and `prefix` default to a scratch folder and namespaces named after it, which are logged.
    """
    scratch_lake = Lakehouse.scratch(spark, "layer_tables")
    root, prefix = root or scratch_lake.root, (
        scratch_lake.prefix if prefix is None else prefix
    )

    def read_table(name: str) -> DataFrame:
        return spark.table(f"{prefix}{name}")

    def build_model(model: layers.SilverModel) -> None:
        publish_model(
            model.reduce(model.clean(read_table(model.source))),
            root,
            prefix,
            model.table,
        )

    for feed in FEEDS:
        if paths := [
            files.qualify_path(spark, path)
            for path in resolve_input_paths(spark, data_dir, feed.bronze_input)
        ]:
            register_parquet(
                spark,
                root,
                prefix,
                feed.table,
                INPUT_TABLES[feed.bronze_input],
                files.paths_to_glob(paths),
            )
        else:
            publish_model(
                read_input(spark, data_dir, feed.bronze_input), root, prefix, feed.table
            )
    in_parallel(spark, *(partial(build_model, model) for model in layers.SILVER_MODELS))
    history_dfs = (read_table(model.table) for model in layers.HISTORY_MODELS)
    publish_model(gold.training_rows(*history_dfs), root, prefix, layers.TRAINING_ROWS)

    def get_table_stats(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"{len(df.columns)} AS column_count", "count(*) AS row_count"
        )

    table_names = [
        *(source.table for source in (*FEEDS, *layers.SILVER_MODELS)),
        layers.TRAINING_ROWS,
    ]
    return union_with_labels(
        "table_name", {name: get_table_stats(read_table(name)) for name in table_names}
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, run all nineteen quality checks on them, and save the report."""
    lake = create_scratch_lakehouse(spark, data_dir, "quality_report")
    latest_load_times, _ = in_parallel(
        spark,
        SilverHistory(spark, data_dir).newest_loads,
        partial(layers.build_silver, lake),
    )
    layers.build_gold(lake)
    models = {
        **gate.read_silver_tables(lake),
        "training_rows": lake.read(layers.TRAINING_ROWS),
    }
    return lake.save(
        "quality.report", run_checks(models, max(latest_load_times, default=None))
    )


def gated_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold only if silver passes its checks: once on unfiltered bronze, once with keyless rows quarantined."""
    clock = min(SilverHistory(spark, data_dir).newest_loads(), default=None)
    modes = {"strict": False, "quarantine": True}
    result_dfs = in_parallel(
        spark,
        *(
            partial(_run_gated_build, spark, data_dir, clock, quarantine_keyless)
            for quarantine_keyless in modes.values()
        ),
    )
    return union_with_labels("run_mode", dict(zip(modes, result_dfs)))


def resume_interrupted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pause a load between its two feeds, resume it, rerun it, and return load statistics for each table."""
    lake = create_scratch_lakehouse(spark, data_dir, "resumed_run")
    steps = {
        **runs.load_steps(lake, *_read_landed_inputs(spark, data_dir)),
        **runs.silver_steps(lake, quarantine_keyless=False),
    }
    for stop_after in ("load_flights", None, None):
        run_steps(lake, steps, "load", stop_after)
    tables = {
        feed.bronze_input: lake.read(feed.table) for feed in FEEDS
    } | gate.read_silver_tables(lake)
    return union_with_labels(
        "table_name", {name: load_stats(df) for name, df in tables.items()}
    )


def late_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh gold from new, late-arriving and corrected files, and return its rows with their change type."""
    lake = create_scratch_lakehouse(spark, data_dir, "late_data_refresh")
    target = lake.table(layers.TRAINING_ROWS)
    layers.refresh_silver(lake)
    # Gold reads only silver, so the bronze loads can run concurrently with its initial build without affecting it.
    in_parallel(
        spark,
        partial(layers.refresh_gold, lake),
        partial(load_waiting_files, lake, data_dir),
    )
    base_version = target.version()
    layers.refresh_silver(lake)
    layers.refresh_gold(lake)
    return to_export_types(
        layers.get_changes_since(target, base_version, ["flight_key"])
    )


def merge_flight_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly loaded departure rows into `flight_latest`."""
    return _merge_pending_files(
        spark, data_dir, FLIGHTS, [layers.FLIGHT_LATEST], ["flight_key"]
    )


def merge_weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late-arriving and corrected observations into `weather_observations` and `weather_latest`."""
    models = [layers.WEATHER_OBSERVATIONS, layers.WEATHER_LATEST]
    return _merge_pending_files(
        spark, data_dir, WEATHER, models, ["airport_iata", "obs_ts_utc"]
    )


def backfill_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all landed files into new tables, using each row's poll time as its load time."""
    return to_export_types(
        runs.backfill(
            Lakehouse.scratch(spark, "backfill"), *_read_landed_inputs(spark, data_dir)
        )
    )


def _read_landed_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, FLIGHTS.landed_input, WEATHER.landed_input)


def _run_gated_build(
    spark: SparkSession, data_dir: str, clock: datetime | None, quarantine_keyless: bool
) -> DataFrame:
    lake = create_scratch_lakehouse(spark, data_dir, "gated_build")
    layers.build_silver(lake, quarantine_keyless)
    failure_counts = gate.write_gold_if_valid(lake, clock, write_gold=layers.build_gold)

    def get_build_status(model: str, table: str) -> DataFrame:
        if lake.is_published(table):
            status_df = lake.read(table).selectExpr(
                "true", "count(*)", f"bigint({failure_counts[model]})"
            )
        else:
            status_df = spark.sql("SELECT false, bigint(NULL), bigint(NULL)")
        return status_df.toDF("published", "row_count", "failed_checks")

    tables = {model.name: model.table for model in layers.SILVER_MODELS} | {
        "training_rows": layers.TRAINING_ROWS
    }
    return union_with_labels(
        "model",
        {model: get_build_status(model, table) for model, table in tables.items()},
    )


def _merge_pending_files(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    models: list[layers.SilverModel],
    keys: list[str],
) -> DataFrame:
    """Build the models, merge a feed's pending files into them, and return the first model's rows with change types."""
    lake = create_scratch_lakehouse(
        spark, data_dir, f"merge_{feed.subject}", [feed.bronze_input]
    )
    target = lake.table(models[0].table)
    layers.refresh_silver(lake, models)
    base_version = target.version()
    load_waiting_files(lake, data_dir, [feed])
    layers.refresh_silver(lake, models)
    return to_export_types(layers.get_changes_since(target, base_version, keys))
