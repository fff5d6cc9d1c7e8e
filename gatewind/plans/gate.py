"""The quality gate between silver and gold."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from gatewind.plans import layers
from gatewind.quality.checks import run_checks
from gatewind.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

SILVER_REPORT = "quality.silver_checks"
GOLD_REPORT = "quality.gold_checks"


def read_silver_tables(lake: Lakehouse) -> dict[str, DataFrame]:
    """Read the four silver tables, keyed by model name."""
    return {model.name: lake.read(model.table) for model in layers.SILVER_MODELS}


def check_layer(
    lake: Lakehouse, report_table: str, tables: Sequence[str], clock: datetime | None
) -> dict[str, int]:
    """Run quality checks on `tables`, save the report, and return the number of failed checks per model.

    A key never spans periods, so only the periods rewritten since the layer last passed are rechecked.
    """
    models, unchecked_dfs, progress = {}, {}, {}
    for table in tables:
        model = table.partition(".")[2]
        models[model] = lake.read(table)
        unchecked_dfs[model], table_progress = lake.unseen(table, by=report_table)
        progress |= table_progress

    failure_counts = dict.fromkeys(models, 0)
    for check in (
        lake.save(report_table, run_checks(models, clock, unchecked_dfs))
        .filter("NOT passed")
        .collect()
    ):
        log.warning(
            "%s fails %s on %s: %d",
            check.model,
            check.check_name,
            check.column_names,
            check.failures,
        )
        failure_counts[check.model] += 1
    if not any(failure_counts.values()):
        lake.table(report_table).advance(progress)
    return failure_counts


def write_gold_if_valid(
    lake: Lakehouse,
    clock: datetime | None,
    write_gold: Callable[[Lakehouse], None] = layers.refresh_gold,
) -> dict[str, int]:
    """Validate silver, then write and validate gold only if every silver check passes.

    Returns the number of failed checks per model. `training_rows` is omitted when a silver check fails;
    any existing gold table is then left unchanged and catches up once silver passes again.
    """
    failure_counts = check_layer(
        lake, SILVER_REPORT, [model.table for model in layers.SILVER_MODELS], clock
    )
    if any(failure_counts.values()):
        return failure_counts
    write_gold(lake)
    return failure_counts | check_layer(
        lake, GOLD_REPORT, [layers.TRAINING_ROWS], clock
    )
