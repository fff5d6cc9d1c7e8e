"""The null, uniqueness and freshness checks that the models must pass."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from gatewind.functions.times import time_literal
from gatewind.operators.reshape import union_batches
from gatewind.rules import FRESHNESS_LIMIT


class QualityError(RuntimeError):
    """Raised when a model fails a quality check that downstream consumers rely on."""


class StaleFeedWarning(RuntimeWarning):
    """Issued when a freshness report contains a stale model. The report is still returned."""


class Expectations(NamedTuple):
    """The data quality constraints for one model."""

    not_null: Sequence[str]
    unique: Sequence[str] = ()
    unique_combinations: Sequence[Sequence[str]] = ()
    fresh: bool = False


EXPECTATIONS: Mapping[str, Expectations] = {
    "flight_snapshots": Expectations(
        not_null=["flight_key", "loaded_at_ts_utc"],
        unique_combinations=[["flight_key", "loaded_at_ts_utc"]],
        fresh=True,
    ),
    "flight_latest": Expectations(
        not_null=[
            "flight_key",
            "departure_airport_iata",
            "sched_dep_ts_utc",
            "loaded_at_ts_utc",
        ],
        unique=["flight_key"],
    ),
    "weather_observations": Expectations(
        not_null=["airport_iata", "obs_ts_utc"], fresh=True
    ),
    "weather_latest": Expectations(
        not_null=["airport_iata", "obs_ts_utc"],
        unique=["airport_iata"],
        unique_combinations=[["airport_iata", "obs_ts_utc"]],
    ),
    "training_rows": Expectations(
        not_null=["flight_key", "is_delayed_15"],
        unique_combinations=[["flight_key", "cutoff_ts_utc"]],
    ),
}


def find_null_violations(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return each row once per required column that is null, with that column's name in `column_name`."""
    null_names_sql = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in required_cols
    )
    invalid_df = df.filter(" OR ".join(f"{name} IS NULL" for name in required_cols))
    return invalid_df.withColumn(
        "column_name", expr(f"explode(array({null_names_sql}))")
    ).filter("column_name IS NOT NULL")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate key combinations with their `row_count`, treating nulls as equal."""
    return df.groupBy(*keys).agg(expr("count(*) AS row_count")).filter("row_count > 1")


def is_recently_loaded(
    clock: datetime | None, max_age: timedelta = FRESHNESS_LIMIT
) -> Column:
    """Return a predicate for silver rows loaded at most `max_age` before `clock`. Rows loaded after it also match."""
    return expr("loaded_at_ts_utc") >= time_literal(clock) - lit(max_age)


def freshness(models: Mapping[str, DataFrame], clock: datetime | None) -> DataFrame:
    """Count each model's recently loaded rows, and flag the model as stale if there are none."""
    return union_batches(
        df.filter(is_recently_loaded(clock))
        .selectExpr(
            f"'{model}' AS model",
            "count(*) AS rows_last_75m",
            "count(*) = 0 AS is_stale",
        )
        .select(
            "model",
            time_literal(clock).alias("checked_at"),
            "rows_last_75m",
            "is_stale",
        )
        for model, df in models.items()
    )


def require_fresh(report_df: DataFrame) -> None:
    """Raise a QualityError listing the stale models in a `freshness` report, if there are any."""
    if stale_models := sorted(
        row.model for row in report_df.filter("is_stale").collect()
    ):
        raise QualityError(
            f"nothing was loaded within {FRESHNESS_LIMIT} into: {', '.join(stale_models)}"
        )


def run_checks(
    models: Mapping[str, DataFrame],
    clock: datetime | None,
    unchecked_dfs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per check on the given models, with its number of `failures` and whether it `passed`.

    If `unchecked_dfs` is given, null and uniqueness checks run only on those rows. The remaining rows
    must have passed previously and share no key with them.
    """
    results = []
    for model, df in models.items():
        expectations, unchecked_df = (
            EXPECTATIONS[model],
            (unchecked_dfs or models)[model],
        )
        null_count_exprs = {
            name: f"count_if({name} IS NULL)" for name in expectations.not_null
        }
        results.append(
            _build_check_results(model, "not_null", unchecked_df, null_count_exprs)
        )
        for name in expectations.unique:
            results.append(
                _build_check_results(
                    model,
                    "unique",
                    find_duplicate_keys(unchecked_df, [name]),
                    {name: f"count({name})"},
                )
            )
        for key_cols in expectations.unique_combinations:
            duplicates_df = find_duplicate_keys(unchecked_df, key_cols)
            results.append(
                _build_check_results(
                    model,
                    "unique_combination",
                    duplicates_df,
                    {",".join(key_cols): "count(*)"},
                )
            )
        if expectations.fresh:
            recent_df = df.filter(is_recently_loaded(clock))
            results.append(
                _build_check_results(
                    model, "freshness", recent_df, {"loaded_at_ts_utc": "count(*) = 0"}
                )
            )
    return union_batches(results).withColumn("passed", expr("failures = 0"))


def _build_check_results(
    model: str, check_name: str, df: DataFrame, failure_exprs: Mapping[str, str]
) -> DataFrame:
    """Build one report row per entry in `failure_exprs`, which maps column names to a SQL aggregate over `df`."""
    map_entries_sql = ", ".join(
        f"'{column_names}', bigint({agg_expr})"
        for column_names, agg_expr in failure_exprs.items()
    )
    return df.selectExpr(f"map({map_entries_sql}) AS counts").selectExpr(
        f"'{model}' AS model",
        f"'{check_name}' AS check_name",
        "explode(counts) AS (column_names, failures)",
    )
