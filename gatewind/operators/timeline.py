"""Per-key time series operations: lag/lead, running aggregates and as-of joins.

A window partitioned by key alone sends a key's whole history to one task, and adaptive execution
cannot split it. To handle this skew, each key is split into time slices that are sorted independently.
Only a summary of each slice passes through a per-key window, so that window is bounded by the number
of slices, not by the row count of the busiest airport, airline, aircraft or flight.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lag, lead

from gatewind.functions.times import DAY, HOUR, period_index
from gatewind.operators.hints import with_optimizer_barrier

# An aggregate that ignores nulls and can merge its own partial results: `F.sum`, `F.max` or `F.min`.
Aggregator = Callable[[str], Column]
# SQL expressions for a lookup's join key and as-of timestamp.
Lookup = tuple[str, str]

_HAS_KEY_AND_TIME = "key IS NOT NULL AND at IS NOT NULL"


class Timeline(NamedTuple):
    """A time-sliced window partitioned by `keys` and sorted by `order`, which must start with a non-null timestamp."""

    keys: Sequence[str]
    order: Sequence[str]
    slice_length: timedelta = HOUR

    def with_adjacent(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `previous` and `next` structs holding `columns` of the adjacent rows. The ordering must have no ties.

        Applies `lag` and `lead` within each slice. The first and last rows of a key's slices then share one
        window partition to resolve neighbours across slice boundaries; other rows stay partitioned by slice.
        """
        value = expr(f"struct({', '.join(columns)})")
        neighbours = {"previous": lag(value), "next": lead(value)}
        boundary_neighbours = _apply_window(neighbours, self._window("_inner_slice"))
        return (
            self._sliced(df)
            .withColumns(_apply_window(neighbours, self._window("_slice")))
            .withColumn(
                "_inner_slice",
                expr("IF(previous IS NULL OR next IS NULL, NULL, _slice)"),
            )
            .withColumns(
                {
                    name: coalesce(name, fallback)
                    for name, fallback in boundary_neighbours.items()
                }
            )
            .drop("_slice", "_inner_slice")
        )

    def running(
        self, df: DataFrame, aggregators: Mapping[str, Aggregator]
    ) -> DataFrame:
        """Replace each column in `aggregators` with its running aggregate per key, including the current row.

        Each slice is seeded with one extra row that holds the aggregate of all earlier slices. The seed
        has a null timestamp, so it sorts first, and is dropped afterwards.
        """
        agg_exprs = {name: agg_func(name) for name, agg_func in aggregators.items()}
        frame_start = Window.unboundedPreceding
        sliced_df = self._sliced(with_optimizer_barrier(df))
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(frame_start, -1)
        )
        seeds_df = (
            sliced_df.groupBy(*self.keys, "_slice")
            .agg(*build_aggregate_columns(aggregators))
            .withColumns(_apply_window(agg_exprs, preceding_window))
        )
        return (
            sliced_df.unionByName(seeds_df, allowMissingColumns=True)
            .withColumns(
                _apply_window(
                    agg_exprs, self._window("_slice").rowsBetween(frame_start, 0)
                )
            )
            .filter(f"{self.order[0]} IS NOT NULL")
            .drop("_slice")
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_slice", period_index(self.order[0], self.slice_length))

    def _window(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *partition_cols).orderBy(*self.order)


def aggregate_as_of(
    df: DataFrame,
    lookups: Mapping[str, Lookup],
    events_df: DataFrame,
    aggregators: Mapping[str, Aggregator],
) -> DataFrame:
    """Add one struct per lookup, aggregating all events for its key at or before its timestamp.

    `events_df` has the columns `key` and `at` and one column per aggregator. Events and lookups are both
    reduced to one row per key and timestamp, so a slice's size is bounded by its distinct timestamps and
    input rows are never joined to individual events.
    """
    return _look_up(
        df,
        lookups,
        events_df.groupBy("key", "at").agg(*build_aggregate_columns(aggregators)),
        aggregators,
    )


def asof_join(
    df: DataFrame,
    lookups: Mapping[str, Lookup],
    history_df: DataFrame,
    key_col: str,
    time_col: str,
) -> DataFrame:
    """Add one struct per lookup: the latest `history_df` row for its key at or before its timestamp, or null.

    `history_df` must have one row per key and timestamp. The lookback is unbounded, and null keys never match.
    The matched row is carried as a single struct, so its nulls are never forward-filled from older rows.
    """
    payload_cols = [
        time_col,
        *(name for name in history_df.columns if name not in (key_col, time_col)),
    ]
    events_df = history_df.selectExpr(
        f"{key_col} AS key",
        f"{time_col} AS at",
        f"struct({', '.join(payload_cols)}) AS newest",
    )
    matched_df = _look_up(df, lookups, events_df, {"newest": F.max})
    return matched_df.withColumns({name: expr(f"{name}.newest") for name in lookups})


def build_aggregate_columns(aggregators: Mapping[str, Aggregator]) -> list[Column]:
    """Apply each aggregator to its column and alias the result to the column's name."""
    return [agg_func(name).alias(name) for name, agg_func in aggregators.items()]


def resolve_lookups(
    df: DataFrame,
    lookups: Mapping[str, Lookup],
    resolver: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Resolve each distinct lookup once, and join the results back to `df` as one struct per lookup.

    `resolver` takes the distinct (`key`, `at`) pairs and returns at most one row per pair, with result columns
    added. However many rows share a pair, the join is an equi-join that adaptive execution can split.
    """
    df = with_optimizer_barrier(df)
    lookup_structs_sql = ", ".join(
        f"struct({key_expr} AS key, {time_expr} AS at)"
        for key_expr, time_expr in lookups.values()
    )
    resolved_df = resolver(
        df.selectExpr(f"inline(array({lookup_structs_sql}))")
        .filter(_HAS_KEY_AND_TIME)
        .distinct()
    )
    value_cols_sql = ", ".join(
        name for name in resolved_df.columns if name not in ("key", "at")
    )
    for name, (key_expr, time_expr) in lookups.items():
        lookup_df = resolved_df.selectExpr(
            "key AS _key", "at AS _at", f"struct({value_cols_sql}) AS {name}"
        )
        df = df.join(
            lookup_df, expr(f"({key_expr}) = _key AND ({time_expr}) = _at"), "left"
        ).drop("_key", "_at")
    return df


def _look_up(
    df: DataFrame,
    lookups: Mapping[str, Lookup],
    events_df: DataFrame,
    aggregators: Mapping[str, Aggregator],
) -> DataFrame:
    def resolve(lookup_keys_df: DataFrame) -> DataFrame:
        # `_asked` is null for events, so they sort before lookups with the same timestamp.
        combined_df = lookup_keys_df.selectExpr("*", "true AS _asked").unionByName(
            events_df.filter(_HAS_KEY_AND_TIME), allowMissingColumns=True
        )
        return (
            Timeline(["key"], ["at", "_asked"], DAY)
            .running(combined_df, aggregators)
            .filter("_asked")
            .drop("_asked")
        )

    return resolve_lookups(df, lookups, resolve)


def _apply_window(
    columns: Mapping[str, Column], window: WindowSpec
) -> dict[str, Column]:
    return {name: column.over(window) for name, column in columns.items()}
