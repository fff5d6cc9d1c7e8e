"""A versioned Parquet table with atomic writes.

Spark's built-in overwrite deletes before it writes, and its append is not idempotent. Each write here
therefore goes to a new directory, and a small numbered JSON commit file then lists the directories that make
up the table. A job that fails midway leaves the previous version readable, and nothing is ever deleted.
The commit file also records the offset consumed from each input, which makes a replayed batch a no-op.
Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gatewind.operators.hints import (
    BROADCAST_ROW_LIMIT,
    with_optimizer_barrier,
    with_join_hint,
)
from gatewind.schemas import Fields, to_ddl
from gatewind.sources import files, shards
from gatewind.sources.scratch import materialize

# Offset consumed from each input: a streaming batch ID or an upstream table version.
Progress = Mapping[str, int]

# Partition name for rows whose period expression is null. It sorts after every date.
NO_PERIOD = "none"

# Spark's directory name for the null partition.
_NULL_FOLDER = "period=__HIVE_DEFAULT_PARTITION__"


class DataFolder(NamedTuple):
    """Location of some of a table's Parquet files. `period` is None for unpartitioned data."""

    path: str
    period: str | None
    added_in: int


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table. Version 0 means the table does not exist yet."""

    number: int = 0
    fields: Fields = field(default_factory=dict)
    folders: tuple[DataFolder, ...] = ()
    progress: Progress = field(default_factory=dict)
    rebuilt_in: int = 0

    def covers(self, progress: Progress | None) -> bool:
        """Return whether this version already includes the inputs up to the given offsets."""
        return bool(progress) and all(
            self.progress.get(name, -1) >= offset for name, offset in progress.items()
        )

    def added_after(self, version_number: int) -> list[DataFolder]:
        """Return the data folders written after the given version."""
        return [folder for folder in self.folders if folder.added_in > version_number]

    def periods_changed_after(self, version_number: int) -> set[str] | None:
        """Return the partitions written after the given version, or None if any partition may have changed."""
        periods = {folder.period for folder in self.added_after(version_number)}
        return None if None in periods or self.rebuilt_in > version_number else periods


def create_empty_df(spark: SparkSession, fields: Fields) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in fields.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


class Table:
    """A versioned Parquet table stored under `path`.

    `period` is a SQL expression for a date or hour that must be determined by the table's `keys`. If set, the
    table is partitioned by period, and an update rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: str | None = None,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.period = (
            f"coalesce(CAST({period} AS string), '{NO_PERIOD}')" if period else None
        )
        # Group and sort by the raw value, which for dates is much cheaper than using the string form.
        self.period_value = period
        self._keys = keys

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        if not (version_number := self._newest_number()):
            return TableVersion()
        commit = json.loads(
            files.read_text(self.spark, self._commit_path(version_number))
        )
        return TableVersion(
            **{
                **commit,
                "folders": tuple(DataFolder(*folder) for folder in commit["folders"]),
            }
        )

    def existing_version(self) -> TableVersion:
        """Return the latest committed version, raising FileNotFoundError if the table does not exist."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return version

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version().number > 0

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally only the given partitions. Later writes do not affect the result."""
        return self._read_periods(self.existing_version(), periods)

    def read_folders(
        self, version: TableVersion, folders: Iterable[DataFolder]
    ) -> DataFrame:
        """Read the given data folders using the schema of `version`."""
        if paths := [folder.path for folder in folders]:
            return self.spark.read.schema(to_ddl(version.fields)).parquet(*paths)
        return create_empty_df(self.spark, version.fields)

    def added_after(self, version_number: int) -> DataFrame:
        """Read the data written after the given version: appended rows and all rows of rewritten partitions."""
        version = self.existing_version()
        return self.read_folders(version, version.added_after(version_number))

    def start_from(self, paths: Iterable[str], fields: Fields) -> None:
        """Create the table from existing Parquet files or directories, or an empty table if `paths` is empty.

        Committed files are immutable, so the table references them instead of copying the history.
        """
        self._commit(
            TableVersion(),
            fields,
            [
                DataFolder(files.qualify_path(self.spark, path), None, 1)
                for path in paths
            ],
            None,
        )

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append rows, unless `progress` has already been committed."""
        self.prepare_append(df, progress)()

    def prepare_append(
        self, df: DataFrame, progress: Progress | None = None
    ) -> Callable[[], None]:
        """Stage an append and return a callback that commits it. Readers do not see the rows until then."""
        base = self.version()
        if base.covers(progress):
            return lambda: None
        return partial(
            self._commit,
            base,
            dict(df.dtypes),
            [*base.folders, *self._write(base, df)],
            progress,
        )

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not in the table yet. If there are none, an existing table is left unchanged."""
        base = self.version()
        if not base.number:
            self.append(df)
            return
        existing_keys_df = with_optimizer_barrier(self.read().select(*keys).distinct())
        folders = self._write(
            base,
            df.join(existing_keys_df, list(keys), "left_anti").selectExpr(*df.columns),
        )
        if not self.read_folders(base, folders).isEmpty():
            self._commit(base, dict(df.dtypes), [*base.folders, *folders], None)

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Replace all rows."""
        self.replace_periods(df, None, progress)

    def replace_periods(
        self,
        df: DataFrame,
        periods: Collection[str] | None,
        progress: Progress | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`, or the whole table if `periods` is None."""
        self._replace_periods(self.version(), df, periods, progress)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Upsert changes, unless `progress` has already been committed.

        `merge_fn` receives the changes plus the existing rows with matching keys, and returns one row per key.
        Other rows in the affected partitions are copied as is. If the table has no keys, `merge_fn` receives those too.
        """
        base = self.version()
        if base.covers(progress):
            return
        if not (
            base.number
            and self.period
            and all(folder.period for folder in base.folders)
        ):
            merged_df = merge_fn(
                self._read_periods(base, None).unionByName(changes_df)
                if base.number
                else changes_df
            )
            self._replace_periods(base, merged_df, None, progress)
            return
        changes_df = materialize(changes_df, "changes")
        rows_per_period = dict(changes_df.groupBy(expr(self.period)).count().collect())
        self._merge_by_key(base, changes_df, rows_per_period, merge_fn, progress)

    def merge_backlog(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[..., DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Like `merge`, for a potentially large change set. It is scanned twice, so it must come from persisted data.

        An initial or large merge shuffles full rows only once, to the task that both merges and writes them. To allow
        this, `merge_fn` must accept `within`: columns determined by the key, which it adds to its grouping columns.
        """
        base = self.version()
        if base.covers(progress) or not (
            self.period and self._keys and all(folder.period for folder in base.folders)
        ):
            self.merge(changes_df, merge_fn, progress)
            return
        df, sizes, periods = (
            changes_df,
            shards.compute_sizes(self._dated(changes_df), self._keys),
            None,
        )
        if base.number:
            periods = {
                name or NO_PERIOD: count for name, count in sizes.periods.items()
            }
            if sizes.total <= BROADCAST_ROW_LIMIT:
                self._merge_by_key(base, changes_df, periods, merge_fn, progress)
                return
            target_df = self._read_periods(base, periods)
            df, sizes = target_df.unionByName(changes_df), sizes.plus(
                shards.compute_sizes(self._dated(target_df), self._keys)
            )
        if sizes.is_crowded:
            # Handle skew by letting `merge_fn` run its own shuffle, which reduces hot keys on the map side.
            self._replace_periods(base, merge_fn(df), periods, progress)
            return
        sharded_df = shards.repartition_by_shard(
            self._dated(df), self._keys, sizes
        ).drop("period")
        merged_df = merge_fn(sharded_df, within=["_shard"]).drop("_shard")
        self._commit_periods(
            base,
            merged_df,
            self._write_dated(base, self._dated(merged_df)),
            periods,
            progress,
        )

    def follow(
        self, source: "Table", transform_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Recompute the partitions that changed in `source`, which must have the same partitioning as this table."""
        source_name = source.path.rpartition("/")[2]
        upstream = source.version()
        base = self.version()
        if not base.covers({source_name: upstream.number}):
            periods = upstream.periods_changed_after(base.progress.get(source_name, 0))
            self.replace_periods(
                transform_fn(source.read(periods)),
                periods,
                {source_name: upstream.number},
            )

    def advance(self, progress: Progress) -> None:
        """Commit input offsets without changing any data."""
        base = self.version()
        self._commit(base, base.fields, base.folders, progress)

    def _merge_by_key(
        self,
        base: TableVersion,
        changes_df: DataFrame,
        rows_per_period: Mapping[str, int],
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: Progress | None,
    ) -> None:
        target_df = self._read_periods(base, rows_per_period)
        matched_df, unmatched_df = self._split(
            target_df, changes_df, sum(rows_per_period.values())
        )
        merged_df = merge_fn(matched_df.unionByName(changes_df)).unionByName(
            unmatched_df
        )
        self._replace_periods(base, merged_df, rows_per_period, progress)

    def _split(
        self, target_df: DataFrame, changes_df: DataFrame, change_count: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split the target rows into those that match a changed key and those that do not."""
        if not self._keys:
            return target_df, target_df.limit(0)
        keys_df = with_join_hint(
            changes_df.selectExpr(
                *(f"{key} AS _{key}" for key in self._keys)
            ).distinct(),
            change_count,
        )
        same_key = expr(" AND ".join(f"{key} <=> _{key}" for key in self._keys))
        return target_df.join(keys_df, same_key, "left_semi"), target_df.join(
            keys_df, same_key, "left_anti"
        )

    def _read_periods(
        self, version: TableVersion, periods: Collection[str] | None
    ) -> DataFrame:
        return self.read_folders(
            version,
            [
                folder
                for folder in version.folders
                if periods is None or folder.period in periods
            ],
        )

    def _replace_periods(
        self,
        base: TableVersion,
        df: DataFrame,
        periods: Collection[str] | None,
        progress: Progress | None,
    ) -> None:
        self._commit_periods(base, df, self._write(base, df), periods, progress)

    def _commit_periods(
        self,
        base: TableVersion,
        df: DataFrame,
        new_folders: Sequence[DataFolder],
        periods: Collection[str] | None,
        progress: Progress | None,
    ) -> None:
        retained_folders = (
            []
            if periods is None
            else [folder for folder in base.folders if folder.period not in periods]
        )
        self._commit(
            base,
            dict(df.dtypes),
            [*retained_folders, *new_folders],
            progress,
            is_rebuild=periods is None and base.number > 0,
        )

    def _write(self, base: TableVersion, df: DataFrame) -> list[DataFolder]:
        if not self.period:
            output_path = self._new_folder(base)
            df.write.parquet(output_path)
            return [DataFolder(output_path, None, base.number + 1)]
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        return self._write_dated(base, self._dated(df).hint("rebalance", "period"))

    def _write_dated(self, base: TableVersion, df: DataFrame) -> list[DataFolder]:
        output_path = self._new_folder(base)
        df.write.partitionBy("period").parquet(output_path)
        dir_names = [
            name
            for name in files.list_names(self.spark, output_path)
            if name.startswith("period=")
        ]
        periods = {
            name: NO_PERIOD if name == _NULL_FOLDER else name.removeprefix("period=")
            for name in dir_names
        }
        return [
            DataFolder(f"{output_path}/{name}", period, base.number + 1)
            for name, period in periods.items()
        ]

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("period", expr(self.period_value))

    def _new_folder(self, base: TableVersion) -> str:
        return f"{self.path}/v{base.number + 1}-{uuid.uuid4().hex[:8]}"

    def _commit_path(self, version_number: int) -> str:
        return f"{self.path}/_commits/{version_number:010}.json"

    def _newest_number(self) -> int:
        """Binary search for the latest version, since a long-running stream has too many commits to list per batch."""

        def is_uncommitted(version_number: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version_number))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def _commit(
        self,
        base: TableVersion,
        fields: Fields,
        folders: Iterable[DataFolder],
        progress: Progress | None,
        is_rebuild: bool = False,
    ) -> None:
        next_number = base.number + 1
        progress = {**base.progress, **(progress or {})}
        version = TableVersion(
            next_number,
            dict(fields),
            tuple(folders),
            progress,
            next_number if is_rebuild else base.rebuilt_in,
        )
        files.create_text_atomically(
            self.spark, self._commit_path(version.number), json.dumps(asdict(version))
        )
