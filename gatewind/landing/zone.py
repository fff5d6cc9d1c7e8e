"""The landing zone: Parquet files partitioned by UTC time, and a manifest that records their lineage."""

import random
from collections.abc import Collection, Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, create_map, expr, lit

from gatewind.functions.times import naive_utc, time_literal
from gatewind.operators.hints import with_join_hint
from gatewind.schemas import Fields, to_ddl
from gatewind.sources import files
from gatewind.sources.lakehouse import Lakehouse
from gatewind.sources.table import create_empty_df

MANIFEST = "landing.manifest"

# Path metadata columns added to every landed row on read.
_PATH_FIELDS: Fields = {
    "folder": "string",
    "folder_time": "timestamp_ntz",
    "file_path": "string",
}

# Hadoop stages output under this attempt ID. If it were always 0, a write would also commit a failed write's files.
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


class LandedFeed(NamedTuple):
    """A landing feed definition: its directory name, source, schema and key columns."""

    name: str
    source: str
    fields: Fields
    identity: tuple[str, ...]


def collect_distinct_dates(df: DataFrame, time_expr: str) -> set[date]:
    """Collect the distinct UTC dates of a timestamp column. The result is small: at most one value per day."""
    return {day for (day,) in df.selectExpr(f"date({time_expr})").distinct().collect()}


class LandingZone:
    """Reads and writes files under `<root>/landing/bronze/<feed>/dt=yyyy-MM-dd/hr=HH[/min=mm]`.

    `ingested_at` defaults to the current time. `tags` are free-form metadata stored in the manifest as strings.
    """

    def __init__(
        self,
        lake: Lakehouse,
        ingested_at: datetime | None = None,
        by_minute: bool = True,
        tags: Mapping[str, object] | None = None,
        compression: str = "snappy",
    ):
        self.lake = lake
        self.root = f"{lake.root}/landing"
        self.ingested_at = naive_utc(ingested_at)
        self.levels = ("dt", "hr", "min") if by_minute else ("dt", "hr")
        self.tags = dict(tags or {})
        self.compression = compression

    def folder(self, feed: LandedFeed, time_expr: str) -> Column:
        """Return the feed's partition path for `time_expr`, relative to the zone root."""
        return self._folder_name(feed, self._level_values(time_expr))

    def land(
        self,
        feed: LandedFeed,
        df: DataFrame,
        time_expr: str,
        dates: Collection[date],
        parent: Column | None = None,
    ) -> DataFrame:
        """Write rows partitioned by `time_expr`, add the new files to the manifest, and read `dates` back.

        `dates` must cover every row. The call is idempotent: rows that have already landed are skipped,
        and files that an interrupted call left out of the manifest are added to it.
        """
        has_existing_files = bool(self._date_folders(feed, dates))
        if has_existing_files:
            df = df.join(self.read(feed, dates), list(feed.identity), "left_anti")
        self._write(feed, df, time_expr)
        landed_df = self.read(feed, dates)
        manifest = self.lake.table(MANIFEST)
        entries = self._manifest_entries(feed, landed_df, parent)
        if has_existing_files:
            manifest.append_missing(entries, ["file_path"])
        else:
            manifest.append(entries)
        return landed_df

    def read(self, feed: LandedFeed, dates: Collection[date]) -> DataFrame:
        """Read a feed's partitions for the given dates, adding `folder`, `folder_time` and `file_path`."""
        spark = self.lake.spark
        partition_paths = self._date_folders(feed, dates)
        if not partition_paths:
            return create_empty_df(spark, {**feed.fields, **_PATH_FIELDS})
        reader = spark.read.schema(
            to_ddl({**feed.fields, **dict.fromkeys(self.levels, "string")})
        )
        df = reader.option("basePath", self._feed_root(feed)).parquet(*partition_paths)
        folder = self._folder_name(feed, {key: col(key) for key in self.levels})
        path_columns = {
            "folder": folder,
            "folder_time": concat_ws(" ", "dt", concat_ws(":", *self.levels[1:])).cast(
                "timestamp_ntz"
            ),
            "file_path": concat_ws("/", folder, "_metadata.file_name"),
        }
        return df.withColumns(path_columns).drop(*self.levels)

    def arrivals(self, feed: LandedFeed, after_version: int) -> DataFrame:
        """Incrementally read the feed's files that were added to the manifest after `after_version`."""
        entries = (
            self.lake.table(MANIFEST)
            .added_after(after_version)
            .filter(col("feed") == feed.name)
        )
        file_counts_by_date = dict(
            entries.groupBy(expr("date(folder_time)")).count().collect()
        )
        new_files = with_join_hint(
            entries.select("file_path"), sum(file_counts_by_date.values())
        )
        return self.read(feed, file_counts_by_date).join(
            new_files, "file_path", "left_semi"
        )

    def _write(self, feed: LandedFeed, df: DataFrame, time_expr: str) -> None:
        output_df = df.withColumns(self._level_values(time_expr)).selectExpr(
            *feed.fields, *self.levels
        )
        # Rebalance so that a small partition is written as one file and a skewed one is split across tasks.
        (
            output_df.hint("rebalance", *self.levels)
            .write.mode("append")
            .option(_ATTEMPT_ID_KEY, random.randrange(1, 2**31))
            .partitionBy(*self.levels)
            .parquet(self._feed_root(feed), compression=self.compression)
        )

    def _manifest_entries(
        self, feed: LandedFeed, landed_df: DataFrame, parent: Column | None
    ) -> DataFrame:
        parent = lit(None) if parent is None else parent
        tags = create_map(
            *(lit(str(part)) for tag in self.tags.items() for part in tag)
        )
        metadata_columns = {
            "feed": lit(feed.name),
            "source": lit(feed.source),
            "ingested_at": time_literal(self.ingested_at),
            "tags": tags.cast("map<string,string>"),
        }
        grouped_by_file = landed_df.groupBy(
            *_PATH_FIELDS, parent.cast("string").alias("parent")
        )
        return grouped_by_file.agg(expr("count(*) AS row_count")).withColumns(
            metadata_columns
        )

    def _feed_root(self, feed: LandedFeed) -> str:
        return f"{self.root}/bronze/{feed.name}"

    def _date_folders(self, feed: LandedFeed, dates: Collection[date]) -> list[str]:
        requested_partitions = {f"dt={day.isoformat()}" for day in dates}
        existing_names = files.list_names(self.lake.spark, self._feed_root(feed))
        return [
            f"{self._feed_root(feed)}/{name}"
            for name in existing_names
            if name in requested_partitions
        ]

    def _level_values(self, time_expr: str) -> dict[str, Column]:
        partition_exprs = {
            "dt": f"string(date({time_expr}))",
            "hr": f"lpad(string(hour({time_expr})), 2, '0')",
            "min": f"lpad(string(minute({time_expr})), 2, '0')",
        }
        return {key: expr(partition_exprs[key]) for key in self.levels}

    @staticmethod
    def _folder_name(
        feed: LandedFeed, partition_values: Mapping[str, Column]
    ) -> Column:
        parts = [
            part
            for key, value in partition_values.items()
            for part in (lit(f"/{key}="), value)
        ]
        return concat(lit(f"bronze/{feed.name}"), *parts)
