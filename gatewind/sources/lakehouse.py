"""Storage paths, partition layouts and catalog names for the tables of a lakehouse deployment."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gatewind.functions.times import DAY, HOUR
from gatewind.sources import files
from gatewind.sources.catalog import create_namespace, publish_view
from gatewind.sources.scratch import scratch_path
from gatewind.sources.table import Progress, Table

# Lakehouse layers, in data flow order.
LAYERS = (
    "landing",
    "bronze",
    "quarantine",
    "silver",
    "quality",
    "gold",
    "state",
    "live",
    "ml",
)

# All null-key rows are treated as one flight regardless of schedule, so they share one partition.
_FLIGHT_TIME = "IF(flight_key IS NULL, NULL, sched_dep_ts_utc)"

# A partition's name is its ISO start timestamp truncated to this length.
_PERIOD_NAME_LENGTH = {DAY: len("2026-03-08"), HOUR: len("2026-03-08T15")}


class TableLayout(NamedTuple):
    """Partition time expression and merge keys for an incrementally updated table."""

    time: str
    keys: Sequence[str] = ()


TABLE_LAYOUTS: Mapping[str, TableLayout] = {
    "silver.flight_snapshots": TableLayout(
        _FLIGHT_TIME, ["flight_key", "loaded_at_ts_utc"]
    ),
    "silver.flight_latest": TableLayout(_FLIGHT_TIME, ["flight_key"]),
    "silver.weather_observations": TableLayout(
        "obs_ts_utc", ["airport_iata", "obs_ts_utc"]
    ),
    "gold.training_rows": TableLayout(_FLIGHT_TIME),
    "state.last_observations": TableLayout("obs_ts_utc"),
    "state.status_snapshots": TableLayout(
        _FLIGHT_TIME, ["flight_key", "loaded_at_ts_utc"]
    ),
    "state.punctuality_flights": TableLayout(_FLIGHT_TIME, ["flight_key"]),
    "state.airport_mentions": TableLayout("polled_at", ["response_id"]),
    "state.airport_totals": TableLayout("first_seen"),
    "live.status_changes": TableLayout(_FLIGHT_TIME),
    "live.disruption_alerts": TableLayout(
        "sched_dep_ts_utc", ["flight_key", "alert_type"]
    ),
    "live.airport_punctuality": TableLayout("sched_hour"),
    "live.weather_windows": TableLayout(
        "window_start", ["airport_iata", "window_start"]
    ),
}


class Lakehouse:
    """A collection of tables named `<layer>.<table>` under one root directory.

    Each layer maps to the catalog namespace `<prefix><layer>`, so multiple lakehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Lakehouse":
        """Create an empty lakehouse in the shared checkpoint directory, with a unique namespace prefix."""
        root = scratch_path(spark, label)
        return cls(spark, root, prefix=f"{root.rpartition('/')[2]}_")

    @cached_property
    def period_length(self) -> timedelta:
        """Partition granularity of the tables in `TABLE_LAYOUTS`. Updates always rewrite whole partitions."""
        return HOUR if files.exists(self.spark, f"{self.root}/_hourly") else DAY

    def split_by_hour(self) -> None:
        """Keep this lakehouse in hourly instead of daily folders, for good. It must not hold such folders yet."""
        if self.period_length != HOUR:
            if any(self.table(name).exists() for name in TABLE_LAYOUTS):
                raise ValueError(f"{self.root} already holds tables in daily folders")
            files.create_text_atomically(self.spark, f"{self.root}/_hourly", "")
            self.period_length = HOUR

    def period_of(self, timestamp: datetime) -> str:
        """Return the name of the partition that contains the timestamp."""
        return timestamp.isoformat()[: _PERIOD_NAME_LENGTH[self.period_length]]

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        path = f"{self.root}/{name.replace('.', '/')}"
        if name not in TABLE_LAYOUTS:
            return Table(self.spark, path)
        time_expr, keys = TABLE_LAYOUTS[name]
        hour_expr = (
            f"replace(left(string({time_expr}), {_PERIOD_NAME_LENGTH[HOUR]}), ' ', 'T')"
        )
        return Table(
            self.spark,
            path,
            hour_expr if self.period_length == HOUR else f"date({time_expr})",
            keys,
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.table(name).overwrite(df)
        return self.read(name)

    def unseen(self, source: str, by: str) -> tuple[DataFrame, Progress]:
        """Return the rows written to `source` since table `by` last consumed it, and the new offset to commit."""
        table = self.table(source)
        version = table.existing_version()
        last_consumed = self.table(by).version().progress.get(source, 0)
        return table.read_folders(version, version.added_after(last_consumed)), {
            source: version.number
        }

    def table_names(self) -> list[str]:
        """List the names of all tables with at least one commit."""
        layers = [
            layer
            for layer in files.list_names(self.spark, self.root)
            if layer in LAYERS
        ]
        names = [
            f"{layer}.{name}"
            for layer in layers
            for name in files.list_names(self.spark, f"{self.root}/{layer}")
        ]
        return [name for name in names if self.table(name).exists()]

    def catalog_name(self, name: str) -> str:
        """Return the catalog identifier of a published table or a layer."""
        return f"{self.prefix}{name}"

    def publish(self, name: str) -> None:
        """Publish the table's latest version as a catalog view, creating the namespace if needed."""
        layer = name.partition(".")[0]
        create_namespace(self.spark, self.catalog_name(layer), f"{self.root}/{layer}")
        publish_view(self.table(name), self.catalog_name(name))

    def is_published(self, name: str) -> bool:
        """Return whether the table is registered in the catalog."""
        return self.spark.catalog.tableExists(self.catalog_name(name))
