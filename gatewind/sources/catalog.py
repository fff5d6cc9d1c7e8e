"""Publish tables and views to the catalog so any Spark session can query them."""

import hashlib
import logging
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from gatewind.schemas import Fields, to_ddl
from gatewind.sources import files
from gatewind.sources.table import Table

log = logging.getLogger(__name__)


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {location!r}")


def publish_model(df: DataFrame, root: str, prefix: str, name: str) -> DataFrame:
    """Fully refresh model `<layer>.<model>` as the plain Parquet table `<prefix><layer>.<model>` and read it back.

    Data is written to a new directory under `<root>/<layer>/<model>`, so an existing table keeps serving its
    previous data until the write completes.
    """
    spark = df.sparkSession
    location = files.qualify_path(
        spark, f"{root}/{name.replace('.', '/')}/{uuid.uuid4().hex[:12]}"
    )
    df.write.parquet(location)
    register_parquet(spark, root, prefix, name, dict(df.dtypes), location)
    return spark.read.schema(df.schema).parquet(location)


def register_parquet(
    spark: SparkSession,
    root: str,
    prefix: str,
    name: str,
    fields: Fields,
    location: str,
) -> None:
    """Point the external Parquet table `<prefix><name>` at existing files, creating it and its namespace if needed."""
    layer = name.partition(".")[0]
    create_namespace(
        spark, f"{prefix}{layer}", files.qualify_path(spark, f"{root}/{layer}")
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {prefix}{name} ({to_ddl(fields)}) USING parquet LOCATION {location!r}"
    )
    spark.sql(f"ALTER TABLE {prefix}{name} SET LOCATION {location!r}")
    log.info("published %s%s at %s", prefix, name, location)


def publish_view(table: Table, view_name: str) -> None:
    """Create or replace a view over the current version of an incrementally loaded or merged table.

    The table's data directories are registered as partitions of an external catalog table. New partitions are
    added while the old view still filters them out, and stale ones are dropped once the new view excludes them.
    Readers therefore switch versions atomically, and the DDL lists only the partitions that changed.
    """
    spark = table.spark
    version = table.existing_version()
    table_prefix = f"{table.path}/"
    registry = _create_registry(table, view_name, to_ddl(version.fields))
    managed_folders = {
        folder.path.removeprefix(table_prefix): folder
        for folder in version.folders
        if folder.path.startswith(table_prefix)
    }
    current_partitions = {
        (folder.added_in, relative_path)
        for relative_path, folder in managed_folders.items()
    }
    registered_partitions = {
        _parse_partition(partition_name)
        for (partition_name,) in spark.sql(f"SHOW PARTITIONS {registry}").collect()
    }
    if add_clauses := [
        f"{_format_partition_spec(*partition)} LOCATION {table_prefix + partition[1]!r}"
        for partition in current_partitions - registered_partitions
    ]:
        spark.sql(f"ALTER TABLE {registry} ADD {' '.join(add_clauses)}")

    stale_partitions = registered_partitions - current_partitions
    excluded_paths = ", ".join(repr(path) for _, path in stale_partitions) or "''"
    sources = [
        f"{registry} WHERE added_in <= {version.number} AND stored_in NOT IN ({excluded_paths})"
    ]
    sources += [
        f"parquet.`{folder.path}`"
        for folder in version.folders
        if not folder.path.startswith(table_prefix)
    ]
    view_sql = " UNION ALL ".join(
        f"SELECT {', '.join(version.fields)} FROM {source}" for source in sources
    )
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {view_sql}")
    if stale_partitions:
        spark.sql(
            f"ALTER TABLE {registry} DROP {', '.join(_format_partition_spec(*partition) for partition in stale_partitions)}"
        )


def _create_registry(table: Table, view_name: str, schema_ddl: str) -> str:
    # The name includes a hash of the table path and schema, so neither ever has to be altered.
    registry = f"{view_name}_folders_{hashlib.sha256((table.path + schema_ddl).encode()).hexdigest()[:8]}"
    location = f"{table.path}/catalog"
    files.make_folder(table.spark, location)
    table.spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {registry} ({schema_ddl}, added_in int, stored_in string)
        USING parquet PARTITIONED BY (added_in, stored_in) LOCATION {location!r}""")
    return registry


def _format_partition_spec(added_in: int, stored_in: str) -> str:
    return f"PARTITION (added_in = {added_in}, stored_in = {stored_in!r})"


def _parse_partition(partition_name: str) -> tuple[int, str]:
    added_in, stored_in = (
        unquote(part.partition("=")[2]) for part in partition_name.split("/")
    )
    return int(added_in), stored_in
