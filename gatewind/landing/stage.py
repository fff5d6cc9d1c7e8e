"""Inspect the files in a landing stage.

These functions take one row per file, with `file_path`, `feed`, `modified_at` and `file_bytes`.
`scan_stage` builds such a DataFrame from a directory.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from gatewind.functions.parsing import parse_date
from gatewind.functions.times import SECOND, elapsed, to_utc_ntz
from gatewind.landing.airports import CODE_COLUMNS
from gatewind.operators.graphs import find_roots
from gatewind.operators.guards import MAX_LISTED_COLUMNS
from gatewind.sources.parquet_blobs import describe_files

# The columns that the downstream task reads from each feed's files.
REQUIRED_COLUMNS = {
    "departures": CODE_COLUMNS,
    "airports": ("airport_code", "lat", "lon"),
}


def scan_stage(
    reader: DataFrameReader | DataStreamReader, feed_dir: str, feed: str
) -> DataFrame:
    """Recursively read the non-empty files in a feed's directory, as a batch or a stream depending on `reader`."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files_df = (
        reader.format("binaryFile")
        .schema(schema)
        .option("recursiveFileLookup", True)
        .load(feed_dir)
    )
    return files_df.select(
        col("path").alias("file_path"),
        lit(feed).alias("feed"),
        to_utc_ntz("modificationTime").alias("modified_at"),
        col("content").alias("file_bytes"),
    )


def list_files(stage_files: DataFrame) -> DataFrame:
    """List every file with its name, extension and size, plus its date, hour and minute partition values."""
    file_name = substring_index("file_path", "/", -1)
    hour, minute = (
        _extract_partition_value(key, r"\d\d").try_cast("int") for key in ("hr", "min")
    )
    return stage_files.select(
        "file_path",
        "feed",
        file_name.alias("file_name"),
        when(file_name.contains("."), lower(substring_index(file_name, ".", -1))).alias(
            "extension"
        ),
        expr("bigint(length(file_bytes)) AS size_bytes"),
        "modified_at",
        parse_date(_extract_partition_value("dt", r"\d{4}-\d\d-\d\d")).alias(
            "folder_date"
        ),
        when(hour < 24, hour).alias("folder_hour"),
        when(minute < 60, minute).alias("folder_minute"),
    )


def _extract_partition_value(key: str, pattern: str) -> Column:
    return nullif(regexp_extract("file_path", f"(?:^|/){key}=({pattern})/", 1), lit(""))


def validate_files(stage_files: DataFrame) -> DataFrame:
    """Classify every file as 'unreadable', 'empty', 'missing_columns' or 'ok'."""
    required_by_feed = [
        when(col("feed") == feed, lit(list(names)))
        for feed, names in REQUIRED_COLUMNS.items()
    ]
    required_columns = coalesce(*required_by_feed, array())
    return (
        describe_files(stage_files)
        .withColumn("missing", array_except(required_columns, "columns.name"))
        .selectExpr(
            "file_path",
            "feed",
            """CASE WHEN row_count IS NULL THEN 'unreadable'
                    WHEN row_count = 0 THEN 'empty'
                    WHEN size(missing) > 0 THEN 'missing_columns'
                    ELSE 'ok' END AS verdict""",
            "row_count",
            "array_join(missing, ',') AS missing_columns",
            f"array_join(slice(columns.name, 1, {MAX_LISTED_COLUMNS}), ',') AS available_columns",
        )
    )


def detect_schema_drift(stage_files: DataFrame) -> DataFrame:
    """Count readable files per feed, column and type category (`kind`), with first and last seen times.

    Each file is opened once and emits rows at three grouping levels: per column and kind, per column
    (null kind) and per file (null name). The last two give the number of files missing a column.
    """
    grouping_keys = """concat(
        array_distinct(columns),
        transform(array_distinct(columns.name), name -> struct(name, string(NULL) AS kind)),
        array(struct(string(NULL) AS name, string(NULL) AS kind)))"""
    file_counts = (
        describe_files(stage_files)
        .selectExpr("feed", "modified_at", f"inline({grouping_keys})")
        .groupBy("feed", "name", "kind")
        .agg(
            expr("count(*) AS file_count"),
            expr("min(modified_at) AS first_seen"),
            expr("max(modified_at) AS last_seen"),
        )
    )
    missing_count_expr = "max(file_count) OVER (PARTITION BY feed) - max(file_count) OVER (PARTITION BY feed, name)"
    return (
        file_counts.withColumn("files_without", expr(missing_count_expr))
        .filter("kind IS NOT NULL")
        .selectExpr(
            "feed",
            "name AS column_name",
            "kind",
            "file_count",
            "files_without",
            "first_seen",
            "last_seen",
        )
    )


def trace_lineage(stage_files: DataFrame) -> DataFrame:
    """Follow `parent_path` links to return each file's root file and lineage state."""
    roots = find_roots(stage_files, "file_path", "parent_path", ["feed", "modified_at"])
    state_expr = """CASE WHEN root IS NULL THEN 'cycle'
                    WHEN root.parent_path IS NOT NULL THEN 'broken'
                    WHEN root.feed = 'departures' THEN 'complete'
                    ELSE 'unrooted' END"""
    return roots.withColumn(
        "lag_seconds", elapsed("root.modified_at", "modified_at", SECOND)
    ).selectExpr(
        "file_path",
        "feed",
        "root.file_path AS root_path",
        "depth",
        f"{state_expr} AS lineage_state",
        "lag_seconds",
    )
