"""Readers for the input tables in a data directory.

Each table is stored at `<data_dir>/<name>.parquet`, as a single file or a directory of files. A lakehouse root
can also be used as a data directory for the inputs it contains.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gatewind.schemas import INPUT_TABLES, to_ddl
from gatewind.sources.lakehouse import Lakehouse
from gatewind.sources.table import create_empty_df

# Maps each input available in a lakehouse to its table name there.
LAKEHOUSE_INPUTS = {
    "bronze_flights": "bronze.flights",
    "bronze_weather": "bronze.weather",
    "airports": "bronze.airports",
}


def resolve_input_paths(
    spark: SparkSession, data_dir: str, table_name: str
) -> list[str]:
    """Return the Parquet files or directories that make up an input table."""
    if table_name in LAKEHOUSE_INPUTS:
        version = (
            Lakehouse(spark, data_dir).table(LAKEHOUSE_INPUTS[table_name]).version()
        )
        if version.number:
            return [folder.path for folder in version.folders]
    return [f"{str(data_dir).rstrip('/')}/{table_name}.parquet"]


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, resolving columns by name. Missing columns are null."""
    fields = INPUT_TABLES[table_name]
    paths = resolve_input_paths(spark, data_dir, table_name)
    return (
        spark.read.schema(to_ddl(fields)).parquet(*paths)
        if paths
        else create_empty_df(spark, fields)
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def read_as_stored(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its stored schema, for jobs that must fail when a column is missing."""
    return spark.read.parquet(*resolve_input_paths(spark, data_dir, table_name))


def create_scratch_lakehouse(
    spark: SparkSession,
    data_dir: str,
    label: str,
    table_names: Sequence[str] = ("bronze_flights", "bronze_weather"),
) -> Lakehouse:
    """Create a scratch lakehouse seeded from the given input tables, without modifying them."""
    lakehouse = Lakehouse.scratch(spark, label)
    for table_name in table_names:
        lakehouse.table(LAKEHOUSE_INPUTS[table_name]).start_from(
            resolve_input_paths(spark, data_dir, table_name), INPUT_TABLES[table_name]
        )
    return lakehouse
