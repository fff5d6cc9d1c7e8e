"""CSV reader and writer configured to round-trip data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gatewind.operators.reshape import to_export_types

# RFC 4180 quoting. Preserves whitespace, line breaks and microsecond timestamp precision.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so keep each one small enough for a single task.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> StructType:
    """Write a DataFrame as CSV files in a new directory and return the schema needed to read them back."""
    export_df = to_export_types(df)
    export_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return export_df.schema


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_csv`. Nulls and empty strings are both read as null."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )
