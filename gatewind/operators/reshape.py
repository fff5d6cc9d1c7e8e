"""DataFrame reshaping: unions, struct flattening and type conversion for export."""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    MapType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from gatewind.functions.times import to_utc_ntz


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def union_with_labels(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, adding each one's label as the leading column `label_col`."""
    return union_batches(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def flatten_structs(df: DataFrame, separator: str = "__") -> DataFrame:
    """Flatten nested structs into one column per leaf field, named by its path. Arrays are left intact."""
    columns = [
        f"{'.'.join(map(_quote_identifier, path))} AS {_quote_identifier(separator.join(path))}"
        for path in _iter_leaf_paths(df.schema)
    ]
    return df.selectExpr(*columns)


def to_export_types(df: DataFrame) -> DataFrame:
    """Convert columns to types supported by reports, CSV and other tools.

    Structs are flattened. Decimals are converted to doubles, timestamps to timezone-naive UTC, binary to
    lowercase hex, and arrays, maps and variants to JSON strings.
    """
    flat_df = flatten_structs(df)
    conversions = {field.name: _to_export_column(field) for field in flat_df.schema}
    return flat_df.withColumns(
        {name: column for name, column in conversions.items() if column is not None}
    )


def _to_export_column(field: StructField) -> Column | None:
    name = _quote_identifier(field.name)
    match field.dataType:
        case DecimalType():
            return expr(f"CAST({name} AS double)")
        case TimestampType():
            return to_utc_ntz(name)
        case BinaryType():
            return expr(f"lower(hex({name}))")
        case ArrayType() | MapType() | VariantType():
            return expr(f"to_json({name})")
    return None


def _iter_leaf_paths(
    schema: StructType, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_paths(field.dataType, (*path, field.name))
        else:
            yield (*path, field.name)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
