"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatewind.schemas import INPUT_TABLES, to_ddl
from gatewind.sources.lakehouse import Lakehouse


def get_shared_data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return create_df(spark, to_ddl(INPUT_TABLES[name]), rows)


def write_file(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write rows to a single Parquet file with the schema of the named input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(to_ddl(INPUT_TABLES[name]), rows), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given input tables to `folder` and return its path."""
    for name, rows in tables.items():
        write_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the selected columns as tuples (scalars for a single column), sorted with nulls first."""
    rows = map(tuple, df.selectExpr(*columns).collect())
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [value for (value,) in sorted_rows] if len(columns) == 1 else sorted_rows


def get_table_versions(lake: Lakehouse, *layers: str) -> dict[str, int]:
    """Return the version number of each table in the given layers."""
    return {
        name: lake.table(name).version().number
        for name in lake.table_names()
        if name.startswith(layers)
    }


def local_path(uri: str) -> Path:
    """Convert a `file:` URI to a local path."""
    return Path(uri.removeprefix("file:"))


def run_sql(
    sql: str, data_dir: str, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Run a DuckDB query on the tables in `data_dir` and return its rows, checking column names if given."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.sql(sql)
        assert columns is None or result.columns == list(
            columns
        ), f"{result.columns} != {columns}"
        return result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    assert all(
        set(record) <= set(struct.names) for record in records
    ), "a row has a field that the schema lacks"
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _is_fractional(value: object) -> bool:
    return isinstance(value, float | Decimal)


def _sort_key(row: tuple) -> tuple[list[str], list[float]]:
    exact_key = ["number" if _is_fractional(value) else repr(value) for value in row]
    return exact_key, [round(float(value), 6) for value in row if _is_fractional(value)]


def _values_match(ours: object, theirs: object) -> bool:
    if not (_is_fractional(ours) and _is_fractional(theirs)):
        return ours == theirs
    return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
        math.isnan(ours) and math.isnan(theirs)
    )
