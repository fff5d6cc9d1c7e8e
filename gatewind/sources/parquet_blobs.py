"""Read Parquet files that have inconsistent schemas or may not be valid Parquet.

Spark's reader requires one physical type per column across all files and rejects nanosecond timestamps.
Files with individually inferred schemas are therefore read with Arrow on the executors, one `file_bytes`
value at a time. This module only decodes; type casting and validation stay in Spark.
"""

import json
import sys
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 10_000

_TYPE_PREDICATES = {
    "integer": (pa.types.is_integer,),
    "float": (pa.types.is_floating,),
    "text": (pa.types.is_string, pa.types.is_large_string, pa.types.is_string_view),
    "boolean": (pa.types.is_boolean,),
    "timestamp": (pa.types.is_timestamp,),
    "list": (pa.types.is_list, pa.types.is_large_list, pa.types.is_fixed_size_list),
    "untyped": (pa.types.is_null,),
}


def describe_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its `row_count` and `columns` (name and kind), both null if unreadable."""
    schema = StructType.fromDDL(
        "file_path string, feed string, modified_at timestamp_ntz,"
        " row_count bigint, columns array<struct<name: string, kind: string>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_counts, columns = [], []
            for content in batch["file_bytes"]:
                table = _open(content)
                row_counts.append(None if table is None else table.num_rows)
                columns.append(
                    None
                    if table is None
                    else [(f.name, _classify_type(f.type)) for f in table.schema]
                )
            yield pa.record_batch(
                [*batch.columns[:3], row_counts, columns], schema=arrow_schema
            )

    return files_df.select("file_path", "feed", "modified_at", "file_bytes").mapInArrow(
        describe_batches, schema
    )


def read_records(files_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Decode all files into landed rows with `source_file`, `landed_at`, `file_fault`, `undecodable` and the fields.

    `fields` maps case-sensitive column names to `string` or `array<string>`; output names are lowercased.
    Missing or untyped columns are null, and extra columns are ignored. Non-null values never become null: nested
    values are serialized as JSON, and scalars are wrapped in a list where an array is expected. Invalid UTF-8
    bytes are escaped, and `undecodable` names the record's first affected field. A file with no records yields
    one row with the reason in `file_fault`: 'zero_bytes', 'not_parquet' or 'no_records'.
    """
    fields_ddl = ", ".join(
        f"`{name.lower()}` {data_type}" for name, data_type in fields.items()
    )
    lineage_ddl = "source_file string, landed_at timestamp_ntz, file_fault string, undecodable string"
    schema = StructType.fromDDL(f"{lineage_ddl}, {fields_ddl}")
    arrow_schema = to_arrow_schema(schema)
    field_names = list(fields)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (
            _records(*file, field_names, arrow_schema)
            for batch in batches
            for file in zip(*batch.columns)
        )
        return _rebatch_tables(tables)

    return files_df.select("file_path", "modified_at", "file_bytes").mapInArrow(
        decode_batches, schema
    )


def _open(content: pa.BinaryScalar) -> pa.Table | None:
    """Read the whole file, to detect corruption even when the footer is intact. Return None if unreadable."""
    try:
        return pq.ParquetFile(pa.BufferReader(content.as_buffer() or b"")).read(
            use_threads=False
        )
    except MemoryError:
        raise
    except (pa.ArrowException, OSError, ValueError):
        return None


def _classify_type(data_type: pa.DataType) -> str:
    if pa.types.is_dictionary(data_type):
        data_type = data_type.value_type
    return next(
        (
            kind
            for kind, checks in _TYPE_PREDICATES.items()
            if any(check(data_type) for check in checks)
        ),
        "other",
    )


def _records(
    path: pa.Scalar,
    modified_at: pa.Scalar,
    content: pa.BinaryScalar,
    field_names: list[str],
    schema: pa.Schema,
) -> pa.Table:
    table = _open(content)
    if table:
        row_count, source_columns, file_fault = (
            table.num_rows,
            dict(zip(table.column_names, table.columns)),
            None,
        )
    else:
        unreadable_reason = "not_parquet" if content.as_buffer() else "zero_bytes"
        row_count, source_columns, file_fault = (
            1,
            {},
            unreadable_reason if table is None else "no_records",
        )
    lineage_columns = [
        pa.repeat(value, row_count)
        for value in (path, modified_at, pa.scalar(file_fault, pa.string()))
    ]
    data_columns = []
    undecodable = pa.nulls(row_count, pa.string())
    for name, data_type in zip(field_names, schema.types[-len(field_names) :]):
        if name not in source_columns:
            data_columns.append(pa.nulls(row_count, data_type))
        elif (text := _cast_to_text(source_columns[name], data_type)) is not None:
            data_columns.append(text)
        else:
            text, invalid_utf8_mask = _convert_to_text_per_value(
                source_columns[name].combine_chunks(), data_type
            )
            data_columns.append(text)
            undecodable = pc.coalesce(
                undecodable, pc.if_else(invalid_utf8_mask, name.lower(), None)
            )
    return pa.table([*lineage_columns, undecodable, *data_columns], schema=schema)


def _cast_to_text(
    values: pa.ChunkedArray, text_type: pa.DataType
) -> pa.ChunkedArray | None:
    """Cast to strings or string lists (numbers in shortest form, timestamps in UTC). Return None if any value fails."""
    if pa.types.is_timestamp(values.type):
        values = values.cast(pa.timestamp(values.type.unit))
    try:
        text = values.cast(text_type)
        text.validate(full=True)
        return text
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, pa.ArrowTypeError):
        return None


def _convert_to_text_per_value(
    values: pa.Array, text_type: pa.DataType
) -> tuple[pa.Array, pa.Array]:
    """Convert each value to a string or string list. Also return a mask of the values with invalid UTF-8."""
    texts, invalid_utf8_mask = [], []
    for value in values:
        try:
            texts.append(_value_to_text(value.as_py(), text_type))
            invalid_utf8_mask.append(False)
        except UnicodeDecodeError as error:
            texts.append(
                _value_to_text(
                    error.object.decode(errors="backslashreplace"), text_type
                )
            )
            invalid_utf8_mask.append(True)
    return pa.array(texts, text_type), pa.array(invalid_utf8_mask, pa.bool_())


def _value_to_text(
    value: object, text_type: pa.DataType = pa.string()
) -> str | list | None:
    if value is None:
        return None
    if pa.types.is_list(text_type):
        return list(map(_value_to_text, value if isinstance(value, list) else [value]))
    if isinstance(value, bool | list | dict):
        return json.dumps(
            value, ensure_ascii=False, separators=(",", ":"), default=_value_to_text
        )
    return value.decode() if isinstance(value, bytes) else str(value)


def _rebatch_tables(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Combine small tables into larger record batches to reduce JVM transfer overhead."""
    buffer, row_count = [], 0
    for table in tables:
        buffer.append(table)
        row_count += table.num_rows
        if row_count >= _ROWS_PER_BATCH:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches(
                _ROWS_PER_BATCH
            )
            buffer, row_count = [], 0
    if row_count:
        yield from pa.concat_tables(buffer).combine_chunks().to_batches()
