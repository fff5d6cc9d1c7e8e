"""Response body parsing with strict JSON syntax validation and lenient field types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, expr, from_json, lit, when, xxhash64

from gatewind.operators.hints import with_optimizer_barrier

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Spark stops parsing after the first JSON value. To detect trailing content, the body is parsed as the first
# element of a two-element array, and is accepted only if the second parses as the sentinel. The sentinel holds
# the body's hash, so a body cannot contain its own sentinel.
_SENTINEL_FIELD = "__end_of_body"


def with_json_object(
    df: DataFrame, body_col: str, fields_ddl: str, output_col: str
) -> DataFrame:
    """Parse `body_col` into the struct `output_col` using `fields_ddl`; null unless it is exactly one JSON object.

    A field of the wrong type becomes null without affecting the others. Valid bodies are parsed once. Only
    those with a parse error are parsed again, to distinguish a type mismatch from malformed JSON.
    """
    items_type = f"array<struct<{fields_ddl}, {_SENTINEL_FIELD}: bigint>>"
    envelope = concat(lit('{"items":'), _wrap_in_json_array(body_col), lit("}"))
    parsed_df = df.withColumn(
        "_parsed",
        from_json(envelope, f"items {items_type}, error string", _STRICT_JSON_OPTIONS),
    )
    is_single_value = expr(
        f"size(_parsed.items) = 2 AND get(_parsed.items, 1).{_SENTINEL_FIELD} = xxhash64({body_col})"
    )
    is_well_formed = expr("_parsed.error IS NULL") | is_json(body_col)
    document = when(is_single_value & is_well_formed, expr("_parsed.items[0]"))
    return with_optimizer_barrier(
        parsed_df.withColumn(output_col, document).drop("_parsed")
    )


def is_json(body_col: str) -> Column:
    """Check whether `body_col` contains exactly one valid JSON value."""
    items = from_json(
        _wrap_in_json_array(body_col), "array<string>", _STRICT_JSON_OPTIONS
    )
    return F.slice(items, 2, 2).eqNullSafe(array(_build_sentinel(body_col)))


def _build_sentinel(body_col: str) -> Column:
    return concat(
        lit(f'{{"{_SENTINEL_FIELD}":'), xxhash64(body_col).cast("string"), lit("}")
    )


def _wrap_in_json_array(body_col: str) -> Column:
    return concat(lit("["), body_col, lit(","), _build_sentinel(body_col), lit("]"))
