"""Helpers for building row keys and applying an operator's keep/drop decisions to its input DataFrame.

Operators select only the columns they need, so other input columns cannot cause name collisions.
"""

import json
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    row_number,
    struct,
    to_json,
    translate,
    xxhash64,
)

from gatewind.operators.hints import with_join_hint
from gatewind.sources.scratch import materialize


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit("")).alias(col_name)


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with the empty string."""
    return docs.select(col("doc_id").cast("long"), null_to_empty("text"))


def row_key(id_col: str = "doc_id", content_col: str = "text") -> Column:
    """Build a non-null join key from the id and a content hash, to distinguish rows with null or duplicate ids."""
    fields = col(id_col).cast("long").alias("id"), xxhash64(
        null_to_empty(content_col)
    ).alias("hash")
    return struct(*fields).alias("key")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def literal_table(
    spark: SparkSession, schema: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build a small config table as a literal in the query plan, so it needs no Python workers on the executors."""
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>"))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a join hint to a materialized DataFrame, broadcasting it only if its row count is small enough."""
    return with_join_hint(df, df.count())


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by the `key` and `kept` columns of `decisions`, preserving all input columns.

    Rows with the same id and text share a key. If only some of them are kept, they are deduplicated to the
    first row, ordered by the other columns. Only keys with a dropped row are joined with the documents.
    """
    decisions_by_key = decisions.groupBy("key").agg(
        bool_or("kept").alias("some"), bool_and("kept").alias("every")
    )
    affected_keys = materialize(
        decisions_by_key.filter("NOT every").select("key", "some"), "verdicts"
    )
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    unaffected_docs = keyed_docs.join(
        broadcast_if_small(affected_keys), "key", "left_anti"
    ).select("row.*")
    if affected_keys.filter("some").isEmpty():
        return unaffected_docs
    duplicate_docs = keyed_docs.join(
        broadcast_if_small(affected_keys.filter("some")), "key", "left_semi"
    )
    rank = row_number().over(Window.partitionBy("key").orderBy(to_json("row")))
    return unaffected_docs.union(
        duplicate_docs.withColumn("rank", rank).filter("rank = 1").select("row.*")
    )
