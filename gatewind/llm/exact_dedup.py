"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition is reduced to a run: its distinct digests in sorted order, each with its minimum id
and row count. In round r of a binomial tree with radix `fan_in`, run i is merged into
run i - i mod fan_in^r. The final run has one entry per group. Texts are read once and
never shuffled.

A merged run is partitioned across all tasks by digest, and each round merges at most `fan_in` entries per digest.
Results are joined back to the rows with the original run in the join key. This limits skew: for any one group, no
task handles more rows than an input partition held, or than there are input partitions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    xxhash64,
)

from gatewind.llm.rows import filter_kept_documents, null_to_empty, row_key
from gatewind.sources.scratch import materialize

# Matches any sequence of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# To guard against digest collisions, the byte length and a second, independent hash must also match.
_FINGERPRINT_COLUMNS = ["text_sha256", "n_bytes", "witness"]


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def exact_duplicates(
    docs: DataFrame, fan_in: int = 8, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group documents whose texts are identical after collapsing ASCII whitespace to single spaces.

    Returns one row per input row: `doc_id`, `keep_id` (the group's smallest id), `group_size`, `kept` and
    `text_sha256`, the digest of the normalised text. Different texts with colliding digests are not merged.

    Null text is treated as empty, and text is never truncated. Exactly one row per group is kept, even if
    entire rows are duplicated. Null ids sort last. Empty input returns an empty DataFrame.
    """
    results = _compute_dedup_results(docs, fan_in, digest)
    return results.selectExpr(
        "key.id AS doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return the rows that `exact_duplicates` marks as kept, preserving all columns."""
    return filter_kept_documents(docs, _compute_dedup_results(docs, fan_in, sha256))


def _compute_dedup_results(
    docs: DataFrame, fan_in: int, digest: Callable[[Column], Column]
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("a merge needs a fan-in of at least 2")
    # Materialize so that run and row ids stay stable when a lost task is recomputed.
    entries = materialize(_entries(docs, digest), "digests")
    max_run_id = entries.agg(F.max("run")).first()[0] or 0

    merged = _merge_runs(
        entries.select(
            "run", *_FINGERPRINT_COLUMNS, "holder", lit(1).alias("group_size")
        )
    )
    stride = 1
    while stride <= max_run_id:
        stride *= fan_in
        merged = _merge_runs(merged.withColumn("run", col("run") - col("run") % stride))

    duplicate_groups = merged.filter("group_size > 1").select(
        *_FINGERPRINT_COLUMNS, col("holder").alias("keeper"), "group_size"
    )
    groups_by_run = (
        entries.select("run", *_FINGERPRINT_COLUMNS)
        .distinct()
        .join(duplicate_groups, _FINGERPRINT_COLUMNS)
    )
    canonical_record = coalesce("keeper", "holder")
    return entries.join(groups_by_run, ["run", *_FINGERPRINT_COLUMNS], "left").select(
        "key",
        canonical_record["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_record["row"] == col("holder.row")).alias("kept"),
        "text_sha256",
    )


def _entries(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    normalised = docs.select(
        row_key(),
        regexp_replace(null_to_empty("text"), _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
            "text"
        ),
    )
    return normalised.select(
        "key",
        spark_partition_id().alias("run"),
        digest(col("text")).alias("text_sha256"),
        octet_length("text").alias("n_bytes"),
        xxhash64("text").alias("witness"),
        expr(
            "struct(key.id IS NULL AS no_id, key.id AS doc_id, monotonically_increasing_id() AS row) AS holder"
        ),
    )


def _merge_runs(entries: DataFrame) -> DataFrame:
    """Merge each run's entries by fingerprint. `min` on a struct uses sort aggregation, which spills as needed."""
    return entries.groupBy("run", *_FINGERPRINT_COLUMNS).agg(
        F.min("holder").alias("holder"), F.sum("group_size").alias("group_size")
    )
