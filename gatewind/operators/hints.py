"""Join hints and optimizer barriers. Both affect only the query plan, not the data."""

from pyspark.sql import DataFrame

# Maximum row count that `with_join_hint` broadcasts. Assumes each row is a key and a few short values.
BROADCAST_ROW_LIMIT = 500_000

# Maximum total size of any additional free text in the broadcast rows.
BROADCAST_TEXT_BYTES = 64 << 20


def with_join_hint(rows: DataFrame, row_count: int, text_bytes: int = 0) -> DataFrame:
    """Hint a broadcast join if the measured size is within the limits, and a sort-merge join otherwise."""
    can_broadcast = (
        row_count <= BROADCAST_ROW_LIMIT and text_bytes <= BROADCAST_TEXT_BYTES
    )
    return rows.hint("broadcast" if can_broadcast else "merge")


def with_optimizer_barrier(rows: DataFrame) -> DataFrame:
    """Pass each row through a single-row generator to block Catalyst's predicate and projection pushdown.

    - A filter on an expensive column reuses its value instead of recomputing it.
    - Different downstream branches keep identical plans below the barrier and reuse its shuffles.
    - A downstream join reshuffles the rows, which adaptive query execution needs to split a skewed key.
    """
    return rows.selectExpr("inline(array(struct(*)))")
