"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_change_type(
    current_df: DataFrame, previous_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Mark each current row 'inserted', 'updated' or 'unchanged'. Key and value comparisons are null-safe."""
    row_expr = f"struct({', '.join(current_df.columns)})"
    before_df = previous_df.selectExpr(f"{row_expr} AS _before")
    join_condition = expr(" AND ".join(f"{key} <=> _before.{key}" for key in keys))
    change_expr = f"CASE WHEN _before IS NULL THEN 'inserted' WHEN _before <=> {row_expr} THEN 'unchanged' ELSE 'updated' END"
    return (
        current_df.join(before_df, join_condition, "left")
        .withColumn("change_type", expr(change_expr))
        .drop("_before")
    )
