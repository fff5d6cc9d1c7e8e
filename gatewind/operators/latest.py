"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`. Null keys form their own group.

    Spark applies the limit within each input partition before the shuffle, so even a heavily skewed key
    sends only `n` rows per partition to the task that ranks it.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row ordered by the `precedence` SQL expressions descending, nulls last."""
    order_by = [F.expr(expr).desc() for expr in precedence]
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def top_n_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows, numbered from 1 in `row_position`. `order_by` must not produce ties."""
    ranked_expr = f"sort_array(collect_list(struct({', '.join(order_by)}, struct({', '.join(df.columns)}) AS row)))"
    top_df = df.orderBy(*order_by).limit(n).selectExpr(f"{ranked_expr} AS ranked")
    return top_df.selectExpr("posexplode(ranked.row)").selectExpr(
        "pos + 1 AS row_position", "col.*"
    )


def nulls_first_precedence(column: str) -> tuple[str, str]:
    """Return precedence expressions that rank nulls above all other values of a column."""
    return f"{column} IS NULL", column
