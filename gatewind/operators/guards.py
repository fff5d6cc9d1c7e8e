"""Input validation that fails a job before it writes any output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Maximum number of available columns to list in a message or report.
MAX_LISTED_COLUMNS = 30


def require_columns(
    df: DataFrame, required_cols: Sequence[str], description: str
) -> None:
    """Raise a ValueError if any required column is missing, listing the missing and available columns."""
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise ValueError(
            f"{description} lack the columns {missing}; available: {df.columns[:MAX_LISTED_COLUMNS]}"
        )


def require_rows(df: DataFrame, description: str) -> None:
    """Raise a ValueError if the DataFrame is empty. The scan stops at the first row."""
    if df.isEmpty():
        raise ValueError(f"the input holds no {description}")
