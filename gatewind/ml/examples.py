"""Labelled examples and time-based train/test splits that prevent leakage from the test period."""

from datetime import datetime, time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from gatewind.functions.times import WEEK, time_literal
from gatewind.models import gold
from gatewind.models.silver import filter_keyed
from gatewind.rules import IS_CANCELLED, LABEL_HORIZON

DELAY_LABEL = "is_delayed_15"


def build_labelled_examples(snapshots: DataFrame, observations: DataFrame) -> DataFrame:
    """Build training rows for flights with a non-null key, adding the outcome columns `is_cancelled` and `final`."""
    outcomes = (
        gold.delay_label(),
        gold.ever_reported(IS_CANCELLED).alias("is_cancelled"),
        gold.final_state(),
    )
    flights = gold.flights_at_cutoff(filter_keyed(snapshots), *outcomes)
    return gold.with_cutoff_weather(flights, observations).selectExpr(
        *gold.TRAINING_COLUMNS, "is_cancelled", "final"
    )


def is_label_final(as_of: datetime | None) -> Column:
    """Return a condition that is true if a flight's label can no longer change at `as_of`."""
    return col("sched_dep_ts_utc") <= time_literal(as_of) - lit(LABEL_HORIZON)


class TimeSplit(NamedTuple):
    """A split that trains on labels final by `start` and tests on cutoffs in [`start`, `end`).

    Test labels must be final by `clock`. With no history, `clock` is None and both sets are empty.
    """

    clock: datetime | None
    start: datetime | None
    end: datetime | None = None

    @classmethod
    def weeks_back(cls, clock: datetime | None, weeks: int = 1) -> "TimeSplit":
        """Create a split whose open-ended test period begins `weeks` weeks before the start of `clock`'s day."""
        return cls(clock, clock and datetime.combine(clock, time.min) - weeks * WEEK)

    def learning(self, examples: DataFrame) -> DataFrame:
        """Return the training set."""
        return examples.filter(is_label_final(self.start))

    def test(self, examples: DataFrame) -> DataFrame:
        """Return the test set."""
        test_df = examples.filter(
            (col("cutoff_ts_utc") >= time_literal(self.start))
            & is_label_final(self.clock)
        )
        return (
            test_df.filter(col("cutoff_ts_utc") < time_literal(self.end))
            if self.end
            else test_df
        )


def weekly_folds(clock: datetime | None, num_folds: int) -> dict[int, TimeSplit]:
    """Return folds with consecutive one-week test periods up to `clock`'s day, numbered from 1, oldest first."""
    splits = (TimeSplit.weeks_back(clock, weeks) for weeks in range(num_folds, 0, -1))
    return {
        fold: split._replace(end=split.start and split.start + WEEK)
        for fold, split in enumerate(splits, 1)
    }
