"""Audit of the gold training rows for coverage gaps, data leakage and unreliable labels."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from gatewind.functions.times import time_literal
from gatewind.models import gold
from gatewind.models.silver import filter_keyed
from gatewind.rules import DELAY_THRESHOLD_MIN, LABEL_HORIZON, PREDICTION_LEAD

# Maps each audit metric to the SQL predicate for the flights it counts.
_AUDIT_CONDITIONS = {
    "not_in_gold": "cutoff_ts_utc IS NULL",
    "no_weather": "cutoff_ts_utc IS NOT NULL AND wx_obs_ts_utc IS NULL",
    "weather_loaded_late": "wx_loaded_at > cutoff_ts_utc",
    "label_known_at_cutoff": f"delay_so_far_min >= {DELAY_THRESHOLD_MIN}",
    "label_still_open": "is_open",
    "cancelled_as_on_time": "cutoff_ts_utc IS NOT NULL AND is_delayed_15 = 0 AND final.status_normalized = 'cancelled'",
}


def audit_training_rows(
    snapshots: DataFrame, observations: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Count flights per airport, in total and for each audit condition. A flight may match several conditions."""
    flights = (
        filter_keyed(snapshots)
        .groupBy("flight_key")
        .agg(
            gold.state_at_cutoff().alias("state"),
            gold.delay_label(),
            gold.final_state(),
        )
    )
    enriched_df = gold.with_cutoff_weather(
        gold.flatten_state(flights, lit(PREDICTION_LEAD)), observations
    )
    metric_exprs = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in _AUDIT_CONDITIONS.items()
    ]
    return (
        enriched_df.withColumn(
            "is_open", col("sched_dep_ts_utc") + LABEL_HORIZON > time_literal(as_of)
        )
        .groupBy("final.departure_airport_iata")
        .agg(expr("count(*) AS flights"), *metric_exprs)
    )
