"""Train, evaluate and explain the forecasts made at a flight's cutoff.

Test predictions and their metrics are stored as `ml.<model>_predictions` and `ml.<model>_metrics`.
"""

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from gatewind.functions.times import time_literal
from gatewind.ml import estimators
from gatewind.ml.examples import DELAY_LABEL, TimeSplit, is_label_final
from gatewind.ml.registry import load_model, save_model
from gatewind.models.silver import filter_keyed
from gatewind.session import in_parallel
from gatewind.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

DELAY_MODEL = "delay"


def train_delay_model(
    lake: Lakehouse,
    training_rows: DataFrame,
    clock: datetime | None,
    pipeline: Pipeline | None = None,
) -> None:
    """Fit a pipeline (logistic regression by default) on all labels final by `clock`, and save it for scoring."""
    train_df = filter_keyed(training_rows).filter(is_label_final(clock))
    save_model(
        lake,
        DELAY_MODEL,
        estimators.fit(pipeline or estimators.logistic(), train_df, DELAY_LABEL),
    )


def score_flights(lake: Lakehouse, training_rows: DataFrame) -> DataFrame:
    """Predict `delay_probability` with the saved delay model, and write the scores to `ml.delay_scores`."""
    scored = estimators.with_probability(load_model(lake, DELAY_MODEL), training_rows)
    return lake.save(
        "ml.delay_scores",
        scored.select("flight_key", "cutoff_ts_utc", DELAY_LABEL, "delay_probability"),
    )


def predict_delays(lake: Lakehouse, examples: DataFrame, split: TimeSplit) -> DataFrame:
    """Train and save the delay model, and return the test flights with their `delay_probability`."""
    return _train_and_evaluate_classifier(
        lake, DELAY_MODEL, examples, split, DELAY_LABEL, "delay_probability"
    )


def predict_cancellations(
    lake: Lakehouse, examples: DataFrame, split: TimeSplit
) -> DataFrame:
    """Train and save a model on flights not yet cancelled at the cutoff; return the test set's `cancel_probability`."""
    active_flights = examples.filter("status_at_cutoff != 'cancelled'")
    return _train_and_evaluate_classifier(
        lake,
        "cancellation",
        active_flights,
        split,
        "is_cancelled",
        "cancel_probability",
    ).drop("cutoff_ts_utc")


def predict_delay_minutes(
    lake: Lakehouse, examples: DataFrame, split: TimeSplit
) -> DataFrame:
    """Predict the final delay of completed test flights as the announced delay plus a predicted residual."""
    completed = examples.filter("final.status_normalized IN ('departed', 'arrived')")
    train_df = split.learning(completed).filter(
        col("final.loaded_at_ts_utc") <= time_literal(split.start)
    )
    model = estimators.fit(
        estimators.ridge(), train_df, "final.dep_delay_min - delay_so_far_min"
    )
    scored = model.transform(split.test(completed)).selectExpr(
        "flight_key",
        "delay_so_far_min",
        "final.dep_delay_min AS final_delay_min",
        "delay_so_far_min + prediction AS predicted_delay_min",
    )
    predictions = lake.save("ml.delay_minutes_predictions", scored)
    metrics = predictions.selectExpr(
        "count(*) AS test_rows",
        "sqrt(avg(pow(predicted_delay_min - final_delay_min, 2))) AS rmse_min",
        "sqrt(avg(pow(delay_so_far_min - final_delay_min, 2))) AS announced_rmse_min",
        "avg(abs(predicted_delay_min - final_delay_min)) AS mean_abs_error_min",
    )
    _save_metrics(lake, "delay_minutes", metrics)
    return predictions


def explain(
    model: PipelineModel, background: DataFrame, flights: DataFrame
) -> DataFrame:
    """Decompose each flight's log-odds under a logistic model into a baseline and one contribution per feature group.

    A contribution is the group's linear term minus its mean over the `background` rows. The contributions and the
    baseline sum exactly to the log-odds; for a linear model the contributions are the groups' Shapley values.
    `main_reason` is the group with the largest positive contribution, or null if none is positive.
    """
    groups = list(estimators.FEATURE_GROUPS)
    means = (
        _with_group_contributions(model, background)
        .selectExpr(*(f"coalesce(avg({group}_term), 0)" for group in groups))
        .first()
    )
    contributions = {
        f"{group}_log_odds": col(f"{group}_term") - mean
        for group, mean in zip(groups, means)
    }
    contribution_structs = ", ".join(
        f"struct({group}_log_odds AS part, '{group}' AS name)" for group in groups
    )
    constant_log_odds = expr("ln(delay_probability / (1 - delay_probability))")
    baseline = (
        lit(model.stages[-1].intercept + sum(means))
        if _is_logistic_model(model)
        else constant_log_odds
    )
    return (
        _with_group_contributions(model, estimators.with_probability(model, flights))
        .withColumns({"baseline_log_odds": baseline, **contributions})
        .withColumn("largest", expr(f"greatest({contribution_structs})"))
        .selectExpr(
            "flight_key",
            "cutoff_ts_utc",
            "delay_probability",
            "baseline_log_odds",
            *contributions,
            "IF(largest.part > 0, largest.name, NULL) AS main_reason",
        )
    )


def _is_logistic_model(model: PipelineModel) -> bool:
    return isinstance(model.stages[-1], LogisticRegressionModel)


def _with_group_contributions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `<group>_term` for each feature group by scoring a vector containing only that group's features."""
    if not _is_logistic_model(model):
        return rows.withColumns(
            {f"{group}_term": lit(0.0) for group in estimators.FEATURE_GROUPS}
        )
    regression = model.stages[-1]
    for group in estimators.FEATURE_GROUPS:
        scored = PipelineModel(
            [*estimators.build_hashing_stages([group]), regression]
        ).transform(rows)
        term = vector_to_array(col("rawPrediction"))[1] - regression.intercept
        rows = scored.withColumn(f"{group}_term", term).selectExpr(
            *rows.columns, f"{group}_term"
        )
    return rows


def _train_and_evaluate_classifier(
    lake: Lakehouse,
    name: str,
    examples: DataFrame,
    split: TimeSplit,
    label: str,
    probability_col: str,
) -> DataFrame:
    model = estimators.fit(estimators.logistic(), split.learning(examples), label)

    def evaluate() -> DataFrame:
        scored = estimators.with_probability(
            model, split.test(examples), probability_col
        )
        predictions = lake.save(
            f"ml.{name}_predictions",
            scored.select("flight_key", "cutoff_ts_utc", label, probability_col),
        )
        _save_metrics(
            lake, name, _classifier_metrics(predictions, label, probability_col)
        )
        return predictions

    return in_parallel(lake.spark, evaluate, lambda: save_model(lake, name, model))[0]


def _classifier_metrics(
    predictions: DataFrame, label: str, probability_col: str
) -> DataFrame:
    auc = None
    if predictions.selectExpr(f"min({label}) < max({label})").first()[0]:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol=probability_col, labelCol=label
        ).evaluate(predictions)
    metrics = predictions.selectExpr(
        "count(*) AS test_rows",
        f"avg({label}) AS positive_share",
        f"avg({probability_col}) AS mean_probability",
        f"avg(pow({probability_col} - {label}, 2)) AS brier",
    )
    return metrics.withColumn("area_under_roc", lit(auc).cast("double"))


def _save_metrics(lake: Lakehouse, name: str, metrics: DataFrame) -> None:
    log.info("%s: %s", name, lake.save(f"ml.{name}_metrics", metrics).first().asDict())
