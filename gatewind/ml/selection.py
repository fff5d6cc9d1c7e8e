"""Walk-forward backtesting and delay model selection. Each fold trains only on data available before its test week."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit

from gatewind.functions.times import time_literal
from gatewind.ml import estimators
from gatewind.ml.examples import DELAY_LABEL, TimeSplit
from gatewind.ml.forecasts import train_delay_model
from gatewind.operators.latest import top_n_rows
from gatewind.operators.reshape import union_batches
from gatewind.session import in_parallel
from gatewind.sources.lakehouse import Lakehouse

FEATURE_SETS: Mapping[str, Sequence[str]] = {
    "all": tuple(estimators.FEATURE_GROUPS),
    "no_weather": ("airline", "airport", "time", "announced_delay"),
    "no_codes": ("weather", "time", "announced_delay"),
}

_SQUARED_ERROR = f"pow(delay_probability - {DELAY_LABEL}, 2)"


def _build_random_forest(groups: Sequence[str], trees: int, depth: int) -> Pipeline:
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=20, seed=7
    )
    return estimators.trees(forest, groups)


_MODEL_FAMILIES = {
    "logistic_regression": estimators.logistic,
    "random_forest": _build_random_forest,
}


class ModelCandidate(NamedTuple):
    """A model family with its hyperparameters and feature set."""

    family: str
    settings: Mapping[str, float]
    feature_set: str

    def pipeline(self) -> Pipeline:
        """Build a new, unfitted pipeline."""
        return _MODEL_FAMILIES[self.family](
            FEATURE_SETS[self.feature_set], **self.settings
        )


DEFAULT_MODEL = ModelCandidate(
    "logistic_regression", {"penalty": estimators.REG_PARAM}, "all"
)

CANDIDATES = (
    DEFAULT_MODEL,
    DEFAULT_MODEL._replace(settings={"penalty": 10 * estimators.REG_PARAM}),
    DEFAULT_MODEL._replace(feature_set="no_weather"),
    DEFAULT_MODEL._replace(feature_set="no_codes"),
    ModelCandidate("random_forest", {"trees": 20, "depth": 6}, "all"),
    ModelCandidate("random_forest", {"trees": 20, "depth": 4}, "no_codes"),
)


def backtest(
    lake: Lakehouse, examples: DataFrame, folds: Mapping[int, TimeSplit]
) -> DataFrame:
    """Return per-fold Brier scores for the default model and a baseline that predicts the training delay rate."""
    jobs = (
        partial(_predict_fold, DEFAULT_MODEL, examples, fold, split)
        for fold, split in folds.items()
    )
    predictions = lake.save(
        "ml.backtest_predictions", union_batches(in_parallel(lake.spark, *jobs))
    )

    def summarize_fold(fold: int, split: TimeSplit) -> DataFrame:
        train_count, delay_rate = (
            split.learning(examples)
            .selectExpr("count(*)", f"avg({DELAY_LABEL})")
            .first()
        )
        return predictions.filter(f"fold = {fold}").select(
            lit(fold).alias("fold"),
            time_literal(split.start).alias("test_start"),
            expr(f"bigint({train_count}) AS train_rows"),
            expr("count(*) AS test_rows"),
            expr(f"count_if({DELAY_LABEL} = 1) AS test_delayed"),
            avg((col(DELAY_LABEL) - lit(delay_rate)) ** 2).alias("baseline_brier"),
            expr(f"avg(IF({train_count} > 0, {_SQUARED_ERROR}, NULL)) AS model_brier"),
        )

    return union_batches(
        in_parallel(
            lake.spark,
            *(partial(summarize_fold, fold, split) for fold, split in folds.items()),
        )
    )


def search(
    lake: Lakehouse,
    examples: DataFrame,
    folds: Mapping[int, TimeSplit],
    candidates: Sequence[ModelCandidate] = CANDIDATES,
) -> DataFrame:
    """Rank candidates by their Brier score over all folds; refit the best on all final labels and save it."""

    def evaluate_candidate(
        candidate_index: int, candidate: ModelCandidate, fold: int
    ) -> DataFrame:
        settings = ", ".join(
            f"{name}={value}" for name, value in candidate.settings.items()
        )
        likelihood = f"greatest(IF({DELAY_LABEL} = 1, delay_probability, 1 - delay_probability), 1e-15D)"
        return _predict_fold(candidate, examples, fold, folds[fold]).selectExpr(
            f"{candidate_index} AS candidate",
            f"'{candidate.family}' AS family",
            f"'{settings}' AS settings",
            f"'{candidate.feature_set}' AS feature_set",
            "count(*) AS test_rows",
            f"sum({_SQUARED_ERROR}) AS squared_error",
            f"sum(-ln({likelihood})) AS log_loss",
        )

    trials = (
        partial(evaluate_candidate, index, candidate, fold)
        for index, candidate in enumerate(candidates)
        for fold in folds
    )
    candidate_metrics = (
        lake.save("ml.search_trials", union_batches(in_parallel(lake.spark, *trials)))
        .groupBy("candidate", "family", "settings", "feature_set")
        .agg(
            expr("sum(test_rows) AS test_rows"),
            expr("try_divide(sum(squared_error), sum(test_rows)) AS brier"),
            expr("max(try_divide(squared_error, test_rows)) AS worst_fold_brier"),
            expr("try_divide(sum(log_loss), sum(test_rows)) AS log_loss"),
        )
    )
    ranked = top_n_rows(
        candidate_metrics, ["brier", "candidate"], len(candidates)
    ).withColumnRenamed("row_position", "model_rank")
    ranking = lake.save(
        "ml.search_ranking", ranked.withColumn("is_best", expr("model_rank = 1"))
    )

    best_candidate = candidates[ranking.filter("is_best").first().candidate]
    train_delay_model(
        lake, examples, folds[max(folds)].clock, best_candidate.pipeline()
    )
    return ranking.drop("candidate")


def _predict_fold(
    candidate: ModelCandidate, examples: DataFrame, fold: int, split: TimeSplit
) -> DataFrame:
    model = estimators.fit(candidate.pipeline(), split.learning(examples), DELAY_LABEL)
    scored = estimators.with_probability(model, split.test(examples))
    return scored.selectExpr(
        f"{fold} AS fold",
        "flight_key",
        "cutoff_ts_utc",
        DELAY_LABEL,
        "delay_probability",
    )
