"""ML jobs over a directory of input tables. Models, predictions and metrics are written to a new scratch lakehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gatewind.bronze.loads import load_waiting_files
from gatewind.ml import drift, estimators, forecasts, selection, weather
from gatewind.ml.examples import (
    DELAY_LABEL,
    TimeSplit,
    build_labelled_examples,
    weekly_folds,
)
from gatewind.models.history import SilverHistory
from gatewind.models.silver import filter_keyed
from gatewind.plans import layers
from gatewind.session import in_parallel
from gatewind.sources.inputs import create_scratch_lakehouse
from gatewind.sources.lakehouse import Lakehouse
from gatewind.sources.scratch import materialize

FOLDS = 3


def delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier flights and predict, three hours ahead, which of the last week's flights will be delayed."""
    return forecasts.predict_delays(
        Lakehouse.scratch(spark, "delay_classifier"),
        *_load_examples_and_split(spark, data_dir)
    )


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cancellations among the last week's flights that were not yet cancelled at the cutoff."""
    return forecasts.predict_cancellations(
        Lakehouse.scratch(spark, "cancellation_model"),
        *_load_examples_and_split(spark, data_dir)
    )


def delay_minutes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the final departure delay in minutes for the last week's flights."""
    return forecasts.predict_delay_minutes(
        Lakehouse.scratch(spark, "delay_minutes_model"),
        *_load_examples_and_split(spark, data_dir)
    )


def delay_prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each predicted delay risk to weather, airline, airport, time and announced delay."""
    examples, split = _load_examples_and_split(spark, data_dir)
    model = estimators.fit(estimators.logistic(), split.learning(examples), DELAY_LABEL)
    return forecasts.explain(model, split.learning(examples), split.test(examples))


def delay_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the delay model on each of the last three weeks, training only on data available before that week."""
    examples, split = _load_examples_and_split(spark, data_dir)
    return selection.backtest(
        Lakehouse.scratch(spark, "backtest"), examples, weekly_folds(split.clock, FOLDS)
    )


def delay_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank model families, hyperparameters and feature sets on weekly folds, and save the best model."""
    examples, split = _load_examples_and_split(spark, data_dir)
    return selection.search(
        Lakehouse.scratch(spark, "model_search"),
        examples,
        weekly_folds(split.clock, FOLDS),
    )


def score_new_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a delay model, ingest pending files, and score newly inserted flights with the reloaded model."""
    lake = create_scratch_lakehouse(spark, data_dir, "score_new_flights")
    target = lake.table(layers.TRAINING_ROWS)
    layers.refresh_silver(lake, layers.HISTORY_MODELS)
    in_parallel(
        spark,
        partial(layers.refresh_gold, lake),
        partial(load_waiting_files, lake, data_dir),
    )
    previous_version = target.version()
    existing_flights = target.read()

    def refresh_layers() -> None:
        layers.refresh_silver(lake, layers.HISTORY_MODELS)
        layers.refresh_gold(lake)

    train = partial(
        forecasts.train_delay_model,
        lake,
        existing_flights,
        SilverHistory(spark, data_dir).clock(),
    )
    in_parallel(spark, train, refresh_layers)
    new_flights = filter_keyed(
        layers.get_changes_since(target, previous_version, ["flight_key"])
    ).filter("change_type = 'inserted'")
    return forecasts.score_flights(lake, new_flights)


def weather_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each weather measurement changes the odds of delay, with the others held fixed."""
    return weather.estimate_delay_effects(
        SilverHistory(spark, data_dir).training_rows()
    )


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the observations into six weather regimes."""
    return weather.cluster_regimes(
        Lakehouse.scratch(spark, "weather_regimes"),
        SilverHistory(spark, data_dir).observations(),
    )


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily drift of each delay model feature relative to the training set."""
    history = SilverHistory(spark, data_dir)
    return drift.compute_input_drift(
        history.training_rows(), TimeSplit.weeks_back(history.clock())
    )


def _load_examples_and_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TimeSplit]:
    """Return the materialized labelled examples for `data_dir` and a split that holds out the last week."""
    history = SilverHistory(spark, data_dir)
    examples = build_labelled_examples(history.snapshots(), history.observations())
    materialized_examples, clock = in_parallel(
        spark, partial(materialize, examples, "examples"), history.clock
    )
    return materialized_examples, TimeSplit.weeks_back(clock)
