"""Test held-out model accuracy on a synthetic history with known causes of delay."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, unwrap_udt

from gatewind.ml import estimators, forecasts, registry, selection, weather
from gatewind.ml.examples import (
    DELAY_LABEL,
    TimeSplit,
    build_labelled_examples,
    weekly_folds,
)
from gatewind.models import silver
from gatewind.models.history import SilverHistory
from gatewind.queries import QUERIES
from gatewind.sources.scratch import materialize
from tests.rows import (
    at,
    flight,
    make_landed_flight,
    make_landed_reading,
    make_bronze_reading,
)
from tests.support import assert_same_rows, table, values, write_tables

DAYS = 30
FLIGHTS_PER_DAY = 6 * 14
NOW = at("12:00", DAYS)
LAST_WEEK_SPLIT = TimeSplit.weeks_back(NOW)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write synthetic tables where wind and airline XB cause delays, and snow causes cancellations.

    Airport ZZZ never reports weather.
    """
    rng, flights, readings = random.Random(6), [], []
    for day in range(DAYS):
        for airport in ("BOS", "JFK", "PHL", "DEN", "RIC", "ZZZ"):
            wind = rng.randrange(14)
            condition = rng.choice(["Clear", "Clear", "Rain", "Snow"])
            if airport != "ZZZ":
                measurements = {
                    "wind_speed": wind,
                    "weather_main": condition,
                    "temp_c": rng.randrange(-5, 20),
                }
                readings.append(
                    make_bronze_reading(airport, at("06:00", day), **measurements)
                )
            for number in range(14):
                airline = rng.choice(["XA", "XB", None] + ["NEW"] * (day == DAYS - 1))
                planned = flight(
                    f"X{number}",
                    at("15:00", day),
                    at("09:00", day),
                    None,
                    airport,
                    airline__iata=airline,
                )
                delay = timedelta(
                    minutes=2 * wind + 12 * (airline == "XB") + rng.gauss(-8, 8)
                )
                is_cancelled = rng.random() < (0.3 if condition == "Snow" else 0.02)
                outcome = {
                    "movement__revisedtime__utc": at("15:00", day) + delay,
                    "loaded_at": at("18:00", day),
                }
                flights += [
                    planned,
                    planned
                    | outcome
                    | {"status": "Canceled" if is_cancelled else "Departed"},
                ]
    high_wind = {"obs_ts_utc": "2026-03-08 07:00", "wind_speed": "13"}
    return write_tables(
        tmp_path_factory.mktemp("history"),
        bronze_flights=flights,
        bronze_weather=readings,
        landed_flights=[
            make_landed_flight(departure_airport_iata=code)
            for code in ("BOS", "NEW", None)
        ],
        landed_weather=[make_landed_reading(**high_wind)],
    )


@pytest.fixture(scope="module")
def examples(spark, data_dir):
    history = SilverHistory(spark, data_dir)
    return materialize(
        build_labelled_examples(history.snapshots(), history.observations()), "examples"
    )


def area_under_roc(labels, scores):
    positive = scores[labels == 1, None]
    negative = scores[labels == 0]
    return np.mean((positive > negative) + (positive == negative) / 2)


def test_training_split_excludes_open_label_windows(examples):
    split = TimeSplit(clock=at("21:00", 12), start=at("20:59", 10))
    assert split.learning(examples).selectExpr("max(sched_dep_ts_utc)").first()[
        0
    ] == at("15:00", 9)
    assert set(values(split.test(examples), "sched_dep_ts_utc")) == {
        at("15:00", 11),
        at("15:00", 12),
    }


def test_delay_model_ranks_holdout_flights_and_matches_after_reload(lake, examples):
    predictions = forecasts.predict_delays(lake, examples, LAST_WEEK_SPLIT)
    labels, scores = np.array(values(predictions, DELAY_LABEL, "delay_probability")).T
    assert len(labels) == 7 * FLIGHTS_PER_DAY
    assert area_under_roc(labels, scores) > 0.8
    metrics = lake.read("ml.delay_metrics").first()
    assert metrics.area_under_roc == pytest.approx(area_under_roc(labels, scores))
    assert metrics.brier < labels.var()
    assert_same_rows(
        forecasts.score_flights(lake, LAST_WEEK_SPLIT.test(examples)), predictions
    )


def test_cancellation_model_is_accurate_and_calibrated(lake, examples):
    predictions = forecasts.predict_cancellations(lake, examples, LAST_WEEK_SPLIT)
    labels, scores = np.array(
        values(predictions, "is_cancelled", "cancel_probability")
    ).T
    assert area_under_roc(labels, scores) > 0.7
    assert labels.mean() / 2 < scores.mean() < labels.mean() * 2


def test_delay_minutes_model_beats_mean_and_announced_baselines(lake, examples):
    predictions = forecasts.predict_delay_minutes(lake, examples, LAST_WEEK_SPLIT)
    actual, predicted = np.array(
        values(predictions, "final_delay_min", "predicted_delay_min")
    ).T
    metrics = lake.read("ml.delay_minutes_metrics").first()
    assert metrics.rmse_min == pytest.approx(
        math.sqrt(np.mean((predicted - actual) ** 2))
    )
    assert metrics.rmse_min < 0.8 * min(actual.std(), metrics.announced_rmse_min)


def test_models_handle_empty_training_set(lake, examples):
    empty_train_split = TimeSplit(NOW, at("00:00", -1))
    assert set(
        values(
            forecasts.predict_delays(lake, examples, empty_train_split),
            "delay_probability",
        )
    ) == {0.5}
    predictions = forecasts.predict_delay_minutes(lake, examples, empty_train_split)
    assert all(map(math.isfinite, values(predictions, "predicted_delay_min")))


def test_single_class_training_gives_explainable_constant_prediction(examples):
    delayed = examples.filter(f"{DELAY_LABEL} = 1").orderBy("flight_key").limit(8)
    reasons = forecasts.explain(
        estimators.fit(estimators.logistic(), delayed, DELAY_LABEL), delayed, examples
    )
    (actual,) = set(
        values(
            reasons,
            "delay_probability",
            "baseline_log_odds",
            "weather_log_odds",
            "main_reason",
        )
    )
    assert actual == (0.9, pytest.approx(math.log(9)), 0, None)


@pytest.mark.parametrize(
    ("pipeline", "label"),
    [
        (estimators.logistic, DELAY_LABEL),
        (estimators.logistic, "is_cancelled"),
        (estimators.ridge, "final.dep_delay_min"),
    ],
)
def test_fit_uses_only_training_examples_and_converges(examples, pipeline, label):
    train_df = LAST_WEEK_SPLIT.learning(examples)
    model = estimators.fit(pipeline(), train_df, label).stages[-1]
    assert 0 < model.summary.totalIterations < model.getMaxIter()
    assert model.summary.predictions.count() == train_df.count()


def test_feature_contributions_sum_to_prediction_and_identify_causes(examples):
    train_df = LAST_WEEK_SPLIT.learning(examples)
    test_df = LAST_WEEK_SPLIT.test(examples)
    reasons = forecasts.explain(
        estimators.fit(estimators.logistic(), train_df, DELAY_LABEL), train_df, test_df
    )
    explained_rows = reasons.join(test_df, "flight_key").collect()
    assert len(explained_rows) == test_df.count()
    for row in explained_rows:
        log_odds = sum(
            row[name] for name in reasons.columns if name.endswith("_log_odds")
        )
        assert 1 / (1 + math.exp(-log_odds)) == pytest.approx(row.delay_probability)
        if row.airline_iata == "XA" and (row.wind_speed_mps or 0) >= 12:
            assert row.main_reason == "weather"
        if row.airline_iata == "XB" and (row.wind_speed_mps or 0) <= 4:
            assert row.main_reason == "airline"


def test_backtest_metrics_match_stored_predictions(lake, examples):
    report = selection.backtest(lake, examples, weekly_folds(NOW, 3)).collect()
    assert [row[:4] for row in report] == [
        (fold, at("00:00", day), day * FLIGHTS_PER_DAY, 7 * FLIGHTS_PER_DAY)
        for fold, day in enumerate((9, 16, 23), 1)
    ]
    for row in report:
        predictions = lake.read("ml.backtest_predictions").filter(f"fold = {row.fold}")
        labels, scores = np.array(
            values(predictions, DELAY_LABEL, "delay_probability")
        ).T
        base_rate = np.mean(
            values(TimeSplit(NOW, row.test_start).learning(examples), DELAY_LABEL)
        )
        assert row.test_delayed == labels.sum()
        assert row.baseline_brier == pytest.approx(np.mean((base_rate - labels) ** 2))
        assert row.model_brier == pytest.approx(np.mean((scores - labels) ** 2))
        assert row.model_brier < row.baseline_brier


def test_search_prefers_informative_features_and_saves_best_model(lake, examples):
    with pytest.raises(FileNotFoundError):
        registry.load_model(lake, forecasts.DELAY_MODEL)
    ranking = (
        selection.search(lake, examples, weekly_folds(NOW, 1))
        .orderBy("model_rank")
        .collect()
    )
    assert len(ranking) == len(selection.CANDIDATES)
    assert [row.model_rank for row in ranking if row.is_best] == [1]
    assert [row.model_rank for row in ranking if row.feature_set == "all"] == [1, 2, 3]
    # Wind has a stronger effect than airline, so dropping weather features hurts most within a model family.
    logistic_feature_sets = [
        row.feature_set for row in ranking if row.family == "logistic_regression"
    ]
    assert logistic_feature_sets == ["all", "all", "no_codes", "no_weather"]
    assert [row.brier for row in ranking] == sorted(row.brier for row in ranking)
    assert forecasts.score_flights(lake, examples).count() == examples.count()


def test_new_flights_are_scored_with_newly_loaded_weather(spark, data_dir):
    scores = values(
        QUERIES["score_new_flights"](spark, data_dir), "flight_key", "delay_probability"
    )
    assert [key for key, _ in scores] == [
        "BOS|XA1|202603081500",
        "NEW|XA1|202603081500",
    ]
    assert 1 > scores[0][1] > scores[1][1] > 0


def test_weather_effects_match_newtons_method(examples):
    data = np.array(
        values(
            examples.dropna(subset=weather.EFFECT_TERMS),
            *weather.EFFECT_TERMS,
            DELAY_LABEL,
        ),
        float,
    )
    features, labels = data[:, :-1], data[:, -1]
    stddev = features.std(axis=0, ddof=1)
    inputs = np.column_stack(
        [
            np.ones(len(labels)),
            (features - features.mean(axis=0)) / np.where(stddev, stddev, 1),
        ]
    )
    penalty = np.diag([0] + [0.01] * 5)
    coefficients = np.zeros(6)
    for _ in range(20):
        predicted = 1 / (1 + np.exp(-inputs @ coefficients))
        gradient = (
            inputs.T @ (predicted - labels) / len(labels) + penalty @ coefficients
        )
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs / len(
            labels
        ) + penalty
        coefficients -= np.linalg.solve(hessian, gradient)

    effects = weather.estimate_delay_effects(examples).collect()
    assert [row.coefficient for row in effects] == pytest.approx(coefficients, abs=1e-4)
    assert {row.rows_used for row in effects} == {len(labels)}


def test_weather_effects_require_both_classes(examples):
    assert (
        values(
            weather.estimate_delay_effects(examples.withColumn(DELAY_LABEL, lit(0))),
            "coefficient",
        )
        == [None] * 6
    )


def test_regimes_recover_synthetic_weather_clusters(spark, lake):
    rng = random.Random(7)
    centroids = {
        f"K{temp}/{wind}": (temp, wind) for temp in (-10, 10, 30) for wind in (2, 15)
    }
    readings = [
        make_bronze_reading(
            name,
            at("00:00", day),
            temp_c=temp + rng.randrange(-1, 2),
            wind_speed=wind + rng.randrange(2),
        )
        for name, (temp, wind) in centroids.items()
        for day in range(40)
    ]
    observations = silver.clean_weather(
        table(spark, "bronze_weather", [*readings, make_bronze_reading(humidity=None)])
    )
    pairs = set(
        values(weather.cluster_regimes(lake, observations), "airport_iata", "regime")
    )
    assert (sorted(name for name, _ in pairs), {regime for _, regime in pairs}) == (
        sorted(centroids),
        set(range(6)),
    )
    assert values(lake.read("ml.regime_centres"), "round(temp_c, -1)") == [
        -10,
        -10,
        10,
        10,
        30,
        30,
    ]
    assert weather.cluster_regimes(lake, observations.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def many_examples(spark, examples):
    # Generate synthetic airports with skewed traffic, from thousands of flights down to one.
    airport_expr = "string(int(pow(5000, pow(pmod(xxhash64(flight_key, id), 100000) / 100000, 2))))"
    df = (
        spark.range(24)
        .crossJoin(examples)
        .withColumn("departure_airport_iata", expr(airport_expr))
    )
    label_expr = (
        f"IF(pmod(hash(departure_airport_iata), 4) = 0 AND id < 12, 1, {DELAY_LABEL})"
    )
    return materialize(
        df.withColumn(DELAY_LABEL, expr(label_expr)).coalesce(2), "examples"
    )


def test_fit_reaches_optimum_quickly_on_large_dataset_with_rare_categories(
    many_examples,
):
    model = estimators.fit(estimators.logistic(), many_examples, DELAY_LABEL).stages[-1]
    assert model.summary.totalIterations <= 25
    data = (
        model.summary.predictions.select(
            "label", unwrap_udt("features").alias("vector")
        )
        .toArrow()
        .flatten()
    )
    assert len(data) == many_examples.count()

    # Compute the reference optimum with accelerated gradient descent. The last coefficient is the intercept.
    indices, inputs = (
        data[f"vector.{name}"].combine_chunks() for name in ("indices", "values")
    )
    row, col, x = (
        a.to_numpy()
        for a in (inputs.value_parent_indices(), indices.flatten(), inputs.flatten())
    )
    weights = lookahead = np.zeros(estimators.HASH_BUCKETS + 1)
    for _ in range(500):
        errors = (
            1 / (1 + np.exp(-np.bincount(row, lookahead[col] * x) - lookahead[-1]))
            - data["label"].to_numpy()
        )
        grad = (
            np.bincount(col, errors[row] * x, len(weights) - 1) / len(data)
            + estimators.REG_PARAM * lookahead[:-1]
        )
        prev_weights = weights
        weights = lookahead - 0.5 * np.append(grad, errors.mean())
        lookahead = weights + 0.96 * (weights - prev_weights)
    assert model.coefficients.toArray() == pytest.approx(weights[:-1], abs=0.02)


def test_large_delay_model_converges_quickly_and_matches_after_reload(
    lake, many_examples, examples, monkeypatch
):
    saved = []
    monkeypatch.setattr(
        forecasts,
        "save_model",
        lambda *args: (saved.append(args[-1]), registry.save_model(*args)),
    )
    forecasts.train_delay_model(lake, many_examples, NOW)
    assert saved[0].stages[-1].summary.totalIterations <= 25
    scores = forecasts.score_flights(lake, examples)
    assert_same_rows(
        scores, estimators.with_probability(saved[0], examples).select(*scores.columns)
    )
