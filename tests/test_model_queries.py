"""Test that the built-in model queries meet the accuracy users rely on, using the largest shared tables."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from gatewind.ml.examples import TimeSplit
from gatewind.ml.selection import CANDIDATES
from gatewind.ml.weather import REGIME_MEASUREMENTS
from gatewind.models.history import SilverHistory
from gatewind.queries import QUERIES
from tests.support import get_shared_data_dir

# Input scale factor for each query. The search fits nineteen models, so it uses smaller tables.
MODEL_QUERY_SCALES = {
    "delay_model_search": "sf0.01",
    "delay_model_backtest": "sf0.1",
    "score_new_flights": "sf0.1",
    "weather_regimes": "sf0.1",
    "delay_classifier": "sf0.1",
    "cancellation_model": "sf0.1",
    "delay_minutes_model": "sf0.1",
    "delay_prediction_reasons": "sf0.1",
    "weather_effect_model": "sf0.1",
}


def area_under_roc(labels, scores) -> float:
    return (scores.rank()[labels == 1].mean() - (labels.sum() + 1) / 2) / (
        labels == 0
    ).sum()


@pytest.fixture(scope="module")
def result_of(spark):
    def run_query(name):
        return QUERIES[name](
            spark, get_shared_data_dir(MODEL_QUERY_SCALES[name])
        ).toPandas()

    with ThreadPoolExecutor(5) as pool:
        futures = {name: pool.submit(run_query, name) for name in MODEL_QUERY_SCALES}
        yield lambda name: futures[name].result()


@pytest.fixture
def history(spark):
    return SilverHistory(spark, get_shared_data_dir("sf0.1"))


def test_delay_classifier_beats_training_base_rate(result_of, history):
    base_rate = (
        TimeSplit.weeks_back(history.clock())
        .learning(history.training_rows())
        .selectExpr("avg(is_delayed_15)")
    )
    predictions = result_of("delay_classifier")
    labels = predictions.is_delayed_15
    assert area_under_roc(labels, predictions.delay_probability) >= 0.62
    assert ((predictions.delay_probability - labels) ** 2).mean() < (
        (base_rate.first()[0] - labels) ** 2
    ).mean()


def test_new_flight_scores_meet_auc_threshold(result_of):
    predictions = result_of("score_new_flights")
    assert (
        area_under_roc(predictions.is_delayed_15, predictions.delay_probability) >= 0.6
    )


def test_cancellation_model_meets_auc_threshold_and_is_calibrated(result_of):
    predictions = result_of("cancellation_model")
    assert (
        area_under_roc(predictions.is_cancelled, predictions.cancel_probability) >= 0.65
    )
    assert (
        0.5
        <= predictions.cancel_probability.mean() / predictions.is_cancelled.mean()
        <= 2
    )


def test_every_fold_with_enough_history_beats_its_baseline(result_of):
    folds = result_of("delay_model_backtest").query("train_rows >= 5000")
    assert len(folds) and (folds.model_brier < folds.baseline_brier).all()


def test_delay_minutes_model_beats_both_baselines(result_of):
    result = result_of("delay_minutes_model")
    predictions = (
        result.predicted_delay_min,
        result.final_delay_min.mean(),
        result.delay_so_far_min,
    )
    model_mse, *baseline_mses = (
        ((predicted - result.final_delay_min) ** 2).mean() for predicted in predictions
    )
    assert model_mse < min(baseline_mses)


def test_feature_contributions_sum_to_classifier_predictions(result_of):
    reasons, predictions = (
        result_of(name).sort_values("flight_key")
        for name in ("delay_prediction_reasons", "delay_classifier")
    )
    log_odds = reasons.filter(like="_log_odds").sum(axis=1).to_numpy()
    assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(
        predictions.delay_probability.to_numpy(), abs=0.01
    )


def test_search_ranks_every_candidate_by_brier_score(result_of):
    ranking = result_of("delay_model_search").sort_values("model_rank")
    assert ranking.is_best.tolist() == [True] + [False] * (len(CANDIDATES) - 1)
    assert ranking.brier.is_monotonic_increasing and ranking.brier.iloc[0] < 0.25


def test_wind_raises_delay_odds_and_good_visibility_lowers_them(result_of):
    effects = result_of("weather_effect_model").set_index("term").coefficient
    assert effects["wind_speed_mps"] > 0 > effects["visibility_m"]


def test_weather_regimes_form_compact_clusters(result_of, history):
    observations = result_of("weather_regimes").merge(history.observations().toPandas())
    features = observations[list(REGIME_MEASUREMENTS)].astype(float)
    points = (features - features.mean()) / features.std()
    centroids = points.groupby(observations.regime).mean().to_numpy()
    sq_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 6
    assert (sq_distances.argmin(axis=1) == observations.regime).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(observations)), observations.regime].sum()
        <= 0.3 * (points.to_numpy() ** 2).sum()
    )
