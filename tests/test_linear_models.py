"""Test the linear forecasters and baseline models against a brute-force reference."""

import math

import numpy as np
import pytest

from panelcast.operators.learners import Ridge, train
from panelcast.operators.scaling import explode_by_feature
from panelcast.plans import evaluation, forecasting
from panelcast.plans.inputs import read_lagged
from panelcast.sources.store import load
from tests import brute_force as slow
from tests.compare import assert_same_rows


def test_ridge_holdout_predictions(spark, data_dir):
    expected = [
        (key, sequence.day, sequence.y, sequence.y - error, error)
        for key, (history, _, _, weights) in slow.ridge_fits(data_dir).items()
        for sequence, error in zip(history.test, history.errors(weights, history.test))
    ]
    assert_same_rows(evaluation.ridge_holdout_predictions(spark, data_dir), expected)


def _forecast_next_month(history: slow.History, weights: np.ndarray) -> tuple:
    return (
        slow.next_month_end(history.days[-1]),
        history.design([history.features[-12:]])[0] @ weights,
    )


def test_ridge_forecast_from_reloaded_models(spark, data_dir):
    expected = [
        (key, *_forecast_next_month(fit.history, fit.weights), fit.history.y[-1])
        for key, fit in slow.ridge_fits(data_dir).items()
    ]
    assert_same_rows(forecasting.ridge_next_month_forecast(spark, data_dir), expected)


def test_forecast_intervals(spark, data_dir):
    expected = []
    for key, (history, _, _, weights) in slow.ridge_fits(data_dir).items():
        abs_errors = sorted(abs(history.errors(weights, history.validation)))
        half_width = abs_errors[math.ceil(9 * len(abs_errors) / 10) - 1]
        n_covered = int(
            sum(abs(history.errors(weights, history.test)) <= half_width + 1e-9)
        )
        expected.append(
            (
                key,
                *_forecast_next_month(history, weights),
                half_width,
                len(history.test),
                n_covered,
            )
        )
    assert_same_rows(forecasting.forecast_intervals(spark, data_dir), expected)


def test_best_learner(spark, data_dir):
    def compute_errors(
        fit: slow.RidgeFit, learner: str, sequences: list[slow.Sequence]
    ):
        if learner == "ridge":
            return fit.history.errors(fit.weights, sequences)
        return [
            sequence.y - sequence.window_y[-1 if learner == "previous" else 0]
            for sequence in sequences
        ]

    expected = []
    learners = ("previous", "seasonal", "ridge")
    for key, fit in slow.ridge_fits(data_dir).items():
        losses = {
            name: slow.mse(compute_errors(fit, name, fit.history.validation))
            for name in learners
        }
        best = next(
            name for name, loss in losses.items() if loss <= min(losses.values()) + 1e-9
        )
        expected.append(
            (
                key,
                best,
                losses[best],
                slow.mse(compute_errors(fit, best, fit.history.test)) ** 0.5,
            )
        )
    assert_same_rows(evaluation.best_learner_per_series(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("scope", "twin"), [("all", "scaler_params"), ("train", "train_only_scaler")]
)
def test_scaler_is_fitted_on_requested_scope(spark, awkward_dir, scope, twin):
    trained_df = train(read_lagged(spark, awkward_dir), Ridge(), scope).filter(
        "status = 'ok'"
    )
    expected = [
        (row["series_key"], row["feature"], row["mean"], row["scale"])
        for row in slow.run_equivalent_sql(awkward_dir, twin)
        if row["series_key"] in slow.ridge_fits(awkward_dir)
    ]
    assert_same_rows(
        trained_df.select(
            "series_key", explode_by_feature(mean="means", scale="scales")
        ),
        expected,
    )
