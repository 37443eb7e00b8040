"""Test inference with saved networks against a reference implementation of the gate equations."""

from operator import itemgetter

import numpy as np

from panelcast.plans import dashboard, evaluation, forecasting
from panelcast.schema import FEATURES
from tests import brute_force as slow
from tests.compare import assert_same_rows


def _compute_expected_forecasts(data_dir: str) -> dict[str, tuple]:
    return {
        key: (slow.next_month_end(history.days[-1]), network(history.features[-12:]))
        for key, history, network in slow.load_histories_with_networks(data_dir, 12)
    }


def test_next_month_forecast(spark, data_dir):
    statuses = {
        row["series_key"]: row["status"]
        for row in slow.run_equivalent_sql(data_dir, "resolve_saved_models")
    }
    forecasts = _compute_expected_forecasts(data_dir)
    expected = [
        (
            (key, "ok", *forecasts[key])
            if key in forecasts
            else (
                key,
                statuses.get(key, "not_loaded").replace("ok", "too_short"),
                None,
                None,
            )
        )
        for key in slow.histories(data_dir)
    ]
    assert {row[1] for row in expected} == {"ok", "too_short", "damaged", "not_loaded"}
    assert_same_rows(forecasting.forecast_with_saved_models(spark, data_dir), expected)


def test_recursive_year_forecast(spark, data_dir):
    expected = []
    for key, history, network in slow.load_histories_with_networks(data_dir, 12):
        window, forecast_date = (
            list(zip(history.y[-12:], history.features[-12:])),
            history.days[-1],
        )
        for horizon in range(1, 13):
            forecast_date = slow.next_month_end(forecast_date)
            forecast = network(np.array([features for _, features in window]))
            expected.append((key, horizon, forecast_date, forecast))
            window = [
                *window[1:],
                (
                    forecast,
                    [*window[0][1][:3], *(window[-lag][0] for lag in (1, 3, 6, 12))],
                ),
            ]
    assert_same_rows(forecasting.recursive_year_forecast(spark, data_dir), expected)


def test_driver_whatif_forecast(spark, data_dir):
    expected = []
    for key, history, network in slow.load_histories_with_networks(data_dir, 12):
        windows = {
            scenario: history.features[-12:].copy()
            for scenario in ("none", "richer", "warmer", "greener")
        }
        windows["richer"][:, 0] *= 1.1
        windows["warmer"][:, 1] += 1
        windows["greener"][:, 2] = np.clip(windows["greener"][:, 2] + 0.1, 0, 1)
        expected += [
            (key, scenario, network(window)) for scenario, window in windows.items()
        ]
    assert_same_rows(forecasting.driver_whatif_forecast(spark, data_dir), expected)


def test_holdout_metrics(spark, data_dir):
    expected = [
        (
            key,
            network.model_id,
            *slow.summary(
                [s.y for s in history.test], [network(s.window) for s in history.test]
            ),
        )
        for key, history, network in slow.load_histories_with_networks(data_dir, 13)
    ]
    assert_same_rows(evaluation.saved_model_holdout_metrics(spark, data_dir), expected)


def test_feature_importance(spark, data_dir):
    expected = []
    for key, history, network in slow.load_histories_with_networks(data_dir, 13):
        baseline_rmse = network.rmse(history.test)
        for i, feature in enumerate(FEATURES):
            ablated = [
                s._replace(window=np.where(np.arange(7) == i, network.means, s.window))
                for s in history.test
            ]
            expected.append((key, feature, baseline_rmse, network.rmse(ablated)))
    assert_same_rows(
        evaluation.saved_model_feature_importance(spark, data_dir), expected
    )


def test_policy_brief(spark, data_dir):
    answers = {
        row["request_id"]: row
        for row in slow.run_equivalent_sql(data_dir, "answer_whatif_requests")
    }
    requests = sorted(
        slow.table(data_dir, "whatif_requests"),
        key=itemgetter("requested_at", "request_id"),
    )
    get_answer_fields = itemgetter("request_id", "status", "impact")
    latest_answers = {
        row["series_key"]: get_answer_fields(answers[row["request_id"]])
        for row in requests
    }
    latest_readings = {
        key: (row["obs_date"], row["co2_per_capita"])
        for key, history in slow.histories(data_dir).items()
        for row in history.rows
        if row["co2_per_capita"] is not None
    }
    forecasts = {
        key: forecast
        for key, (_, forecast) in _compute_expected_forecasts(data_dir).items()
    }
    expected = [
        (
            key,
            *latest_readings.get(key, (None, None)),
            forecasts.get(key),
            *latest_answers.get(key, (None, None, None)),
        )
        for key in (place["series_key"] for place in slow.table(data_dir, "places"))
    ]
    assert_same_rows(dashboard.policy_brief(spark, data_dir), expected)
