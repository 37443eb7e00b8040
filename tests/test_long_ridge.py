"""Test ridge regression from merged Gram matrices against NumPy least squares on the full series."""

import math
from collections import defaultdict
from datetime import timedelta
from functools import reduce

import numpy as np
import pytest
from pyspark.sql.functions import flatten, spark_partition_id

from panelcast.kernels.linear import Moments
from panelcast.operators import long_ridge
from panelcast.operators.ordered import LONG_GROUP_ROWS_SETTING
from panelcast.plans.features import training_sequences
from panelcast.plans.long_series import train_long_series
from panelcast.sources.store import load
from tests import brute_force as slow
from tests import made_up
from tests.compare import assert_same_rows, to_tuples


def make_events(event_type: str, values) -> list[dict]:
    return [
        {
            "event_id": -n,
            "ts": made_up.BASE_TIMESTAMP + timedelta(seconds=n),
            "event_type": event_type,
            "value": float(value),
        }
        for n, value in enumerate(values)
    ]


def fit_unchunked_reference(data_dir: str) -> list[tuple]:
    events_by_type, rows = defaultdict(list), []
    for event in slow.table(data_dir, "events"):
        if None not in (
            event["event_type"],
            event["ts"],
            event["value"],
        ) and math.isfinite(event["value"]):
            events_by_type[event["event_type"]].append(
                (event["ts"], event["event_id"], event["value"])
            )
    for event_type, events in events_by_type.items():
        values = np.array([value for *_, value in sorted(events)])
        n_train = math.floor(0.8 * (len(values) - 12))
        if (n_fit := math.floor(0.85 * n_train)) < 1:
            continue
        mean, scale = values.mean(), values.std() if np.ptp(values) else 1.0
        x = np.array(
            [
                [1, *(values[end - 12 : end] - mean) / scale]
                for end in range(12, len(values) + 1)
            ]
        )
        y, fits = values[12:], []
        for penalty in (100.0, 10.0, 1.0, 0.1):
            weights = (
                slow.ridge_weights(x[:n_fit], y[:n_fit] - y[0], penalty)
                + y[0] * np.eye(13)[0]
            )
            fits.append(
                (
                    penalty,
                    slow.mse(y[n_fit:n_train] - x[n_fit:n_train] @ weights),
                    weights,
                )
            )
        min_mse = min(val_mse for _, val_mse, _ in fits)
        penalty, val_mse, weights = next(
            fit for fit in fits if fit[1] <= min_mse + 1e-9 * (1 + min_mse)
        )
        n_test, *metrics = slow.summary(y[n_train:], x[n_train:-1] @ weights)
        model = penalty, val_mse, weights[0], weights[1:].tolist()
        rows.append(
            (event_type, n_fit, n_test, mean, scale, *model, *metrics, x[-1] @ weights)
        )
    return rows


def test_training_matches_numpy_and_saved_predictions_reproduce_metrics(
    spark, data_dir, tmp_path
):
    rows = train_long_series(spark, data_dir, str(tmp_path)).collect()
    assert rows
    assert_same_rows(rows, fit_unchunked_reference(data_dir))
    predictions_by_model = (
        load(spark, f"{tmp_path}/long_predictions")
        .toPandas()
        .groupby(["series_key", "model_id"])
    )
    expected = [
        (row.event_type, row.n_test, row.mae, row.rmse, row.mape) for row in rows
    ]
    assert_same_rows(
        [
            (key, *slow.summary(group.y, group.yhat))
            for (key, _), group in predictions_by_model
        ],
        expected,
    )
    summary_df = spark.read.csv(
        f"{tmp_path}/long_metrics_csv/*", header=True
    ).selectExpr("event_type", "bigint(model_id)")
    for ids_df in (
        summary_df,
        load(spark, f"{tmp_path}/long_models")["series_key", "model_id"],
    ):
        assert set(to_tuples(ids_df)) == set(predictions_by_model.groups)


def test_series_split_across_partitions_matches_unchunked_fit(
    spark, tmp_path, settings, monkeypatch
):
    settings(
        {
            LONG_GROUP_ROWS_SETTING: "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = np.random.default_rng(0)
    steps = np.arange(30_000)
    partition_sizes = []
    original_series_moments = long_ridge.series_moments

    def spy_series_moments(windows):
        partition_sizes.extend(
            row[1] for row in windows.groupBy(spark_partition_id()).count().collect()
        )
        return original_series_moments(windows)

    monkeypatch.setattr(long_ridge, "series_moments", spy_series_moments)
    events = make_events(
        "long", 1e5 + steps / 5000 + np.sin(steps / 3) + rng.normal(size=len(steps))
    )
    events += (
        make_events("flat", [0.1] * 50)
        + make_events("least", range(15))
        + make_events("short", range(14))
    )
    data_dir = made_up.append_input_files(
        tmp_path / "in", events=events + make_events("void", [math.nan])
    )
    assert_same_rows(
        train_long_series(spark, data_dir, str(tmp_path)),
        fit_unchunked_reference(data_dir),
    )
    assert len(partition_sizes) == 8 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )
    assert_same_rows(
        load(spark, f"{tmp_path}/skipped_series"),
        [("short", "too_short", 14), ("void", "too_short", 0)],
    )


def test_summary_is_not_written_when_no_series_is_trained(spark, tmp_path):
    data_dir = made_up.append_input_files(
        tmp_path / "in", events=make_events("short", range(5))
    )
    assert (
        train_long_series(spark, data_dir, str(tmp_path)).isEmpty()
        and not (tmp_path / "long_metrics_csv").exists()
    )


def test_repartitioned_panel_windows_match_full_series_fit(spark, awkward_dir):
    windows_df = (
        training_sequences(spark, awkward_dir)
        .where("split = 'fit'")
        .withColumn("inputs", flatten("inputs"))
    )
    moment_rows = long_ridge.series_moments(windows_df.repartition(5)).collect()
    fits = slow.ridge_fits(awkward_dir)
    assert sorted(row.series_key for row in moment_rows) == sorted(fits)
    for key, n, centre, gram in moment_rows:
        (model,) = Moments(n, np.array(centre), np.reshape(gram, (85, 85))).ridge_fits(
            [fits[key].penalty]
        )
        assert [model.intercept, *model.coefs] == pytest.approx(
            fits[key].weights, abs=1e-9
        )


def test_merging_moments_is_numerically_stable_for_large_offsets():
    noise = np.random.default_rng(1).integers(-9, 9, (1000, 3)).astype(float)
    merged = reduce(
        Moments.merged, map(Moments.of, np.split(noise + 1e9, [1, 10, 600]))
    )
    assert merged.gram == pytest.approx(Moments.of(noise).gram, abs=1e-3)
