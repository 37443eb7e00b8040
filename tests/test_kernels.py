"""Unit tests for the numerical kernels; no Spark session required."""

import itertools

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.kernels.knapsack import solve_knapsack
from panelcast.kernels.recurrent import PREDICT_BATCH_SIZE, Network
from panelcast.kernels.series import Scaler, Sequences
from panelcast.kernels.stacks import (
    Backpropagation,
    Batch,
    StackShape,
    TrainingTask,
    shuffled_batches,
    train_stacked,
)
from panelcast.kernels.stopping import EarlyStopping
from tests import brute_force as slow
from tests import made_up


def compute_padded_gradient(network: Network, batch: Batch) -> np.ndarray:
    shape = StackShape(network.units, network.dense_units, width=8)
    return Backpropagation(shape, 1).gradients(network.weights[None], [batch])[0]


def test_network_matches_reference_across_prediction_batches():
    network = Network.from_columns(made_up.network("a", units=5, dense=3))
    model_row = {
        name: np.asarray(value).tolist() for name, value in network.columns().items()
    }
    reference = slow.SavedNetwork(
        model_row | {"model_id": 1}, {"means": [0] * 7, "scales": [1] * 7}
    )
    windows = np.random.default_rng(0).normal(size=(PREDICT_BATCH_SIZE + 3, 12, 7))
    assert network.predict(windows) == pytest.approx(
        [reference(window) for window in windows], abs=1e-12
    )


def test_predictions_are_finite_for_extreme_inputs():
    network = Network.from_columns(made_up.network("a"))
    assert np.isfinite(network.predict(np.full((1, 12, 7), -1e12))).all()


def test_centring_removes_mean_error_without_mutating_original():
    network = Network.from_columns(made_up.network("a"))
    windows = np.random.default_rng(0).normal(size=(9, 12, 7))
    before = network.predict(windows)
    assert network.centred(windows, np.full(9, 20.0)).predict(windows) == pytest.approx(
        before - before.mean() + 20
    )
    assert (network.predict(windows) == before).all()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network.from_columns(made_up.network("a"))
    data = Sequences(rng.normal(size=(5, 12, 7)), rng.normal(size=5))
    numerical_gradient = []
    for step in np.eye(len(network.weights)) / 1024:
        plus, minus = (
            Network(network.weights + delta, 3, 2) for delta in (step, -step)
        )
        numerical_gradient.append(
            (data.mse(plus) - data.mse(minus)) / (plus.weights - minus.weights).sum()
        )
    assert compute_padded_gradient(network, Batch(*data)) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_dropout_zeroes_dense_gradient_of_dropped_unit():
    rng = np.random.default_rng(2)
    network = Network.from_columns(made_up.network("a"))
    batch = Batch(
        rng.normal(size=(4, 12, 7)),
        rng.normal(size=4),
        keep=np.array([[0], [1.5], [1.5]]),
    )
    gradient = compute_padded_gradient(network, batch)
    dense_gradient = Network(gradient, 3, 2).columns()["dense_w"].reshape(3, 2)
    assert not dense_gradient[0].any() and dense_gradient[1:].any()


def test_training_learns_lagged_dependency():
    rng = np.random.default_rng(3)
    windows = rng.normal(size=(1800, 12, 7))
    y = windows[:, -3, 0]
    initial_network = Network.untrained(16, 8, rng)
    validation = Sequences(windows[1600:], y[1600:])
    batches = shuffled_batches(
        Sequences(windows[:1600], y[:1600]), rng, size=16, units=16, dropout=0.2
    )
    stopping = EarlyStopping(patience=5, max_epochs=15)
    [best] = train_stacked(
        [TrainingTask(initial_network, batches, validation)],
        StackShape(16, 8, width=16),
        0.01,
        stopping,
    )
    assert best.val_mse < 0.1 * y.var()


@pytest.mark.parametrize(
    ("losses", "start", "best_epoch", "epochs_run"),
    [
        ([5, 4, 4, 4, 4, 1], None, 2, 5),
        ([5, 4.95, 4.91, 4.8, 9, 9, 9, 1], None, 4, 7),
        ([9, 8, 7, 6, 5, 4, 3, 2, 1], None, 8, 8),
        ([5, 4, 3, 0], 2, 0, 3),
        ([5, np.nan, np.inf, np.nan, 1], None, 1, 4),
    ],
)
def test_early_stopping(losses, start, best_epoch, epochs_run):
    best = EarlyStopping(patience=3, max_epochs=8, min_gain=0.1).best_of(
        losses, float, start
    )
    assert (best.model, best.best_epoch, best.epochs_run) == (
        [start, *losses][best_epoch],
        best_epoch,
        epochs_run,
    )


def test_scaler_uses_population_stddev_and_scales_constants_to_zero():
    means, scales = Scaler.fit(np.array([[1, 0.1], [2, 0.1], [4, 0.1]]))
    assert (means[0], scales[0]) == pytest.approx((2.3333, 1.2472), abs=1e-4)
    assert (means[1], scales[1]) == (0.1, 1)


@given(
    st.lists(st.tuples(st.integers(1, 20), st.integers(0, 30)), min_size=1, max_size=8),
    st.integers(0, 60),
)
def test_knapsack_finds_optimal_subset(items, capacity):
    costs, gains = np.array(items).T
    masks = np.array(list(itertools.product([0, 1], repeat=len(items))))
    max_gain = (masks @ gains)[masks @ costs <= capacity].max()
    selected = solve_knapsack(costs, gains, capacity, max_gain + 2)
    assert costs[selected].sum() <= capacity and gains[selected].sum() == max_gain
