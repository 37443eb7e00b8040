"""Tests that compare stacked training with training the same networks individually."""

import tracemalloc

import numpy as np
import pytest

from panelcast.kernels.recurrent import Network
from panelcast.kernels.series import Sequences, PackedSeries
from panelcast.kernels.stacks import (
    Backpropagation,
    StackShape,
    TrainingTask,
    shuffled_batches,
    train_stacked,
)
from panelcast.kernels.stopping import BestCheckpoint, EarlyStopping
from panelcast.operators.learners import LSTMLearner, fit_series
from panelcast.operators.series_tasks import pack_series, unpack_series
from panelcast.plans.inputs import read_lagged

SMALL = StackShape(5, 3, width=16)
FULL = StackShape(64, 32, width=16)
RATE = 0.03
STOPPING = EarlyStopping(patience=2, max_epochs=12)
SERIES_LENGTHS = [1, 40, 16, 17, 3, 70, 32, 9, 55, 15, 2]


def trainee(
    n_fit: int, shape: StackShape = SMALL, magnitude: float = 1.0
) -> TrainingTask:
    rng = np.random.default_rng(n_fit)
    windows = rng.normal(size=(n_fit + 6, 12, 7)) * magnitude
    y = windows[:, -1, 0]
    initial_network = Network.untrained(shape.units, shape.dense_units, rng)
    batches = shuffled_batches(
        Sequences(windows[:n_fit], y[:n_fit]),
        rng,
        shape.width,
        shape.units,
        dropout=0.2,
    )
    return TrainingTask(initial_network, batches, Sequences(windows[n_fit:], y[n_fit:]))


def series(n_fit: int) -> PackedSeries:
    features = np.random.default_rng(n_fit).normal(size=(n_fit + 20, 7))
    sizes = {"n_fit": n_fit, "n_train": n_fit + 5, "n_scaler_rows": len(features)}
    return PackedSeries(
        {
            "series_key": f"s{n_fit}",
            "features": features.ravel(),
            "targets": features[:, 0],
            **sizes,
        }
    )


def exactly(best: BestCheckpoint) -> tuple:
    return best.model.weights.tobytes(), *best[1:]


def run_reference_adam(task: TrainingTask):
    """Train a single network with textbook Adam and no padding, yielding it after each epoch."""
    weights = task.start.weights.astype(float)
    momentum = 0
    variance = 0
    for step, batch in enumerate(task.batches, 1):
        unpadded_backprop = Backpropagation(SMALL._replace(width=len(batch.y)), 1)
        [gradient] = unpadded_backprop.gradients(
            weights.astype(np.float32)[None], [batch]
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.999 * variance + 0.001 * gradient**2
        weights = weights - RATE * (1 - 0.999**step) ** 0.5 / (
            1 - 0.9**step
        ) * momentum / (variance**0.5 + 1e-7)
        if batch.ends_epoch:
            yield Network(weights, SMALL.units, SMALL.dense_units)


def test_each_network_matches_reference_adam_and_stops_independently():
    checkpoints = train_stacked(
        map(trainee, SERIES_LENGTHS), SMALL, RATE, STOPPING, size=4
    )
    assert len({best.epochs_run for best in checkpoints}) > 2
    for best, task in zip(checkpoints, map(trainee, SERIES_LENGTHS), strict=True):
        expected = STOPPING.best_of(run_reference_adam(task), task.validation.mse)
        assert best[1:] == pytest.approx(expected[1:], rel=1e-4)
        assert best.model.weights == pytest.approx(expected.model.weights, abs=1e-4)


@pytest.mark.parametrize("shape", [SMALL, FULL, StackShape(1, 1, width=1)])
def test_results_are_bitwise_identical_across_stack_sizes_and_task_order(shape):
    def train(lengths: list[int], stack_size: int) -> list[tuple]:
        return list(
            map(
                exactly,
                train_stacked(
                    (trainee(n, shape) for n in lengths),
                    shape,
                    RATE,
                    STOPPING,
                    stack_size,
                ),
            )
        )

    assert (
        train(SERIES_LENGTHS, 1)
        == train(SERIES_LENGTHS, 8)
        == train(SERIES_LENGTHS[::-1], 3)[::-1]
    )


def test_gradient_peak_memory_is_under_half_the_weights_size():
    tasks = [trainee(n_fit, FULL) for n_fit in range(40, 48)]
    backpropagation = Backpropagation(FULL, 8)
    weights = np.vstack([task.start.weights for task in tasks])
    batches = [next(task.batches) for task in tasks]
    tracemalloc.start()
    try:
        backpropagation.gradients(weights, batches)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < weights.nbytes / 2


@pytest.mark.parametrize("n_fit", [1, 16, 17, 256, 257, 600])
def test_shuffled_batches_match_per_batch_sampling(n_fit):
    sequences = Sequences(np.arange(n_fit * 84.0).reshape(-1, 12, 7), np.arange(n_fit))
    rng = np.random.default_rng(0)
    batches = shuffled_batches(
        sequences, np.random.default_rng(0), size=16, units=5, dropout=0.2
    )
    for _ in range(2):
        epoch_indices = np.split(rng.permutation(n_fit), range(16, n_fit, 16))
        for indices, batch in zip(epoch_indices, batches):
            dropout_mask = (rng.random((5, len(indices))) >= 0.2) * 1.25
            assert all(
                map(
                    np.array_equal,
                    batch,
                    (
                        sequences.windows[indices],
                        indices,
                        dropout_mask,
                        indices is epoch_indices[-1],
                    ),
                )
            )


def test_overflow_does_not_affect_other_slots_or_next_task_in_same_slot():
    with np.errstate(all="ignore"):
        tasks = [trainee(16, magnitude=1e200), *map(trainee, SERIES_LENGTHS)]
        overflowed, *others = train_stacked(tasks, SMALL, RATE, STOPPING, size=2)
    assert not np.isfinite(overflowed.model.weights).all()
    assert list(map(exactly, others)) == list(
        map(exactly, train_stacked(map(trainee, SERIES_LENGTHS), SMALL, RATE, STOPPING))
    )


def test_tasks_are_fetched_only_when_a_slot_is_free():
    fetched = []

    def generate_tasks():
        for task in map(trainee, SERIES_LENGTHS):
            assert (
                sum(
                    other.best is None or not STOPPING.is_due(other.best)
                    for other in fetched
                )
                < 3
            )
            fetched.append(task)
            yield task

    assert len(train_stacked(generate_tasks(), SMALL, RATE, STOPPING, size=3)) == len(
        SERIES_LENGTHS
    )
    assert train_stacked([], SMALL, RATE, STOPPING) == []


def test_warm_start_with_mixed_shapes_preserves_order_and_never_increases_validation_loss():
    learner = LSTMLearner(batch_size=64, rate=0.06, stopping=STOPPING)
    batch = list(map(series, SERIES_LENGTHS))
    initial_networks = [
        Network.untrained(2 + n % 2, 3, np.random.default_rng(n))
        for n in SERIES_LENGTHS
    ]
    for packed_series, initial_network, result in zip(
        batch, initial_networks, learner.fit_all(batch, initial_networks), strict=True
    ):
        assert exactly(BestCheckpoint(**result)) == exactly(
            BestCheckpoint(**learner.fit_all([packed_series], [initial_network])[0])
        )
        assert (
            result["val_mse"]
            == packed_series.validation_part().mse(result["model"])
            <= packed_series.validation_part().mse(initial_network)
        )


def test_fit_series_matches_training_each_series_individually(spark, small_dir):
    learner = LSTMLearner(
        units=4, dense_units=3, stopping=EarlyStopping(patience=1, max_epochs=2)
    )
    packed_df = pack_series(read_lagged(spark, small_dir)).selectExpr(
        "*", "explode(sequence(1, 8)) AS twin"
    )
    packed_df = packed_df.selectExpr(
        "* EXCEPT (series_key, twin)", "concat(series_key, twin) AS series_key"
    )
    fits_by_key = {
        row.series_key: row for row in fit_series(packed_df, learner).collect()
    }
    for packed_series in (
        item
        for batch in packed_df.toArrow().to_batches()
        for item in unpack_series(batch)
    ):
        row = fits_by_key.pop(packed_series.row["series_key"])
        assert row.status == packed_series.row["status"]
        if row.status == "ok":
            assert row.state_w == pytest.approx(
                learner.fit_all([packed_series])[0]["model"].columns()["state_w"],
                abs=1e-6,
            )
    assert not fits_by_key
