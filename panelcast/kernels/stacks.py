"""Vectorized training of many recurrent networks at once.

Training a single small network is dominated by numpy call overhead. Networks with the same shape are therefore stacked
so that each array operation covers all of them. No reduction runs along the stack axis, so each network's result is
bitwise identical regardless of the other networks in the stack.

On arrays this small, numpy is fast only if the operands are contiguous and aligned, and no result has to be allocated.
The loops therefore use preallocated buffers, passed to each operation as its last (``out``) argument.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, islice, pairwise
from typing import NamedTuple

import numpy as np

from panelcast.kernels.recurrent import N_FEATURES, Network
from panelcast.kernels.series import Sequences
from panelcast.kernels.stopping import BestCheckpoint, EarlyStopping
from panelcast.schema import WINDOW

# Larger stacks no longer fit in the CPU cache.
STACK_SIZE = 8
# Batches are padded to a multiple of this, so that series of similar length can share a stack.
WIDTH_STEP = 16
# Number of batches whose sequences and dropout masks are sampled in one call.
BATCHES_PER_DRAW = 16

# Adam's decay rates and guard against division by zero (Kingma and Ba, 2015).
MOMENTUM_DECAY = 0.9
VARIANCE_DECAY = 0.999
EPSILON = 1e-7

# Number of float32 values per cache line.
_FLOATS_PER_CACHE_LINE = 16
# Stored as arrays because a Python scalar would be converted again on every operation.
_HALF = np.array(0.5, np.float32)
_ONE = np.array(1, np.float32)
# Weights store the gates in the order i, f, g, o. Buffers use o, i, f, g so that the three sigmoid gates are contiguous.
_GATE_SLICES = (slice(0, 3), slice(1, 4)), (slice(3, 4), slice(0, 1))


class StackShape(NamedTuple):
    """Dimensions shared by all networks in a stack. ``width`` is the number of sequences in a padded batch."""

    units: int
    dense_units: int
    width: int

    @property
    def n_weights(self) -> int:
        """Length of one network's weight vector."""
        return (
            (N_FEATURES + self.units + 1) * 4 * self.units
            + (self.units + 2) * self.dense_units
            + 1
        )


class Batch(NamedTuple):
    """One network's mini-batch for one training step. ``keep`` is the dropout mask, with one row per unit."""

    windows: np.ndarray
    y: np.ndarray
    keep: np.ndarray | float = 1.0
    ends_epoch: bool = False


@dataclass
class TrainingTask:
    """An initial network, its infinite batch iterator, its validation set and its ``best`` checkpoint so far."""

    start: Network
    batches: Iterator[Batch]
    validation: Sequences
    best: BestCheckpoint | None = None


def padded_width(n_sequences: int, batch_size: int) -> int:
    """Return a series' padded batch width. It depends only on that series, which keeps the summation order fixed."""
    return min(batch_size, n_sequences + -n_sequences % WIDTH_STEP)


def shuffled_batches(
    sequences: Sequences,
    rng: np.random.Generator,
    size: int,
    units: int,
    dropout: float,
) -> Iterator[Batch]:
    """Yield mini-batches indefinitely, reshuffling the sequences every epoch."""
    while True:
        order = rng.permutation(len(sequences.y))
        for chunk_start in range(0, len(order), size * BATCHES_PER_DRAW):
            indices = order[chunk_start : chunk_start + size * BATCHES_PER_DRAW]
            windows = sequences.windows[indices]
            y = sequences.y[indices]
            masks = (
                (rng.random((len(indices), units)) >= dropout) / np.float32(1 - dropout)
                if dropout
                else None
            )
            for start in range(0, len(indices), size):
                rows = slice(start, start + size)
                dropout_mask = masks[rows].reshape(units, -1) if dropout else 1.0
                yield Batch(
                    windows[rows],
                    y[rows],
                    dropout_mask,
                    ends_epoch=chunk_start + rows.stop >= len(order),
                )


class Backpropagation:
    """Computes gradients for ``size`` networks, reusing preallocated buffers across steps."""

    def __init__(self, shape: StackShape, size: int):
        self.shape, self.size, (units, _, width) = shape, size, shape
        self._inputs = _aligned_zeros(size, WINDOW + 1, width, N_FEATURES + units + 1)
        self._inputs[..., -1] = 1
        # Per time step, the tape holds the four gates, the previous cell state and the tanh of the new cell state.
        self._tape = _aligned_zeros(WINDOW + 1, 6, size, width, units)
        self._d_gates = _aligned_zeros(4, size, WINDOW, width, units)
        self._halved = _aligned_zeros(4, size, N_FEATURES + units + 1, units)
        self._state_weights = _aligned_zeros(4, size, units, units)
        self._scratch = _aligned_zeros(7, size, width, units)
        (self._y, self._shares), self._keep = _aligned_zeros(
            2, size, width, 1
        ), _aligned_zeros(size, width, units)
        self._gradients = _aligned_zero_rows(size, shape.n_weights)
        self._d_layers, states = (
            self._layers(self._gradients),
            self._inputs[:, 1:, :, N_FEATURES:-1],
        )
        self._forward_views = [
            (
                self._inputs[:, t],
                step[:4],
                step[:3],
                step[0],
                step[1:3],
                step[3:5],
                next_step[4],
                step[5],
                states[:, t],
            )
            for t, (step, next_step) in enumerate(pairwise(self._tape))
        ]
        self._backward_views = [
            (t, step[:4], *step[:4], step[3:5], step[5], self._d_gates[:, :, t])
            for t, step in enumerate(self._tape[:-1])
        ]

    def gradients(self, weights: np.ndarray, batches: Sequence[Batch]) -> np.ndarray:
        """Return the MSE gradient for each row of weights on its batch. The next call overwrites the result."""
        recurrent, dense, output = self._layers(weights)
        d_recurrent, d_dense, d_output = self._d_layers
        self._load(batches)
        self._unroll(recurrent)

        state = self._inputs[:, -1, :, N_FEATURES:]
        state[..., :-1] *= self._keep
        hidden = np.maximum(state @ dense, 0)
        d_yhat = (hidden @ output[:, :-1] + output[:, -1:] - self._y) * self._shares
        d_hidden = d_yhat * output[:, :-1].mT * (hidden > 0)
        d_dense[:], d_output[:, :-1], d_output[:, -1] = (
            state.mT @ d_hidden,
            hidden.mT @ d_yhat,
            d_yhat.sum(axis=1),
        )

        self._roll_back(recurrent, (d_hidden @ dense[:, :-1].mT) * self._keep)
        flat_shape = self.size, WINDOW * self.shape.width, -1
        inputs = self._inputs[:, :-1].reshape(flat_shape).mT
        d_gates = self._d_gates.reshape(4, *flat_shape)
        for weight_slice, buffer_slice in _GATE_SLICES:
            np.matmul(inputs, d_gates[buffer_slice], d_recurrent[weight_slice])
        return self._gradients

    def _layers(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return matrix views of flat weight vectors for the recurrent (per gate), dense and output layers."""
        units, dense_units, _ = self.shape
        n_inputs = N_FEATURES + units + 1
        recurrent = weights[:, : n_inputs * 4 * units]
        dense = weights[:, n_inputs * 4 * units : -dense_units - 1]
        by_gate = recurrent.reshape(self.size, n_inputs, 4, units).transpose(2, 0, 1, 3)
        return (
            by_gate,
            dense.reshape(self.size, units + 1, dense_units),
            weights[:, -dense_units - 1 :, None],
        )

    def _load(self, batches: Sequence[Batch]) -> None:
        """Copy the batches into the input buffers. Padding is zeroed and does not contribute to the loss."""
        windows = self._inputs[:, :-1, :, :N_FEATURES].swapaxes(1, 2)
        windows[:] = self._y[:] = self._shares[:] = self._keep[:] = 0
        for slot, batch in enumerate(batches):
            index = slot, slice(len(batch.y))
            windows[index], self._y[index] = batch.windows, batch.y[:, None]
            self._shares[index], self._keep[index] = 2 / len(batch.y), np.transpose(
                batch.keep
            )

    def _unroll(self, recurrent: np.ndarray) -> None:
        """Run the LSTM forward pass. sigmoid(z) = tanh(z / 2) / 2 + 1 / 2, so one tanh call covers all four gates."""
        for weight_slice, buffer_slice in _GATE_SLICES:
            self._halved[buffer_slice] = recurrent[weight_slice]
        self._halved[:3] *= _HALF
        input_term, forget_term = terms = self._scratch[:2]
        for (
            inputs,
            gates,
            sigmoids,
            o,
            i_and_f,
            g_and_cell,
            new_cell,
            tanh_cell,
            state,
        ) in self._forward_views:
            np.tanh(np.matmul(inputs, self._halved, gates), gates)
            sigmoids *= _HALF
            sigmoids += _HALF
            np.multiply(i_and_f, g_and_cell, terms)
            np.tanh(np.add(forget_term, input_term, new_cell), tanh_cell)
            state[...] = np.multiply(o, tanh_cell, forget_term)

    def _roll_back(self, recurrent: np.ndarray, d_last_state: np.ndarray) -> None:
        """Backpropagate through time from the last state to each step's gates. Every derivative has a factor 1 - gate."""
        for weight_slice, buffer_slice in _GATE_SLICES:
            self._state_weights[buffer_slice] = recurrent[
                weight_slice, :, N_FEATURES:-1
            ].mT
        d_o, d_i, _, d_g, tmp, d_cell, d_state = self._scratch
        d_gates = self._scratch[:4]
        d_i_and_f = self._scratch[1:3]
        tmp_and_d_cell = self._scratch[4:6]
        d_state[...], d_cell[...] = d_last_state, 0
        for t, gates, o, i, f, g, g_and_cell, tanh_cell, saved_d_gates in reversed(
            self._backward_views
        ):
            d_state *= o
            np.multiply(np.multiply(d_state, tanh_cell, d_o), tanh_cell, tmp)
            d_cell += np.subtract(d_state, tmp, tmp)
            np.multiply(d_cell, i, tmp)
            d_cell *= f
            np.multiply(tmp_and_d_cell, g_and_cell, d_i_and_f)
            np.add(tmp, d_i, d_g)
            d_gates *= np.subtract(_ONE, gates, gates)
            saved_d_gates[...] = d_gates
            if t:
                # The activations are no longer needed, so reuse their buffers for each gate's term of the state gradient.
                np.matmul(d_gates, self._state_weights, gates)
                np.add(i, f, d_state)
                d_state += g
                d_state += o


class NetworkStack:
    """The networks currently in training, each with one row of ``weights`` and of Adam optimizer state."""

    def __init__(self, shape: StackShape, rate: float):
        self.shape = shape
        self.rate = rate
        self.trainees = []
        self.weights, self._momentum, self._variance = _aligned_zeros(
            3, 0, shape.n_weights
        )
        self._steps = np.zeros(0, np.int64)
        self._backpropagation = Backpropagation(shape, 0)
        self._change = _aligned_zeros(shape.n_weights)

    def reseat(self, is_running: np.ndarray, new_tasks: Sequence[TrainingTask]) -> None:
        """Keep the networks selected by ``is_running`` and append ``new_tasks`` with fresh optimizer state."""

        def copy_running_rows(rows: np.ndarray) -> np.ndarray:
            resized = _aligned_zero_rows(len(self.trainees), self.shape.n_weights)
            resized[:n_running] = rows[is_running]
            return resized

        self.trainees, n_running = [
            *compress(self.trainees, is_running),
            *new_tasks,
        ], int(is_running.sum())
        self.weights, self._momentum, self._variance = (
            copy_running_rows(self.weights),
            copy_running_rows(self._momentum),
            copy_running_rows(self._variance),
        )
        self._steps = np.pad(self._steps[is_running], (0, len(new_tasks)))
        for slot, task in enumerate(new_tasks, n_running):
            self.weights[slot] = task.start.weights
        if self._backpropagation.size != len(self.trainees):
            self._backpropagation = Backpropagation(self.shape, len(self.trainees))

    def run(self, stopping: EarlyStopping) -> np.ndarray:
        """Train until any network stops, and return a mask of those still running. Epochs are tracked per network."""
        is_running = np.ones(len(self.trainees), bool)
        while is_running.all():
            batches = [next(task.batches) for task in self.trainees]
            self._descend(self._backpropagation.gradients(self.weights, batches))
            for slot, task in enumerate(self.trainees):
                if batches[slot].ends_epoch:
                    network = Network(
                        self.weights[slot], self.shape.units, self.shape.dense_units
                    )
                    task.best = stopping.after_epoch(
                        task.best, network, task.validation.mse(network)
                    )
                    is_running[slot] = not stopping.is_due(task.best)
        return is_running

    def _descend(self, gradients: np.ndarray) -> None:
        """Apply one Adam step, overwriting ``gradients``. Runs row by row because only one row fits in the cache."""
        self._steps += 1
        rows = zip(
            self.weights,
            self._momentum,
            self._variance,
            gradients,
            self._steps.tolist(),
        )
        delta = self._change
        for weights, momentum, variance, gradient, step in rows:
            momentum += np.multiply(
                np.subtract(gradient, momentum, delta), 1 - MOMENTUM_DECAY, delta
            )
            grad_sq = np.square(gradient, gradient)
            variance += np.multiply(
                np.subtract(grad_sq, variance, grad_sq), 1 - VARIANCE_DECAY, grad_sq
            )
            step_size = (
                self.rate
                * (1 - VARIANCE_DECAY**step) ** 0.5
                / (1 - MOMENTUM_DECAY**step)
            )
            denominator = np.add(np.sqrt(variance, grad_sq), EPSILON, grad_sq)
            weights -= np.divide(
                np.multiply(momentum, step_size, delta), denominator, delta
            )


def train_stacked(
    tasks: Iterable[TrainingTask],
    shape: StackShape,
    rate: float,
    stopping: EarlyStopping,
    size: int = STACK_SIZE,
) -> list[BestCheckpoint]:
    """Train the tasks and return their best checkpoints in input order. Tasks are fetched lazily as slots free up."""
    stack = NetworkStack(shape, rate)
    pending = enumerate(tasks)
    is_running = np.zeros(0, bool)
    task_ids, results = [], {}
    while True:
        new_tasks = dict(islice(pending, size - int(is_running.sum())))
        task_ids = [*compress(task_ids, is_running), *new_tasks]
        if not task_ids:
            return [results[task_id] for task_id in range(len(results))]
        stack.reseat(is_running, list(new_tasks.values()))
        is_running = stack.run(stopping)
        results.update(zip(task_ids, (task.best for task in stack.trainees)))


def _aligned_zeros(*shape: int) -> np.ndarray:
    """Allocate a zeroed array aligned to a cache line, which numpy does not guarantee."""
    buffer = np.zeros(math.prod(shape) + _FLOATS_PER_CACHE_LINE, np.float32)
    start = -(buffer.ctypes.data // buffer.itemsize) % _FLOATS_PER_CACHE_LINE
    return buffer[start : start + math.prod(shape)].reshape(shape)


def _aligned_zero_rows(n_rows: int, length: int) -> np.ndarray:
    """Allocate a zeroed matrix with every row aligned to a cache line."""
    return _aligned_zeros(n_rows, length + -length % _FLOATS_PER_CACHE_LINE)[:, :length]
