"""Recurrent forecasting model: an LSTM layer, a dense ReLU layer and a single output."""

from collections.abc import Mapping

import numpy as np

from panelcast.schema import FEATURES, NETWORK_ARRAYS

N_FEATURES = len(FEATURES)
PREDICT_BATCH_SIZE = 512


class Network:
    """LSTM network with all weights in one flat float32 vector, in storage column order.

    This layout puts each layer's bias in the row below its weights, so a layer is a single matrix product with its
    inputs augmented by a constant 1. Computation uses the dtype of the input windows.
    """

    def __init__(self, weights: np.ndarray, units: int, dense_units: int):
        self.weights = weights.astype(np.float32)
        self.units = units
        self.dense_units = dense_units
        recurrent_end = (N_FEATURES + units + 1) * 4 * units
        self._recurrent = self.weights[:recurrent_end].reshape(-1, 4 * units)
        self._dense = self.weights[recurrent_end : -dense_units - 1].reshape(
            -1, dense_units
        )
        self._output = self.weights[-dense_units - 1 :]

    @classmethod
    def from_columns(cls, row: Mapping) -> "Network":
        """Load a network from a stored row, inferring the layer sizes from the bias lengths."""
        weights = np.concatenate(
            [*(row[name] for name in NETWORK_ARRAYS), [row["out_b"]]]
        )
        return cls(weights, len(row["gate_b"]) // 4, len(row["dense_b"]))

    @classmethod
    def untrained(
        cls, units: int, dense_units: int, rng: np.random.Generator
    ) -> "Network":
        """Initialise a network with Glorot-uniform weights, orthogonal recurrent weights and forget gate bias 1."""

        def glorot_uniform(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.uniform(-1, 1, fan_in * fan_out) * np.sqrt(
                6 / (fan_in + fan_out)
            )

        columns = {
            "input_w": glorot_uniform(N_FEATURES, 4 * units),
            "state_w": np.linalg.qr(rng.standard_normal((4 * units, units)))[
                0
            ].T.ravel(),
            "gate_b": np.repeat([0, 1, 0, 0], units),
            "dense_w": glorot_uniform(units, dense_units),
            "dense_b": np.zeros(dense_units),
            "out_w": glorot_uniform(dense_units, 1),
            "out_b": 0.0,
        }
        return cls.from_columns(columns)

    def columns(self) -> dict:
        """Return the weights keyed by storage column name, with matrices flattened in row-major order."""
        u, d = self.units, self.dense_units
        *arrays, out_b = np.split(
            self.weights, np.cumsum([N_FEATURES * 4 * u, u * 4 * u, 4 * u, u * d, d, d])
        )
        return {**dict(zip(NETWORK_ARRAYS, arrays)), "out_b": out_b[0]}

    def copy(self) -> "Network":
        """Return a deep copy of the network."""
        return Network(self.weights, self.units, self.dense_units)

    def centred(self, windows: np.ndarray, y: np.ndarray) -> "Network":
        """Return a copy with the output bias set for zero mean residual, which gradient descent is slow to reach."""
        network = self.copy()
        network.weights[-1] += np.mean(y - self.predict(windows))
        return network

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return one prediction per window of scaled feature rows, ordered oldest row first."""
        outputs = []
        for start in range(0, len(windows), PREDICT_BATCH_SIZE):
            hidden_state = self._last_state(windows[start : start + PREDICT_BATCH_SIZE])
            outputs.append(
                self._output[:-1] @ np.maximum(self._dense.T @ hidden_state, 0)
                + self._output[-1]
            )
        return np.concatenate(outputs)

    def _last_state(self, windows: np.ndarray) -> np.ndarray:
        """Return the final hidden state with a row of ones appended for the bias, one column per window."""
        n = len(windows)
        u = self.units
        dtype = windows.dtype
        inputs = np.ones((N_FEATURES + u + 1, n), dtype)
        gates = np.empty((4 * u, n), dtype)
        cell = 0
        inputs[N_FEATURES:-1] = 0
        # sigmoid(z) = tanh(z / 2) / 2 + 1 / 2, so a single tanh call computes all four gates without overflow.
        gate_scale = np.array([0.5, 0.5, 1, 0.5], dtype).repeat(u * n).reshape(4 * u, n)
        weights = np.multiply(self._recurrent.T, gate_scale[:, :1], order="C")
        gate_offset = 1 - gate_scale
        i, f, g, o = gates.reshape(4, u, n)
        for features in windows.transpose(1, 2, 0):
            inputs[:N_FEATURES] = features
            np.tanh(weights.dot(inputs), out=gates)
            gates *= gate_scale
            gates += gate_offset
            cell = f * cell + i * g
            np.multiply(o, np.tanh(cell), out=inputs[N_FEATURES:-1])
        return inputs[N_FEATURES:]
