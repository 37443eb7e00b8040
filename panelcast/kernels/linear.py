"""Linear forecasting models over flattened feature windows."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


def _flatten_windows(windows: np.ndarray) -> np.ndarray:
    return windows.reshape(len(windows), -1)


class LinearModel(NamedTuple):
    """Linear model: ``intercept`` plus the dot product of ``coefs`` and the flattened window, oldest row first."""

    intercept: float
    coefs: np.ndarray

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return one prediction per window of scaled feature rows."""
        return self.intercept + _flatten_windows(windows) @ self.coefs

    def columns(self) -> dict:
        """Return the model parameters keyed by storage column name."""
        return self._asdict()


class Moments(NamedTuple):
    """Sufficient statistics for least squares over ``n`` rows, each holding the inputs followed by the target.

    The Gram matrix is centred on the column means (``centre``) to avoid precision loss for values far from zero.
    """

    n: int
    centre: np.ndarray
    gram: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "Moments":
        """Compute the moments of the given rows."""
        centre = rows.mean(axis=0)
        centred_rows = rows - centre
        return cls(len(rows), centre, centred_rows.T @ centred_rows)

    def merged(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.centre - self.centre
        correction = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n, self.centre + delta * (other.n / n), self.gram + other.gram + correction
        )

    def standardised(self, mean: float, scale: float) -> "Moments":
        """Return the moments with the inputs standardised by ``mean`` and ``scale`` and the target left unscaled."""
        is_input = np.arange(len(self.centre)) < len(self.centre) - 1
        scales = np.where(is_input, scale, 1.0)
        return Moments(
            self.n,
            (self.centre - mean * is_input) / scales,
            self.gram / scales / scales[:, None],
        )

    def ridge_fits(self, penalties: Sequence[float]) -> list[LinearModel]:
        """Fit one ridge regression per L2 penalty. The intercept is not penalised."""
        xtx = self.gram[:-1, :-1]
        xty = self.gram[:-1, -1]
        identity = np.eye(len(self.centre) - 1)
        solutions = (
            np.linalg.solve(xtx + penalty * identity, xty) for penalty in penalties
        )
        return [
            LinearModel(self.centre[-1] - self.centre[:-1] @ coefs, coefs)
            for coefs in solutions
        ]


def ridge_fits(
    windows: np.ndarray, y: np.ndarray, penalties: Sequence[float]
) -> list[LinearModel]:
    """Run :meth:`Moments.ridge_fits` on windows held in memory by a single task."""
    return Moments.of(np.column_stack((_flatten_windows(windows), y))).ridge_fits(
        penalties
    )


def iter_gradient_descent_epochs(
    windows: np.ndarray, y: np.ndarray, learning_rate: float
) -> Iterator[LinearModel]:
    """Yield the model after each full-batch gradient descent step on the MSE, starting from the mean of ``y``."""
    x = _flatten_windows(windows)
    model = LinearModel(y.mean(), np.zeros(x.shape[1]))
    while True:
        scaled_errors = (model.predict(x) - y) * (2 * learning_rate / len(y))
        model = LinearModel(
            model.intercept - scaled_errors.sum(), model.coefs - scaled_errors @ x
        )
        yield model
