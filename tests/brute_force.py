"""Naive reference implementations of the forecasting logic in Python and NumPy, independent of the library's own."""

import calendar
import math
from collections import defaultdict
from datetime import date
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
from panelcast.sql_twins import load_equivalent_sql
from tests.compare import run_duckdb


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_equivalent_sql(data_dir: str, name: str) -> list[dict]:
    return run_duckdb(data_dir, load_equivalent_sql(name)).to_pylist()


def next_month_end(day: date) -> date:
    year = day.year + day.month // 12
    month = day.month % 12 + 1
    return date(year, month, calendar.monthrange(year, month)[1])


class Sequence(NamedTuple):
    day: date
    y: float
    window: np.ndarray
    window_y: list[float]


class History:
    """The panel rows, complete feature rows, scaling and train/validation/test sequences of one series."""

    def __init__(self, rows: list[dict], fit_fraction: float = 0.85):
        self.rows = sorted(rows, key=lambda row: row["obs_date"])
        co2 = [row["co2_per_capita"] for row in self.rows]
        self.days, self.y, features = [], [], []
        for i, row in enumerate(self.rows):
            values = [row["gdp_per_capita"], row["temp_avg"], row["renewable_share"]]
            values += [co2[i - lag] if i >= lag else None for lag in (1, 3, 6, 12)]
            if None not in values and co2[i] is not None:
                self.days.append(row["obs_date"])
                self.y.append(co2[i])
                features.append(values)
        self.features = np.array(features).reshape(-1, 7)
        self.sequences = [
            Sequence(
                self.days[i], self.y[i], self.features[i - 12 : i], self.y[i - 12 : i]
            )
            for i in range(12, len(self.y))
        ]
        n_train = math.floor(0.8 * len(self.sequences))
        n_fit = math.floor(fit_fraction * n_train)
        self.train, self.test = self.sequences[:n_train], self.sequences[n_train:]
        self.fit, self.validation = self.train[:n_fit], self.train[n_fit:]

    def design(self, windows: list[np.ndarray]) -> np.ndarray:
        """Build the design matrix: an intercept column followed by the 84 standardised values of each window."""
        is_constant = np.ptp(self.features, axis=0) == 0
        mean = self.features.mean(axis=0)
        std = np.where(is_constant, np.inf, self.features.std(axis=0))
        return np.array([[1, *((window - mean) / std).ravel()] for window in windows])

    def xy(self, sequences: list[Sequence]) -> tuple[np.ndarray, np.ndarray]:
        return self.design([sequence.window for sequence in sequences]), np.array(
            [sequence.y for sequence in sequences]
        )

    def errors(self, weights: np.ndarray, sequences: list[Sequence]) -> np.ndarray:
        x, y = self.xy(sequences)
        return y - x @ weights


def build_histories(
    panel: list[dict], fit_fraction: float = 0.85
) -> dict[str, History]:
    rows_by_series = defaultdict(list)
    for row in panel:
        rows_by_series[row["series_key"]].append(row)
    return {key: History(rows, fit_fraction) for key, rows in rows_by_series.items()}


@cache
def histories(data_dir: str) -> dict[str, History]:
    return build_histories(run_equivalent_sql(data_dir, "panel"))


def mse(errors) -> float:
    return float(np.mean(np.square(errors)))


def summary(y, yhat) -> tuple:
    y, errors = np.array(y), np.array(y) - np.array(yhat)
    return (
        len(y),
        np.abs(errors).mean(),
        math.sqrt(mse(errors)),
        100 * np.abs(errors / (y + 1e-9)).mean(),
    )


class RidgeFit(NamedTuple):
    history: History
    penalty: float
    val_mse: float
    weights: np.ndarray


def ridge_weights(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Solve ridge as ordinary least squares with one extra row per penalised weight. The intercept is unpenalised."""
    penalty_rows = penalty**0.5 * np.eye(x.shape[1])[1:]
    return np.linalg.lstsq(
        np.vstack([x, penalty_rows]), np.r_[y, np.zeros(len(penalty_rows))]
    )[0]


def fit_best_ridge(history: History) -> RidgeFit:
    x, y = history.xy(history.fit)
    fits = []
    for penalty in (100.0, 10.0, 1.0, 0.1):
        weights = ridge_weights(x, y, penalty)
        fits.append(
            RidgeFit(
                history,
                penalty,
                mse(history.errors(weights, history.validation)),
                weights,
            )
        )
    return next(
        fit
        for fit in fits
        if fit.val_mse <= min(other.val_mse for other in fits) + 1e-9
    )


@cache
def ridge_fits(data_dir: str) -> dict[str, RidgeFit]:
    return {
        key: fit_best_ridge(history)
        for key, history in histories(data_dir).items()
        if history.fit
    }


class SavedNetwork:
    """A saved LSTM model and its scaler, with the forward pass written out gate by gate."""

    def __init__(self, model: dict, scaler: dict):
        self.model_id = model["model_id"]
        self.out_b = model["out_b"]
        self.w = {
            name: np.array(value)
            for name, value in model.items()
            if isinstance(value, list)
        }
        self.means = np.array(scaler["means"])
        self.scales = np.array(scaler["scales"])

    def __call__(self, window: np.ndarray):
        """Return the prediction for a single window, or for each window in a batch."""
        w, units = self.w, len(self.w["gate_b"]) // 4
        h = c = np.zeros(units)
        for x in np.moveaxis((window - self.means) / self.scales, -2, 0):
            preactivations = (
                x @ w["input_w"].reshape(7, -1)
                + h @ w["state_w"].reshape(units, -1)
                + w["gate_b"]
            )
            i, f, g, o = np.split(preactivations, 4, axis=-1)
            c = _sigmoid(f) * c + _sigmoid(i) * np.tanh(g)
            h = _sigmoid(o) * np.tanh(c)
        return (
            np.maximum(0, h @ w["dense_w"].reshape(units, -1) + w["dense_b"])
            @ w["out_w"]
            + self.out_b
        )

    def rmse(self, sequences: list[Sequence]) -> float:
        yhat = self(np.array([sequence.window for sequence in sequences]))
        return math.sqrt(mse([sequence.y for sequence in sequences] - yhat))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(z, -700)))


@cache
def saved_networks(data_dir: str) -> dict[str, SavedNetwork]:
    models = {row["model_id"]: row for row in table(data_dir, "saved_models")}
    scalers = {row["scaler_id"]: row for row in table(data_dir, "saved_scalers")}
    return {
        pair["series_key"]: SavedNetwork(
            models[pair["model_id"]], scalers[pair["scaler_id"]]
        )
        for pair in run_equivalent_sql(data_dir, "resolve_saved_models")
        if pair["status"] == "ok"
    }


def load_histories_with_networks(
    data_dir: str, min_complete_rows: int
) -> list[tuple[str, History, SavedNetwork]]:
    networks = saved_networks(data_dir)
    return [
        (key, history, networks[key])
        for key, history in histories(data_dir).items()
        if key in networks and len(history.y) >= min_complete_rows
    ]


def expected_refresh_results(first_dir: str, second_dir: str) -> list[tuple]:
    """Return each series' expected status and metrics after scoring ``first_dir`` and then ``second_dir``."""

    def score_networks(data_dir: str) -> dict[str, tuple]:
        ids = {
            row["series_key"]: (row["model_id"], row["scaler_id"])
            for row in run_equivalent_sql(data_dir, "resolve_saved_models")
        }
        return {
            key: (
                history.rows,
                *ids[key],
                *summary(*zip(*((s.y, network(s.window)) for s in history.test))),
            )
            for key, history, network in load_histories_with_networks(data_dir, 13)
        }

    before = score_networks(first_dir)
    after = score_networks(second_dir)
    null_result = (None,) * 7
    rows = []
    for key in before | after:
        old = before.get(key, null_result)
        new = after.get(key, null_result)
        status_if_in_both = "kept" if old[:3] == new[:3] else "redone"
        rows.append(
            (
                key,
                (
                    "new"
                    if key not in before
                    else status_if_in_both if key in after else "withdrawn"
                ),
                old[5],
                *new[1:],
            )
        )
    return rows
