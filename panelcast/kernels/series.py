"""In-memory representation of a single series within a Spark task."""

import zlib
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from panelcast.kernels.linear import LinearModel
from panelcast.kernels.recurrent import Network
from panelcast.schema import FEATURES, WINDOW

Model = LinearModel | Network


class Sequences(NamedTuple):
    """Windows of scaled feature rows, each paired with its next-step target."""

    windows: np.ndarray
    y: np.ndarray

    def mse(self, model: Model) -> float:
        """Compute a model's mean squared error on these sequences."""
        errors = model.predict(self.windows) - self.y
        return float(errors @ errors) / len(errors)

    def in_single_precision(self) -> "Sequences":
        """Return the sequences with float32 windows, on which a network runs twice as fast."""
        return Sequences(self.windows.astype(np.float32), self.y)


class Scaler(NamedTuple):
    """Per-feature mean and population standard deviation. A constant feature gets scale 1 and standardises to 0."""

    means: np.ndarray
    scales: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray) -> "Scaler":
        """Fit the scaler on offsets from the first row, so that constant features give exact results."""
        # Dividing by a power of two is lossless and prevents overflow when squaring very large values.
        magnitude = np.ldexp(0.5, np.frexp(np.abs(features).max(axis=0))[1])
        offsets = features / magnitude - features[0] / magnitude
        stddevs = offsets.std(axis=0) * magnitude
        return cls(
            features[0] + offsets.mean(axis=0) * magnitude,
            np.where(stddevs > 0, stddevs, 1.0),
        )


class PackedSeries:
    """View over a series packed into one row. Row selection and split sizes are computed upstream in Spark."""

    def __init__(self, row: Mapping):
        self.row = row

    @property
    def features(self) -> np.ndarray:
        """The unscaled feature rows, oldest first."""
        return self.row["features"].reshape(-1, len(FEATURES))

    @property
    def scaler(self) -> Scaler:
        """The saved scaler if the row has one, otherwise a scaler fitted on the first ``n_scaler_rows`` rows."""
        if "means" not in self.row:
            self.row = {
                **self.row,
                **Scaler.fit(self.features[: self.row["n_scaler_rows"]])._asdict(),
            }
        return Scaler(self.row["means"], self.row["scales"])

    def scale(self, features: np.ndarray) -> np.ndarray:
        """Standardise feature rows or windows with the series' scaler."""
        means, scales = self.scaler
        return (features - means) / scales

    def sequences(self, start: int, stop: int) -> Sequences:
        """Return the sequences with zero-based indices in ``[start, stop)``."""
        indices = np.arange(start, stop)[:, None] + np.arange(WINDOW)
        return Sequences(
            self.scale(self.features)[indices],
            self.row["targets"][start + WINDOW : stop + WINDOW],
        )

    def fit_part(self) -> Sequences:
        """Return the sequences used to fit a model."""
        return self.sequences(0, self.row["n_fit"])

    def validation_part(self) -> Sequences:
        """Return the validation split: the tail of the training sequences, used only for model selection."""
        return self.sequences(self.row["n_fit"], self.row["n_train"])

    def test_part(self) -> Sequences:
        """Return the holdout test split."""
        return self.sequences(self.row["n_train"], self.row["n_sequences"])

    def saved_model(self) -> Model:
        """Load the saved model that was joined to the row."""
        if self.row["coefs"] is not None:
            return LinearModel(self.row["intercept"], self.row["coefs"])
        return Network.from_columns(self.row)

    def rng(self) -> np.random.Generator:
        """Return a random generator seeded only by the series key, so that a retried task trains the same model."""
        return np.random.default_rng(zlib.crc32(self.row["series_key"].encode()))
