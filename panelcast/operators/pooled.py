"""A pooled linear model shared by all series.

Each series is standardised on its own training rows, with the target reusing the scaling of its first lag, so one
set of weights fits series of any magnitude. Tasks aggregate the normal equations, and only that fixed-size system
is solved on the driver.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.kernels.linear import LinearModel
from panelcast.kernels.series import PackedSeries
from panelcast.operators.series_tasks import map_series, sum_over_series
from panelcast.schema import FEATURES, N_INPUTS, SCALER_DDL

# Clip z-scores to this many standard deviations so that a single reading in the wrong units cannot dominate the fit.
Z_LIMIT = 6.0
PENALTY_PER_SEQUENCE = 0.001

_LAG_1_INDEX = FEATURES.index("co2_lag_1")


def _clip_z_scores(z: np.ndarray) -> np.ndarray:
    return np.fmax(np.fmin(z, Z_LIMIT), -Z_LIMIT)


def fit_pooled(packed: DataFrame) -> LinearModel:
    """Fit a ridge regression on the training sequences of all series."""

    def compute_gram_matrix(series: PackedSeries) -> np.ndarray:
        windows, y = series.sequences(0, series.row["n_train"])
        y_scaled = (y - series.scaler.means[_LAG_1_INDEX]) / series.scaler.scales[
            _LAG_1_INDEX
        ]
        augmented = _clip_z_scores(
            np.column_stack([np.ones(len(y)), windows.reshape(len(y), -1), y_scaled])
        )
        return augmented.T @ augmented

    gram = sum_over_series(
        packed.filter("n_train > 0"), compute_gram_matrix, (N_INPUTS + 2, N_INPUTS + 2)
    )
    penalty = 1 + PENALTY_PER_SEQUENCE * gram[0, 0]
    weights = np.linalg.solve(
        gram[:-1, :-1] + penalty * np.eye(N_INPUTS + 1), gram[:-1, -1]
    )
    return LinearModel(float(weights[0]), weights[1:])


def score_pooled(packed: DataFrame, model: LinearModel) -> DataFrame:
    """Return the scaler and hold-out predictions (``yhat``, in tons) for each series with at least one sequence."""

    def score_series(series: PackedSeries) -> dict:
        means, scales = series.scaler
        yhat_scaled = model.predict(_clip_z_scores(series.test_part().windows))
        return {
            "means": means,
            "scales": scales,
            "yhat": means[_LAG_1_INDEX] + scales[_LAG_1_INDEX] * yhat_scaled,
        }

    keep_cols = ["series_key", "n_test", "dates", "targets"]
    return map_series(
        packed.filter("n_test > 0"),
        score_series,
        keep_cols,
        f"{SCALER_DDL}, yhat array<double>",
    )


def pooled_model_to_df(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Convert the pooled model to a single-row DataFrame."""
    values = {**model.columns(), "z_limit": Z_LIMIT}
    return spark.range(1, numPartitions=1).select(
        [lit(value).alias(name) for name, value in values.items()]
    )
