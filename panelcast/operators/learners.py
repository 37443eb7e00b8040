"""Per-series learners, and the operators that train all series in a single job.

Every learner receives the same scaled windows, trains on the fit split, and selects its penalty or best epoch on the
validation split that follows it. The test split is never used for training or model selection.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from panelcast.kernels.linear import iter_gradient_descent_epochs, ridge_fits
from panelcast.kernels.recurrent import Network
from panelcast.kernels.series import PackedSeries
from panelcast.kernels.stacks import (
    STACK_SIZE,
    StackShape,
    TrainingTask,
    padded_width,
    shuffled_batches,
    train_stacked,
)
from panelcast.kernels.stopping import BestCheckpoint, EarlyStopping
from panelcast.operators.panel import series_hash
from panelcast.operators.saved import join_saved_pairs
from panelcast.operators.series_tasks import ScalerScope, map_batches, pack_series
from panelcast.schema import (
    LINEAR_DDL,
    NETWORK_DDL,
    SCALER_DDL,
    VALIDATION_PERCENT,
    WINDOW,
)
from panelcast.session import repartition_across_cores

# Validation errors within this tolerance are treated as tied.
TIE_TOLERANCE = 1e-9

# Training time varies between networks, so schedule several tasks per core to avoid stragglers.
# Fewer are used when there are too few series to fill one stack per task.
NETWORK_TASKS_PER_CORE = 4

COUNT_COLUMNS = ("n_rows", "n_complete", "n_sequences", "n_train", "n_fit", "n_test")


class _SequentialFitMixin:
    def fit_all(self, batch: Sequence[PackedSeries]) -> list[dict]:
        """Call ``fit`` on each series and return the results in order."""
        return list(map(self.fit, batch))


@dataclass(frozen=True)
class Ridge(_SequentialFitMixin):
    """Ridge regression on the full window. Ties in validation error go to the largest penalty."""

    penalties: tuple[float, ...] = (0.1, 1.0, 10.0, 100.0)
    validation_percent: int = VALIDATION_PERCENT
    is_costly: ClassVar[bool] = False

    def fit(self, series: PackedSeries) -> dict:
        """Fit one model per penalty and return the best ``model`` with its ``penalty`` and ``val_mse``."""
        models = ridge_fits(*series.fit_part(), self.penalties)
        val_data = series.validation_part()
        errors = [val_data.mse(model) for model in models]
        best_idx = max(
            range(len(models)),
            key=lambda i: (errors[i] <= min(errors) + TIE_TOLERANCE, self.penalties[i]),
        )
        return {
            "model": models[best_idx],
            "penalty": self.penalties[best_idx],
            "val_mse": errors[best_idx],
        }


@dataclass(frozen=True)
class GradientDescentLearner(_SequentialFitMixin):
    """A linear model trained with full-batch gradient descent and early stopping. Training is deterministic."""

    rate: float = 0.01
    stopping: EarlyStopping = EarlyStopping(
        patience=8, max_epochs=80, min_gain=TIE_TOLERANCE
    )
    validation_percent: int = VALIDATION_PERCENT
    is_costly: ClassVar[bool] = False

    def fit(self, series: PackedSeries) -> dict:
        """Return the best epoch's ``model`` and ``val_mse``, along with ``best_epoch`` and ``epochs_run``."""
        epochs = iter_gradient_descent_epochs(*series.fit_part(), self.rate)
        return self.stopping.best_of(epochs, series.validation_part().mse)._asdict()


@dataclass(frozen=True)
class LSTMLearner:
    """An LSTM network, centred on the fit targets and then trained with Adam."""

    units: int = 64
    dropout: float = 0.2
    dense_units: int = 32
    batch_size: int = 16
    rate: float = 0.001
    stopping: EarlyStopping = EarlyStopping(patience=10, max_epochs=80)
    validation_percent: int = 20
    is_costly: ClassVar[bool] = True

    def fit_all(
        self,
        batch: Sequence[PackedSeries],
        warm_starts: Sequence[Network] | None = None,
    ) -> list[dict]:
        """Train one network per series, either from scratch or from ``warm_starts``.

        A warm-start network is returned unchanged unless an epoch improves on its validation loss. Networks with
        the same shape are trained together in a stack, but each series' result is independent of the others.
        """
        warm_starts, indices_by_shape, results = (
            warm_starts or [None] * len(batch),
            defaultdict(list),
            {},
        )
        for i, (series, warm_start) in enumerate(zip(batch, warm_starts)):
            architecture = warm_start or self
            width = padded_width(series.row["n_fit"], self.batch_size)
            indices_by_shape[
                StackShape(architecture.units, architecture.dense_units, width)
            ].append(i)
        for shape, indices in indices_by_shape.items():
            tasks = (self._trainee(batch[i], warm_starts[i]) for i in indices)
            results.update(
                zip(indices, train_stacked(tasks, shape, self.rate, self.stopping))
            )
        return [
            self._confirmed(results[i], series, warm_starts[i])._asdict()
            for i, series in enumerate(batch)
        ]

    def _trainee(
        self, series: PackedSeries, warm_start: Network | None
    ) -> TrainingTask:
        fit_data = series.fit_part().in_single_precision()
        val_data = series.validation_part().in_single_precision()
        rng = series.rng()
        baseline = warm_start and BestCheckpoint(
            warm_start, val_data.mse(warm_start), 0, 0
        )
        network = (
            warm_start or Network.untrained(self.units, self.dense_units, rng)
        ).centred(*fit_data)
        batches = shuffled_batches(
            fit_data, rng, self.batch_size, network.units, self.dropout
        )
        return TrainingTask(network, batches, val_data, baseline)

    @staticmethod
    def _confirmed(
        best: BestCheckpoint, series: PackedSeries, warm_start: Network | None
    ) -> BestCheckpoint:
        """Re-evaluate the best checkpoint in double precision, reverting to ``warm_start`` if it is no better.

        During training, epochs are compared in single precision only.
        """
        val_data = series.validation_part()
        best = best._replace(val_mse=val_data.mse(best.model))
        if warm_start and not best.val_mse < (baseline_mse := val_data.mse(warm_start)):
            return BestCheckpoint(warm_start, baseline_mse, 0, best.epochs_run)
        return best


Learner = Ridge | GradientDescentLearner | LSTMLearner

# Learners available to the batch training job, keyed by name.
LEARNERS = {
    "ridge": Ridge(),
    "descent": GradientDescentLearner(),
    "recurrent": LSTMLearner(
        stopping=EarlyStopping(patience=8), validation_percent=VALIDATION_PERCENT
    ),
}

# Fine-tuning a saved network needs a few large updates rather than many small ones.
FINE_TUNE_LEARNER = LSTMLearner(
    dropout=0.0, batch_size=256, rate=0.06, stopping=EarlyStopping(patience=8)
)


def training_fingerprint(learner: Learner) -> Column:
    """Return an aggregate hash of a series' dates and measures combined with the learner's configuration."""
    return xxhash64(series_hash(), lit(repr(learner))).alias("fingerprint")


def fit_series(
    packed_df: DataFrame,
    learner: Learner,
    keep: Sequence[str] = (),
    n_to_fit: int | None = None,
) -> DataFrame:
    """Fit a model for every packed series whose ``status`` is ``ok``; other series pass through without a model.

    The result contains the counts, scaler and model, the selected ``penalty`` (or ``best_epoch`` and ``epochs_run``),
    ``val_mse``, ``yhat`` for the validation and test sequences, and next month's ``forecast``. A series with
    non-finite results gets the status ``diverged`` and no model. ``n_to_fit`` is an optional estimate of the number
    of series to fit, used only to choose the partition count.
    """

    def fit_batch(batch: list[PackedSeries]) -> list[dict]:
        trainable = [series for series in batch if series.row["status"] == "ok"]
        results = map(build_output_row, trainable, learner.fit_all(trainable))
        return [
            (
                next(results)
                if (status := series.row["status"]) == "ok"
                else {"status": status}
            )
            for series in batch
        ]

    def build_output_row(series: PackedSeries, fit_result: dict) -> dict:
        model = fit_result.pop("model")
        eval_data = series.sequences(series.row["n_fit"], series.row["n_sequences"])
        forecast = model.predict(series.scale(series.features[None, -WINDOW:]))[0]
        predictions = {"yhat": model.predict(eval_data.windows), "forecast": forecast}
        numeric_fields = {**series.scaler._asdict(), **model.columns(), **predictions}
        if not all(np.isfinite(values).all() for values in numeric_fields.values()):
            return {"status": "diverged"}
        return {"status": "ok", **fit_result, **numeric_fields}

    return map_batches(
        (
            _repartition_for_training(packed_df, n_to_fit)
            if learner.is_costly
            else packed_df
        ),
        fit_batch,
        keep=["series_key", *COUNT_COLUMNS, "dates", "targets", *keep],
        returns=f"""status string, {SCALER_DDL}, {NETWORK_DDL}, {LINEAR_DDL}, penalty double, best_epoch int,
            epochs_run int, val_mse double, yhat array<double>, forecast double""",
    )


def train(
    lagged_df: DataFrame, learner: Learner, scaler_scope: ScalerScope = "all"
) -> DataFrame:
    """Scale, split and fit every series of a lagged panel; see :func:`fit_series` for the output columns."""
    return fit_series(
        pack_series(lagged_df, learner.validation_percent, scaler_scope), learner
    )


def fine_tune_networks(
    packed_df: DataFrame, models_df: DataFrame, learner: LSTMLearner = FINE_TUNE_LEARNER
) -> DataFrame:
    """Fine-tune each saved network with its saved scaler, keeping its weights unless validation loss improves."""

    def fine_tune_batch(batch: list[PackedSeries]) -> list[dict]:
        saved_models = [series.saved_model() for series in batch]
        return list(
            map(
                build_output_row,
                batch,
                saved_models,
                learner.fit_all(batch, saved_models),
            )
        )

    def build_output_row(
        series: PackedSeries, saved_model: Network, fit_result: dict
    ) -> dict:
        return {
            **fit_result["model"].columns(),
            "val_rmse_before": series.validation_part().mse(saved_model) ** 0.5,
            "epochs_run": fit_result["epochs_run"],
            "val_rmse_after": fit_result["val_mse"] ** 0.5,
        }

    paired_df = join_saved_pairs(
        packed_df.filter("n_fit > 0"), models_df.filter("coefs IS NULL")
    )
    return map_batches(
        _repartition_for_training(paired_df),
        fine_tune_batch,
        keep=["series_key", "model_id", "folder"],
        returns=f"val_rmse_before double, epochs_run int, val_rmse_after double, {NETWORK_DDL}",
    )


def _repartition_for_training(
    packed_df: DataFrame, n_to_fit: int | None = None
) -> DataFrame:
    n_slots = STACK_SIZE * packed_df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = (
        NETWORK_TASKS_PER_CORE
        if n_to_fit is None
        else min(n_to_fit // n_slots, NETWORK_TASKS_PER_CORE)
    )
    return repartition_across_cores(packed_df, tasks_per_core=max(tasks_per_core, 1))
