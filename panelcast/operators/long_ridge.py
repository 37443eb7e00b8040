"""Distributed ridge regression for series of any length, whose windows may span any number of partitions.

Each task pre-aggregates its windows of a series into one small centred Gram matrix. Only these matrices are shuffled,
merged by series and solved. Models are joined back to the windows through :class:`OrderedGroups`, so a long series
does not skew that join either. Series are keyed by ``series_key``, and windows come from ``build_sliding_windows``.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_append, col, count, expr

from panelcast.functions.metrics import mse
from panelcast.kernels.linear import Moments
from panelcast.kernels.series import PackedSeries
from panelcast.operators.learners import TIE_TOLERANCE
from panelcast.operators.ordered import OrderedGroups
from panelcast.operators.series_tasks import map_series, unpack_series
from panelcast.schema import WINDOW

_MOMENTS_DDL = "series_key string, n bigint, centre array<double>, gram array<double>"
_MOMENTS_PER_BATCH = 256


def fit_value_scalers(df: DataFrame, value: str) -> DataFrame:
    """Compute ``n_values``, ``mean`` and ``scale`` (population standard deviation, or 1 if constant) per series."""
    is_constant = f"min({value}) = max({value})"
    return df.groupBy("series_key").agg(
        count(value).alias("n_values"),
        expr(f"if({is_constant}, min({value}), avg({value})) AS mean"),
        expr(
            f"if({is_constant}, 1, coalesce(nullif(stddev_pop({value}), 0), 1)) AS scale"
        ),
    )


def series_moments(windows: DataFrame) -> DataFrame:
    """Compute the :class:`Moments` of ``inputs`` and ``y`` per series, with the Gram matrix in row-major order.

    The input need not be sorted. Each task shuffles one matrix per run of consecutive rows from the same series.
    """

    def compute_partials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, Moments]]:
        for batch in filter(len, batches):
            key_runs = pc.run_end_encode(batch["series_key"])
            values = batch["row"].flatten().to_numpy()
            run_matrices = np.split(
                values.reshape(len(batch), -1), key_runs.run_ends.to_numpy()[:-1]
            )
            yield from zip(key_runs.values.to_pylist(), map(Moments.of, run_matrices))

    def read_partials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, Moments]]:
        return (
            (part.row["series_key"], _extract_moments(part))
            for batch in batches
            for part in unpack_series(batch)
        )

    input_df = windows.select(
        "series_key", array_append("inputs", col("y")).alias("row")
    )
    partial_df = input_df.mapInArrow(
        lambda batches: _merge_consecutive_moments(compute_partials(batches)),
        _MOMENTS_DDL,
    )
    sorted_df = partial_df.repartition("series_key").sortWithinPartitions(
        "series_key", "centre"
    )
    return sorted_df.mapInArrow(
        lambda batches: _merge_consecutive_moments(read_partials(batches)), _MOMENTS_DDL
    )


def fit_ridge_candidates(
    moments_df: DataFrame, scalers_df: DataFrame, penalties: Sequence[float]
) -> DataFrame:
    """Fit one ridge model per series and penalty.

    Returns each series' scaler, ``n_fit`` and ``candidates``, an array of ``(penalty, intercept, coefs)`` structs.
    """

    def solve(series: PackedSeries) -> dict:
        models = (
            _extract_moments(series)
            .standardised(series.row["mean"], series.row["scale"])
            .ridge_fits(penalties)
        )
        return {
            "candidates": [
                {"penalty": penalty, **model.columns()}
                for penalty, model in zip(penalties, models)
            ]
        }

    schema = "candidates array<struct<penalty double, intercept double, coefs array<double>>>"
    fit_df = map_series(
        moments_df.join(scalers_df, "series_key"),
        solve,
        ["series_key", "n", "mean", "scale"],
        schema,
    )
    return fit_df.withColumnRenamed("n", "n_fit")


def select_best_penalties(
    validation_df: DataFrame,
    candidates: DataFrame,
    n_penalties: int,
    groups: OrderedGroups,
) -> DataFrame:
    """Select each series' candidate with the lowest ``val_mse`` on ``validation_df``, or the largest tied penalty."""
    prediction_cols = {
        f"yhat_{i}": prediction(model=f"candidates[{i}].") for i in range(n_penalties)
    }
    errors_df = (
        groups.look_up(validation_df, candidates)
        .withColumns(prediction_cols)
        .groupBy("series_key")
        .agg(array(*map(mse, prediction_cols)).alias("val_mse"))
    )
    tie_threshold = f"array_min(val_mse) + {TIE_TOLERANCE} * (1 + array_min(val_mse))"
    best_expr = f"array_max(filter(arrays_zip(candidates, val_mse), tried -> tried.val_mse <= {tie_threshold}))"
    best_df = candidates.join(errors_df, "series_key").withColumn(
        "best", expr(best_expr)
    )
    return best_df.select(
        "series_key", "n_fit", "mean", "scale", "best.val_mse", "best.candidates.*"
    )


def prediction(inputs: str = "inputs", model: str = "") -> Column:
    """Return the linear prediction for a window of unscaled values, standardised with the row's scaler.

    ``model`` is an optional prefix for the ``intercept`` and ``coefs`` columns, such as a struct path.
    """
    terms = (
        f"{model}coefs[{i}] * (({inputs}[{i}] - mean) / scale)" for i in range(WINDOW)
    )
    return expr(f"{model}intercept + ({' + '.join(terms)})")


def _extract_moments(series: PackedSeries) -> Moments:
    centre = series.row["centre"]
    return Moments(series.row["n"], centre, series.row["gram"].reshape(len(centre), -1))


def _merge_consecutive_moments(
    partials: Iterable[tuple[str, Moments]],
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive moments with the same series key, streaming so that each merge holds at most two in memory."""
    totals = (
        (key, reduce(Moments.merged, map(itemgetter(1), run)))
        for key, run in groupby(partials, itemgetter(0))
    )
    rows = (
        {"series_key": key, "n": n, "centre": centre, "gram": gram.ravel()}
        for key, (n, centre, gram) in totals
    )
    while batch_rows := list(islice(rows, _MOMENTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows)
