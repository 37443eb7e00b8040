"""Run NumPy code per series: Spark packs each series into one row, and tasks process those rows in Arrow batches.

Each series is serialised to Python once. Its sliding windows, which are twelve times larger, are only built inside
the task. The size of a packed row is bounded because a panel series has at most one row per day.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyarrow.types import is_list, is_struct, is_temporal
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, arrays_zip, expr, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.functions.months import add_months_to_month_end
from panelcast.kernels.series import PackedSeries
from panelcast.operators.features import (
    IS_COMPLETE,
    row_count_aggregates,
    with_training_status,
)
from panelcast.schema import FEATURES, N_INPUTS, TARGET, VALIDATION_PERCENT, WINDOW

log = logging.getLogger(__name__)

ScalerScope = Literal["all", "train"]

# Spark's default batch limits assume narrow rows. A worker would receive thousands of packed series per batch and
# hold several copies of them in memory.
BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def pack_series(
    lagged: DataFrame,
    validation_percent: int = VALIDATION_PERCENT,
    scaler_scope: ScalerScope = "all",
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Pack each series into one row of counts, split sizes, training status, extra ``aggregates`` and complete rows.

    The complete rows are stored in the arrays ``dates``, ``targets`` and ``features`` (unscaled, row-major). A new
    scaler is fitted on all of them or, with ``scaler_scope="train"``, only on those used by training sequences.
    """
    n_scaler_rows = {"all": "n_complete", "train": f"n_train + {WINDOW - 1}"}[
        scaler_scope
    ]
    row_struct = (
        f"struct(obs_date, {TARGET} AS y, array({', '.join(FEATURES)}) AS features)"
    )
    complete_rows_agg = expr(
        f"sort_array(collect_list({row_struct}) FILTER (WHERE {IS_COMPLETE})) AS complete"
    )
    packed = lagged.groupBy("series_key").agg(
        *row_count_aggregates(), *aggregates, complete_rows_agg
    )
    return with_training_status(packed, validation_percent).selectExpr(
        "* EXCEPT (complete)",
        f"{n_scaler_rows} AS n_scaler_rows",
        "complete.obs_date AS dates",
        "complete.y AS targets",
        "flatten(complete.features) AS features",
    )


def truncate_to_last_window(packed: DataFrame) -> DataFrame:
    """Truncate packed series to the input window of their next forecast, adding ``is_full`` and ``forecast_date``."""
    return packed.withColumns(
        {
            "is_full": expr(f"n_complete >= {WINDOW}"),
            "forecast_date": add_months_to_month_end(array_max("dates")),
            "targets": F.slice("targets", -WINDOW, WINDOW),
            "features": F.slice("features", -N_INPUTS, N_INPUTS),
        }
    ).drop("dates")


def map_series(
    packed: DataFrame,
    func: Callable[[PackedSeries], dict],
    keep: Sequence[str],
    returns: str,
) -> DataFrame:
    """Apply ``func`` to each packed series and return the ``keep`` columns plus its results.

    ``returns`` is the DDL schema of the results. Any column that ``func`` omits is null.
    """
    return map_batches(packed, lambda batch: list(map(func, batch)), keep, returns)


def map_batches(
    packed: DataFrame,
    func: Callable[[list[PackedSeries]], list[dict]],
    keep: Sequence[str],
    returns: str,
) -> DataFrame:
    """Like :func:`map_series`, but ``func`` takes all series in an Arrow batch and returns results in input order."""
    result_schema = StructType.fromDDL(returns)
    arrow_schema = to_arrow_schema(result_schema)
    output_cols = [*keep, *result_schema.names]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Ignore floating-point errors so that an overflow only affects the results of the series that caused it.
            with np.errstate(all="ignore"):
                results = pa.RecordBatch.from_pylist(
                    func(list(unpack_series(batch))), arrow_schema
                )
            yield pa.RecordBatch.from_arrays(
                [*batch.select(keep).columns, *results.columns], output_cols
            )

    return _map_in_bounded_batches(
        packed,
        process_batches,
        StructType([*(packed.schema[name] for name in keep), *result_schema]),
    )


def sum_over_series(
    packed: DataFrame,
    func: Callable[[PackedSeries], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``func`` returns for all series: per partition, then element-wise in Spark."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (func(series) for batch in batches for series in unpack_series(batch)),
            np.zeros(shape),
        )
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "part": partial_sum.ravel()}
        )

    partial_sums = _map_in_bounded_batches(
        packed, sum_partition, "cell bigint, part double"
    )
    cell_totals = partial_sums.groupBy("cell").agg(F.sum("part").alias("total"))
    collected = cell_totals.toArrow()
    total = np.zeros(shape)
    total.flat[collected["cell"].to_numpy()] = collected["total"].to_numpy()
    return total


def aligned_slice_expr(array: str, lag: int = 0) -> str:
    """Return SQL for the slice of a packed array that aligns with ``yhat``, shifted back by ``lag`` rows."""
    return f"slice({array}, -size(yhat) - {lag}, size(yhat))"


def explode_predictions(scored: DataFrame, **extra_arrays: str) -> DataFrame:
    """Explode the ``yhat`` array, which covers a series' last sequences, into rows with ``target_date`` and ``y``.

    ``is_test`` marks the hold-out. ``extra_arrays`` maps output column names to SQL expressions for further arrays
    to explode, each the same length as ``yhat``.
    """
    arrays = {
        "target_date": aligned_slice_expr("dates"),
        "y": aligned_slice_expr("targets"),
        "yhat": "yhat",
        **extra_arrays,
    }
    zipped = arrays_zip(*[expr(sql).alias(name) for name, sql in arrays.items()])
    scalar_cols = [
        name for name, dtype in scored.dtypes if not dtype.startswith("array")
    ]
    return (
        scored.where("yhat IS NOT NULL")
        .select(
            *scalar_cols,
            expr("size(yhat) - n_test AS n_before"),
            posexplode(zipped).alias("step", "row"),
        )
        .selectExpr(*scalar_cols, "row.*", "step >= n_before AS is_test")
    )


def get_holdout_predictions(scored: DataFrame) -> DataFrame:
    """Return the actual and predicted values for the hold-out set."""
    return (
        explode_predictions(scored)
        .where("is_test")
        .select("series_key", "target_date", "y", "yhat")
    )


def unpack_series(batch: pa.RecordBatch) -> Iterator[PackedSeries]:
    """Yield each row as a ``PackedSeries``. Temporal and struct columns are pass-through only and stay in Arrow."""
    names = [
        field.name
        for field in batch.schema
        if not (is_temporal(field.type) or is_struct(field.type))
    ]
    for values in zip(*(_column_to_values(batch[name]) for name in names)):
        yield PackedSeries(dict(zip(names, values)))


def _map_in_bounded_batches(
    packed: DataFrame, func: Callable, returns: StructType | str
) -> DataFrame:
    """Call ``mapInArrow``, which has no batch size option, after setting a session-wide limit if none is configured."""
    if (conf := packed.sparkSession.conf).get(BATCH_BYTES_SETTING, None) is None:
        log.info(
            "Setting %s for this session, as packed series are wide rows.",
            BATCH_BYTES_SETTING,
        )
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return packed.mapInArrow(func, returns)


def _column_to_values(column: pa.Array) -> list:
    """Convert an Arrow column to a list. Array values become NumPy views of one shared buffer."""
    if not is_list(column.type):
        return column.to_pylist()
    values = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_pylist()
    validity = column.is_valid().to_pylist()
    return [
        values[start:stop] if is_valid else None
        for start, stop, is_valid in zip(offsets, offsets[1:], validity)
    ]
