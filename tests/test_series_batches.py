"""Test that Python workers process packed series in bounded batches, regardless of partition size."""

import pytest
from pyspark.sql.functions import concat, explode, lit, sequence

from panelcast.operators.evaluation import compute_prediction_intervals
from panelcast.operators.learners import Ridge, fit_series
from panelcast.operators.series_tasks import map_batches, pack_series
from panelcast.schema import FEATURES, TARGET

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize(
    ("chosen", "most_bytes"), [(None, 5 << 20), ("500000", 600_000)]
)
def test_batches_respect_default_and_configured_byte_limits(
    spark, settings, chosen, most_bytes
):
    settings({ARROW_BATCH_BYTES_KEY: chosen or "1"})
    if not chosen:
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    packed_df = spark.range(1000, numPartitions=1).selectExpr(
        "id", "array_repeat(double(id), 2500) AS measures"
    )
    batch_sizes = map_batches(
        packed_df, lambda batch: [{"n": len(batch)}] * len(batch), ["id"], "n int"
    ).collect()
    assert [row.id for row in batch_sizes] == list(range(1000))
    assert max(row.n for row in batch_sizes) * 2500 * 8 < most_bytes


def fit_in_single_task(spark, n_series: int):
    """Fit copies of one long series in a single task, using a learner that raises on oversized batches."""

    class MemoryLimitedRidge(Ridge):
        def fit_all(self, batch):
            if sum(series.features.nbytes for series in batch) > 5 << 20:
                raise MemoryError("too many series at once")
            return list(map(self.fit, batch))

    value_exprs = [
        f"rand({seed}) AS {name}" for seed, name in enumerate((TARGET, *FEATURES))
    ]
    lagged_df = spark.range(2000).selectExpr(
        "'p' AS series_key", "DATE'2000-01-01' + int(id) AS obs_date", *value_exprs
    )
    replicated_df = pack_series(lagged_df).withColumn(
        "copy", explode(sequence(lit(1), lit(n_series)))
    )
    return fit_series(
        replicated_df.withColumn("series_key", concat("series_key", "copy")).coalesce(
            1
        ),
        MemoryLimitedRidge(),
    )


def test_training_processes_large_partition_in_small_batches(spark):
    forecasts = fit_in_single_task(spark, 80).select("series_key", "forecast").collect()
    assert dict(forecasts) == pytest.approx(
        {f"p{n}": forecasts[0].forecast for n in range(1, 81)}
    )


def test_prediction_intervals_are_independent_of_batching(spark):
    intervals = (
        compute_prediction_intervals(fit_in_single_task(spark, 80))
        .drop("series_key", "forecast_date")
        .collect()
    )
    assert list(map(tuple, intervals)) == [pytest.approx(tuple(intervals[0]))] * 80
