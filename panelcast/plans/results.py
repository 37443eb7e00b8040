"""Lineage tracking that keeps holdout predictions, metrics and charts in sync with their model, scaler and data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, sort_array, struct

from panelcast.functions.metrics import error_metrics
from panelcast.operators.charts import holdout_charts
from panelcast.operators.inference import predict_paired
from panelcast.operators.panel import series_hash
from panelcast.operators.saved import join_saved_pairs
from panelcast.operators.series_tasks import pack_series
from panelcast.plans.inputs import read_model_inputs
from panelcast.session import (
    checkpoint,
    resolve_output_folder,
    repartition_across_cores,
)
from panelcast.sources.files import put_files
from panelcast.sources.holdout_outputs import ERRORS_DDL
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.panel_csv import csv_table

_LINEAGE_COLUMNS = "model_id", "scaler_id", "panel_state"
_METRIC_COLUMNS = "n_test", "mae", "rmse", "mape"
_SUMMARY_DDL = f"series_key string, {', '.join(f'{name} bigint' for name in _LINEAGE_COLUMNS)}, {ERRORS_DDL}, chart_path string"
_RESULTS_DDL = f"""{_SUMMARY_DDL}, points array<struct<target_date date, y double, yhat double>>,
    run_no int, state string, old_rmse double"""


def refresh_stale_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained_dir: str | None = None,
    panel: str | None = None,
) -> DataFrame:
    """Recompute predictions, metrics and charts for series whose model, scaler or data changed.

    Each call with the same output folder is a new run. No models are retrained. Returns every series that has results
    before or after the run as ``new``, ``kept``, ``redone`` or ``withdrawn`` (no usable model or holdout set remains).
    """
    lagged, pairs = read_model_inputs(spark, data_dir, trained_dir, panel)
    return TrackedResults(spark, resolve_output_folder(spark, out_dir)).refresh(
        lagged, pairs
    )


class TrackedResults:
    """A results store with one row per series holding its predictions, error metrics, chart path and lineage.

    Lineage consists of the model ID, the scaler ID and a hash of the panel rows. Charts are written to new paths first,
    then a single write upserts or withdraws the rows, so an interrupted run cannot leave results with mixed lineage.
    The rows are exported to ``results_summary_csv`` after each write. If that fails, the next run retries the export.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.chart_folder = f"{folder}/result_charts"
        self.table = KeyedTable(spark, f"{folder}/results", _RESULTS_DDL)
        self.export = csv_table(spark, f"{folder}/results_summary_csv", _SUMMARY_DDL)

    def summary(self) -> DataFrame:
        """Return the lineage, error metrics and ``chart_path`` of each series that has results."""
        return (
            self.table.read()
            .filter("model_id IS NOT NULL")
            .select("series_key", *_LINEAGE_COLUMNS, *_METRIC_COLUMNS, "chart_path")
        )

    def predictions(self) -> DataFrame:
        """Return the actual and predicted values by date used for the metrics and charts, with their lineage."""
        return self.table.read().select(
            "series_key", inline("points"), *_LINEAGE_COLUMNS
        )

    def refresh(
        self, lagged: DataFrame, pairs: DataFrame, run_no: int | None = None
    ) -> DataFrame:
        """Sync results with a panel and its model/scaler pairs, and return the run's outcome as read from storage.

        Nothing is written if no results are stale. Rerunning with the same ``run_no`` returns the same output.
        """
        run_no = run_no or (self.table.read().agg(F.max("run_no")).first()[0] or 0) + 1
        packed = pack_series(lagged, aggregates=[series_hash().alias("panel_state")])
        previous = self.summary().select(
            "series_key",
            struct(*_LINEAGE_COLUMNS).alias("had"),
            col("rmse").alias("old_rmse"),
        )
        joined = join_saved_pairs(packed.filter("n_test > 0"), pairs).join(
            previous, "series_key", "full"
        )
        stale = checkpoint(
            joined.filter(~struct(*_LINEAGE_COLUMNS).eqNullSafe(col("had")))
        )
        if not stale.isEmpty():
            state_expr = "CASE WHEN model_id IS NULL THEN 'withdrawn' WHEN had IS NULL THEN 'new' ELSE 'redone' END AS state"
            updates = stale.selectExpr(
                "series_key",
                *_LINEAGE_COLUMNS,
                f"{run_no} AS run_no",
                state_expr,
                "old_rmse",
            )
            self.table.replace(
                updates.join(
                    self._redone(stale.filter("model_id IS NOT NULL")),
                    "series_key",
                    "left",
                )
            )
        if self.export.version() < self.table.version():
            self.export.overwrite(self.summary(), self.table.version())
        return self._outcome(run_no)

    def _redone(self, series_with_models: DataFrame) -> DataFrame:
        predictions = checkpoint(
            predict_paired(repartition_across_cores(series_with_models))
        )
        charts = put_files(
            holdout_charts(repartition_across_cores(predictions, "series_key"), "png"),
            self.chart_folder,
        )
        sorted_points = sort_array(
            collect_list(struct("target_date", "y", "yhat"))
        ).alias("points")
        metrics = predictions.groupBy("series_key").agg(*error_metrics(), sorted_points)
        return metrics.join(
            charts.selectExpr("series_key", "path AS chart_path"), "series_key"
        )

    def _outcome(self, run_no: int) -> DataFrame:
        results = self.table.read().filter(f"run_no = {run_no} OR model_id IS NOT NULL")
        return results.selectExpr(
            "series_key",
            f"if(run_no = {run_no}, state, 'kept') AS state",
            f"if(run_no = {run_no}, old_rmse, rmse) AS old_rmse",
            "model_id",
            "scaler_id",
            *_METRIC_COLUMNS,
            "chart_path",
        )
