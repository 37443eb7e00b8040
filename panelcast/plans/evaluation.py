"""Jobs that evaluate forecasting models on their hold-out sets."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.metrics import error_metrics
from panelcast.operators import evaluation, inference, lines
from panelcast.operators.charts import ImageFormat, holdout_charts
from panelcast.operators.history import approx_quantiles
from panelcast.operators.learners import LEARNERS, Ridge, train
from panelcast.operators.series_tasks import get_holdout_predictions, pack_series
from panelcast.plans.inputs import read_labelled, read_lagged, read_model_inputs
from panelcast.plans.training_run import current_holdout, run_training
from panelcast.schema import FEED
from panelcast.session import (
    checkpoint,
    resolve_output_folder,
    repartition_across_cores,
)
from panelcast.sources.files import write_files
from panelcast.sources.holdout_outputs import HoldoutOutputs


def naive_benchmark_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold-out error metrics for three naive baselines that any trained model should outperform."""
    return evaluation.compute_baseline_metrics(read_labelled(spark, data_dir))


def lag1_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lag-1 linear regression per series and return its hold-out metrics, which are exactly reproducible."""
    return (
        lines.predict_simple_regressions(read_labelled(spark, data_dir))
        .groupBy("series_key")
        .agg(*error_metrics())
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each year in turn, refitting the linear regression on all earlier data, to check error stability."""
    return lines.yearly_backtest(read_labelled(spark, data_dir))


def ridge_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge models' actual and predicted hold-out values by date, with the ``residual``."""
    return get_holdout_predictions(
        train(read_lagged(spark, data_dir), Ridge())
    ).selectExpr("*", "y - yhat AS residual")


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate yearly quantiles of the ridge models' absolute errors, to show the tail that means hide."""
    errors = ridge_holdout_predictions(spark, data_dir).selectExpr(
        "year(target_date) AS target_year", "abs(residual) AS error"
    )
    quantiles = approx_quantiles(
        errors, ["target_year"], "error", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, 0.0005
    )
    return quantiles.withColumnRenamed("n_values", "n_errors")


def best_learner_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each series' best model (previous, seasonal or ridge) on validation, and report its hold-out error."""
    return evaluation.select_best_learner(
        train(read_lagged(spark, data_dir), Ridge()), "ridge"
    )


def saved_model_holdout_metrics(
    spark: SparkSession,
    data_dir: str,
    trained_dir: str | None = None,
    panel: str | None = None,
) -> DataFrame:
    """Score each saved network on its series' hold-out windows and return its error metrics on the current data."""
    lagged, model_pairs = read_model_inputs(spark, data_dir, trained_dir, panel)
    return inference.score_holdout(pack_series(lagged), model_pairs)


def saved_model_feature_importance(
    spark: SparkSession,
    data_dir: str,
    trained_dir: str | None = None,
    panel: str | None = None,
) -> DataFrame:
    """Compute feature importance for each saved network from its hold-out error with each feature ablated."""
    lagged, model_pairs = read_model_inputs(spark, data_dir, trained_dir, panel)
    return inference.compute_feature_importance(pack_series(lagged), model_pairs)


def render_holdout_charts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: str = "ridge",
    image_format: ImageFormat = "svg",
) -> DataFrame:
    """Write an actual vs. predicted chart for each trained series alongside the metrics summary.

    Uses the models in the output folder, and trains first only if there are none. If a model has been replaced
    since its predictions were stored, the predictions and the summary are refreshed too. Returns the chart
    index: each series' point count and image ``path``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    outputs = HoldoutOutputs(spark, out_dir)
    if not outputs.store.exists():
        run_training(read_lagged(spark, data_dir), LEARNERS[learner], out_dir, FEED)
    elif not outputs.are_current():
        lagged, _ = read_model_inputs(spark, data_dir, out_dir)
        outputs.overwrite(current_holdout(outputs, checkpoint(pack_series(lagged))))
    return write_files(
        holdout_charts(
            repartition_across_cores(outputs.predictions(), "series_key"), image_format
        ),
        f"{out_dir}/charts",
    )
