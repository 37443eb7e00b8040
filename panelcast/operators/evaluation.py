"""Forecast evaluation: naive baselines, model selection and prediction intervals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, expr, lit, struct

from panelcast.functions.metrics import error_metrics, mse, rmse
from panelcast.functions.months import add_months_to_month_end
from panelcast.operators.features import OVER_ORDERED, OVER_WHOLE_SERIES
from panelcast.operators.learners import TIE_TOLERANCE
from panelcast.operators.series_tasks import aligned_slice_expr, explode_predictions
from panelcast.schema import WINDOW

# Lag, in complete rows, of the CO2 value each naive baseline repeats: the window's newest row and its oldest.
NAIVE_BASELINE_LAGS = {"previous": 1, "seasonal": WINDOW}


def compute_baseline_metrics(labelled: DataFrame) -> DataFrame:
    """Compute each trainable series' hold-out errors for ``NAIVE_BASELINE_LAGS`` and the training-mean baseline."""
    forecast_exprs = {
        name: f"lag(y, {lag}) {OVER_ORDERED}"
        for name, lag in NAIVE_BASELINE_LAGS.items()
    }
    forecast_exprs["train_mean"] = (
        f"avg(if(split != 'test', y, NULL)) {OVER_WHOLE_SERIES}"
    )
    map_entries = ", ".join(f"'{name}', {name}" for name in forecast_exprs)
    return (
        labelled.selectExpr(
            "*", *[f"{sql} AS {name}" for name, sql in forecast_exprs.items()]
        )
        .filter("n_fit > 0 AND split = 'test'")
        .selectExpr(
            "series_key", "y", f"explode(map({map_entries})) AS (learner, yhat)"
        )
        .groupBy("series_key", "learner")
        .agg(*error_metrics())
    )


def select_best_learner(trained: DataFrame, model_name: str) -> DataFrame:
    """Select, per series, the naive baseline or trained model (labelled ``model_name``) with the lowest validation MSE.

    Ties go to the simpler learner. The test error is reported but not used for selection.
    """
    candidates = {
        learner: aligned_slice_expr("targets", lag)
        for learner, lag in NAIVE_BASELINE_LAGS.items()
    } | {model_name: "yhat"}
    scores = [
        struct(
            lit(learner).alias("learner"),
            mse(learner, "NOT is_test").alias("val_mse"),
            rmse(learner, "is_test").alias("test_rmse"),
        )
        for learner in candidates
    ]
    return (
        explode_predictions(trained, **candidates)
        .groupBy("series_key")
        .agg(array(*scores).alias("scores"))
        .selectExpr(
            "series_key",
            f"filter(scores, s -> s.val_mse <= array_min(scores.val_mse) + {TIE_TOLERANCE})[0] AS best",
        )
        .select("series_key", "best.*")
    )


def compute_prediction_intervals(
    trained: DataFrame, coverage_percent: int = 90
) -> DataFrame:
    """Return each forecast with the interval half-width that covers ``coverage_percent`` of its model's validation errors.

    ``n_covered`` counts how many of the ``n_test`` hold-out errors fall within that interval.
    """
    n_validation = "int(n_train - n_fit)"
    return (
        trained.filter("status = 'ok'")
        .withColumn(
            "errors",
            expr(
                f"zip_with({aligned_slice_expr('targets')}, yhat, (y, p) -> abs(y - p))"
            ),
        )
        .withColumn(
            "half_width",
            expr(
                f"sort_array(slice(errors, 1, {n_validation}))[int(({n_validation} * {coverage_percent} - 1) DIV 100)]"
            ),
        )
        .select(
            "series_key",
            add_months_to_month_end(array_max("dates")).alias("forecast_date"),
            "forecast",
            "half_width",
            "n_test",
            expr(
                f"bigint(size(filter(errors, (e, i) -> i >= {n_validation} AND e <= half_width + {TIE_TOLERANCE}))) AS n_covered"
            ),
        )
    )
