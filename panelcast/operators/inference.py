"""Batch inference with saved recurrent or linear models and their saved scalers. Nothing is refitted.

``models_df`` is always a table of resolved model/scaler pairs. It is joined one-to-one on the series key, never
broadcast and never replicated across a series' rows.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from panelcast.functions.metrics import error_metrics, rmse
from panelcast.functions.months import add_months_to_month_end
from panelcast.kernels.series import PackedSeries
from panelcast.operators.saved import MODEL_COLUMNS, SCALER_COLUMNS, join_saved_pairs
from panelcast.operators.scaling import explode_by_feature
from panelcast.operators.series_tasks import explode_predictions, map_series
from panelcast.schema import COVARIATES, FEATURES, LAGS

# Each scenario maps a feature to a SQL template over its original value ``x``, applied to every row of a window.
WHAT_IF_SCENARIOS = {
    "none": {},
    "richer": {"gdp_per_capita": "{x} * 1.1D"},
    "warmer": {"temp_avg": "{x} + 1"},
    "greener": {"renewable_share": "least(greatest({x} + 0.1D, 0), 1)"},
}


def _get_forecastable_windows(
    windows_df: DataFrame, models_df: DataFrame, features: str = "features"
) -> DataFrame:
    full_df = windows_df.filter("is_full").selectExpr(
        "series_key", "last_date", "targets", f"{features} AS features"
    )
    return join_saved_pairs(full_df, models_df)


def forecast_next_month(
    windows_df: DataFrame, models_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Forecast the next month from each series' latest window.

    Every series gets a ``status``; ``forecast_date`` and ``forecast`` are set only when it is ``ok``. Series whose
    model/scaler pair is ``not_loaded`` or ``damaged``, or that are ``too_short`` to fill a window, are retained.
    The ``windows_df`` columns listed in ``keep`` are passed through.
    """

    def forecast_series(series: PackedSeries) -> dict:
        if series.row["status"] != "ok":
            return {}
        return {
            "forecast": series.saved_model().predict(
                series.scale(series.features)[None]
            )[0]
        }

    status_expr = "CASE WHEN status = 'ok' AND NOT is_full THEN 'too_short' ELSE coalesce(status, 'not_loaded') END"
    input_df = windows_df.join(
        models_df.hint("merge"), "series_key", "left"
    ).selectExpr(
        "series_key",
        f"{status_expr} AS status",
        "if(status = 'ok' AND is_full, forecast_date, NULL) AS forecast_date",
        "features",
        *keep,
        *MODEL_COLUMNS,
        *SCALER_COLUMNS,
    )
    return map_series(
        input_df,
        forecast_series,
        ["series_key", "status", "forecast_date", *keep],
        "forecast double",
    )


def forecast_recursive(
    windows_df: DataFrame, models_df: DataFrame, months: int = 12
) -> DataFrame:
    """Forecast several months ahead by feeding each forecast back in as the next row's CO2.

    Each new row copies its covariates from the row dropped from the window, which is one year older.
    """

    def forecast_series(series: PackedSeries) -> dict:
        model = series.saved_model()
        window = series.features
        co2_history = list(series.row["targets"])
        for _ in range(months):
            forecast = model.predict(series.scale(window)[None])[0]
            new_row = [
                *window[0, : len(COVARIATES)],
                *(co2_history[-lag] for lag in LAGS.values()),
            ]
            window = np.vstack([window[1:], new_row])
            co2_history.append(forecast)
        return {"forecasts": np.array(co2_history[-months:])}

    return (
        map_series(
            _get_forecastable_windows(windows_df, models_df),
            forecast_series,
            ["series_key", "last_date"],
            "forecasts array<double>",
        )
        .selectExpr(
            "series_key", "last_date", "posexplode(forecasts) AS (step, forecast)"
        )
        .withColumn("horizon", expr("step + 1"))
        .withColumn(
            "forecast_date", add_months_to_month_end("last_date", col("horizon"))
        )
        .select("series_key", "horizon", "forecast_date", "forecast")
    )


def forecast_what_ifs(windows_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Forecast the next month under each scenario in ``WHAT_IF_SCENARIOS``."""

    def forecast_scenarios(series: PackedSeries) -> dict:
        scenario_windows = series.scale(series.features).reshape(
            len(WHAT_IF_SCENARIOS), -1, len(FEATURES)
        )
        return {"forecast": series.saved_model().predict(scenario_windows)}

    scenario_exprs = []
    for overrides in WHAT_IF_SCENARIOS.values():
        row_expr = ", ".join(
            overrides.get(name, "{x}").format(x=f"old[{i}]")
            for i, name in enumerate(FEATURES)
        )
        scenario_exprs.append(f"transform(inputs, old -> array({row_expr}))")
    input_df = _get_forecastable_windows(
        windows_df, models_df, f"flatten(concat({', '.join(scenario_exprs)}))"
    )
    return (
        map_series(
            input_df, forecast_scenarios, ["series_key"], "forecast array<double>"
        )
        .withColumn("driver_change", lit(list(WHAT_IF_SCENARIOS)))
        .selectExpr("series_key", "inline(arrays_zip(driver_change, forecast))")
    )


def predict_holdout(packed_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return actual and predicted values by date for each usable model on its series' test sequences."""
    return predict_paired(join_saved_pairs(packed_df.filter("n_test > 0"), models_df))


def predict_paired(paired_df: DataFrame) -> DataFrame:
    """Like :func:`predict_holdout`, for packed series with test sequences and an already joined model and scaler."""

    def predict_series(series: PackedSeries) -> dict:
        return {"yhat": series.saved_model().predict(series.test_part().windows)}

    passthrough_cols = [
        "series_key",
        "model_id",
        "n_train",
        "n_test",
        "dates",
        "targets",
    ]
    return explode_predictions(
        map_series(paired_df, predict_series, passthrough_cols, "yhat array<double>")
    )


def score_holdout(packed_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compute error metrics for each usable model on its series' test sequences."""
    return (
        predict_holdout(packed_df, models_df)
        .groupBy("series_key", "model_id")
        .agg(*error_metrics())
    )


def compute_feature_importance(packed_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compute each usable model's baseline test RMSE and its RMSE with each feature ablated to the scaler's mean."""

    def predict_ablations(series: PackedSeries) -> dict:
        windows = series.test_part().windows
        # One mask zeroes each feature; a final all-ones mask gives the baseline.
        masks = 1 - np.eye(len(FEATURES) + 1, len(FEATURES))
        masked_windows = (masks[:, None, None] * windows).reshape(
            -1, *windows.shape[1:]
        )
        yhat_ablated, yhat_baseline = np.split(
            series.saved_model().predict(masked_windows), [-len(windows)]
        )
        return {"yhat": yhat_baseline, "yhat_without": yhat_ablated}

    paired_df = join_saved_pairs(packed_df.filter("n_test > 0"), models_df)
    predictions_df = map_series(
        paired_df,
        predict_ablations,
        ["series_key", "n_test", "dates", "targets"],
        "yhat array<double>, yhat_without array<double>",
    )
    ablations = {
        name: f"slice(yhat_without, {i} * size(yhat) + 1, size(yhat))"
        for i, name in enumerate(FEATURES)
    }
    return (
        explode_predictions(predictions_df, **ablations)
        .groupBy("series_key")
        .agg(rmse().alias("rmse_full"), array(*map(rmse, ablations)).alias("errors"))
        .select("series_key", "rmse_full", explode_by_feature(rmse_without="errors"))
        .select("series_key", "feature", "rmse_full", "rmse_without")
    )
