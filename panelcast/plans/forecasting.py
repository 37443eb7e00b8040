"""Forecasting jobs."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import evaluation, inference, scaling
from panelcast.operators.features import filter_complete_rows, get_latest_windows
from panelcast.operators.learners import Ridge, fit_series, train
from panelcast.operators.panel import normalize_readings
from panelcast.operators.replay import replay_forecasts
from panelcast.operators.series_tasks import truncate_to_last_window, pack_series
from panelcast.plans.inputs import (
    read_lagged,
    read_model_inputs,
    read_pairs_for_feed,
    read_saved_pairs,
)
from panelcast.schema import ENRICHED, FEED
from panelcast.session import checkpoint, resolve_output_folder
from panelcast.sources.model_store import ModelStore
from panelcast.sources.store import save
from panelcast.sources.tables import read_table


def resolve_saved_models(
    spark: SparkSession, data_dir: str, trained_dir: str | None = None
) -> DataFrame:
    """Resolve each series' model and scaler from the main or fallback folder, and report their status."""
    model_pairs = read_saved_pairs(spark, data_dir, trained_dir)
    return model_pairs.select(
        "series_key", "folder", "model_id", "scaler_id", "status", "units"
    )


def forecast_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    trained_dir: str | None = None,
    enriched: bool = False,
    panel: str | None = None,
) -> DataFrame:
    """Forecast next month's CO2 for each series from its saved model and latest twelve complete rows.

    Models are read from the input tables or from ``trained_dir``, the output folder of a training job. The latter run
    on the panel they were trained on unless ``panel`` is given; ``enriched`` is shorthand for the enriched panel.
    A missing or corrupt model affects only its own series and is reported in ``status``.
    """
    lagged, model_pairs = read_model_inputs(
        spark, data_dir, trained_dir, ENRICHED if enriched else panel
    )
    return inference.forecast_next_month(get_latest_windows(lagged), model_pairs)


def replay_forecast_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained_dir: str | None = None,
    enriched: bool = False,
) -> DataFrame:
    """Write an audit table of each month's point-in-time forecast alongside the final observed value.

    Each forecast uses only the readings received by then. Yearly GDP is not point-in-time: models trained on the
    enriched feed, or all models if ``enriched`` is set, use its current values.
    """
    reports = normalize_readings(read_table(spark, data_dir, "readings"))
    history = replay_forecasts(
        reports, read_pairs_for_feed(spark, data_dir, trained_dir, enriched)
    )
    return save(history, f"{resolve_output_folder(spark, out_dir)}/forecast_history")


def recursive_year_forecast(
    spark: SparkSession,
    data_dir: str,
    trained_dir: str | None = None,
    panel: str | None = None,
) -> DataFrame:
    """Forecast twelve months ahead for each series by feeding each prediction back into its saved network."""
    lagged, model_pairs = read_model_inputs(spark, data_dir, trained_dir, panel)
    return inference.forecast_recursive(get_latest_windows(lagged), model_pairs)


def driver_whatif_forecast(
    spark: SparkSession,
    data_dir: str,
    trained_dir: str | None = None,
    panel: str | None = None,
) -> DataFrame:
    """Compute the sensitivity of each saved model's next-month forecast to higher GDP, temperature or renewables."""
    lagged, model_pairs = read_model_inputs(spark, data_dir, trained_dir, panel)
    return inference.forecast_what_ifs(get_latest_windows(lagged), model_pairs)


def drift_from_saved_scalers(
    spark: SparkSession,
    data_dir: str,
    trained_dir: str | None = None,
    panel: str | None = None,
) -> DataFrame:
    """Measure feature drift by applying each saved scaler to its series' latest rows."""
    lagged, model_pairs = read_model_inputs(spark, data_dir, trained_dir, panel)
    return scaling.compute_feature_drift(
        filter_complete_rows(lagged), model_pairs.filter("status = 'ok'")
    )


def ridge_next_month_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, panel: str = FEED
) -> DataFrame:
    """Train and save the ridge models, then reload them to forecast the next month for each series."""
    trained = fit_series(
        pack_series(read_lagged(spark, data_dir, panel)), Ridge(), keep=["features"]
    )
    trained = checkpoint(
        truncate_to_last_window(trained.filter("status = 'ok'")).drop("status", "yhat")
    )
    store = ModelStore.in_folder(spark, resolve_output_folder(spark, out_dir), panel)
    store.save(trained)
    windows = trained.select(
        "series_key", "is_full", "forecast_date", "features", "targets"
    )
    forecasts = inference.forecast_next_month(windows, store.load(), keep=["targets"])
    return forecasts.selectExpr(
        "series_key", "forecast_date", "forecast", "element_at(targets, -1) AS last_co2"
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, panel: str = FEED
) -> DataFrame:
    """Compute each ridge forecast's 90% prediction interval from validation errors, with its hold-out coverage."""
    return evaluation.compute_prediction_intervals(
        train(read_lagged(spark, data_dir, panel), Ridge())
    )
