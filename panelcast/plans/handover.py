"""Jobs that publish and report on an earlier training run, without retraining or modifying its panel and models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from panelcast.functions.metrics import rmse
from panelcast.operators import inference
from panelcast.operators.charts import holdout_charts
from panelcast.operators.features import add_lags
from panelcast.operators.saved import SCALER_COLUMNS
from panelcast.operators.series_tasks import truncate_to_last_window, pack_series
from panelcast.plans.end_to_end import place_status_expr
from panelcast.plans.inputs import read_model_inputs, open_trained_store
from panelcast.plans.training_run import current_holdout
from panelcast.schema import NETWORK_ARRAYS
from panelcast.session import (
    checkpoint,
    resolve_output_folder,
    repartition_across_cores,
)
from panelcast.sources.files import write_files
from panelcast.sources.holdout_outputs import HoldoutOutputs
from panelcast.sources.model_store import ModelStore
from panelcast.sources.panel_outputs import PanelOutputs
from panelcast.sources.store import save
from panelcast.sources.tables import read_table

log = logging.getLogger(__name__)


def publish_trained_models(
    spark: SparkSession, data_dir: str, trained_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the listed places' networks and scalers, and verify the published copies.

    Any job that uses saved models accepts the output folder as its ``trained_dir``. Model/scaler pairs are upserted
    by series key; the ``unpublished`` table records why this run skipped any listed places. Returns the reloaded
    pairs, each with its test error and next month's forecast on the panel it was trained on.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    listed_keys = _read_listed_series_keys(spark, data_dir)
    status = expr(
        "if(status = 'ok' AND coefs IS NOT NULL, 'not_a_network', coalesce(status, 'not_loaded'))"
    )
    candidates = listed_keys.join(
        open_trained_store(spark, trained_dir).load(), "series_key", "left"
    ).withColumn("status", status)
    ModelStore.in_folder(spark, out_dir).put(candidates.filter("status = 'ok'"))
    unpublished = save(
        candidates.filter("status != 'ok'").select("series_key", "status"),
        f"{out_dir}/unpublished",
    )
    if n_unpublished := unpublished.count():
        log.warning(
            "Published nothing for %d listed places; %s/unpublished says why.",
            n_unpublished,
            out_dir,
        )

    lagged, published = read_model_inputs(spark, data_dir, out_dir)
    packed = checkpoint(pack_series(lagged.join(listed_keys, "series_key", "semi")))
    metrics = inference.score_holdout(packed, published).selectExpr(
        "series_key", "n_test", "rmse AS test_rmse"
    )
    forecasts = inference.forecast_next_month(
        truncate_to_last_window(packed.drop("status")), published
    ).drop("status")
    model_pairs = published.join(listed_keys, "series_key", "semi").select(
        "series_key", *SCALER_COLUMNS, *NETWORK_ARRAYS, "out_b"
    )
    return model_pairs.join(metrics, "series_key", "left").join(
        forecasts, "series_key", "left"
    )


def report_finished_run(
    spark: SparkSession, data_dir: str, trained_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a report with each listed place's timeline, next month's forecast and PNG hold-out chart.

    Reads only ``places`` and the finished run in ``trained_dir``, and fails if that folder has no panel. The charts
    and the ``report`` table are written to ``out_dir``, which defaults to ``trained_dir``.
    """
    out_dir = out_dir or trained_dir
    listed_keys = _read_listed_series_keys(spark, data_dir)
    panel = (
        PanelOutputs(spark, trained_dir)
        .read_panel()
        .join(listed_keys, "series_key", "semi")
    )
    year_aggs = expr("year(min(obs_date)) AS first_year"), expr(
        "year(max(obs_date)) AS last_year"
    )
    packed = checkpoint(pack_series(add_lags(panel), aggregates=year_aggs))
    model_pairs = ModelStore.in_folder(spark, trained_dir).load()
    trained = packed.filter("status = 'ok'").join(
        model_pairs.filter("status = 'ok'"), "series_key", "semi"
    )

    predictions = current_holdout(HoldoutOutputs(spark, trained_dir), trained)
    charts = write_files(
        holdout_charts(repartition_across_cores(predictions, "series_key"), "png"),
        f"{out_dir}/report_charts",
    )
    chart_stats = predictions.groupBy("series_key").agg(
        count("*").alias("n_points"),
        F.min("target_date").alias("first_target"),
        rmse().alias("chart_rmse"),
    )
    forecasts = inference.forecast_next_month(
        truncate_to_last_window(trained.drop("status")), model_pairs, keep=["targets"]
    )
    report = (
        listed_keys.join(
            packed.select("series_key", "status", "first_year", "last_year"),
            "series_key",
            "left",
        )
        .join(forecasts.drop("status"), "series_key", "left")
        .join(
            charts.selectExpr("series_key", "path AS chart_path"), "series_key", "left"
        )
        .selectExpr(
            "series_key",
            f"{place_status_expr('forecast IS NOT NULL')} AS status",
            "first_year",
            "last_year",
            "element_at(targets, -1) AS last_co2",
            "forecast_date",
            "forecast",
            "forecast - element_at(targets, -1) AS forecast_change",
            "chart_path",
        )
    )
    return save(report.join(chart_stats, "series_key", "left"), f"{out_dir}/report")


def _read_listed_series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places").filter("listed").select("series_key")
