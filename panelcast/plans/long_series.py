"""Jobs for series that may be too large for a single task: the raw feed and high-frequency events."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, expr, isnotnull, when

from panelcast.functions.cleaning import finite_or_null
from panelcast.functions.metrics import error_metrics
from panelcast.operators import long_ridge
from panelcast.operators.asof import asof_join
from panelcast.operators.learners import Ridge
from panelcast.operators.long_series import add_report_lags, build_sliding_windows
from panelcast.operators.ordered import OrderedGroups
from panelcast.operators.panel import normalize_readings
from panelcast.schema import TRAIN_PERCENT, WINDOW
from panelcast.session import checkpoint, resolve_output_folder
from panelcast.sources.model_store import NEW_SAVE_ID_EXPR
from panelcast.sources.panel_csv import csv_table
from panelcast.sources.store import save
from panelcast.sources.tables import read_table, add_file_row_index

log = logging.getLogger(__name__)

PURCHASE_TOLERANCE = timedelta(hours=6)


def long_series_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-based CO2 lags over the raw feed without deduplicating restatements."""
    return add_report_lags(normalize_readings(read_table(spark, data_dir, "readings")))


def long_series_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 12-step sliding windows with a chronological train/test split, treating each event type as a series."""
    windows = _windows(_read_event_values(spark, data_dir))
    return windows.selectExpr(
        "series_key AS event_type", "seq_no", "event_id", "split", "y", "inputs"
    )


def train_long_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ridge: Ridge = Ridge(),
) -> DataFrame:
    """Train a ridge model to forecast each event type's next value, supporting series too large for a single task.

    The penalty is tuned on the last training windows. Each series' model and scaler are saved as one row of
    ``long_models``, then reloaded to produce ``long_predictions`` and the forecast. Returns the summary, which is also
    exported as CSV. Series too short to yield a training window are listed in ``skipped_series``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    values = _read_event_values(spark, data_dir)
    scalers = checkpoint(long_ridge.fit_value_scalers(values, "y"))
    windows = checkpoint(_windows(values))
    groups = OrderedGroups(windows, "series_key", ["seq_no"])
    fit_condition = f"seq_no <= (n_sequences * {TRAIN_PERCENT} DIV 100) * {100 - ridge.validation_percent} DIV 100"
    fit_windows = windows.filter(fit_condition)
    validation_windows = windows.filter(f"split = 'train' AND NOT {fit_condition}")

    candidates = checkpoint(
        long_ridge.fit_ridge_candidates(
            long_ridge.series_moments(fit_windows), scalers, ridge.penalties
        )
    )
    best_models = long_ridge.select_best_penalties(
        validation_windows, candidates, len(ridge.penalties), groups
    )
    models = save(
        best_models.withColumn("model_id", expr(NEW_SAVE_ID_EXPR)),
        f"{out_dir}/long_models",
    )
    skipped = scalers.join(models, "series_key", "anti").selectExpr(
        "series_key", "'too_short' AS status", "n_values"
    )
    if n_skipped := save(skipped, f"{out_dir}/skipped_series").count():
        log.warning(
            "Skipped %d series that are too short; see %s/skipped_series.",
            n_skipped,
            out_dir,
        )

    predictions = groups.look_up(windows.filter("split = 'test'"), models).withColumn(
        "yhat", long_ridge.prediction()
    )
    predictions = predictions.select(
        "series_key", "seq_no", "event_id", "ts", "y", "yhat", "model_id"
    )
    metrics = (
        save(predictions, f"{out_dir}/long_predictions")
        .groupBy("series_key")
        .agg(*error_metrics())
    )
    forecast_inputs = F.slice(array_append("inputs", col("y")), 2, WINDOW).alias(
        "inputs"
    )
    latest_windows = windows.filter("seq_no = n_sequences").select(
        "series_key", forecast_inputs
    )
    evaluated_models = models.join(metrics, "series_key").join(
        latest_windows, "series_key"
    )
    summary = checkpoint(
        evaluated_models.select(
            col("series_key").alias("event_type"),
            *(
                "n_fit",
                "n_test",
                "mean",
                "scale",
                "penalty",
                "val_mse",
                "intercept",
                "coefs",
                "mae",
                "rmse",
                "mape",
            ),
            long_ridge.prediction().alias("forecast"),
            "model_id",
        )
    )
    if not summary.isEmpty():
        csv_table(spark, f"{out_dir}/long_metrics_csv").overwrite(summary.drop("coefs"))
    return summary.drop("model_id")


def asof_nearest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each non-purchase event to the same user's nearest purchase within six hours."""
    events = add_file_row_index(read_table(spark, data_dir, "events"))
    matched = asof_join(
        events.filter("NOT event_type <=> 'purchase'").select(
            "user_id", "ts", "event_id", "file_row"
        ),
        events.filter("event_type = 'purchase'").select(
            "user_id", "ts", "event_id", "value", "file_row"
        ),
        by="user_id",
        on="ts",
        tolerance=PURCHASE_TOLERANCE,
        right_order=["event_id", "value", "file_row"],
        left_order=["file_row"],
    )
    return matched.selectExpr(
        "event_id",
        "user_id",
        "match.event_id AS purchase_id",
        "match.value AS purchase_value",
        "(match.ts - ts) DIV INTERVAL 1 MICROSECOND AS gap_us",
    )


def _read_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events with their type as ``series_key``. ``y`` is the value if finite and timestamped, otherwise null."""
    events = add_file_row_index(read_table(spark, data_dir, "events")).filter(
        "event_type IS NOT NULL"
    )
    value = when(isnotnull("ts"), finite_or_null("value")).alias("y")
    return events.select(
        col("event_type").alias("series_key"), "ts", "event_id", value, "file_row"
    )


def _windows(values: DataFrame) -> DataFrame:
    return build_sliding_windows(
        values.filter("y IS NOT NULL"),
        "series_key",
        ["ts", "event_id", "y", "file_row"],
        "y",
    )
