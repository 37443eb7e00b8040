"""Feature engineering jobs: lags, scalers, training sequences and inference windows."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import features, scaling
from panelcast.operators.panel import PANEL_KEY
from panelcast.plans.inputs import read_lagged
from panelcast.schema import ENRICHED, FEATURES, LAGS, MEASURES, TARGET
from panelcast.session import resolve_output_folder
from panelcast.sources.store import StoredTable, replace_by_key, save
from panelcast.sources.tables import read_table


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with CO2 lagged by 1, 3, 6 and 12 rows, and a row number for each complete row."""
    return features.number_complete_rows(read_lagged(spark, data_dir))


def enriched_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the table of complete, lagged feature rows from the raw feed and GDP responses in one job."""
    complete_rows = features.filter_complete_rows(
        read_lagged(spark, data_dir, ENRICHED)
    )
    return save(
        complete_rows.select(*PANEL_KEY, "complete_no", *MEASURES, *LAGS),
        f"{resolve_output_folder(spark, out_dir)}/features",
    )


def series_training_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each preprocessing step and the training status of each series or place."""
    counts = (
        read_lagged(spark, data_dir)
        .groupBy("series_key")
        .agg(*features.row_count_aggregates())
    )
    places = read_table(spark, data_dir, "places").select("series_key")
    return features.with_training_status(
        counts.join(places, "series_key", "full").fillna(0)
    )


def scaler_params(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a scaler per series, upsert its parameters by series key, and return the stored table."""
    scalers = (
        scaling.fit_scalers(features.filter_complete_rows(read_lagged(spark, data_dir)))
        .select(
            "series_key",
            "n_rows",
            scaling.explode_by_feature(mean="means", scale="scales"),
        )
        .select("series_key", "feature", "n_rows", "mean", "scale")
    )
    path = f"{resolve_output_folder(spark, out_dir)}/scaler_params"
    table = StoredTable(spark, path, scalers.schema, merge=replace_by_key("series_key"))
    table.update(scalers)
    return table.read()


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows with features standardised per series, and CO2 in tons as ``y``."""
    scaled = scaling.standardise(
        features.filter_complete_rows(read_lagged(spark, data_dir))
    )
    return scaled.selectExpr(*PANEL_KEY, f"{TARGET} AS y", *FEATURES)


def train_only_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scalers on training rows only; ``mean_shift`` measures the hold-out leakage of the default all-rows fit."""
    return (
        scaling.fit_training_scalers(
            features.filter_complete_rows(read_lagged(spark, data_dir))
        )
        .select(
            "series_key",
            "n_rows",
            scaling.explode_by_feature(
                mean="means", scale="scales", overall="overall_means"
            ),
        )
        .selectExpr(
            "series_key",
            "feature",
            "n_rows",
            "mean",
            "scale",
            "(overall - mean) / scale AS mean_shift",
        )
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scaled 12-row sliding windows with the next CO2 as target, split by time into fit, validation and test."""
    scaled = scaling.standardise(
        features.filter_complete_rows(read_lagged(spark, data_dir))
    )
    return features.sequences(features.label_splits(scaled)).select(
        "series_key", "seq_no", "target_date", "split", "y", "inputs"
    )


def inference_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest twelve complete rows, unscaled, as the input window for its next forecast."""
    windows = features.get_latest_windows(read_lagged(spark, data_dir)).filter(
        "is_full"
    )
    return windows.select(
        "series_key", "first_date", "last_date", "forecast_date", "n_skipped", "inputs"
    )
