"""Per-series feature standardisation. The target is left unscaled.

Spark ML's StandardScaler is unsuitable here: it fits one scaler for the whole table and uses the sample standard
deviation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, count, expr, inline

from panelcast.operators.features import OVER_WHOLE_SERIES, with_split_sizes
from panelcast.schema import FEATURES, WINDOW

# Matches complete rows that fall in the input window of at least one training sequence.
IS_TRAINING_ROW = f"complete_no < n_train + {WINDOW}"


def _build_feature_array(template: str) -> Column:
    return expr(
        "array({})".format(", ".join(template.format(x=name) for name in FEATURES))
    )


def scaler_aggregates(condition: str = "true") -> list[Column]:
    """Return aggregates that fit a scaler on rows matching ``condition``: ``means`` and ``scales``, in feature order.

    The scale is the population standard deviation. A constant feature gets its exact value as the mean and a scale
    of 1, so it standardises to 0.
    """
    value = f"if({condition}, {{x}}, NULL)"
    return [
        _build_feature_array(
            f"if(min({value}) = max({value}), min({value}), avg({value}))"
        ).alias("means"),
        _build_feature_array(
            f"if(min({value}) = max({value}) OR stddev_pop({value}) = 0, 1D, stddev_pop({value}))"
        ).alias("scales"),
    ]


def fit_scalers(complete_rows: DataFrame) -> DataFrame:
    """Fit one scaler per series on all its complete rows, and report their count as ``n_rows``."""
    return complete_rows.groupBy("series_key").agg(
        count("*").alias("n_rows"), *scaler_aggregates()
    )


def fit_training_scalers(complete_rows: DataFrame) -> DataFrame:
    """Fit one scaler per series with training sequences, excluding the hold-out. ``overall_means`` covers all rows."""
    return (
        with_split_sizes(complete_rows)
        .filter("n_train > 0")
        .groupBy("series_key")
        .agg(
            expr(f"count_if({IS_TRAINING_ROW}) AS n_rows"),
            *scaler_aggregates(IS_TRAINING_ROW),
            _build_feature_array("if(min({x}) = max({x}), min({x}), avg({x}))").alias(
                "overall_means"
            ),
        )
    )


def standardise(complete_rows: DataFrame) -> DataFrame:
    """Fit each series' scaler on all its complete rows and apply it in a single pass."""
    return complete_rows.withColumns(
        {
            name: expr(
                f"coalesce(try_divide({name} - avg({name}) {OVER_WHOLE_SERIES}, stddev_pop({name}) {OVER_WHOLE_SERIES}), 0)"
            )
            for name in FEATURES
        }
    )


def apply_scalers(df: DataFrame, scalers: DataFrame) -> DataFrame:
    """Scale the features with previously fitted scalers. Series without a scaler are dropped."""
    return df.join(scalers, "series_key").withColumns(
        {
            name: expr(f"({name} - means[{i}]) / scales[{i}]")
            for i, name in enumerate(FEATURES)
        }
    )


def explode_by_feature(**arrays: str) -> Column:
    """Return a generator expression that yields one row per ``feature`` with the matching element of each array."""
    feature_names = _build_feature_array("'{x}'").alias("feature")
    return inline(
        arrays_zip(
            feature_names, *[col(array).alias(name) for name, array in arrays.items()]
        )
    )


def compute_feature_drift(complete_rows: DataFrame, scalers: DataFrame) -> DataFrame:
    """Measure feature drift as the mean and maximum absolute z-score of each latest window under its saved scaler."""
    latest_window = complete_rows.filter(
        f"n_complete >= {WINDOW} AND complete_no > n_complete - {WINDOW}"
    )
    return (
        apply_scalers(
            latest_window, scalers.select("series_key", "scaler_id", "means", "scales")
        )
        .groupBy("series_key", "scaler_id")
        .agg(
            _build_feature_array("avg({x})").alias("mean_zs"),
            _build_feature_array("max(abs({x}))").alias("max_abs_zs"),
        )
        .select(
            "series_key",
            "scaler_id",
            explode_by_feature(mean_z="mean_zs", max_abs_z="max_abs_zs"),
        )
        .select("series_key", "feature", "scaler_id", "mean_z", "max_abs_z")
    )
