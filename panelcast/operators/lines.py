"""Simple linear regression of the target on the window's latest CO2 lag, using only SQL aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from panelcast.functions.metrics import mae, rmse
from panelcast.operators.features import OVER_ORDERED, OVER_WHOLE_SERIES
from panelcast.operators.scaling import scaler_aggregates
from panelcast.schema import FEATURES, N_INPUTS

INPUT_FEATURE = "co2_lag_1"
MIN_BACKTEST_SEQUENCES = 24


def _add_regression_columns(labelled_df: DataFrame) -> DataFrame:
    """Add each sequence's unscaled ``x``, plus ``train_x`` and ``train_y``, which are null outside the train split."""
    return labelled_df.selectExpr(
        "*", f"lag({INPUT_FEATURE}) {OVER_ORDERED} AS x"
    ).selectExpr(
        "*",
        "if(split != 'test', x, NULL) AS train_x",
        "if(split != 'test', y, NULL) AS train_y",
    )


def _least_squares_exprs(x: str, y: str, over: str = "") -> list[str]:
    """Return SQL expressions for the least-squares ``slope`` (0 if x is constant) and the means of x and y."""
    return [
        f"if(min({x}) {over} = max({x}) {over}, 0, coalesce(regr_slope({y}, {x}) {over}, 0)) AS slope",
        f"avg({x}) {over} AS centre_x",
        f"avg({y}) {over} AS centre_y",
    ]


_YHAT_EXPR = "centre_y + slope * (x - centre_x) AS yhat"


def fit_simple_regressions(labelled_df: DataFrame) -> DataFrame:
    """Return each trainable series' scaler and a regression on the standardised input, fitted on the train split.

    ``coefs`` zero-pads the slope to the full window, so the model is stored and run like any other linear model.
    """
    feature_idx = FEATURES.index(INPUT_FEATURE)
    left_pad = N_INPUTS - len(FEATURES) + feature_idx
    right_pad = len(FEATURES) - feature_idx - 1
    return (
        _add_regression_columns(labelled_df)
        .filter("n_fit > 0")
        .groupBy("series_key", "n_train")
        .agg(
            *map(expr, _least_squares_exprs("train_x", "train_y")), *scaler_aggregates()
        )
        .withColumn(
            "intercept", expr(f"centre_y + slope * (means[{feature_idx}] - centre_x)")
        )
        .withColumn("slope", expr(f"slope * scales[{feature_idx}]"))
        .selectExpr(
            "* EXCEPT (centre_x, centre_y)",
            f"concat(array_repeat(0D, {left_pad}), array(slope), array_repeat(0D, {right_pad})) AS coefs",
        )
    )


def predict_simple_regressions(labelled_df: DataFrame) -> DataFrame:
    """Return actual and predicted values on the holdout set of every trainable series."""
    return (
        _add_regression_columns(labelled_df)
        .selectExpr("*", *_least_squares_exprs("train_x", "train_y", OVER_WHOLE_SERIES))
        .filter("n_fit > 0 AND split = 'test'")
        .selectExpr("series_key", "obs_date AS target_date", "y", _YHAT_EXPR)
    )


def yearly_backtest(labelled_df: DataFrame) -> DataFrame:
    """Run an expanding-window backtest per series, scoring each year with a regression fitted on all prior years.

    The fits are running aggregates, so each sequence is read once regardless of the number of years.
    """
    prior_years = "OVER (PARTITION BY series_key ORDER BY test_year RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        _add_regression_columns(labelled_df)
        .filter("split IS NOT NULL")
        .selectExpr("series_key", "year(obs_date) AS test_year", "x", "y")
        .selectExpr(
            "*",
            f"count(*) {prior_years} AS n_train",
            *_least_squares_exprs("x", "y", prior_years),
        )
        .filter(f"n_train >= {MIN_BACKTEST_SEQUENCES}")
        .selectExpr("*", _YHAT_EXPR)
        .groupBy("series_key", "test_year", "n_train")
        .agg(count("*").alias("n_test"), mae().alias("mae"), rmse().alias("rmse"))
    )
