"""Feature engineering on the panel: lags, complete rows, input sequences and their chronological split.

Lags and windows count rows, not months, so they skip over gaps. All steps share the same partitioning and sort order,
so chaining them shuffles the panel only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from panelcast.functions.cleaning import finite_or_null
from panelcast.functions.months import add_months_to_month_end
from panelcast.schema import (
    FEATURES,
    LAGS,
    MIN_SERIES_ROWS,
    TARGET,
    TRAIN_PERCENT,
    VALIDATION_PERCENT,
    WINDOW,
)

IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in (TARGET, *FEATURES))

_SERIES_WINDOW_SPEC = "PARTITION BY series_key ORDER BY obs_date"
OVER_ORDERED = f"OVER ({_SERIES_WINDOW_SPEC})"
OVER_CUMULATIVE = f"OVER ({_SERIES_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
OVER_WHOLE_SERIES = f"OVER ({_SERIES_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def add_lags(panel: DataFrame) -> DataFrame:
    """Add CO2 lags of 1, 3, 6 and 12 rows. Rows with null CO2 still count towards the offset and produce null lags.

    GDP that became infinite during enrichment is set to null, like any other non-finite measure.
    """
    cleaned = panel.withColumn("gdp_per_capita", finite_or_null("gdp_per_capita"))
    return cleaned.selectExpr(
        "*",
        *[
            f"lag({TARGET}, {lag}) {OVER_ORDERED} AS {name}"
            for name, lag in LAGS.items()
        ],
    )


def number_complete_rows(lagged: DataFrame) -> DataFrame:
    """Add ``complete_no``, the row number among a series' rows with the target and all features; null for other rows."""
    return lagged.selectExpr(
        "*",
        f"if({IS_COMPLETE}, count_if({IS_COMPLETE}) {OVER_CUMULATIVE}, NULL) AS complete_no",
    )


def filter_complete_rows(lagged: DataFrame) -> DataFrame:
    """Keep only complete rows, adding their row number ``complete_no`` and the per-series count ``n_complete``."""
    return lagged.filter(IS_COMPLETE).selectExpr(
        "*",
        f"bigint(row_number() {OVER_ORDERED}) AS complete_no",
        f"count(*) {OVER_WHOLE_SERIES} AS n_complete",
    )


def row_count_aggregates() -> list[Column]:
    """Return the ``n_rows`` and ``n_complete`` aggregate expressions for a series' lagged rows."""
    return [expr("count(*) AS n_rows"), expr(f"count_if({IS_COMPLETE}) AS n_complete")]


def with_split_sizes(
    df: DataFrame, validation_percent: int = VALIDATION_PERCENT
) -> DataFrame:
    """Derive ``n_sequences``, ``n_train`` (including validation), ``n_fit`` and ``n_test`` from ``n_complete``."""
    n_sequences = f"greatest(n_complete - {WINDOW}, 0)"
    n_train = f"({n_sequences} * {TRAIN_PERCENT} DIV 100)"
    return df.selectExpr(
        "*",
        f"{n_sequences} AS n_sequences",
        f"{n_train} AS n_train",
        f"{n_train} * {100 - validation_percent} DIV 100 AS n_fit",
        f"{n_sequences} - {n_train} AS n_test",
    )


def with_training_status(
    counts: DataFrame, validation_percent: int = VALIDATION_PERCENT
) -> DataFrame:
    """From :func:`row_count_aggregates`, derive the split sizes and ``status``: ``ok``, or why the series cannot be trained."""
    status_expr = f"""CASE
        WHEN n_rows = 0 THEN 'no_data'
        WHEN n_rows < {MIN_SERIES_ROWS} THEN 'too_short'
        WHEN n_fit = 0 THEN 'no_sequences'
        ELSE 'ok'
    END"""
    return with_split_sizes(counts, validation_percent).selectExpr(
        "*", f"{status_expr} AS status"
    )


def label_splits(
    complete_rows: DataFrame, validation_percent: int = VALIDATION_PERCENT
) -> DataFrame:
    """Treat each complete row as the target ``y`` of the preceding window, and add ``seq_no`` and ``split``.

    ``split`` is fit, validation or test, in chronological order, and null for leading rows without a full window.
    """
    seq_no = f"complete_no - {WINDOW}"
    split_expr = f"""CASE
        WHEN {seq_no} > n_train THEN 'test'
        WHEN {seq_no} > n_fit THEN 'validation'
        WHEN {seq_no} > 0 THEN 'fit'
    END"""
    return with_split_sizes(complete_rows, validation_percent).selectExpr(
        "*", f"{TARGET} AS y", f"{seq_no} AS seq_no", f"{split_expr} AS split"
    )


def sequences(labelled: DataFrame) -> DataFrame:
    """Return the labelled rows that have a full window, with its feature vectors as ``inputs``, oldest first."""
    lag_exprs = ", ".join(
        f"lag(_features, {lag}) {OVER_ORDERED}" for lag in range(WINDOW, 0, -1)
    )
    return (
        labelled.withColumn("_features", array(*FEATURES))
        .selectExpr(
            "* EXCEPT (_features)",
            "obs_date AS target_date",
            f"array({lag_exprs}) AS inputs",
        )
        .filter("split IS NOT NULL")
    )


def get_latest_windows(lagged: DataFrame) -> DataFrame:
    """Return one row per series with the input for its next forecast: the latest complete rows, unscaled, oldest first.

    ``inputs`` holds their features (flattened in ``features``) and ``targets`` their CO2; ``is_full`` indicates whether
    they fill a window. ``n_skipped`` counts the incomplete rows since the window's start, and ``latest`` is the
    date and value of the last non-null CO2 observation, even if its row is incomplete.
    """
    row_struct = (
        f"struct(obs_date, {TARGET} AS y, array({', '.join(FEATURES)}) AS features)"
    )
    return (
        lagged.selectExpr("*", f"{IS_COMPLETE} AS is_complete")
        .selectExpr(
            "*",
            f"count_if(is_complete) {OVER_WHOLE_SERIES} - count_if(is_complete) {OVER_CUMULATIVE} AS n_later",
        )
        .filter(f"n_later < {WINDOW}")
        .groupBy("series_key")
        .agg(
            expr(
                f"sort_array(collect_list({row_struct}) FILTER (WHERE is_complete)) AS recent"
            ),
            expr("count_if(NOT is_complete) AS n_skipped"),
            expr(
                f"max(struct(obs_date, {TARGET})) FILTER (WHERE {TARGET} IS NOT NULL) AS latest"
            ),
        )
        .selectExpr(
            "* EXCEPT (recent)",
            f"array_size(recent) = {WINDOW} AS is_full",
            "array_min(recent.obs_date) AS first_date",
            "array_max(recent.obs_date) AS last_date",
            "recent.features AS inputs",
            "flatten(recent.features) AS features",
            "recent.y AS targets",
        )
        .withColumn("forecast_date", add_months_to_month_end("last_date"))
    )
