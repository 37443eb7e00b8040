"""Lags and sliding windows for series of unbounded length, which may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.operators.ordered import OrderedGroups
from panelcast.schema import LAGS, TARGET, TRAIN_PERCENT, WINDOW


def add_report_lags(reports_df: DataFrame) -> DataFrame:
    """Compute CO2 lags over each series' distinct reports, including restatements, ordered by date and arrival."""
    order_by = ["obs_date", "received_at", "report_id"]
    values_df = reports_df.select("series_key", *order_by, TARGET)
    groups = OrderedGroups(values_df, "series_key", order_by)
    lagged_df = groups.with_lags(groups.place(values_df).distinct(), TARGET, LAGS)
    return lagged_df.select("report_id", "series_key", "row_no", TARGET, *LAGS)


def build_sliding_windows(
    df: DataFrame,
    by: str,
    order_by: Sequence[str],
    value_col: str,
    length: int = WINDOW,
) -> DataFrame:
    """Return rows with at least ``length`` preceding rows, adding the last ``length`` prior values as ``inputs``.

    ``inputs`` is ordered oldest first. ``seq_no`` numbers a series' windows from 1 to ``n_sequences``, and ``split``
    assigns the earlier ones to train and the rest to test.
    """
    lags = {f"_lag_{offset}": offset for offset in range(length, 0, -1)}
    groups = OrderedGroups(df, by, order_by)
    return (
        groups.with_lags(groups.place(df), value_col, lags)
        .filter(f"row_no > {length}")
        .selectExpr(
            *df.columns,
            f"row_no - {length} AS seq_no",
            f"n_rows - {length} AS n_sequences",
            f"if(row_no - {length} <= (n_rows - {length}) * {TRAIN_PERCENT} DIV 100, 'train', 'test') AS split",
            f"array({', '.join(lags)}) AS inputs",
        )
    )
