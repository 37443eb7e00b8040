"""Point-in-time backtest of saved models: forecast at each month end using only the reports received by then."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, date_from_unix_date, expr, inline

from panelcast.kernels.series import PackedSeries
from panelcast.operators.enrich import enrich_for_models
from panelcast.operators.latest import get_latest_records
from panelcast.operators.panel import PANEL_KEY
from panelcast.operators.saved import join_saved_pairs
from panelcast.operators.series_tasks import map_series
from panelcast.schema import LAGS, MEASURES, WINDOW
from panelcast.session import repartition_across_cores

_REPLAY_RESULT_DDL = "issue_date array<int>, n_complete array<bigint>, forecast_date array<int>, forecast array<double>"


def replay_forecasts(reports: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the forecast and final ``actual`` for each series and ``issue_date`` with a full input window.

    Only series with a valid model/scaler pair are included. Reports are deduplicated to the latest per observation
    date and issue month, which bounds the size of a series however often it is restated. Each series is sent to
    Python once and its panel is rebuilt incrementally there, avoiding a join against every month.
    """
    with_issue_date = reports.withColumn(
        "issue_date", expr("last_day(date(received_at))")
    )
    changes = get_latest_records(
        with_issue_date, [*PANEL_KEY, "issue_date"], ["received_at", "report_id"]
    )
    changes, pairs = enrich_for_models(changes, pairs)
    change_struct = f"struct(unix_date(issue_date) AS issue, unix_date(obs_date) AS day, array({', '.join(MEASURES)}) AS row)"
    packed = (
        repartition_across_cores(changes, "series_key")
        .groupBy("series_key")
        .agg(expr(f"sort_array(collect_list({change_struct})) AS changes"))
        .selectExpr(
            "series_key",
            "changes.issue AS issues",
            "changes.day AS days",
            "flatten(changes.row) AS measures",
        )
    )
    replayed = map_series(
        join_saved_pairs(packed, pairs),
        _replay_series,
        ["series_key"],
        f"{_REPLAY_RESULT_DDL}, actual array<double>",
    )
    return replayed.select(
        "series_key", inline(arrays_zip(*replayed.columns[1:]))
    ).withColumns(
        {
            "issue_date": date_from_unix_date("issue_date"),
            "forecast_date": date_from_unix_date("forecast_date"),
            "actual": expr("nanvl(actual, NULL)"),
        }
    )


def _replay_series(series: PackedSeries) -> dict:
    days, day_indices = np.unique(series.row["days"], return_inverse=True)
    issues, offsets = np.unique(series.row["issues"], return_index=True)
    measures = series.row["measures"].reshape(-1, len(MEASURES))
    panel = np.empty((len(days), len(MEASURES)))
    is_known = np.zeros(len(days), bool)
    forecast_inputs = []
    for issue, changed_indices, rows in zip(
        issues, np.split(day_indices, offsets[1:]), np.split(measures, offsets[1:])
    ):
        panel[changed_indices], is_known[changed_indices] = rows, True
        lagged = _append_lags(panel[is_known])
        complete = np.flatnonzero(~np.isnan(lagged).any(axis=1))
        if len(complete) >= WINDOW:
            forecast_inputs.append(
                (
                    issue,
                    len(complete),
                    days[is_known][complete[-1]],
                    lagged[complete[-WINDOW:], 1:],
                )
            )
    if not forecast_inputs:
        return {}
    issue_days, n_complete, last_days, windows = map(np.array, zip(*forecast_inputs))
    last_months = last_days.astype("datetime64[D]").astype("datetime64[M]")
    target_days = (last_months + 2).astype("datetime64[D]").astype(np.int32) - 1
    actuals_by_day = dict(zip(days, panel[:, 0]))
    return {
        "issue_date": issue_days,
        "n_complete": n_complete,
        "forecast_date": target_days,
        "forecast": series.saved_model().predict(series.scale(windows)),
        "actual": np.array([actuals_by_day.get(day, np.nan) for day in target_days]),
    }


def _append_lags(measures: np.ndarray) -> np.ndarray:
    """Append CO2 lag columns to a matrix of measures whose first column is CO2."""
    max_lag = max(LAGS.values())
    co2 = np.concatenate((np.full(max_lag, np.nan), measures[:, 0]))
    return np.column_stack(
        [measures, *(co2[max_lag - lag : len(co2) - lag] for lag in LAGS.values())]
    )
