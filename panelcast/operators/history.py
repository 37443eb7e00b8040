"""Historical summaries of the panel: latest rows, yearly means and distributions across series."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    hll_sketch_agg,
    percentile_approx,
    year,
)

from panelcast.functions.cleaning import series_key
from panelcast.schema import MEASURES, TARGET

# HyperLogLog distinct counts use 2^14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def get_latest_series_rows(panel: DataFrame, limit: int) -> DataFrame:
    """Return each series' latest ``limit`` rows (``recency`` 1 is the newest), with the full series' year range and row count."""
    newest_first = "PARTITION BY series_key ORDER BY obs_date DESC"
    over_whole_series = f"OVER ({newest_first} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return panel.selectExpr(
        "series_key",
        f"row_number() OVER ({newest_first}) AS recency",
        "obs_date",
        *MEASURES,
        f"year(min(obs_date) {over_whole_series}) AS first_year",
        f"year(max(obs_date) {over_whole_series}) AS last_year",
        f"count(*) {over_whole_series} AS n_rows",
    ).filter(f"recency <= {limit}")


def compute_yearly_trend(panel: DataFrame) -> DataFrame:
    """Compute mean CO2 per series and year, with the year-over-year change and the change since the series' first year."""
    over_years = "OVER (PARTITION BY series_key ORDER BY obs_year)"
    return (
        panel.filter(f"{TARGET} IS NOT NULL")
        .groupBy("series_key", year("obs_date").alias("obs_year"))
        .agg(count("*").alias("n_rows"), avg(TARGET).alias("mean_co2"))
        .selectExpr(
            "*",
            f"obs_year - first(obs_year) {over_years} AS years_elapsed",
            f"if(lag(obs_year) {over_years} = obs_year - 1, mean_co2 - lag(mean_co2) {over_years}, NULL) AS change_on_year",
            f"mean_co2 - first(mean_co2) {over_years} AS change_since_start",
        )
    )


def approx_quantiles(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute ``n_values`` and the named quantiles of a column's non-null values per key, using mergeable sketches.

    Each quantile is an observed value whose rank is off by at most ``rank_error * n_values``.
    """
    percentiles = percentile_approx(
        value_col, list(quantiles.values()), int(1 / rank_error)
    )
    return (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(keys)
        .agg(count("*").alias("n_values"), percentiles.alias("found"))
        .selectExpr(
            *keys,
            "n_values",
            *[f"found[{i}] AS {name}" for i, name in enumerate(quantiles)],
        )
    )


def estimate_reporting_series(readings: DataFrame) -> DataFrame:
    """Return the row count and the approximate monthly and cumulative distinct series counts per arrival month.

    The cumulative estimate merges the monthly sketches, so its unpartitioned window handles only one small row per month.
    """
    return (
        readings.filter("country != ''")
        .groupBy(expr("last_day(received_at) AS month_end"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(series_key("country"), SKETCH_BITS).alias("sketch"),
        )
        .selectExpr(
            "month_end",
            "n_rows",
            "hll_sketch_estimate(sketch) AS n_series",
            "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY month_end)) AS n_series_so_far",
        )
    )
