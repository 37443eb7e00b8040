"""Deduplicate the raw feed into the panel, which holds the latest record for each series and date.

The feed is skewed because a series can be restated any number of times. The panel is not: a series has at most one
row per calendar day, regardless of the size of the feed. Every per-series window or aggregate elsewhere in the
library runs on the panel and relies on that bound.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, count, lit, struct, xxhash64

from panelcast.functions.cleaning import finite_or_null, series_key
from panelcast.operators.latest import get_latest_records
from panelcast.operators.ordered import OrderedGroups
from panelcast.schema import MEASURES

PANEL_KEY = ["series_key", "obs_date"]

_HAS_KEY = "obs_date IS NOT NULL AND country != ''"


def normalize_readings(readings_df: DataFrame) -> DataFrame:
    """Drop readings without a date or country, derive ``series_key``, and replace non-finite measures with null."""
    return readings_df.filter(_HAS_KEY).select(
        series_key("country").alias("series_key"),
        "obs_date",
        "report_id",
        *[finite_or_null(name).alias(name) for name in MEASURES],
        "received_at",
    )


def get_distinct_series_keys(readings_df: DataFrame) -> DataFrame:
    """Return the distinct ``series_key`` values that :func:`normalize_readings` would produce.

    Country names are deduplicated first, so each key is computed once per spelling rather than once per reading.
    """
    countries_df = readings_df.filter(_HAS_KEY).select("country").distinct()
    return countries_df.select(series_key("country").alias("series_key")).distinct()


def build_report_groups(reports_df: DataFrame) -> OrderedGroups:
    """Build the chunking for raw reports, whose series, unlike the panel's, can be too large for one join task."""
    return OrderedGroups(reports_df, "series_key", ["report_id"])


def get_latest_reports(
    reports_df: DataFrame, sorted_by: Sequence[str] = ()
) -> DataFrame:
    """Return the last received report for each series and date, breaking ties by highest ``report_id``.

    The entire row is taken from that report. The ranking sort also leaves each partition ordered by the
    ``sorted_by`` columns, which must be functionally dependent on series and date.
    """
    return get_latest_records(
        reports_df, [*sorted_by, *PANEL_KEY], ["received_at", "report_id"]
    )


def to_panel(readings_df: DataFrame) -> DataFrame:
    """Build the panel of ``series_key``, ``obs_date`` and the four measures from raw readings."""
    return get_latest_reports(normalize_readings(readings_df)).select(
        *PANEL_KEY, *MEASURES
    )


def panel_with_report_counts(readings_df: DataFrame) -> DataFrame:
    """Build the panel with each row's latest ``report_id`` and ``n_reports``, its number of distinct reports."""
    return (
        normalize_readings(readings_df)
        .distinct()
        .groupBy(PANEL_KEY)
        .agg(
            F.max(struct("received_at", "report_id", *MEASURES)).alias("winner"),
            count("*").alias("n_reports"),
        )
        .select(*PANEL_KEY, "winner.*", "n_reports")
        .drop("received_at")
    )


def row_hash() -> Column:
    """Return a hash of a panel row's date and measures.

    Spark's hash skips nulls, so they are replaced with NaN to make the hash depend on which measures are null.
    """
    return xxhash64(
        "obs_date", *(coalesce(name, lit(float("nan"))) for name in MEASURES)
    )


def series_hash() -> Column:
    """Return an order-independent aggregate hash of the dates and measures in a series' panel rows."""
    return bit_xor(row_hash())
