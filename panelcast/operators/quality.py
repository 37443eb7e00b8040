"""Data quality checks for the raw feed, the landed responses and the panel's calendar coverage."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    bool_or,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from panelcast.functions.cleaning import finite_or_null, series_key
from panelcast.functions.months import (
    N_MONTHS,
    month_end,
    month_index,
    is_calendar_month_end,
)
from panelcast.operators.panel import build_report_groups
from panelcast.schema import FIRST_MONTH_END, LAST_MONTH_END, MEASURES, TARGET
from panelcast.session import repartition_across_cores


def add_rule_violations(
    readings: DataFrame,
    places: DataFrame,
    start: date = FIRST_MONTH_END,
    end: date = LAST_MONTH_END,
) -> DataFrame:
    """Deduplicate reports, keeping all columns, and add ``broken_rules``: the schema rules each one violates."""
    rules = {
        "no_country": expr("coalesce(country, '') = ''"),
        "unknown_place": expr("country != '' AND is_known IS NULL"),
        "no_date": isnull("obs_date"),
        "off_calendar": ~is_calendar_month_end("obs_date", start, end),
        "missing_measure": reduce(
            or_, (isnull(finite_or_null(name)) for name in MEASURES)
        ),
        "negative_co2": finite_or_null(TARGET) < 0,
        "share_out_of_range": ~finite_or_null("renewable_share").between(0, 1),
    }
    violations = array_remove(
        array(*[when(cond, name).otherwise("") for name, cond in rules.items()]), ""
    )
    join_key = {"series_key": series_key("country")}
    known_places = places.selectExpr("series_key", "true AS is_known")
    joined = build_report_groups(readings.withColumns(join_key)).look_up(
        readings.distinct().withColumns(join_key), known_places
    )
    return joined.select(*readings.columns, violations.alias("broken_rules"))


def find_name_variants(readings: DataFrame) -> DataFrame:
    """Return one row per spelling of a country name. ``is_first`` marks the first spelling received for the series."""
    return (
        readings.filter("country != ''")
        .select("report_id", "country", "obs_date", "received_at")
        .distinct()
        .groupBy("country")
        .agg(
            count("*").alias("n_reports"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.min(struct("received_at", "report_id")).alias("arrival"),
        )
        .withColumn("series_key", series_key("country"))
        .selectExpr(
            "country",
            "series_key",
            "n_reports",
            "first_date",
            "last_date",
            "count(*) OVER (PARTITION BY series_key) AS n_spellings",
            "arrival = min(arrival) OVER (PARTITION BY series_key) AS is_first",
        )
    )


def find_monthly_gaps(panel: DataFrame, places: DataFrame) -> DataFrame:
    """Return each place's maximal ranges of consecutive months without a CO2 value.

    Each series is first aggregated into a bitmap with one bit per month. A gap lies between two successive set bits.
    """
    word_aggs = [
        f"bit_or(if(month DIV 64 = {i}, shiftleft(1L, pmod(month, 64)), 0L))"
        for i in range(N_MONTHS // 64 + 1)
    ]
    bitmaps = (
        panel.filter(is_calendar_month_end("obs_date") & isnotnull(TARGET))
        .withColumn("month", month_index("obs_date"))
        .groupBy("series_key")
        .agg(expr(f"array({', '.join(word_aggs)}) AS words"))
    )
    present_months = f"filter(sequence(0, {N_MONTHS - 1}), month -> getbit(words[int(month DIV 64)], pmod(month, 64)) = 1)"
    return (
        repartition_across_cores(places.select("series_key"), "series_key")
        .join(bitmaps, "series_key", "left")
        .selectExpr("series_key", f"{present_months} AS present")
        .selectExpr(
            "*",
            "array_prepend(present, -1) AS previous",
            f"array_append(present, {N_MONTHS}) AS following",
        )
        .selectExpr("series_key", "inline_outer(arrays_zip(previous, following))")
        .filter("following - previous > 1")
        .select(
            "series_key",
            month_end(col("previous") + 1).alias("first_month"),
            month_end(col("following") - 1).alias("last_month"),
            expr("following - previous - 1 AS n_months"),
        )
    )


def audit_responses(responses: DataFrame, latest_ids: DataFrame) -> DataFrame:
    """Summarise each distinct validated response: its verdict, record counts, and whether it is in ``latest_ids``."""
    return (
        responses.selectExpr(
            "response_id",
            "indicator_code",
            "verdict",
            "array_size(records) AS n_records",
            "array_size(filter(records, record -> record.amount IS NULL)) AS n_null",
            "array_size(array_distinct(records.year)) AS n_years",
        )
        .distinct()
        .join(
            latest_ids.selectExpr("response_id", "true AS is_newest"),
            "response_id",
            "left",
        )
        .fillna({"is_newest": False})
    )


def find_missing_artifacts(
    required: DataFrame, artifacts: dict[str, DataFrame]
) -> DataFrame:
    """Return one row per required series and missing ``artifact``, with the series' full list in ``missing``.

    ``artifacts`` maps each artifact name to a DataFrame whose ``series_key`` column lists the series that have it.
    """
    artifact_dfs = [
        df.select("series_key", lit(name).alias("held"))
        for name, df in artifacts.items()
    ]
    presence_flags = (
        reduce(DataFrame.unionByName, artifact_dfs)
        .groupBy("series_key")
        .agg(*[bool_or(col("held") == name).alias(f"has_{name}") for name in artifacts])
    )
    missing = array_compact(
        array(*[when(expr(f"has_{name} IS NOT TRUE"), name) for name in artifacts])
    )
    return (
        required.join(presence_flags, "series_key", "left")
        .select(*required.columns, missing.alias("missing"))
        .withColumn("artifact", explode("missing"))
    )
