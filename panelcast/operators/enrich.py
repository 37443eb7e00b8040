"""Enrich monthly rows with the nearest year-end value of a yearly indicator.

This is an as-of join with a small right side: each indicator code's records come from a single response. They are
attached to each place as a sorted array indexed by year, where a row looks up its previous and next record. The large
side needs only one left join, on ``series_key``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from panelcast.functions.cleaning import finite_or_null
from panelcast.operators.asof import select_asof_match
from panelcast.operators.ordered import OrderedGroups
from panelcast.schema import MEASURES

TOLERANCE = timedelta(days=400)
GDP_LOOKUP = "gdp_lookup"


def build_indicator_lookup(places: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return each place with its indicator code's ``records`` sorted by date, or null if there are none.

    ``n_earlier`` maps every calendar year within the tolerance of a record to the number of records before that year.
    """
    tolerance_years = TOLERANCE.days // 365
    years_in_tolerance = f"sequence(y - {tolerance_years}, y + {tolerance_years + 1})"
    records_by_code = (
        indicators.groupBy("indicator_code")
        .agg(
            expr(
                "sort_array(collect_list(struct(year_end, record_no, amount))) AS records"
            )
        )
        .selectExpr("*", "transform(records.year_end, day -> year(day)) AS years")
        .selectExpr(
            "*",
            f"array_distinct(flatten(transform(years, y -> {years_in_tolerance}))) AS near",
        )
        .selectExpr(
            "indicator_code",
            "records",
            "map_from_arrays(near, transform(near, year -> size(filter(years, y -> y < year)))) AS n_earlier",
        )
    )
    place_codes = places.select(
        "series_key", "indicator_code", "gdp_factor", "held_out"
    )
    return OrderedGroups(place_codes, "indicator_code", ["series_key"]).look_up(
        place_codes, records_by_code
    )


def match_indicator(
    df: DataFrame, lookup: DataFrame, groups: OrderedGroups | None = None
) -> DataFrame:
    """Add the place's columns, ``has_indicator`` and ``match``, the record nearest in date within the tolerance.

    Ties go to the earlier year-end. For a duplicated year, a backward match takes the last record and a forward
    match the first. A record with a null amount still matches. Pass ``groups`` when matching raw reports.
    """
    joined = (
        groups.look_up(df, lookup) if groups else df.join(lookup, "series_key", "left")
    )
    # Use the next day's year, because on 31 December that year's own records already count as preceding.
    n_preceding = "n_earlier[year(obs_date + 1)]"
    return (
        joined.selectExpr(
            "* EXCEPT (n_earlier)",
            "records IS NOT NULL AS has_indicator",
            f"{n_preceding} AS _n_behind",
        )
        .selectExpr(
            "*",
            "get(records, _n_behind - 1) AS _backward",
            "get(records, _n_behind) AS _forward",
        )
        .withColumn(
            "match",
            select_asof_match(
                "obs_date", "_backward", "_forward", "year_end", TOLERANCE
            ),
        )
        .drop("records", "_n_behind", "_backward", "_forward")
    )


def enrich_gdp(
    df: DataFrame, lookup: DataFrame, groups: OrderedGroups | None = None
) -> DataFrame:
    """Replace ``gdp_per_capita`` in series that have an indicator, keeping the columns :func:`match_indicator` adds.

    Uses the matched amount, falling back to the row's own value. Either is multiplied by the place's
    ``gdp_factor``, which lets a city derive its GDP from its country's.
    """
    gdp_expr = "coalesce(match.amount, gdp_per_capita) * coalesce(gdp_factor, 1)"
    return match_indicator(df, lookup, groups).withColumn(
        "gdp_per_capita", expr(f"if(has_indicator, {gdp_expr}, gdp_per_capita)")
    )


def enrich_panel(panel: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the panel with enriched GDP and ``in_combined``, which is false only for held-out places."""
    return enrich_gdp(panel, lookup).selectExpr(
        "series_key", "obs_date", *MEASURES, "held_out IS NOT TRUE AS in_combined"
    )


def with_gdp_lookup(models: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach each place's yearly GDP to its series' model as the ``GDP_LOOKUP`` struct, so both are read together."""
    gdp_struct = struct("gdp_factor", "records", "n_earlier").alias(GDP_LOOKUP)
    return models.join(lookup.select("series_key", gdp_struct), "series_key", "left")


def enrich_for_models(df: DataFrame, models: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Enrich the series whose model has a ``GDP_LOOKUP``; return all rows and the models without that column."""
    if GDP_LOOKUP not in models.columns:
        return df, models
    enriched = enrich_gdp(df, models.select("series_key", f"{GDP_LOOKUP}.*"))
    return enriched.withColumn(
        "gdp_per_capita", finite_or_null("gdp_per_capita")
    ).select(df.columns), models.drop(GDP_LOOKUP)


def compute_gdp_coverage(panel: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count each series' rows by GDP source: the indicator (and how many look ahead), their own value, or none."""
    return (
        match_indicator(panel, lookup)
        .groupBy("series_key")
        .agg(
            expr("bool_or(has_indicator) AS has_indicator"),
            expr("count(match.amount) AS n_indicator"),
            expr(
                "count_if(match.amount IS NOT NULL AND match.year_end > obs_date) AS n_ahead"
            ),
            expr(
                "count_if(match.amount IS NULL AND gdp_per_capita IS NOT NULL) AS n_own"
            ),
            expr("count_if(match.amount IS NULL AND gdp_per_capita IS NULL) AS n_none"),
        )
    )
