"""Apply incoming data or revised GDP figures to stored series, returning only the series that change.

All steps operate per series on panel rows. A series has at most one row per day and source.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    raise_error,
    struct,
    when,
    xxhash64,
)

from panelcast.operators.enrich import enrich_gdp
from panelcast.operators.panel import PANEL_KEY, row_hash
from panelcast.schema import MEASURES

# Merge priority (the ``layer`` column) by source. Stored rows have priority 0; the highest priority wins for each date.
SOURCE_PRIORITIES = {"feed": 1, "file": 2, "backfill": -1}

_LAYER_WINDOW_SPEC = "PARTITION BY series_key ORDER BY obs_date, layer"
_OVER_FULL_SERIES = f"OVER ({_LAYER_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def merge_series_updates(stored: DataFrame, **updates: DataFrame) -> DataFrame:
    """Merge incoming panels, keyed by source, into the stored rows and return all rows of the series that changed.

    ``feed`` rows are upserted by date. ``file`` rows overwrite their entire series. ``backfill`` rows apply only
    to series with no other rows. Each row records the ``source`` that last wrote it.
    """
    combined = stored.select(*PANEL_KEY, *MEASURES, "source", lit(0).alias("layer"))
    for source, panel in updates.items():
        combined = combined.union(
            panel.select(
                *PANEL_KEY, *MEASURES, lit(source), lit(SOURCE_PRIORITIES[source])
            )
        )
    max_priority = f"max(layer) {_OVER_FULL_SERIES}"
    file_priority = SOURCE_PRIORITIES["file"]
    backfill_priority = SOURCE_PRIORITIES["backfill"]
    is_current = f"""lead(obs_date) OVER ({_LAYER_WINDOW_SPEC}) IS DISTINCT FROM obs_date
        AND (layer = {max_priority} OR ({max_priority} != {file_priority} AND layer != {backfill_priority}))"""
    # XOR the hashes of inserted and deleted rows. They cancel to zero when the series is unchanged.
    change_checksum = f"bit_xor(if(holds = (layer = 0), 0, digest)) {_OVER_FULL_SERIES}"
    return (
        combined.withColumns(
            {"holds": expr(is_current), "digest": xxhash64(row_hash(), "source")}
        )
        .withColumn("turnover", expr(change_checksum))
        .filter("holds AND turnover != 0")
        .select(*PANEL_KEY, *MEASURES, "source")
    )


def enrich_preserving_raw_gdp(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Enrich GDP and add ``in_combined``, keeping the raw value in ``own_gdp`` as the input to later enrichments."""
    enriched = enrich_gdp(df.withColumn("own_gdp", col("gdp_per_capita")), lookup)
    return enriched.selectExpr(
        *df.columns, "own_gdp", "held_out IS NOT TRUE AS in_combined"
    )


def revert_enrichment(stored: DataFrame) -> DataFrame:
    """Restore the raw GDP of stored rows, moving the enriched values into the ``before`` struct."""
    error_message = "A load job wrote this panel without the GDP of the feed. Keep it current in a folder of its own."
    raw_gdp = when(isnull("source"), raise_error(error_message)).otherwise(
        col("own_gdp")
    )
    restored = stored.withColumns(
        {"before": struct("gdp_per_capita", "in_combined"), "gdp_per_capita": raw_gdp}
    )
    return restored.drop("own_gdp", "in_combined")


def re_enrich(stored: DataFrame, lookup: DataFrame) -> DataFrame:
    """Re-enrich stored rows with a new lookup and return all rows of the series that changed, with ``old_gdp``."""
    has_changed = "bool_or(before != struct(gdp_per_capita, in_combined)) OVER (PARTITION BY series_key)"
    enriched = enrich_preserving_raw_gdp(revert_enrichment(stored), lookup).withColumn(
        "differs", expr(has_changed)
    )
    return enriched.filter("differs").selectExpr(
        "* EXCEPT (before, differs)", "before.gdp_per_capita AS old_gdp"
    )
