"""Expressions that normalise names and numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit, when

SERIES_BUCKETS = 1 << 16


def series_key(col_name: str) -> Column:
    """Normalise a place name to a series key: lowercase it and replace spaces with underscores, without trimming."""
    return expr(f"replace(lower({col_name}), ' ', '_')")


def series_bucket(key_col: str = "series_key") -> Column:
    """Return the hash ``bucket`` used to cluster tables for point lookups by series or another key."""
    return expr(f"int(pmod(xxhash64({key_col}), {SERIES_BUCKETS})) AS bucket")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinities with null, so that missing values have a single representation."""
    return expr(f"CASE WHEN abs({col_name}) < double('inf') THEN {col_name} END")


def clip(
    value: Column, low: Column | float | None = None, high: Column | float | None = None
) -> Column:
    """Clip a value to the given bounds. A null bound leaves that side unbounded; a null value stays null."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))
