"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap the columns in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression at every reference, which would
    repeat work such as text parsing or model validation. Filters on a generator's output are not pushed down.
    """
    return inline(array(struct(*columns)))
