"""As-of join: match each row to the nearest row in time from another table."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from panelcast.operators.ordered import OrderedGroups

Direction = Literal["nearest", "backward", "forward"]


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: str,
    on: str,
    *,
    tolerance: timedelta | float | None = None,
    direction: Direction = "nearest",
    right_order: Sequence[str] = (),
    left_order: Sequence[str] = (),
) -> DataFrame:
    """Add a ``match`` struct to every left row: the right row with the same ``by`` key that is nearest in ``on``.

    ``on`` is a date, timestamp or numeric column, and the tolerance is inclusive. Ties in distance go to the earlier
    row. Right rows with the same time are ordered by ``right_order``: a backward search (which includes exact
    matches) takes the last and a forward search the first. A right row matches even if its other columns are null.
    A null ``by`` or ``on`` never matches. ``left_order`` does not affect the result; it mitigates skew by letting
    many left rows with the same time be split across tasks.

    Both sides are unioned and sorted once, with no candidate pairs, so the cost is independent of the tolerance.
    """
    if direction not in ("nearest", "backward", "forward"):
        raise ValueError(f"Unknown direction: {direction}")
    fields = [name for name in right.columns if name != by]
    records = right.filter(f"{by} IS NOT NULL AND {on} IS NOT NULL").select(
        by, on, struct(*fields).alias("_record")
    )
    unioned = left.unionByName(records, allowMissingColumns=True)

    # A right row with the same time as a left row must sort on the side being searched.
    tiebreaker = "isnotnull(_record)" if direction == "forward" else "isnull(_record)"
    sort_keys = [
        on,
        tiebreaker,
        *[f"_record.{name}" for name in right_order],
        *left_order,
    ]
    groups = OrderedGroups(unioned, by, sort_keys)
    df = groups.with_neighbours(
        groups.place(unioned), "_record", "_backward", "_forward"
    ).filter("_record IS NULL")
    return df.select(
        *left.columns,
        select_asof_match(on, "_backward", "_forward", on, tolerance, direction).alias(
            "match"
        ),
    )


def select_asof_match(
    time_col: str,
    backward_col: str,
    forward_col: str,
    time_field: str,
    tolerance: timedelta | float | None,
    direction: Direction = "nearest",
) -> Column:
    """Select the backward or forward candidate struct by comparing its ``time_field`` with ``time_col``."""
    backward_gap = expr(f"{time_col} - {backward_col}.{time_field}")
    forward_gap = expr(f"{forward_col}.{time_field} - {time_col}")
    earlier = col(backward_col)
    later = col(forward_col)
    if tolerance is not None:
        earlier = when(backward_gap <= lit(tolerance), earlier)
        later = when(forward_gap <= lit(tolerance), later)
    if direction == "nearest":
        return when(
            backward_gap.isNull() | (forward_gap < backward_gap), later
        ).otherwise(earlier)
    return earlier if direction == "backward" else later
