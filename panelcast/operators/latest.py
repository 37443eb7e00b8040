"""Last-write-wins deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the top ``limit`` rows per key, with all their columns, ranked by ``order_by`` descending.

    Spark applies a ``row_number`` filter both before and after the shuffle, so each task shuffles at most
    ``limit`` rows per key, regardless of how many versions that key has.
    """
    order_clause = ", ".join(f"{expression} DESC" for expression in order_by)
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_clause})"
    )
    return (
        df.selectExpr("*", f"{rank_expr} AS _rank")
        .filter(f"_rank <= {limit}")
        .drop("_rank")
    )
