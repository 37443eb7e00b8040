"""Global row numbering that avoids the single-task bottleneck of an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, shiftright

from panelcast.session import checkpoint, get_parallelism

# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


def add_global_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``number``, a zero-based row number in ascending ``order_by`` order, and ``part``, the range partition ID.

    Pass a materialised DataFrame: it is scanned twice, as in any global sort, and ties are broken by stored row
    order, which lets them span partitions. Only the row count of each partition is collected to the driver.
    """
    n_partitions = get_parallelism(df.sparkSession)
    keys = [*order_by, "_id"]
    ranged_df = df.withColumn("_id", monotonically_increasing_id()).repartitionByRange(
        n_partitions, *keys
    )
    sorted_df = checkpoint(
        ranged_df.sortWithinPartitions(*keys).withColumn(
            "_id", monotonically_increasing_id()
        )
    )
    sorted_df = sorted_df.withColumn(
        "part", shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    )
    partition_sizes = dict(sorted_df.groupBy("part").count().collect())
    ordered_sizes = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(f"{offset}L" for offset in accumulate(ordered_sizes, initial=0))
    return sorted_df.selectExpr(
        "* EXCEPT (_id)",
        f"array({offsets})[part] + _id % {1 << _ROW_OFFSET_BITS} AS number",
    )
