"""Versioned output tables with atomic writes, safe reruns and incremental updates.

Spark's overwrite mode deletes the old data before the new data exists. Here each write is instead an ordinary
Spark write to a new folder, ``TABLE/FIRST-LAST-SUFFIX``, and is committed once Spark creates its ``_SUCCESS``
marker. The folder covers versions FIRST to LAST and supersedes earlier folders in that range. As a result:

* readers ignore a partially written folder, and the previous version stays readable;
* an update writes only its own rows, which are merged with the earlier ones on read;
* nothing is ever deleted: :meth:`StoredTable.unused_folders` lists what a retention policy may remove.

A table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from panelcast.session import create_empty_df
from panelcast.sources import paths
from panelcast.sources.tables import MissingInputError

# Every FAN_IN-th update compacts the last FAN_IN into one folder, every FAN_IN^2-th the last FAN_IN^2, and so on.
# A table with n updates thus has O(log n) live folders, and each row is rewritten O(log n) times.
FAN_IN = 8

# Maximum rows per Parquet page in a clustered table, which is sorted so that page statistics allow data skipping.
CLUSTER_PAGE_ROWS = 500
# Approximate relative cost per row read, by number of range predicates. Lookup values are split into ranges at the
# widest gaps. More ranges skip more pages, but the longer filter costs more to evaluate on each row.
ROW_COST_BY_RANGES = {1: 1, 16: 2, 128: 8}

_WRITE_FOLDERS = "[0-9]*-[0-9]*-????????"

Merge = Callable[[DataFrame], DataFrame]


class _Write(NamedTuple):
    first: int
    last: int
    folder: str


@dataclass(frozen=True)
class StoredTable:
    """A versioned, merge-on-read table stored in a folder.

    ``merge`` receives the rows of several updates, numbered from 0 in ``update_no``, and returns the current rows.
    It must be associative, since compaction applies it in stages. Without it the table is append-only.
    ``cluster_by`` names a date or small integer column that every write is sorted by, for :meth:`read_around`.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None
    merge: Merge | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    cluster_by: str | None = None

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        live_writes = self._live()
        return live_writes[-1].last if live_writes else 0

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return a snapshot of the table, empty if it does not exist. Later writes do not affect the result.

        ``key_filter`` is applied to each update before merging, so that only the required keys are merged.
        """
        updates = map(self._load, self._live())
        return self._merged(list(map(key_filter, updates) if key_filter else updates))

    def read_around(
        self,
        keys_df: DataFrame,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return a superset of the rows whose ``cluster_by`` value is in ``keys_df``, avoiding a full scan."""
        values = sorted(keys_df.select(collect_set(self.cluster_by)).first()[0])
        range_predicate = isnull(self.cluster_by) | _in_ranges(
            col(self.cluster_by), _compute_covering_ranges(values)
        )
        return self.read(
            lambda df: (key_filter(df) if key_filter else df).filter(range_predicate)
        )

    def overwrite(self, df: DataFrame, version: int = 0) -> None:
        """Replace the whole table. A copy of another table can pass ``version`` to advance to its source's version."""
        self._write(df, 1, max(version, self.version() + 1))

    def update(self, df: DataFrame, version: int | None = None) -> None:
        """Merge ``df`` into the table. Its rows must not need merging with each other.

        Updates numbered from 1 are safe to replay: a ``version`` that is already committed is skipped.
        """
        live_writes = self._live()
        current_version = live_writes[-1].last if live_writes else 0
        version = version or current_version + 1
        if version <= current_version:
            return
        if version > current_version + 1:
            raise ValueError(
                f"The table at {self.path} is at version {current_version} and lacks updates before {version}."
            )
        span = 1
        while version % (span * FAN_IN) == 0:
            span *= FAN_IN
        to_compact = [write for write in live_writes if write.first > version - span]
        self._write(
            self._merged([*map(self._load, to_compact), df]),
            to_compact[0].first if to_compact else version,
            version,
        )

    def compact(self) -> str:
        """Compact all updates into one folder that external tools can read directly, and return its path."""
        live_writes = self._live()
        if not live_writes:
            raise MissingInputError(f"No finished table at {self.path}")
        if len(live_writes) > 1:
            self._write(self.read(), 1, live_writes[-1].last)
        return self.folders()[0]

    def folders(self) -> list[str]:
        """Return the folders that make up the current version, oldest first."""
        return [write.folder for write in self._live()]

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted folders, safe to delete once no earlier reader or writer is running."""
        return sorted(
            set(paths.expand_glob(self.spark, f"{self.path}/{_WRITE_FOLDERS}"))
            - set(self.folders())
        )

    def _live(self) -> list[_Write]:
        writes = []
        for folder in paths.expand_glob(self.spark, f"{self.path}/{_WRITE_FOLDERS}"):
            first, last, _ = folder.rpartition("/")[2].split("-")
            writes.append(_Write(int(first), int(last), folder))
        live_writes: list[_Write] = []
        # Check the _SUCCESS marker only for folders that have not been superseded.
        for write in sorted(writes, key=lambda write: (-write.last, write.first)):
            if (
                not live_writes or write.last < live_writes[-1].first
            ) and paths.is_file(self.spark, f"{write.folder}/_SUCCESS"):
                live_writes.append(write)
        return live_writes[::-1]

    def _load(self, write: _Write) -> DataFrame:
        return self.spark.read.load(
            write.folder, self.format, self.schema, **self.options
        )

    def _merged(self, updates: list[DataFrame]) -> DataFrame:
        if not updates:
            return create_empty_df(self.spark, self.schema)
        if self.merge is None or len(updates) == 1:
            return reduce(DataFrame.unionByName, updates)
        numbered_updates = [
            df.withColumn("update_no", lit(update_no))
            for update_no, df in enumerate(updates)
        ]
        return self.merge(reduce(DataFrame.unionByName, numbered_updates)).select(
            updates[0].columns
        )

    def _write(self, df: DataFrame, first_version: int, last_version: int) -> None:
        options = dict(self.options)
        if self.cluster_by:
            # Range-partition when compacting, so that a lookup reads few files even with a long history.
            df = (
                df.repartitionByRange(self.cluster_by, xxhash64(df.columns[0]))
                if first_version < last_version
                else df
            )
            df = df.sortWithinPartitions(self.cluster_by)
            options["parquet.page.row.count.limit"] = str(CLUSTER_PAGE_ROWS)
        writer = (
            df.write.format(self.format)
            .options(**options)
            .partitionBy(*self.partition_by)
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            f"{self.path}/{first_version:06d}-{last_version:06d}-{uuid.uuid4().hex[:8]}"
        )


def _compute_covering_ranges(values: Sequence) -> list[tuple]:
    """Return ranges covering the sorted ``values``, using the range count with the lowest estimated read cost."""
    if not values:
        return []
    indices_by_gap = sorted(
        range(1, len(values)), key=lambda i: values[i] - values[i - 1], reverse=True
    )

    def split_into_ranges(n_ranges: int) -> list[tuple]:
        boundaries = [0, *sorted(indices_by_gap[: n_ranges - 1]), len(values)]
        return [(values[start], values[end - 1]) for start, end in pairwise(boundaries)]

    def estimate_cost(n_ranges: int) -> int | timedelta:
        return (
            reduce(add, (high - low for low, high in split_into_ranges(n_ranges)))
            * ROW_COST_BY_RANGES[n_ranges]
        )

    return split_into_ranges(min(ROW_COST_BY_RANGES, key=estimate_cost))


def _in_ranges(column: Column, ranges: Sequence[tuple]) -> Column:
    """Build a balanced OR tree of range predicates. A long IN list would be pushed down as a single min-max range."""
    if len(ranges) > 1:
        return _in_ranges(column, ranges[: len(ranges) // 2]) | _in_ranges(
            column, ranges[len(ranges) // 2 :]
        )
    return column.between(*ranges[0]) if ranges else lit(False)


def replace_by_key(key: str) -> Merge:
    """Return a merge function in which an update replaces all earlier rows for its keys and preserves other keys."""

    def merge(df: DataFrame) -> DataFrame:
        updated_keys = df.filter("update_no > 0").selectExpr(
            f"{key} AS new_key", "update_no"
        )
        latest_updates = updated_keys.groupBy("new_key").agg(
            F.max("update_no").alias("newest")
        )
        return df.join(
            latest_updates,
            expr(f"{key} <=> new_key AND update_no < newest"),
            "left_anti",
        )

    return merge


def save(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    table = StoredTable(df.sparkSession, path, df.schema)
    table.overwrite(df)
    return table.read()


def save_with_quarantine(
    df: DataFrame, clean_condition: str, path: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the table at ``path`` and read back its clean and quarantined rows.

    These are the ``verdict=clean`` and ``verdict=quarantine`` partitions of a single write, so each row is computed
    once and always belongs to exactly one of them.
    """
    labeled_df = df.withColumn(
        "verdict", expr(f"if({clean_condition}, 'clean', 'quarantine')")
    )
    table = StoredTable(
        df.sparkSession, path, labeled_df.schema, partition_by=["verdict"]
    )
    table.overwrite(labeled_df)
    stored_df = table.read()
    return stored_df.filter("verdict = 'clean'").drop("verdict"), stored_df.filter(
        "verdict = 'quarantine'"
    ).drop("verdict")


def load(spark: SparkSession, path: str, merge: Merge | None = None) -> DataFrame:
    """Read the Parquet table at ``path``. A table with updates requires the ``merge`` it was written with."""
    table = StoredTable(spark, path, schema=None, merge=merge)
    n_folders = len(table.folders())
    if n_folders == 0:
        raise MissingInputError(f"No finished table at {path}")
    if n_folders > 1 and merge is None:
        raise ValueError(f"The table at {path} holds updates; say how to merge them.")
    return table.read()
