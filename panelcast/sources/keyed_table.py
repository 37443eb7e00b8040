"""A stored table with upserts and lookups by key, whose cost scales with the number of keys rather than table size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.functions.cleaning import series_bucket
from panelcast.session import broadcast_if_small
from panelcast.sources.store import StoredTable, replace_by_key


class KeyedTable:
    """A table clustered by a hash of its key, with any number of rows per key."""

    def __init__(
        self, spark: SparkSession, path: str, columns: str, key: str = "series_key"
    ):
        self.key = key
        self.table = StoredTable(
            spark,
            path,
            f"{columns}, bucket int",
            merge=replace_by_key(key),
            cluster_by="bucket",
        )

    def version(self) -> int:
        """Return the number of committed writes."""
        return self.table.version()

    def replace(self, df: DataFrame) -> None:
        """Atomically replace all rows for the keys in ``df``. Columns outside the table schema are dropped."""
        self.table.update(
            df.select("*", series_bucket(self.key)).to(
                StructType.fromDDL(self.table.schema)
            )
        )

    def read(self) -> DataFrame:
        """Return all current rows."""
        return self.table.read().drop("bucket")

    def fetch(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows for the keys in ``lookup_df``, reading only the Parquet pages that may contain them.

        If the keys are small enough to broadcast, unmatched rows in those pages are dropped in the scan, with no shuffle.
        """
        if not self.table.exists():
            return self.read()
        keys = broadcast_if_small(
            lookup_df.select(self.key, series_bucket(self.key)).distinct()
        )
        return self.table.read_around(
            keys, lambda update: update.join(keys, self.key, "semi")
        ).drop("bucket")
