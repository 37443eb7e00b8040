"""The stored panel table, updated incrementally from batches of readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from panelcast.functions.cleaning import series_bucket
from panelcast.operators.panel import PANEL_KEY, get_latest_reports, normalize_readings
from panelcast.schema import MEASURES, MEASURES_DDL
from panelcast.sources.store import StoredTable

SCHEMA = f"""series_key string, obs_date date, report_id bigint, {MEASURES_DDL}, received_at timestamp_ntz,
    first_batch int, last_batch int, bucket int"""


def _keep_latest_reports(rows: DataFrame) -> DataFrame:
    """Keep the entire latest report for each series and date. A duplicate of the stored report does not replace it."""
    latest_report = F.max(
        struct("received_at", "report_id", -col("update_no"), "last_batch", *MEASURES)
    )
    return (
        rows.groupBy(PANEL_KEY)
        .agg(
            latest_report.alias("winner"),
            min_by("first_batch", "update_no").alias("first_batch"),
        )
        .select(*PANEL_KEY, "first_batch", "winner.*", series_bucket())
    )


class PanelTable:
    """The latest report per series and date, with the batches that first inserted the key and last updated it.

    Merge cost scales with batch size rather than table size. Batches may arrive late, overlap or be replayed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, path, SCHEMA, merge=_keep_latest_reports, cluster_by="bucket"
        )

    def merge(
        self, readings: DataFrame, batch_no: int, version: int | None = None
    ) -> None:
        """Upsert a batch of raw readings. See :meth:`StoredTable.update` for ``version``."""
        batch_cols = [
            lit(batch_no).alias(name) for name in ("first_batch", "last_batch")
        ]
        reports = normalize_readings(readings).select("*", series_bucket())
        self.table.update(
            get_latest_reports(reports, sorted_by=["bucket"]).select("*", *batch_cols),
            version,
        )

    def read(self) -> DataFrame:
        """Return the current panel."""
        return self.table.read().drop("received_at", "bucket")

    def read_series(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the series given by ``series_key`` and ``bucket``, reading only their buckets."""
        rows = self.table.read_around(
            keys, lambda update: update.join(keys, "series_key", "semi")
        )
        return rows.drop("received_at", "bucket")
