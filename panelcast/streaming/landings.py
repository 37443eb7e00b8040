"""Streaming ingestion of panel files and GDP responses, where a newer version fully replaces the older one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from panelcast.session import cached, resolve_output_folder, repartition_if_few_splits
from panelcast.sources import indicators, panel_files
from panelcast.sources.store import StoredTable, replace_by_key
from panelcast.streaming.runner import process_new_files


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest manifest entry per file name, with ``n_writes`` summed over all its entries."""
    entry = struct("written_at", "file_id", "n_good", "n_bad", "last_date")
    aggregated_df = entries.groupBy("file_name").agg(
        F.sum("n_writes").alias("n_writes"), F.max(entry).alias("entry")
    )
    return aggregated_df.select("file_name", "n_writes", "entry.*")


class PanelFiles:
    """Maintains the valid ``rows`` of each file's latest write, a ``quarantine`` of invalid lines, and a manifest."""

    source = "panel_files"

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", panel_files.REJECTS_DDL
        )
        self._rows = StoredTable(
            spark,
            f"{folder}/rows",
            panel_files.GOOD_ROWS_DDL,
            merge=replace_by_key("file_name"),
        )
        self._manifest = StoredTable(
            spark,
            f"{folder}/manifest",
            """file_name string, file_id bigint, n_writes bigint, n_good bigint, n_bad bigint, last_date date,
            written_at timestamp_ntz""",
            merge=_get_latest_entries,
        )

    def update(self, batch: DataFrame, version: int) -> None:
        """Parse each write once. The manifest is updated before the rows because it identifies the latest writes."""
        writes = batch.select("file_id", "file_name", "written_at")
        with cached(panel_files.parse_lines(repartition_if_few_splits(batch))) as lines:
            self.quarantine.update(panel_files.filter_rejected_lines(lines), version)
            line_stats = lines.groupBy("file_id").agg(
                expr("count_if(reason IS NULL) AS n_good"),
                expr("count(reason) AS n_bad"),
                expr("max(obs_date) FILTER (WHERE reason IS NULL) AS last_date"),
            )
            entries = (
                writes.join(line_stats, "file_id", "left")
                .fillna(0)
                .withColumn("n_writes", lit(1))
            )
            self._manifest.update(_get_latest_entries(entries), version)

            # For a write with no valid lines, the left join yields a tombstone row that clears the file's earlier rows.
            latest_writes = writes.select("file_id", "file_name").join(
                self._manifest.read(), "file_id", "semi"
            )
            self._rows.update(
                latest_writes.join(
                    panel_files.to_valid_rows(lines), latest_writes.columns, "left"
                ),
                version,
            )

    def rows(self) -> DataFrame:
        """Return the valid rows of each file's latest write."""
        return self._rows.read().filter("line_no IS NOT NULL")

    def read(self) -> DataFrame:
        """Return the manifest: the write count per file name and the statistics of its latest write."""
        return self._manifest.read().drop("written_at")


class IndicatorValues:
    """Stores the latest valid response per indicator code as one row, so its values are replaced atomically."""

    source = "indicator_responses"

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.responses = StoredTable(
            spark,
            f"{folder}/responses",
            f"response_id bigint, indicator_code string, fetched_at timestamp_ntz, {indicators.RECORDS_DDL}",
            merge=indicators.newest_responses,
        )

    def update(self, batch: DataFrame, version: int) -> None:
        """Upsert the batch's latest valid response per indicator code. Invalid responses are ignored."""
        valid_df = (
            indicators.validate_responses(repartition_if_few_splits(batch))
            .filter("verdict = 'ok'")
            .drop("verdict")
        )
        self.responses.update(indicators.newest_responses(valid_df), version)

    def read(self) -> DataFrame:
        """Return the current year-end values for each indicator code."""
        return indicators.explode_year_end_values(self.responses.read())


def stream_panel_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest panel files as they arrive and return the manifest. Each new write replaces that file's rows."""
    return process_new_files(
        PanelFiles(spark, f"{resolve_output_folder(spark, out_dir)}/files_stream"),
        spark,
        data_dir,
    )


def stream_indicator_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each code's latest valid yearly GDP from streamed responses. A failed fetch keeps existing values."""
    return process_new_files(
        IndicatorValues(
            spark, f"{resolve_output_folder(spark, out_dir)}/indicator_stream"
        ),
        spark,
        data_dir,
    )
