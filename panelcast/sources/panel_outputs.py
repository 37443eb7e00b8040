"""Output tables of the load jobs, and readers that load them for training."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.operators.latest import get_latest_records
from panelcast.operators.panel import PANEL_KEY
from panelcast.schema import PANEL_DDL
from panelcast.sources.panel_csv import (
    LINE_ORDER,
    SeriesCsv,
    read_validated_lines,
    csv_table,
)
from panelcast.sources.store import (
    StoredTable,
    replace_by_key,
    save,
    save_with_quarantine,
)
from panelcast.sources.tables import MissingInputError, OnMissing

log = logging.getLogger(__name__)


class PanelOutputs:
    """The panel table that every load job writes, plus the per-series and combined CSV exports."""

    def __init__(self, spark: SparkSession, out_dir: str):
        schema = f"{PANEL_DDL}, in_combined boolean"
        self.panel = StoredTable(
            spark,
            f"{out_dir}/enriched_panel",
            schema,
            merge=replace_by_key("series_key"),
        )
        self.by_series = SeriesCsv(spark, f"{out_dir}/series_csv")
        self.combined = csv_table(spark, f"{out_dir}/combined_csv")

    def tables(self) -> list[StoredTable]:
        """Return the panel, per-series CSV and combined CSV tables."""
        return [self.panel, self.by_series.table, self.combined]

    def exist(self) -> bool:
        """Return whether all three tables have a committed write."""
        return all(table.exists() for table in self.tables())

    def save_panel(self, df: DataFrame) -> DataFrame:
        """Overwrite the panel with ``df``, which may have extra columns, and return it as read back from storage."""
        return save(df, self.panel.path)

    def read_panel(self, on_missing: OnMissing = "error") -> DataFrame:
        """Read the stored panel's keys, dates and measures."""
        _warn_if_missing(self.panel, on_missing)
        return self.panel.read().drop("in_combined")

    def read_csv(self, quarantine_path: str) -> DataFrame:
        """Read the panel from the CSV exports. Each series' ``source`` is ``combined``, falling back to ``own_file``."""
        for table in (self.combined, self.by_series.table):
            _warn_if_missing(table, "empty")
        combined = read_validated_lines(self.combined, names_are_keys=False).withColumn(
            "source", lit("combined")
        )
        per_series = read_validated_lines(
            self.by_series.table, names_are_keys=True
        ).withColumn("source", lit("own_file"))
        combined = quarantine_invalid_lines(combined, f"{quarantine_path}/combined")
        fallback_lines = per_series.join(
            combined.select("series_key").distinct(), "series_key", "anti"
        )
        return combined.unionByName(
            quarantine_invalid_lines(fallback_lines, f"{quarantine_path}/own_file")
        )


def quarantine_invalid_lines(lines: DataFrame, path: str) -> DataFrame:
    """Build a panel from validated CSV lines, counting invalid ones and quarantining them in the table at ``path``.

    Lines are deduplicated by series and date, keeping the entire last line from the latest file.
    """
    valid_df, invalid_df = save_with_quarantine(lines, "reason IS NULL", path)
    if invalid_count := invalid_df.count():
        log.warning("Quarantined %d bad lines in %s.", invalid_count, path)
    return get_latest_records(
        valid_df.drop("reason", "line_text"), PANEL_KEY, LINE_ORDER
    ).drop(*LINE_ORDER)


def _warn_if_missing(table: StoredTable, on_missing: OnMissing) -> None:
    if table.exists():
        return
    if on_missing == "error":
        raise MissingInputError(
            f"No stored panel at {table.path}; run a load job first."
        )
    log.warning("Input not found, skipping it: %s", table.path)
