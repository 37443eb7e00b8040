"""Jobs that process panel CSV files from the landing zone."""

import logging
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from panelcast.operators.enrich import enrich_gdp, build_indicator_lookup
from panelcast.plans.inputs import read_panel
from panelcast.schema import MEASURES_DDL, PANEL_DDL
from panelcast.session import (
    create_empty_df,
    resolve_output_folder,
    repartition_across_cores,
    repartition_if_few_splits,
)
from panelcast.sources import panel_files, paths
from panelcast.sources.europe import european_places
from panelcast.sources.files import read_responses, write_files
from panelcast.sources.indicators import decode_indicators
from panelcast.sources.panel_csv import csv_table, to_file_layout
from panelcast.sources.panel_outputs import PanelOutputs
from panelcast.sources.provenance import Provenance
from panelcast.sources.split_files import SplitFiles
from panelcast.sources.store import (
    StoredTable,
    load,
    replace_by_key,
    save,
    save_with_quarantine,
)
from panelcast.sources.tables import check_input_exists, read_table

log = logging.getLogger(__name__)

COMBINED_FILE = "combined.csv"

_SPLIT_OUTPUTS = {
    "checked_lines": f"line_no bigint, line_text string, reason string, obs_date date, country string, {MEASURES_DDL}",
    "series_files": "series_key string, n_rows bigint, path string",
    "line_counts": "outcome string, n_lines bigint",
}
_IS_VALID_OR_BLANK = "reason IS NULL OR line_text = ''"


def load_panel_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load typed rows from each file's latest version, matching columns by name and quarantining invalid lines."""
    lines = panel_files.parse_lines(
        panel_files.get_latest_writes(read_table(spark, data_dir, "panel_files"))
    )
    return panel_files.to_valid_rows(
        _save_and_split_lines(
            lines.drop("written_at"), resolve_output_folder(spark, out_dir)
        )[0]
    )


def load_landing_folder(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    out_dir: str | None = None,
    europe: bool = False,
) -> DataFrame:
    """The load job on loose files: a stored, enriched panel from ``KEY_timeseries.csv`` and ``CODE.json`` files.

    They lie in ``landing_dir``, or else in the data folder. With ``europe`` the built-in list of places stands in for
    the ``places`` table. Bad lines are quarantined, and places without a file and files without a place are listed.
    """
    landing_dir = landing_dir or data_dir
    out_dir = resolve_output_folder(spark, out_dir)
    check_input_exists(spark, landing_dir)
    places = european_places(spark) if europe else read_table(spark, data_dir, "places")
    source = SplitFiles(spark, landing_dir, on_missing="empty")
    responses = read_responses(spark, landing_dir, "empty")
    files = source.files

    lines = panel_files.parse_split_files(
        source, panel_files.get_latest_place_files(places, files)
    ).filter("line_text != ''")
    valid_lines, invalid_lines = _save_and_split_lines(
        lines.withColumn("line_no", col("line_no").cast("int")), out_dir
    )
    if n_invalid := invalid_lines.count():
        log.warning("Quarantined %d bad lines in %s/checked_lines.", n_invalid, out_dir)
    _report_skipped(
        panel_files.find_places_without_file(places, files),
        out_dir,
        "places_without_file",
    )
    _report_skipped(
        panel_files.find_unmatched_files(places, files), out_dir, "files_without_place"
    )
    deduplicated = panel_files.deduplicate_lines(valid_lines)
    enriched = enrich_gdp(
        deduplicated, build_indicator_lookup(places, decode_indicators(responses))
    )
    return PanelOutputs(spark, out_dir).save_panel(
        enriched.select(deduplicated.columns)
    )


def split_combined_file(
    spark: SparkSession,
    data_dir: str,
    csv_file: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Split a combined CSV file of any size into one file per series and report the outcome of every line.

    ``csv_file`` defaults to ``combined.csv`` in ``data_dir``. Nothing is written if the file is missing or the outputs
    are already up to date with it. Otherwise, quarantined lines go to ``checked_lines``, the per-series files and their
    index to ``series_files``, and the counts per outcome to ``line_counts``. The current rows are saved as the panel.

    Returns each line after the header with its ``outcome``: ``current`` for the last valid line per series and date,
    ``superseded`` for earlier valid lines, and ``empty`` or the rejection reason for the rest, which have no values.
    """
    csv_file, out_dir = (
        csv_file or f"{data_dir}/{COMBINED_FILE}",
        resolve_output_folder(spark, out_dir),
    )
    if not check_input_exists(spark, pattern := paths.escape_glob(csv_file), "empty"):
        return create_empty_df(spark, f"line_no bigint, outcome string, {PANEL_DDL}")
    if not paths.is_file(spark, csv_file) or csv_file.rpartition("/")[2].startswith(
        ("_", ".")
    ):
        raise ValueError(
            f"{csv_file} is not a single file, or its name begins so that Spark takes it for hidden."
        )
    lines_table, index_table, counts_table = (
        StoredTable(spark, f"{out_dir}/{name}", ddl)
        for name, ddl in _SPLIT_OUTPUTS.items()
    )
    outputs = PanelOutputs(spark, out_dir)

    @cache
    def get_line_outcomes() -> DataFrame:
        return panel_files.add_line_outcomes(
            lines_table.read(), load(spark, outputs.panel.path)
        )

    provenance = Provenance(
        spark,
        f"{out_dir}/provenance/split",
        [pattern],
        [lines_table, index_table, counts_table, outputs.panel],
    )
    if not provenance.is_current():
        valid_or_blank, _ = _save_and_split_lines(
            panel_files.parse_split_files(SplitFiles(spark, pattern)), out_dir
        )
        current_rows = outputs.save_panel(
            panel_files.deduplicate_lines(
                panel_files.filter_valid_lines(valid_or_blank)
            )
        )
        write_files(
            panel_files.to_series_files(
                repartition_across_cores(current_rows, "series_key")
            ),
            index_table.path,
        )
        counts_table.overwrite(
            get_line_outcomes().groupBy("outcome").agg(count("*").alias("n_lines"))
        )
        provenance.record()
    counts_summary = ", ".join(
        f"{n_lines} {outcome}"
        for outcome, n_lines in sorted(counts_table.read().collect())
    )
    log.info(
        "Split %s into %d series. Its lines: %s.",
        csv_file,
        index_table.read().count(),
        counts_summary or "none",
    )
    return get_line_outcomes()


def panel_file_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return all lines that fail panel schema validation, including those in superseded files."""
    lines = panel_files.parse_lines(
        repartition_if_few_splits(read_table(spark, data_dir, "panel_files"))
    )
    return save(
        panel_files.filter_rejected_lines(lines),
        f"{resolve_output_folder(spark, out_dir)}/rejected_lines",
    )


def replace_series_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the panel, then overwrite whole series with the rows of their latest file. Other series are unchanged."""
    path = f"{resolve_output_folder(spark, out_dir)}/corrected_panel"
    table = StoredTable(
        spark, path, f"{PANEL_DDL}, file_id bigint", merge=replace_by_key("series_key")
    )
    table.overwrite(
        read_panel(spark, data_dir).selectExpr("*", "bigint(NULL) AS file_id")
    )
    table.update(
        panel_files.build_panel_from_files(read_table(spark, data_dir, "panel_files"))
    )
    return table.read()


def combine_series_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the combined CSV from the per-place files with a consistent column order, excluding held-out places."""
    out_dir = resolve_output_folder(spark, out_dir)
    places = read_table(spark, data_dir, "places").filter("NOT held_out")
    files = read_table(spark, data_dir, "panel_files")

    _report_skipped(
        panel_files.find_places_without_file(places, files),
        out_dir,
        "places_without_file",
    )
    valid_lines = panel_files.filter_valid_lines(
        panel_files.parse_lines(panel_files.get_latest_place_files(places, files))
    )
    combined_table = csv_table(spark, f"{out_dir}/combined_csv")
    combined_table.overwrite(to_file_layout(valid_lines, name="country"))
    return combined_table.read().withColumnRenamed("date", "obs_date")


def _save_and_split_lines(
    lines: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Save parsed lines to avoid reparsing and return (valid or blank, invalid). Only invalid lines keep their text."""
    return save_with_quarantine(
        panel_files.clear_valid_line_text(lines),
        _IS_VALID_OR_BLANK,
        f"{out_dir}/checked_lines",
    )


def _report_skipped(skipped: DataFrame, out_dir: str, name: str) -> None:
    if n_skipped := save(skipped, f"{out_dir}/{name}").count():
        log.warning(
            "Skipped %d %s; see %s/%s.",
            n_skipped,
            name.replace("_", " "),
            out_dir,
            name,
        )
