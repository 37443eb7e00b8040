"""Read-only data quality and audit jobs for the pipeline's inputs and outputs."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.operators import enrich, history, quality
from panelcast.operators.saved import FALLBACK_FOLDER, MAIN_FOLDER
from panelcast.plans.inputs import read_indicator_lookup, read_panel, open_trained_store
from panelcast.schema import FIRST_MONTH_END, LAST_MONTH_END
from panelcast.session import resolve_output_folder, repartition_if_few_splits
from panelcast.sources.indicators import validate_responses, newest_responses
from panelcast.sources.panel_files import map_files_to_series
from panelcast.sources.store import StoredTable, save_with_quarantine
from panelcast.sources.tables import read_table

log = logging.getLogger(__name__)


def validate_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = FIRST_MONTH_END,
    end: date = LAST_MONTH_END,
) -> DataFrame:
    """Split the feed's deduplicated reports into clean and quarantine tables, and return the rule violations.

    The two tables are the partitions ``verdict=clean`` and ``verdict=quarantine`` of a single write, so a report
    is always in exactly one of them. Dates must be month-ends from ``start`` to ``end``.
    """
    readings, places = (
        read_table(spark, data_dir, name) for name in ("readings", "places")
    )
    validated = quality.add_rule_violations(readings, places, start, end)
    out_dir = resolve_output_folder(spark, out_dir)
    _, quarantined = save_with_quarantine(
        validated, "size(broken_rules) = 0", f"{out_dir}/checked_readings"
    )
    return quarantined.selectExpr("report_id", "explode(broken_rules) AS broken_rule")


def series_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each series' name variants, to detect collisions that would split a series or overwrite its file."""
    return quality.find_name_variants(read_table(spark, data_dir, "readings"))


def missing_month_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each place's gaps in monthly CO2 data, where row-based lags no longer match calendar months."""
    return quality.find_monthly_gaps(
        read_panel(spark, data_dir), read_table(spark, data_dir, "places")
    )


def approx_reporting_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative distinct counts of reporting series, to detect stale feeds."""
    return history.estimate_reporting_series(read_table(spark, data_dir, "readings"))


def indicator_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result of every landed GDP response, showing which fetches failed and why."""
    responses = read_table(spark, data_dir, "indicator_responses")
    return quality.audit_responses(
        validate_responses(repartition_if_few_splits(responses)),
        newest_responses(responses),
    )


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per series how often yearly GDP was matched, came from a later year, or fell back to the feed value."""
    return enrich.compute_gdp_coverage(
        read_panel(spark, data_dir), read_indicator_lookup(spark, data_dir)
    )


def missing_outputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained_dir: str | None = None,
) -> DataFrame:
    """List the missing panel files, models and scalers per place, with the next stage to run for each."""
    if trained_dir:
        models = scalers = open_trained_store(spark, trained_dir).origins()
    else:
        is_usable = col("folder").isin(MAIN_FOLDER, FALLBACK_FOLDER)
        models = read_table(spark, data_dir, "saved_models").filter(is_usable)
        scalers = read_table(spark, data_dir, "saved_scalers").filter(is_usable)
    files = map_files_to_series(read_table(spark, data_dir, "panel_files"))
    artifacts = {"panel_file": files, "model": models, "scaler": scalers}
    missing = quality.find_missing_artifacts(
        read_table(spark, data_dir, "places"), artifacts
    ).selectExpr(
        "series_key",
        "artifact",
        "listed",
        "if(array_contains(missing, 'panel_file'), 'load', 'train') AS next_stage",
    )
    missing_table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/missing_outputs",
        missing.schema,
    )
    missing_table.overwrite(missing)
    report_completeness(missing_table)
    return missing_table.read()


def report_completeness(missing_table: StoredTable) -> None:
    """Log the run as complete if the table of missing outputs is empty, and log a warning otherwise."""
    if n_missing := missing_table.read().count():
        log.warning(
            "The run is incomplete: %d required outputs are missing; see %s.",
            n_missing,
            missing_table.path,
        )
    else:
        log.info("The run is complete: all required outputs exist.")
