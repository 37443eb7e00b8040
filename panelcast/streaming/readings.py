"""Streaming jobs over readings that handle duplicates, restatements and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.cleaning import series_bucket
from panelcast.operators.enrich import enrich_for_models, enrich_gdp
from panelcast.operators.features import add_lags, get_latest_windows
from panelcast.operators.inference import forecast_next_month
from panelcast.operators.panel import (
    normalize_readings,
    build_report_groups,
    get_distinct_series_keys,
)
from panelcast.plans.inputs import read_indicator_lookup, read_pairs_for_feed
from panelcast.session import broadcast_if_small, checkpoint, resolve_output_folder
from panelcast.sources.panel_table import PanelTable
from panelcast.sources.store import StoredTable, replace_by_key
from panelcast.streaming.runner import process_new_files, filter_new_rows


class PanelUpsertJob:
    """Upserts readings into the stored panel."""

    source = "readings"

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.panel = PanelTable(spark, f"{folder}/panel")

    def update(self, batch: DataFrame, version: int) -> None:
        """Upsert the batch's highest-precedence report for each series and date."""
        self.panel.merge(batch, batch_no=version, version=version)

    def read(self) -> DataFrame:
        """Return the current report for each series and date."""
        return self.panel.read().drop("first_batch", "last_batch")


class EnrichedReadings:
    """Appends deduplicated reports, enriched with GDP from a static lookup of places."""

    source = "readings"

    def __init__(self, spark: SparkSession, folder: str, lookup: DataFrame):
        self.folder, self.lookup = folder, lookup
        self.reports = StoredTable(
            spark,
            f"{folder}/reports",
            """report_id bigint, series_key string, obs_date date, gdp_per_capita double, received_on date,
            from_indicator boolean""",
            cluster_by="received_on",
        )

    def update(self, batch: DataFrame, version: int) -> None:
        """Enrich and append the reports not seen in an earlier batch."""
        reports = normalize_readings(batch).selectExpr(
            "report_id",
            "series_key",
            "obs_date",
            "gdp_per_capita",
            "date(received_at) AS received_on",
        )
        new_reports = filter_new_rows(reports, self.reports, "report_id")
        enriched = enrich_gdp(new_reports, self.lookup, build_report_groups(reports))
        self.reports.update(
            enriched.selectExpr(
                *reports.columns, "isnotnull(match.amount) AS from_indicator"
            ),
            version,
        )

    def read(self) -> DataFrame:
        """Return all stored reports. ``from_indicator`` marks those whose GDP is a yearly indicator value."""
        return self.reports.read().drop("received_on")


class NextMonthForecasts:
    """Upserts readings into a stored panel and recomputes forecasts for the affected series using static models."""

    source = "readings"

    def __init__(self, spark: SparkSession, folder: str, pairs: DataFrame):
        self.folder = folder
        bucketed_pairs = pairs.select("*", series_bucket())
        self.pairs = StoredTable(
            spark, f"{folder}/pairs", bucketed_pairs.schema, cluster_by="bucket"
        )
        self.pairs.overwrite(bucketed_pairs)
        self.panel = PanelTable(spark, f"{folder}/panel")
        self.forecasts = StoredTable(
            spark,
            f"{folder}/forecasts",
            "series_key string, status string, forecast_date date, forecast double",
            merge=replace_by_key("series_key"),
        )

    def update(self, batch: DataFrame, version: int) -> None:
        """Upsert the batch, then recompute the forecasts of its series from their full stored history."""
        self.panel.merge(batch, batch_no=version, version=version)
        affected_keys = broadcast_if_small(
            get_distinct_series_keys(batch).select("series_key", series_bucket())
        )
        pairs = self.pairs.read_around(affected_keys).join(
            affected_keys, "series_key", "semi"
        )
        panel_df, pairs = enrich_for_models(
            self.panel.read_series(affected_keys), pairs
        )
        forecasts = forecast_next_month(get_latest_windows(add_lags(panel_df)), pairs)
        # Also store series invalidated by a restatement, so that their earlier forecasts are retracted.
        self.forecasts.update(forecasts, version)

    def read(self) -> DataFrame:
        """Return the current valid forecasts."""
        return self.forecasts.read().filter("status = 'ok'").drop("status")


def stream_current_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the stream of readings into the stored panel. Late readings are never dropped."""
    return process_new_files(
        PanelUpsertJob(spark, f"{resolve_output_folder(spark, out_dir)}/panel_stream"),
        spark,
        data_dir,
    )


def stream_enrich_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich readings with yearly GDP as they arrive, appending each report exactly once."""
    lookup = checkpoint(read_indicator_lookup(spark, data_dir))
    return process_new_files(
        EnrichedReadings(
            spark, f"{resolve_output_folder(spark, out_dir)}/enrich_stream", lookup
        ),
        spark,
        data_dir,
    )


def stream_next_month_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained_dir: str | None = None,
    enriched: bool = False,
) -> DataFrame:
    """Keep every series' next-month forecast up to date as new and restated readings stream in.

    Models trained on the enriched feed, or all models if ``enriched`` is set, use yearly GDP as of the job's start.
    """
    pairs = read_pairs_for_feed(spark, data_dir, trained_dir, enriched)
    job = NextMonthForecasts(
        spark, f"{resolve_output_folder(spark, out_dir)}/forecast_stream", pairs
    )
    return process_new_files(job, spark, data_dir)
