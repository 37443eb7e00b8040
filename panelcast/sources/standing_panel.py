"""A persistent enriched panel, updated incrementally per series from data deliveries and new GDP responses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, to_json, xxhash64

from panelcast.functions.cleaning import finite_or_null
from panelcast.operators.baseline import fallback_series
from panelcast.operators.enrich import build_indicator_lookup
from panelcast.operators.panel import PANEL_KEY, normalize_readings, to_panel
from panelcast.operators.revisions import (
    enrich_preserving_raw_gdp,
    re_enrich,
    merge_series_updates,
    revert_enrichment,
)
from panelcast.schema import PANEL_DDL
from panelcast.session import cached, checkpoint, repartition_if_few_splits
from panelcast.sources import panel_files
from panelcast.sources.indicators import (
    RECORDS_DDL,
    validate_responses,
    newest_responses,
    explode_year_end_values,
)
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.panel_outputs import PanelOutputs
from panelcast.sources.store import StoredTable, replace_by_key
from panelcast.sources.tables import empty_table

log = logging.getLogger(__name__)

_ROWS_DDL = (
    f"{PANEL_DDL}, in_combined boolean, own_gdp double, source string, revision int"
)
_INDICATORS_DDL = f"""indicator_code string, fetched_at timestamp_ntz, response_id bigint, batch_no int,
    verdict string, {RECORDS_DDL}, records_digest bigint"""
_LINKS_DDL = "series_key string, indicator_code string, gdp_factor double, held_out boolean, records_digest bigint"
_CHANGES_DDL = """batch_no int, series_key string, obs_date date, indicator_code string, response_id bigint,
    old_gdp double, new_gdp double, entry string"""
_LINK = ("indicator_code", "gdp_factor", "held_out")


class IncrementalPanel:
    """A folder of tables that the training and forecasting jobs accept as their ``panel``.

    * ``enriched_panel`` stores the rows, each with its raw GDP, its source and the ``revision`` that wrote its series.
    * ``indicators`` stores the latest response per indicator code, with its validation verdict and records.
    * ``gdp_links`` maps each code to the series it enriches, with a digest of the records last applied to them.
    * ``gdp_changes`` logs every value changed by a response, and ``rejected_lines`` every invalid line of a file.

    Each revision identifies the affected keys, fetches only their rows, and replaces the changed series in a single
    write. An interrupted run therefore leaves the previous panel readable, and reruns are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.rows = KeyedTable(spark, PanelOutputs(spark, folder).panel.path, _ROWS_DDL)
        self.indicators = KeyedTable(
            spark, f"{folder}/indicators", _INDICATORS_DDL, key="indicator_code"
        )
        self.links = KeyedTable(spark, f"{folder}/gdp_links", _LINKS_DDL)
        self.changes = StoredTable(
            spark, f"{folder}/gdp_changes", _CHANGES_DDL, merge=replace_by_key("entry")
        )
        self.rejects = StoredTable(
            spark,
            f"{folder}/rejected_lines",
            f"{panel_files.REJECTS_DDL}, file_name string",
        )

    def revised_since(self, revision: int) -> DataFrame:
        """Return the rows of series written after ``revision``. Parquet statistics let the scan skip older writes."""
        return self.rows.table.read(lambda df: df.filter(col("revision") > revision))

    def gdp_changes(self) -> DataFrame:
        """Return the change log of stored GDP values. Non-finite values are treated as null."""
        return self.changes.read().drop("entry")

    def load(self, readings: DataFrame) -> None:
        """Upsert readings only, with no panel files or backfill."""
        self.deliver(
            readings,
            *(
                empty_table(readings.sparkSession, name)
                for name in ("panel_files", "places")
            ),
        )

    def deliver(
        self, readings: DataFrame, files: DataFrame, backfill: DataFrame
    ) -> None:
        """Upsert readings by date, replace the series found in ``files``, and fill ``backfill`` places without rows.

        All other data is unchanged. New rows are enriched with the yearly GDP ingested so far.
        """
        lines = checkpoint(
            panel_files.clear_valid_line_text(
                panel_files.parse_lines(panel_files.get_latest_writes(files))
            )
        )
        self._quarantine(lines)
        feed_keys, file_keys = (
            df.select("series_key")
            for df in (
                normalize_readings(readings),
                panel_files.filter_valid_lines(lines),
            )
        )
        all_keys = (
            feed_keys.union(file_keys)
            .withColumn("has_rows", lit(True))
            .union(backfill.select("series_key", lit(False)))
        )
        affected_keys = checkpoint(
            all_keys.groupBy("series_key").agg(bool_or("has_rows").alias("has_rows"))
        )
        merged_df = merge_series_updates(
            revert_enrichment(self.rows.fetch(affected_keys)),
            feed=to_panel(readings),
            file=panel_files.build_panel_from_lines(lines),
            backfill=fallback_series(affected_keys.filter("NOT has_rows")),
        )
        lookup = self._lookup(
            self.links.read().join(affected_keys, "series_key", "semi")
        )
        with cached(enrich_preserving_raw_gdp(merged_df, lookup)) as enriched_df:
            if enriched_df.count():
                self._write(enriched_df)

    def restate(
        self, responses: DataFrame, places: DataFrame, batch_no: int | None = None
    ) -> None:
        """Ingest a batch of responses and re-enrich the series whose indicator records have changed.

        Responses no newer than the stored one for their code are skipped before parsing. A place whose code or factor
        has changed is also re-enriched, while one that is no longer in ``places`` is left unchanged.

        ``indicators`` is written first and ``gdp_links`` last, once each, so a version mismatch between them indicates
        an interrupted batch. That batch is completed before any new data is ingested.
        """
        if self.links.version() < (indicators_version := self.indicators.version()):
            self._relink(
                self._outdated_links(
                    self.indicators.read(), places, batch_no or indicators_version
                )
            )
        batch_no = batch_no or indicators_version + 1
        stored_df = self.indicators.read()
        newer_df = checkpoint(
            _get_newer_responses(responses, stored_df).withColumn(
                "batch_no", lit(batch_no)
            )
        )
        link_updates = self._outdated_links(
            stored_df.join(newer_df, "indicator_code", "anti").unionByName(newer_df),
            places,
            batch_no,
        )
        if not (newer_df.isEmpty() and link_updates.isEmpty()):
            self.indicators.replace(newer_df)
            self._relink(link_updates)

    def _outdated_links(
        self, indicators: DataFrame, places: DataFrame, batch_no: int
    ) -> DataFrame:
        """Return the target state of each new or outdated link, with its source response and batch number.

        ``may_alter_rows`` is false when a series has no records before or after and its held-out flag is unchanged.
        """
        stored_link, incoming_link = (
            struct(*_LINK).alias(name) for name in ("had", "given")
        )
        links = self.links.read().select(
            "series_key", stored_link, col("records_digest").alias("taken")
        )
        target_links = links.join(
            places.select("series_key", incoming_link), "series_key", "full"
        )
        target_links = target_links.withColumn("link", coalesce("given", "had")).select(
            "*", "link.*"
        )
        latest_responses = indicators.select(
            "indicator_code", "response_id", "batch_no", "records_digest"
        )
        link_updates = target_links.join(
            latest_responses, "indicator_code", "left"
        ).filter("NOT (link <=> had AND records_digest <=> taken)")
        batch_no_expr = f"if(link <=> had, batch_no, {batch_no}) AS batch_no"
        may_alter_rows_expr = """coalesce(records_digest, taken) IS NOT NULL
            OR (held_out IS TRUE) != (had.held_out IS TRUE) AS may_alter_rows"""
        return checkpoint(
            link_updates.selectExpr(
                "series_key",
                *_LINK,
                "records_digest",
                "response_id",
                batch_no_expr,
                may_alter_rows_expr,
            )
        )

    def _relink(self, link_updates: DataFrame) -> None:
        """Log the GDP changes, apply them to the panel, then update the links. Each step is idempotent."""
        if (
            self.rows.version()
            and not (affected_links := link_updates.filter("may_alter_rows")).isEmpty()
        ):
            with cached(
                re_enrich(self.rows.fetch(affected_links), self._lookup(affected_links))
            ) as restated_df:
                if restated_df.count():
                    self.changes.update(
                        _build_change_log(
                            restated_df, link_updates, self.indicators.version()
                        )
                    )
                    self._write(restated_df)
        self.links.replace(link_updates)

    def _lookup(self, links: DataFrame) -> DataFrame:
        return checkpoint(
            build_indicator_lookup(
                links, explode_year_end_values(self.indicators.fetch(links))
            )
        )

    def _write(self, series_df: DataFrame) -> None:
        self.rows.replace(
            series_df.withColumn("revision", lit(self.rows.version() + 1))
        )

    def _quarantine(self, lines: DataFrame) -> None:
        stored_rejects = self.rejects.read()
        new_rejects = (
            lines.filter("reason IS NOT NULL")
            .join(stored_rejects, stored_rejects.columns, "anti")
            .select(stored_rejects.columns)
        )
        if n_rejected := new_rejects.count():
            self.rejects.update(new_rejects)
            log.warning(
                "Quarantined %d bad lines in %s.", n_rejected, self.rejects.path
            )


def _get_newer_responses(responses: DataFrame, stored_df: DataFrame) -> DataFrame:
    order_key = "struct(fetched_at, response_id)"
    stored_keys = stored_df.selectExpr("indicator_code", f"{order_key} AS had")
    newer_df = (
        newest_responses(responses)
        .join(stored_keys, "indicator_code", "left")
        .filter(f"had IS NULL OR had < {order_key}")
    )
    validated_df = validate_responses(
        repartition_if_few_splits(newer_df.drop("had"), responses)
    )
    # Hash the JSON form, because Spark ignores null amounts when it hashes the array directly.
    return validated_df.withColumn("records_digest", xxhash64(to_json("records")))


def _build_change_log(
    restated_df: DataFrame, links: DataFrame, version: int
) -> DataFrame:
    gdp_df = restated_df.select(
        *PANEL_KEY,
        finite_or_null("old_gdp").alias("old_gdp"),
        finite_or_null("gdp_per_capita").alias("new_gdp"),
    )
    changes = gdp_df.filter("NOT old_gdp <=> new_gdp").join(links, "series_key")
    entry_expr = f"concat('{version} ', series_key) AS entry"
    return changes.selectExpr(
        "batch_no",
        *PANEL_KEY,
        "indicator_code",
        "response_id",
        "old_gdp",
        "new_gdp",
        entry_expr,
    )
