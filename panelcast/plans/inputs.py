"""Input readers shared by multiple jobs.

Training and inference jobs take a ``panel`` argument that selects the data source:

* ``feed``: the raw feed in the data folder;
* ``enriched``: the raw feed with its GDP values replaced by yearly GDP;
* ``files``: the per-place CSV files in the data folder's ``panel_files``;
* the output folder of a load job: the panel stored there;
* ``csv:`` followed by such a folder: its CSV outputs, including held-out and backfilled places;
* a path or glob pattern ending in ``.csv``: external combined CSV files.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from panelcast.operators.allocation import clean_budgets, clean_lines
from panelcast.operators.enrich import (
    enrich_panel,
    build_indicator_lookup,
    with_gdp_lookup,
)
from panelcast.operators.features import add_lags, filter_complete_rows, label_splits
from panelcast.operators.panel import to_panel
from panelcast.operators.saved import resolve_model_pairs
from panelcast.schema import CSV_PANEL_PREFIX, ENRICHED, FEED, OWN_FILES
from panelcast.session import resolve_output_folder
from panelcast.sources.indicators import decode_indicators
from panelcast.sources.model_store import ModelStore
from panelcast.sources.panel_csv import scan_panel_csv
from panelcast.sources.panel_files import build_panel_from_place_files
from panelcast.sources.panel_outputs import PanelOutputs, quarantine_invalid_lines
from panelcast.sources.tables import MissingInputError, OnMissing, read_table

log = logging.getLogger(__name__)


def read_panel(
    spark: SparkSession,
    data_dir: str,
    panel: str = FEED,
    on_missing: OnMissing = "error",
) -> DataFrame:
    """Read a panel containing the latest record for each series and date."""
    if panel in (FEED, ENRICHED):
        feed_df = to_panel(read_table(spark, data_dir, "readings", on_missing))
        return (
            feed_df
            if panel == FEED
            else enrich_panel(feed_df, read_indicator_lookup(spark, data_dir)).drop(
                "in_combined"
            )
        )
    if panel == OWN_FILES:
        return build_panel_from_place_files(
            read_table(spark, data_dir, "places"),
            read_table(spark, data_dir, "panel_files", on_missing),
        )
    if panel.startswith(CSV_PANEL_PREFIX):
        return (
            PanelOutputs(spark, panel.removeprefix(CSV_PANEL_PREFIX))
            .read_csv(resolve_output_folder(spark))
            .drop("source")
        )
    if panel.endswith(".csv"):
        return quarantine_invalid_lines(
            scan_panel_csv(spark, panel, on_missing), resolve_output_folder(spark)
        )
    return PanelOutputs(spark, panel).read_panel(on_missing)


def read_lagged(
    spark: SparkSession,
    data_dir: str,
    panel: str = FEED,
    on_missing: OnMissing = "error",
) -> DataFrame:
    """Read a panel and add its CO2 lag columns."""
    return add_lags(read_panel(spark, data_dir, panel, on_missing))


def read_labelled(spark: SparkSession, data_dir: str, panel: str = FEED) -> DataFrame:
    """Read the unscaled complete rows, each labelled with the split in which it is a target."""
    return label_splits(filter_complete_rows(read_lagged(spark, data_dir, panel)))


def read_indicator_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table that maps each place to the yearly GDP for its indicator code."""
    indicators = decode_indicators(read_table(spark, data_dir, "indicator_responses"))
    return build_indicator_lookup(read_table(spark, data_dir, "places"), indicators)


def open_trained_store(spark: SparkSession, trained_dir: str) -> ModelStore:
    """Open the model store written by a training or publishing job, raising ``MissingInputError`` if it is absent."""
    store = ModelStore.in_folder(spark, trained_dir)
    if not store.exists():
        raise MissingInputError(f"No trained models at {store.table.path}")
    return store


def read_saved_pairs(
    spark: SparkSession, data_dir: str, trained_dir: str | None = None
) -> DataFrame:
    """Read each series' model/scaler pair from ``trained_dir`` if given, and from the input tables otherwise."""
    if trained_dir:
        return open_trained_store(spark, trained_dir).load()
    return resolve_model_pairs(
        read_table(spark, data_dir, "saved_models"),
        read_table(spark, data_dir, "saved_scalers"),
    )


def read_pairs_for_feed(
    spark: SparkSession,
    data_dir: str,
    trained_dir: str | None = None,
    enriched: bool = False,
) -> DataFrame:
    """Read model/scaler pairs for jobs that process the feed incrementally, ready for :func:`enrich.enrich_for_models`.

    Pairs trained on the enriched feed, or all pairs if ``enriched`` is set, include their yearly GDP. Files and stored
    panels cannot be processed report by report, so models trained on them fall back to the feed, with a warning.
    """
    model_pairs = read_saved_pairs(spark, data_dir, trained_dir)
    if enriched:
        return with_gdp_lookup(model_pairs, read_indicator_lookup(spark, data_dir))
    if not trained_dir:
        return model_pairs
    origins = open_trained_store(spark, trained_dir).origins()
    model_counts = dict(origins.groupBy("panel").count().collect())
    if n_non_feed := sum(
        count for panel, count in model_counts.items() if panel not in (FEED, ENRICHED)
    ):
        log.warning(
            "%d models in %s learned from another panel than the feed they will get.",
            n_non_feed,
            trained_dir,
        )
    if ENRICHED not in model_counts:
        return model_pairs
    enriched_keys = origins.filter(col("panel") == ENRICHED)
    return with_gdp_lookup(
        model_pairs,
        read_indicator_lookup(spark, data_dir).join(
            enriched_keys, "series_key", "semi"
        ),
    )


def read_model_inputs(
    spark: SparkSession,
    data_dir: str,
    trained_dir: str | None = None,
    panel: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return a lagged panel and the model/scaler pairs to apply to it.

    Unless ``panel`` is given, each series with a model in ``trained_dir`` is read from the panel that model was
    trained on. Series without a model are read from the panel used by the most models, falling back to the feed.
    """
    model_pairs = read_saved_pairs(spark, data_dir, trained_dir)
    if panel or not trained_dir:
        return read_lagged(spark, data_dir, panel or FEED), model_pairs
    origins = open_trained_store(spark, trained_dir).origins()
    model_counts = (
        origins.groupBy("panel").count().sort(desc("count"), "panel").collect()
    )
    default_panel, *other_panels = [row.panel for row in model_counts] or [FEED]
    panel_df = read_panel(spark, data_dir, default_panel)
    for panel_name in other_panels:
        keys = origins.filter(col("panel") == panel_name)
        override_df = read_panel(spark, data_dir, panel_name).join(
            keys, "series_key", "semi"
        )
        panel_df = panel_df.join(keys, "series_key", "anti").unionByName(override_df)
    return add_lags(panel_df), model_pairs


def read_spending_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the spending lines of all scenarios."""
    return clean_lines(read_table(spark, data_dir, "scenario_sectors"))


def read_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the scenarios and their budgets."""
    return clean_budgets(read_table(spark, data_dir, "budget_scenarios"))
