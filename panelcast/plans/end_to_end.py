"""Entry point for the load, train and check stages. The run can be safely restarted at any point."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from panelcast import __version__
from panelcast.operators.features import add_lags
from panelcast.operators.inference import score_holdout
from panelcast.operators.learners import LEARNERS
from panelcast.operators.quality import find_missing_artifacts
from panelcast.plans.audits import report_completeness
from panelcast.plans.loading import build_enriched_panel
from panelcast.plans.training_run import pack_for, train_in_waves
from panelcast.schema import ENRICHED
from panelcast.session import checkpoint, resolve_output_folder
from panelcast.sources.model_store import ModelStore
from panelcast.sources.panel_outputs import PanelOutputs
from panelcast.sources.provenance import Provenance
from panelcast.sources.store import StoredTable
from panelcast.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

LOAD_INPUTS = ("readings", "places", "indicator_responses")


class StageFailedError(RuntimeError):
    """Raised when a stage fails. Earlier stages' outputs are kept, so a restart resumes from the failed stage."""

    def __init__(self, stage: str):
        super().__init__(f"The run failed at the {stage} stage.")
        self.stage = stage


def run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: str = "ridge",
    if_changed: bool = False,
) -> DataFrame:
    """Build the enriched panel, train models for the listed places and check the outputs, skipping completed stages.

    A stage is complete if its outputs exist; by default, changed inputs only log a warning. With ``if_changed``
    they trigger a reload, and places whose rows or learner have changed are retrained.

    Returns each listed place's status and the test error of its model as reloaded from the output folder.
    The ``still_missing`` table in that folder records every missing panel, model and scaler of the listed places.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    outputs = PanelOutputs(spark, out_dir)
    store = ModelStore.in_folder(spark, out_dir, ENRICHED)

    with _wrap_stage_errors("load"):
        input_paths = [table_path(data_dir, name) for name in LOAD_INPUTS]
        provenance = Provenance(
            spark,
            f"{out_dir}/provenance/load",
            input_paths,
            outputs.tables(),
            {"version": __version__},
        )
        if outputs.exist() and (provenance.is_current() or not if_changed):
            log.info("The panel is already written; skipping the load.")
        else:
            build_enriched_panel(spark, data_dir, out_dir)
            provenance.record()

    with _wrap_stage_errors("train"):
        listed_keys = (
            read_table(spark, data_dir, "places").filter("listed").select("series_key")
        )
        lagged = add_lags(outputs.panel.read().join(listed_keys, "series_key", "semi"))
        packed = checkpoint(pack_for(LEARNERS[learner], lagged))
        if if_changed:
            store.withdraw_outdated(listed_keys.join(packed, "series_key", "left"))
        pending = store.without_pair(packed.filter("status = 'ok'"))
        if store.exists() and pending.isEmpty():
            log.info("Models and scalers are already saved; skipping the training.")
        else:
            train_in_waves(pending, LEARNERS[learner], store)

    with _wrap_stage_errors("check"):
        valid_pairs = store.load().filter("status = 'ok'")
        artifacts = {"panel": packed, "model": valid_pairs, "scaler": valid_pairs}
        missing = find_missing_artifacts(listed_keys, artifacts).select(
            "series_key", "artifact"
        )
        missing_table = StoredTable(spark, f"{out_dir}/still_missing", missing.schema)
        if not missing_table.exists() or _dataframes_differ(
            missing_table.read(), missing
        ):
            missing_table.overwrite(missing)
        report_completeness(missing_table)
        return _build_place_status(listed_keys, packed, store)


def place_status_expr(has_model: str) -> str:
    """Build a SQL expression mapping training ``status`` to place status; ``no_model`` means trainable but no model."""
    return f"""CASE
        WHEN status IS NULL THEN 'no_data'
        WHEN status != 'ok' THEN 'untrained'
        WHEN {has_model} THEN 'complete'
        ELSE 'no_model'
    END"""


def _dataframes_differ(left: DataFrame, right: DataFrame) -> bool:
    return not left.exceptAll(right).union(right.exceptAll(left)).isEmpty()


@contextmanager
def _wrap_stage_errors(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StageFailedError(name) from error


def _build_place_status(
    listed_keys: DataFrame, packed: DataFrame, store: ModelStore
) -> DataFrame:
    metrics = score_holdout(packed, store.load()).select("series_key", "rmse")
    return (
        listed_keys.join(
            packed.select("series_key", "status", "n_rows", "n_sequences", "mean_gdp"),
            "series_key",
            "left",
        )
        .join(metrics, "series_key", "left")
        .selectExpr(
            "series_key",
            "coalesce(n_rows, 0) AS n_rows",
            "coalesce(n_sequences, 0) AS n_sequences",
            "mean_gdp",
            f"{place_status_expr('rmse IS NOT NULL')} AS status",
            "rmse AS test_rmse",
        )
    )
