"""Incremental updates to a stored panel, its models and its forecasts, with cost proportional to the delivery size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from panelcast.operators.features import add_lags
from panelcast.operators.inference import forecast_next_month
from panelcast.operators.learners import LEARNERS, Learner
from panelcast.operators.revisions import SOURCE_PRIORITIES
from panelcast.operators.series_tasks import truncate_to_last_window
from panelcast.plans.training_run import pack_for, train_in_waves
from panelcast.session import checkpoint, resolve_output_folder
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.model_store import ModelStore
from panelcast.sources.standing_panel import IncrementalPanel
from panelcast.sources.tables import empty_table, read_table

_COUNT_COLUMNS = [f"n_{source}" for source in SOURCE_PRIORITIES]
_STATES_DDL = f"""series_key string, {", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)},
    revision int, fingerprint bigint, added_in int, changed_in int"""
_FORECASTS_DDL = (
    "series_key string, model_id bigint, forecast_date date, forecast double"
)


def apply_successive_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: str = "ridge",
    enriched: bool = False,
) -> DataFrame:
    """Ingest the next delivery of readings and files, and retrain only the series that changed.

    Each call with the same output folder is a new delivery, and every input table is optional. Earlier replacements,
    backfills and models persist until overwritten. If ``enriched`` is set, the delivery's GDP responses are also
    ingested. Returns every stored series with its row counts by source, its last change and its forecast.
    """
    return _apply_delivery(
        spark, data_dir, out_dir, learner, enriched
    ).series_by_source()


def retrain_changed_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: str = "ridge",
    enriched: bool = False,
) -> DataFrame:
    """Apply the next delivery and report whether each series is new, changed or unchanged.

    Performs the same update as :func:`apply_successive_deliveries`, so either can be run against the same folder.
    """
    return _apply_delivery(
        spark, data_dir, out_dir, learner, enriched
    ).series_by_state()


def restate_stored_gdp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply new GDP responses to the stored panel, re-enriching only the places with matching indicator codes.

    The first call for an output folder also loads the panel from ``readings``. Later calls need only the responses and
    ``places``. Returns the stored change log of all values modified by any batch.
    """
    panel = IncrementalPanel(spark, resolve_output_folder(spark, out_dir))
    panel.restate(
        read_table(spark, data_dir, "indicator_responses"),
        read_table(spark, data_dir, "places", "empty"),
    )
    if not panel.rows.version():
        panel.load(read_table(spark, data_dir, "readings"))
    return panel.gdp_changes()


class IncrementalPipeline:
    """Maintains an :class:`IncrementalPanel`, its models and forecasts, and per-series state in one folder.

    The change set consists of the series revised since the last delivery, and only their rows are read. Each model
    records a fingerprint of its training data, and a forecast is valid only while its model is active.
    ``series_states`` is written last and commits the delivery, so an interrupted delivery can always be retried.
    """

    def __init__(
        self, spark: SparkSession, folder: str, learner: Learner = LEARNERS["ridge"]
    ):
        self.learner = learner
        self.panel = IncrementalPanel(spark, folder)
        self.store = ModelStore.in_folder(spark, folder, panel=folder)
        self.successors = ModelStore(spark, f"{folder}/successor_models", panel=folder)
        self.forecasts = KeyedTable(spark, f"{folder}/forecasts", _FORECASTS_DDL)
        self.states = KeyedTable(spark, f"{folder}/series_states", _STATES_DDL)

    def apply(
        self,
        readings: DataFrame,
        files: DataFrame,
        places: DataFrame,
        responses: DataFrame | None = None,
        delivery: int | None = None,
    ) -> None:
        """Ingest a delivery, backfill places that still have no rows, and retrain the changed series.

        Numbering deliveries from 1 makes replays idempotent: an already committed ``delivery`` is skipped. If
        ``delivery`` is omitted, the next number is assigned unless nothing changes.
        """
        next_delivery = self.states.version() + 1
        if delivery and delivery < next_delivery:
            return
        if delivery and delivery > next_delivery:
            raise ValueError(
                f"Delivery {delivery} cannot be applied before delivery {next_delivery}."
            )
        empty_responses = empty_table(places.sparkSession, "indicator_responses")
        self.panel.restate(empty_responses if responses is None else responses, places)
        self.panel.deliver(
            readings,
            files,
            backfill=places.join(self.states.read(), "series_key", "anti"),
        )

        revised_series = checkpoint(self._change_set(next_delivery))
        if has_revisions := not revised_series.isEmpty():
            self._renew_models(revised_series)
        if has_revisions or delivery:
            self.states.replace(revised_series)

    def series_by_source(self) -> DataFrame:
        """Return each series as of the latest ``delivery``, with its forecast and row counts by last-writing source."""
        return self._series().select(
            "delivery",
            "series_key",
            *_COUNT_COLUMNS,
            "changed_in",
            "forecast_date",
            "forecast",
        )

    def series_by_state(self) -> DataFrame:
        """Return each series' ``state`` relative to the previous delivery and the ``model_run`` that trained it."""
        return self._series().selectExpr(
            "series_key",
            f"{' + '.join(_COUNT_COLUMNS)} AS n_rows",
            "CASE WHEN n_file > 0 THEN 'file' WHEN n_backfill > 0 THEN 'backfill' ELSE 'feed' END AS source",
            "CASE delivery WHEN added_in THEN 'new' WHEN changed_in THEN 'changed' ELSE 'unchanged' END AS state",
            "nvl2(model_id, changed_in, NULL) AS model_run",
            "forecast_date",
            "forecast",
        )

    def _series(self) -> DataFrame:
        states = self.states.read().withColumn("delivery", lit(self.states.version()))
        return states.join(
            self.store.of_current_models(self.forecasts.read()), "series_key", "left"
        )

    def _change_set(self, delivery: int) -> DataFrame:
        """Return the revised series, packed for training, with their updated state."""
        previous_states = self.states.read()
        revised_rows = self.panel.revised_since(
            previous_states.agg(F.max("revision")).first()[0] or 0
        )
        counts = [
            count_if(col("source") == source).alias(name)
            for source, name in zip(SOURCE_PRIORITIES, _COUNT_COLUMNS)
        ]
        packed = pack_for(
            self.learner,
            add_lags(revised_rows),
            *counts,
            F.max("revision").alias("revision"),
        )
        previous_states = previous_states.selectExpr(
            "series_key", "fingerprint AS earlier", "added_in", "changed_in"
        )
        return packed.join(previous_states, "series_key", "left").selectExpr(
            *packed.columns,
            f"coalesce(added_in, {delivery}) AS added_in",
            f"if(fingerprint = earlier, changed_in, {delivery}) AS changed_in",
        )

    def _renew_models(self, revised_series: DataFrame) -> None:
        """Withdraw stale models, train replacements in a staging store, reload them to forecast, then promote them.

        The first and last writes each switch a series' model, scaler and forecast atomically.
        """
        self.store.withdraw_outdated(revised_series)
        series_to_train = checkpoint(
            self.store.without_pair(revised_series.filter("status = 'ok'"))
        )
        if series_to_train.isEmpty():
            return
        join_keys = ["series_key", "fingerprint"]
        train_in_waves(
            series_to_train.join(self.successors.origins(), join_keys, "anti"),
            self.learner,
            self.successors,
        )
        pairs = checkpoint(
            self.successors.load().join(series_to_train, join_keys, "semi")
        )
        self.forecasts.replace(
            forecast_next_month(
                truncate_to_last_window(series_to_train.drop("status")),
                pairs,
                keep=["model_id"],
            )
        )
        self.store.put(pairs)


def _apply_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    learner: str,
    enriched: bool,
) -> IncrementalPipeline:
    pipeline = IncrementalPipeline(
        spark, resolve_output_folder(spark, out_dir), LEARNERS[learner]
    )
    table_names = [
        "readings",
        "panel_files",
        "places",
        *(["indicator_responses"] if enriched else []),
    ]
    pipeline.apply(
        *(read_table(spark, data_dir, name, "empty") for name in table_names)
    )
    return pipeline
