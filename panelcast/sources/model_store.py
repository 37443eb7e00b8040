"""Storage for trained forecasting models and their scalers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit
from pyspark.sql.types import StructType

from panelcast.operators.saved import (
    MAIN_FOLDER,
    MODEL_COLUMNS,
    SCALER_COLUMNS,
    add_load_status,
)
from panelcast.schema import FEED, LINEAR_DDL, NETWORK_DDL, SCALER_DDL
from panelcast.sources.store import StoredTable, replace_by_key

PAIR_DDL = f"""series_key string, panel string, fingerprint bigint,
    model_id bigint, model_saved_at timestamp_ntz, {NETWORK_DDL}, {LINEAR_DDL},
    scaler_id bigint, scaler_saved_at timestamp_ntz, {SCALER_DDL}"""

UTC_NOW_EXPR = "convert_timezone('UTC', localtimestamp())"
NEW_SAVE_ID_EXPR = f"shiftrightunsigned(xxhash64(series_key, {UTC_NOW_EXPR}), 1)"


class ModelStore:
    """Store one model (recurrent or linear) and one scaler per series.

    A model is only valid with its own scaler, so both are written in one row and an interrupted job cannot save one
    without the other. Saves are upserts by series. Each model/scaler pair records the ``panel`` it was trained on.
    """

    def __init__(self, spark: SparkSession, path: str, panel: str = FEED):
        self.panel = panel
        self.table = StoredTable(
            spark, path, PAIR_DDL, merge=replace_by_key("series_key")
        )

    @classmethod
    def in_folder(
        cls, spark: SparkSession, out_dir: str, panel: str = FEED
    ) -> "ModelStore":
        """Return the store at its default location in a job's output directory."""
        return cls(spark, f"{out_dir}/{MAIN_FOLDER}", panel)

    def save(self, trained: DataFrame) -> None:
        """Save newly trained models and scalers, using the ``save_id`` column as their ID if present."""
        save_id = "save_id" if "save_id" in trained.columns else NEW_SAVE_ID_EXPR
        audit_exprs = {
            "model_id": save_id,
            "model_saved_at": UTC_NOW_EXPR,
            "scaler_id": save_id,
            "scaler_saved_at": UTC_NOW_EXPR,
        }
        pairs = trained.withColumns(
            {name: expr(sql) for name, sql in audit_exprs.items()}
        )
        self.put(pairs.withColumn("panel", lit(self.panel)))

    def put(self, pairs: DataFrame) -> None:
        """Upsert model/scaler pairs without changing their IDs or timestamps."""
        self.table.update(pairs.to(StructType.fromDDL(PAIR_DDL)))

    def withdraw(self, series: DataFrame) -> None:
        """Delete the models and scalers of the given series by writing tombstone rows."""
        if not series.isEmpty():
            self.put(series.select("series_key"))

    def withdraw_outdated(self, series: DataFrame) -> None:
        """Delete the pairs of the given series whose training data does not match the expected ``fingerprint``.

        Call this before training, so a stale pair is not used during retraining or if no replacement is produced.
        """
        if self.exists():
            fingerprints = self.origins().join(
                series.selectExpr("series_key", "fingerprint AS wanted"), "series_key"
            )
            self.withdraw(fingerprints.filter("NOT fingerprint <=> wanted"))

    def of_current_models(self, results: DataFrame) -> DataFrame:
        """Return the results whose ``model_id`` matches the current model for their series."""
        return results.join(self._pairs(), ["series_key", "model_id"], "semi").select(
            results.columns
        )

    def adopt(self, pairs: DataFrame) -> None:
        """Import externally saved pairs unchanged, skipping series that already have one."""
        new_pairs = self.without_pair(pairs)
        if not (self.exists() and new_pairs.isEmpty()):
            self.put(new_pairs)

    def without_pair(self, df: DataFrame) -> DataFrame:
        """Return the rows whose series has no stored model/scaler pair."""
        return df.join(self._pairs(), "series_key", "anti") if self.exists() else df

    def exists(self) -> bool:
        """Return whether any save has been committed. A commit always includes both models and scalers."""
        return self.table.exists()

    def load(self) -> DataFrame:
        """Load each series' model/scaler pair with its ``status``, ready for forecasting."""
        return add_load_status(self._pairs())

    def origins(self) -> DataFrame:
        """Return the lineage of each stored pair: the ``panel`` and ``fingerprint`` of its training data."""
        return (
            self._pairs()
            .select("series_key", "panel", "fingerprint")
            .fillna({"panel": FEED})
        )

    def models(self) -> DataFrame:
        """Return the models keyed by series, in the ``saved_models`` schema plus the linear weights."""
        return self._saves("model", MODEL_COLUMNS)

    def scalers(self) -> DataFrame:
        """Return the scalers keyed by series, in the ``saved_scalers`` schema."""
        return self._saves("scaler", SCALER_COLUMNS)

    def with_model_path(self, df: DataFrame) -> DataFrame:
        """Add a ``model_path`` column in the format ``<store path>#<series key>``."""
        return df.withColumn(
            "model_path", concat(lit(f"{self.table.path}#"), "series_key")
        )

    def _pairs(self) -> DataFrame:
        return (
            self.table.read()
            .filter("model_id IS NOT NULL")
            .withColumn("folder", lit(MAIN_FOLDER))
        )

    def _saves(self, kind: str, columns: tuple[str, ...]) -> DataFrame:
        return self._pairs().selectExpr(
            f"{kind}_id",
            "series_key",
            "folder",
            f"{kind}_saved_at AS saved_at",
            *columns,
        )
