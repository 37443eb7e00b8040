"""Resolve and validate the saved model and scaler for each series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelcast.functions.barrier import with_pushdown_barrier
from panelcast.operators.latest import get_latest_records
from panelcast.schema import FEATURES, N_INPUTS, NETWORK_ARRAYS

MAIN_FOLDER = "models"
FALLBACK_FOLDER = "."

MODEL_COLUMNS = (*NETWORK_ARRAYS, "out_b", "intercept", "coefs")
SCALER_COLUMNS = ("means", "scales")


def _finite_array_check(array: str, length: str | int) -> str:
    return f"array_size({array}) = {length} AND forall({array}, entry -> abs(entry) < double('inf'))"


_UNITS = "(array_size(gate_b) DIV 4)"
_DENSE_UNITS = "array_size(dense_b)"
_NETWORK_LENGTHS = {
    "input_w": f"{len(FEATURES)} * 4 * {_UNITS}",
    "state_w": f"{_UNITS} * 4 * {_UNITS}",
    "gate_b": f"4 * {_UNITS}",
    "dense_w": f"{_UNITS} * {_DENSE_UNITS}",
    "dense_b": _DENSE_UNITS,
    "out_w": _DENSE_UNITS,
    "array(out_b)": 1,
}
_IS_NETWORK = " AND ".join(
    [
        f"{_UNITS} > 0",
        f"{_DENSE_UNITS} > 0",
        *(
            _finite_array_check(array, length)
            for array, length in _NETWORK_LENGTHS.items()
        ),
    ]
)
_IS_LINEAR = f"{_finite_array_check('coefs', N_INPUTS)} AND {_finite_array_check('array(intercept)', 1)}"
_IS_SCALER = f"{_finite_array_check('means', len(FEATURES))} AND {_finite_array_check('scales', len(FEATURES))} AND array_min(scales) > 0"


def add_load_status(pairs: DataFrame) -> DataFrame:
    """Add ``status`` (``not_loaded``, ``damaged`` or ``ok``) and, for valid networks, the number of ``units``."""
    status_expr = f"""CASE
        WHEN model_id IS NULL OR scaler_id IS NULL THEN 'not_loaded'
        WHEN {_IS_SCALER} AND if(coefs IS NULL, {_IS_NETWORK}, {_IS_LINEAR}) THEN 'ok'
        ELSE 'damaged'
    END"""
    validated = pairs.select(
        "*", with_pushdown_barrier(expr(status_expr).alias("status"))
    )
    return validated.selectExpr("*", f"if(status = 'ok', int({_UNITS}), NULL) AS units")


def resolve_model_pairs(models: DataFrame, scalers: DataFrame) -> DataFrame:
    """Return the model/scaler pair to load for every series in either table, with :func:`add_load_status` applied.

    A series uses the main folder if it has a model there and the fallback folder otherwise. The latest model and
    scaler both come from that folder, since an older version or the other folder would pair artifacts that were
    not trained together.
    """
    in_main = f"folder = '{MAIN_FOLDER}'"
    in_fallback = f"folder = '{FALLBACK_FOLDER}'"
    if "coefs" not in models.columns:
        models = models.selectExpr(
            "*", "double(NULL) AS intercept", "CAST(NULL AS array<double>) AS coefs"
        )
    model_struct = (
        f"struct(model_id, saved_at AS model_saved_at, {', '.join(MODEL_COLUMNS)})"
    )
    selected_models = get_latest_records(
        models, ["series_key"], [in_main, in_fallback, "saved_at", "model_id"]
    ).selectExpr(
        "series_key",
        f"{in_main} AS uses_main",
        f"if({in_main} OR {in_fallback}, {model_struct}, NULL) AS model",
    )
    scaler_agg = "max_by(struct(scaler_id, saved_at AS scaler_saved_at, means, scales), struct(saved_at, scaler_id))"
    latest_scalers = scalers.groupBy("series_key").agg(
        expr(f"{scaler_agg} FILTER (WHERE {in_main}) AS main_scaler"),
        expr(f"{scaler_agg} FILTER (WHERE {in_fallback}) AS fallback_scaler"),
    )
    pairs = selected_models.join(latest_scalers, "series_key", "full").selectExpr(
        "series_key",
        f"if(uses_main, '{MAIN_FOLDER}', '{FALLBACK_FOLDER}') AS folder",
        "model",
        "if(uses_main, main_scaler, fallback_scaler) AS scaler",
    )
    return add_load_status(pairs.select("series_key", "folder", "model.*", "scaler.*"))


def join_saved_pairs(series_df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each series to its saved model and scaler, dropping series without a valid pair.

    Both sides are already partitioned by series, so a sort-merge join needs no shuffle and preserves parallelism.
    """
    columns = (
        "series_key",
        "folder",
        "model_id",
        "scaler_id",
        *MODEL_COLUMNS,
        *SCALER_COLUMNS,
    )
    return series_df.join(
        pairs.filter("status = 'ok'").select(*columns).hint("merge"), "series_key"
    )
