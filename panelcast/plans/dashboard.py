"""Jobs that build the dashboard's datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from panelcast.operators import history, inference, whatif
from panelcast.operators.features import get_latest_windows
from panelcast.operators.latest import get_latest_records
from panelcast.plans.inputs import read_model_inputs, read_panel
from panelcast.schema import FEED, MEASURES, TARGET
from panelcast.session import resolve_output_folder
from panelcast.sources.store import save
from panelcast.sources.tables import read_table

PREVIEW_ROWS = 5


def dashboard_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    region: str | None = None,
    panel: str = FEED,
) -> DataFrame:
    """Write each series' history for the trend chart, and return its timeline with its five latest rows.

    Rows are labelled with ``region`` if it is given, and with their series key otherwise.
    """
    region_col = col("series_key") if region is None else lit(region)
    labelled = read_panel(spark, data_dir, panel).withColumn("region", region_col)
    history_df = save(labelled, f"{resolve_output_folder(spark, out_dir)}/history")
    return history.get_latest_series_rows(history_df, PREVIEW_ROWS)


def yearly_emission_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' yearly mean CO2, with the year-over-year change and the change since its first year."""
    return history.compute_yearly_trend(read_panel(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate yearly quantiles of each measure across all series, to benchmark individual places."""
    panel = read_panel(spark, data_dir).withColumn("obs_year", year("obs_date"))
    unpivoted = panel.unpivot("obs_year", list(MEASURES), "measure", "value")
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return history.approx_quantiles(
        unpivoted, ["obs_year", "measure"], "value", quantiles, rank_error=0.0025
    )


def answer_whatif_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal four-sector allocation for each what-if request, or the reason it has no solution."""
    requests = read_table(spark, data_dir, "whatif_requests")
    return whatif.solve_requests(
        requests.select("request_id", *whatif.SLIDERS).distinct()
    )


def slider_grid_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the optimal impact and the request count for every cell in the grid of slider settings."""
    return whatif.sweep_sliders(read_table(spark, data_dir, "whatif_requests"))


def policy_brief(
    spark: SparkSession,
    data_dir: str,
    trained_dir: str | None = None,
    panel: str | None = None,
) -> DataFrame:
    """Return each place's latest CO2, next month's forecast and the result of its latest what-if request."""
    lagged, model_pairs = read_model_inputs(spark, data_dir, trained_dir, panel)
    forecasts = inference.forecast_next_month(
        get_latest_windows(lagged), model_pairs, keep=["latest"]
    ).selectExpr(
        "series_key",
        "latest.obs_date AS last_date",
        f"latest.{TARGET} AS last_co2",
        "forecast",
    )
    requests = get_latest_records(
        read_table(spark, data_dir, "whatif_requests"),
        ["series_key"],
        ["requested_at", "request_id"],
    )
    plans = whatif.solve_requests(requests).selectExpr(
        "series_key", "request_id", "status AS plan_status", "impact"
    )
    places = read_table(spark, data_dir, "places").select("series_key")
    return places.join(forecasts, "series_key", "left").join(
        plans, "series_key", "left"
    )
