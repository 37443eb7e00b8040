"""Streaming job that answers what-if requests from the dashboard sliders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from panelcast.operators.whatif import DASHBOARD_SECTORS, solve_requests
from panelcast.session import resolve_output_folder
from panelcast.sources.store import StoredTable
from panelcast.streaming.runner import process_new_files, filter_new_rows

HOUR_KEY = ("request_date", "request_hour")
STATUS_COUNT_COLUMNS = {
    "n_invalid": "invalid",
    "n_infeasible": "infeasible",
    "n_optimal": "optimal",
}


def _sum_by_hour(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*HOUR_KEY).agg(
        *[F.sum(name).alias(name) for name in (*STATUS_COUNT_COLUMNS, "total_impact")]
    )


class WhatIfAnswers:
    """Stores one answer per request and incrementally aggregates new answers into hourly totals."""

    source = "whatif_requests"

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        spend_ddl = ", ".join(f"{sector.name} double" for sector in DASHBOARD_SECTORS)
        self.answers = StoredTable(
            spark,
            f"{folder}/answers",
            f"""request_id bigint, series_key string, requested_at timestamp_ntz, request_date date, status string,
            {spend_ddl}, impact double, impact_text string, batch_no int""",
            cluster_by="request_date",
        )
        count_ddl = ", ".join(f"{name} bigint" for name in STATUS_COUNT_COLUMNS)
        self._totals = StoredTable(
            spark,
            f"{folder}/hourly_totals",
            f"request_date date, request_hour int, {count_ddl}, total_impact double",
            merge=_sum_by_hour,
        )

    def update(self, batch: DataFrame, version: int) -> None:
        """Solve the requests not seen in an earlier batch and add them to the hourly totals."""
        requests = batch.withColumn("request_date", expr("date(requested_at)"))
        new_requests = filter_new_rows(requests, self.answers, "request_id")
        self.answers.update(
            solve_requests(new_requests).withColumn("batch_no", lit(version)), version
        )
        # Aggregate from the stored answers, because a replayed batch's requests are filtered out as duplicates.
        batch_answers = self.answers.read().filter(f"batch_no = {version}")
        increments = batch_answers.selectExpr(
            "request_date",
            "hour(requested_at) AS request_hour",
            *[
                f"bigint(status = '{status}') AS {name}"
                for name, status in STATUS_COUNT_COLUMNS.items()
            ],
            "impact AS total_impact",
        )
        self._totals.update(_sum_by_hour(increments), version)

    def read(self) -> DataFrame:
        """Return hourly request counts by status and the mean impact of the optimal plans."""
        return self._totals.read().selectExpr(
            *HOUR_KEY,
            *STATUS_COUNT_COLUMNS,
            "try_divide(total_impact, n_optimal) AS mean_impact",
        )


def stream_whatif_answers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Answer what-if requests as they arrive, and maintain hourly totals of feasible plans and their impact."""
    return process_new_files(
        WhatIfAnswers(spark, f"{resolve_output_folder(spark, out_dir)}/whatif_stream"),
        spark,
        data_dir,
    )
