"""Test the query plan properties that keep jobs fast on large tables and skewed keys."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.jobs import JOBS
from panelcast.operators.ordered import LONG_GROUP_ROWS_SETTING, OrderedGroups
from panelcast.operators.quality import add_rule_violations
from panelcast.plans.inputs import read_indicator_lookup, read_panel, read_saved_pairs
from panelcast.schema import TABLES
from panelcast.session import checkpoint
from panelcast.sources.panel_csv import SeriesCsv
from panelcast.sources.store import StoredTable
from panelcast.sources.tables import read_table
from panelcast.streaming.readings import EnrichedReadings, NextMonthForecasts
from panelcast.streaming.whatif import WhatIfAnswers
from tests import made_up
from tests.probes import count_scanned_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def _get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("training_sequences", 2),
        ("inference_windows", 2),
        ("train_only_scaler", 2),
        ("lag1_holdout_metrics", 2),
        ("naive_benchmark_metrics", 2),
        ("rolling_origin_backtest", 2),
        ("ridge_holdout_predictions", 2),
        ("forecast_intervals", 2),
        ("asof_nearest_events", 1),
        ("impact_frontier", 1),
        ("allocation_segments", 1),
        ("mandate_and_cap_cost", 2),
        ("scenario_budget_sweep", 2),
        ("answer_whatif_requests", 1),
    ],
)
def test_jobs_reuse_shuffles_and_avoid_forced_broadcasts(
    spark, tiny_dir, settings, name, shuffles
):
    settings(NO_BROADCAST_CONF)
    plan = _get_executed_plan(JOBS[name](spark, tiny_dir))
    assert plan.count("Exchange ") == shuffles
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|BatchEvalPython", plan
    )


def test_panel_is_partially_deduplicated_before_shuffle_and_sorted_once(
    spark, tiny_dir
):
    per_series_stage, _, before_shuffle = _get_executed_plan(
        JOBS["training_sequences"](spark, tiny_dir)
    ).split("Exchange ")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert per_series_stage.count("Sort ") == 1


def test_scan_pushes_down_filters_and_prunes_columns(spark, tiny_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    scan = _get_executed_plan(JOBS["yearly_emission_trend"](spark, tiny_dir)).partition(
        "FileScan"
    )[2]
    assert "IsNotNull(obs_date)" in scan.partition("PushedFilters")[2]
    assert "co2_per_capita" in scan and "temp_avg" not in scan


def test_single_series_lookup_reads_one_bucket(spark, tiny_dir, tmp_path):
    series_csv = SeriesCsv(spark, str(tmp_path))
    series_csv.overwrite(read_panel(spark, tiny_dir))
    assert series_csv.read().rdd.getNumPartitions() > 1
    assert (
        series_csv.read(series_csv.read().first().series_key).rdd.getNumPartitions()
        == 1
    )


def _make_unordered_batch(spark, table: str, batch_id: int) -> DataFrame:
    """Build an unordered batch spanning about three years of days and, for readings, 1,000 series."""
    timestamp_expr = (
        "TIMESTAMP_NTZ'2020-01-01' + make_dt_interval(pmod(hash(id), 1000))"
    )
    exprs_by_table = {
        "whatif_requests": ["id AS request_id", f"{timestamp_expr} AS requested_at"],
        "readings": [
            "id AS report_id",
            f"{timestamp_expr} AS received_at",
            "concat('place ', id % 1000) AS country",
            "last_day(add_months(DATE'2000-01-01', int(id DIV 1000))) AS obs_date",
        ],
    }
    df = spark.range(
        10_000 * batch_id, 10_000 * (batch_id + 1), numPartitions=2
    ).selectExpr(*exprs_by_table[table])
    return df.to(StructType.fromDDL(TABLES[table]))


@pytest.mark.parametrize("history", ["answers", "reports", "panel"])
def test_small_micro_batch_scans_fraction_of_history(
    spark, awkward_dir, tmp_path, settings, history
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    out_dir = str(tmp_path)
    job = {
        "answers": lambda: WhatIfAnswers(spark, out_dir),
        "reports": lambda: EnrichedReadings(
            spark, out_dir, checkpoint(read_indicator_lookup(spark, awkward_dir))
        ),
        "panel": lambda: NextMonthForecasts(
            spark, out_dir, read_saved_pairs(spark, awkward_dir)
        ),
    }[history]()
    for version in range(1, 11):
        job.update(_make_unordered_batch(spark, job.source, version), version)
    history_table = StoredTable(spark, f"{tmp_path}/{history}", None)
    duplicate_df, late_df = (
        _make_unordered_batch(spark, job.source, batch_id).limit(1)
        for batch_id in (1, 0)
    )
    assert (
        0
        < count_scanned_rows(
            spark,
            history_table.path,
            lambda: job.update(duplicate_df.union(late_df), 11),
        )
        < 10_000
    )
    assert history_table.read().count() == 100_000 + (2 if history == "panel" else 1)


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("whole_project_selection", "scenario_sectors", 2),
        ("allocation_segments", "scenario_sectors", 2),
        ("long_series_lags", "readings", 2),
        ("load_panel_files", "panel_files", 1),
    ],
)
def test_jobs_avoid_redundant_scans_of_large_tables(
    spark, tiny_dir, settings, name, table, scans
):
    settings(
        {"spark.sql.maxMetadataStringLength": "1000", LONG_GROUP_ROWS_SETTING: "3"}
    )
    n_rows = read_table(spark, tiny_dir, table).count()
    assert (
        count_scanned_rows(
            spark, f"{table}.parquet", lambda: JOBS[name](spark, tiny_dir).collect()
        )
        == scans * n_rows
    )


def test_hot_key_is_chunked_evenly_despite_skewed_sort_column(spark, settings):
    settings({LONG_GROUP_ROWS_SETTING: "1000"})
    df = spark.range(300_000).selectExpr(
        "if(id < 100000, -1, id DIV 5) AS key", "greatest(id, 90000) AS weight", "id"
    )
    groups = OrderedGroups(df, "key", ["-weight", "id"])
    chunk_sizes_df = groups.place(df).groupBy("key", "_chunk").count()
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 15_000
    assert chunk_sizes_df.filter("key >= 0 AND count != 5").isEmpty()


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory) -> str:
    names = ["hot"] * 30_000 + [f"cold_{i}" for i in range(200)] * 100
    return made_up.append_input_files(
        tmp_path_factory.mktemp("hot"),
        places=[made_up.place(name, indicator_code="A") for name in set(names)],
        indicator_responses=[
            made_up.make_response("A", made_up.make_response_body(("2000", 1.0)))
        ],
        readings=[
            made_up.make_reading(name, made_up.month_end(i % 287))
            for i, name in enumerate(names)
        ],
    )
