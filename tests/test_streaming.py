"""Tests that streaming jobs match batch results regardless of arrival order, batch boundaries, and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from panelcast.jobs import JOBS
from panelcast.plans import forecasting
from panelcast.sources import store
from panelcast.sources.tables import stream_table
from panelcast.sql_twins import has_sql_equivalent, load_equivalent_sql
from panelcast.streaming import landings, readings, runner, whatif
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows, run_duckdb, to_tuples

# Job name -> (source table, number of tables updated per micro-batch).
STREAMING_JOBS = {
    "stream_current_panel": ("readings", 1),
    "stream_enrich_readings": ("readings", 1),
    "stream_next_month_forecast": ("readings", 2),
    "stream_panel_files": ("panel_files", 3),
    "stream_indicator_refresh": ("indicator_responses", 1),
    "stream_whatif_answers": ("whatif_requests", 2),
}


def _inject_failure_after(patch: pytest.MonkeyPatch, n_updates: int) -> None:
    original_update = store.StoredTable.update
    completed_updates = []

    def update_then_fail(table, *args):
        if n_updates:
            completed_updates.append(original_update(table, *args))
        if len(completed_updates) >= n_updates:
            raise OSError("stopped by the test")

    patch.setattr(store.StoredTable, "update", update_then_fail)


def _run_batch_equivalent(spark, job_name: str, data_dir: str):
    if has_sql_equivalent(job_name):
        return run_duckdb(data_dir, load_equivalent_sql(job_name))
    return (
        forecasting.forecast_with_saved_models(spark, data_dir)
        .filter("status = 'ok'")
        .drop("status")
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_job_with_out_of_order_input_and_failure_in_each_batch(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(store, "FAN_IN", 2)
    (source, n_updates), tables = STREAMING_JOBS[name], made_up.make_edge_case_tables()
    rows = tables.pop(source)
    random.Random(3).shuffle(rows)
    data_dir = made_up.append_input_files(tmp_path / "in", **tables)
    out_dir = f"{tmp_path}/out"

    for batch_no in range(3):
        made_up.append_input_files(tmp_path / "in", **{source: rows[batch_no::3]})
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            _inject_failure_after(patch, max(n_updates - 2 + batch_no, 0))
            JOBS[name](spark, data_dir, out_dir)
        result_df = JOBS[name](spark, data_dir, out_dir)
    assert_same_rows(result_df, _run_batch_equivalent(spark, name, data_dir))

    if name == "stream_panel_files":
        job = landings.PanelFiles(spark, f"{out_dir}/files_stream")
        assert_matches_sql(
            job.rows(), data_dir, load_equivalent_sql("load_panel_files")
        )
        assert_matches_sql(
            job.quarantine.read(), data_dir, load_equivalent_sql("panel_file_rejects")
        )
    if name == "stream_whatif_answers":
        answers_df = whatif.WhatIfAnswers(
            spark, f"{out_dir}/whatif_stream"
        ).answers.read()
        answers_df = answers_df.drop(
            "series_key", "requested_at", "request_date", "batch_no"
        )
        assert_matches_sql(
            answers_df, data_dir, load_equivalent_sql("answer_whatif_requests")
        )


def test_forecast_stream_matches_batch_job(spark, small_dir):
    name = "stream_next_month_forecast"
    assert_same_rows(
        JOBS[name](spark, small_dir), _run_batch_equivalent(spark, name, small_dir)
    )


def test_restatement_retracts_only_the_affected_forecast(spark, tmp_path):
    artifacts = {
        "saved_models": [*map(made_up.network, "ab")],
        "saved_scalers": [*map(made_up.scaler, "ab")],
    }
    data_dir = made_up.append_input_files(
        tmp_path / "in",
        readings=made_up.make_series("A", 24) + made_up.make_series("B", 24),
        **artifacts,
    )
    forecasts_before = to_tuples(
        readings.stream_next_month_forecast(spark, data_dir, str(tmp_path)).sort(
            "series_key"
        )
    )
    made_up.append_input_files(
        tmp_path / "in",
        readings=[made_up.make_reading("A", made_up.month_end(0), co2=None)],
    )
    assert len(forecasts_before) == 2
    assert (
        to_tuples(readings.stream_next_month_forecast(spark, data_dir, str(tmp_path)))
        == forecasts_before[1:]
    )


def test_running_stream_deletes_rows_when_file_is_overwritten_empty(spark, tmp_path):
    text = made_up.csv_text(made_up.make_series("A", 3))
    data_dir = made_up.append_input_files(
        tmp_path / "in", panel_files=[made_up.panel_file("a", text)]
    )
    job = landings.PanelFiles(spark, f"{tmp_path}/out")
    query = runner.start(
        job, stream_table(spark, data_dir, job.source), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert job.rows().count() == 3
        made_up.append_input_files(
            tmp_path / "in", panel_files=[made_up.panel_file("a", "")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.rows().count() == 0
    assert to_tuples(job.read().select("n_writes", "n_good", "last_date")) == [
        (2, 0, None)
    ]
