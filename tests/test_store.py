"""Tests for stored tables, CSV outputs, and the session's shared folder."""

import logging
import random
import tempfile
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from panelcast import session
from panelcast.operators.panel import to_panel
from panelcast.plans import audits, budgets, dashboard, evaluation, features
from panelcast.sources.panel_csv import SeriesCsv
from panelcast.sources.panel_table import PanelTable
from panelcast.sources.store import FAN_IN, StoredTable, load, replace_by_key, save
from panelcast.sources.tables import MissingInputError, read_table
from panelcast.sql_twins import load_equivalent_sql
from tests import made_up
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    to_tuples,
)


def _pairs(spark, **values):
    return spark.sql(
        f"VALUES {', '.join(map(str, values.items()))} AS t(key, value)"
    ).coalesce(1)


def _make_keyed_table(spark, folder: Path) -> StoredTable:
    return StoredTable(
        spark, str(folder), "key string, value int", merge=replace_by_key("key")
    )


def test_overwrite_replaces_table_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    previous_df = save(_pairs(spark, a=1), str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    save(_pairs(spark, b=2), str(tmp_path))
    assert to_tuples(load(spark, str(tmp_path))) == [("b", 2)]
    assert to_tuples(previous_df) == [("a", 1)]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert len(_make_keyed_table(spark, tmp_path).unused_folders()) == 1


def test_failed_write_is_not_committed(spark, tmp_path):
    table = _make_keyed_table(spark, tmp_path)
    failing_df = spark.range(4).selectExpr(
        "'a' AS key", "int(if(id = 3, raise_error('stop'), 9)) AS value"
    )
    with pytest.raises(Exception, match="stop"):
        table.overwrite(failing_df)
    assert not table.exists() and table.read().count() == 0
    table.update(_pairs(spark, a=1))
    with pytest.raises(Exception, match="stop"):
        table.update(failing_df)
    assert to_tuples(table.read()) == [("a", 1)] and table.version() == 1


def test_update_skips_replayed_version_and_raises_on_version_gap(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "key string, value int")
    for version in (1, 2, 2, 1):
        table.update(_pairs(spark, a=version), version)
    assert_same_rows(table.read(), [("a", 1), ("a", 2)])
    with pytest.raises(ValueError, match="lacks updates"):
        table.update(_pairs(spark, a=4), 4)


def test_compaction_preserves_table_contents(spark, tmp_path):
    table = _make_keyed_table(spark, tmp_path)
    rng = random.Random(0)
    expected = {}
    for version in range(1, 2 * FAN_IN + 2):
        updates = {key: version for key in rng.sample("abcdefghijklmnop", 2)}
        expected = updates if version == 3 else expected | updates
        (table.overwrite if version == 3 else table.update)(_pairs(spark, **updates))
        if version % FAN_IN in (0, 1, FAN_IN - 1):
            assert_same_rows(table.read(), expected.items())
    assert len(table.folders()) == 3
    assert_same_rows(
        load(spark, str(tmp_path), replace_by_key("key")), expected.items()
    )
    with pytest.raises(ValueError, match="holds updates"):
        load(spark, str(tmp_path))

    assert_same_rows(spark.read.parquet(table.compact()), expected.items())
    assert len(table.folders()) == 1 and table.version() == version


def test_series_csv_round_trips_edge_case_keys_and_numbers(spark, tmp_path):
    names = [
        *made_up.EDGE_CASE_NAMES,
        '"',
        "x\r\ny",
        "\tTab\t",
        "null",
        "date",
        "長" * 120,
    ]
    measures = 0.1 + 0.2, 1e-310, None, -0.0
    readings = [
        made_up.make_reading(name, made_up.month_end(i), *measures)
        for name in names
        for i in (0, 1)
    ]
    panel_df = to_panel(made_up.make_dataframe(spark, "readings", readings))
    series_csv = SeriesCsv(spark, str(tmp_path))
    series_csv.overwrite(panel_df)
    assert_same_rows(series_csv.read(), panel_df, tolerance=0)
    assert_same_rows(
        series_csv.read("a/b=c%"), panel_df.filter("series_key = 'a/b=c%'")
    )
    assert {
        path.read_text("utf-8").splitlines()[0] for path in tmp_path.rglob("*.csv")
    } == {made_up.CSV_HEADER}


def test_scaler_params_are_upserted_by_series(spark, tmp_path):
    first_dir = made_up.append_input_files(
        tmp_path / "first",
        readings=made_up.make_series("Alder", 20) + made_up.make_series("Birch", 20),
    )
    second_dir = made_up.append_input_files(
        tmp_path / "second", readings=made_up.make_series("Birch", 30)
    )
    features.scaler_params(spark, first_dir, str(tmp_path))
    stored_df = features.scaler_params(spark, second_dir, str(tmp_path))
    assert_same_rows(
        stored_df.groupBy("series_key", "n_rows").count(),
        [("alder", 8, 7), ("birch", 18, 7)],
    )


def test_every_report_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    violations_df = audits.validate_readings(spark, awkward_dir, str(tmp_path))
    stored_df = load(spark, f"{tmp_path}/checked_readings")
    readings_df = read_table(spark, awkward_dir, "readings")
    assert_same_rows(stored_df.select(readings_df.columns), readings_df.distinct())
    assert_same_rows(
        stored_df.filter("verdict = 'quarantine'").select("report_id"),
        violations_df.select("report_id").distinct(),
    )


def test_completeness_is_reported(spark, tmp_path, caplog):
    artifacts = {
        "saved_models": [made_up.network("a")],
        "saved_scalers": [made_up.scaler("a", folder=".")],
    }
    data_dir = made_up.append_input_files(
        tmp_path, places=[made_up.place("a")], panel_files=[], **artifacts
    )
    with caplog.at_level(logging.INFO, "panelcast"):
        assert to_tuples(audits.missing_outputs(spark, data_dir)) == [
            ("a", "panel_file", False, "load")
        ]
        assert "is complete" not in caplog.text
        made_up.append_input_files(tmp_path, panel_files=[made_up.panel_file("a", "")])
        assert audits.missing_outputs(spark, data_dir).count() == 0
        assert "is complete" in caplog.text


def test_allocate_budgets_writes_totals_and_logs_infeasible_scenarios(
    spark, awkward_dir, tmp_path, caplog
):
    budgets.allocate_budgets(spark, awkward_dir, str(tmp_path))
    totals_df = load(spark, f"{tmp_path}/scenario_totals").drop("series_key", "budget")
    assert_matches_sql(totals_df, awkward_dir, load_equivalent_sql("scenario_impact"))
    assert (
        f"{totals_df.filter(col('status') != 'optimal').count()} scenarios are infeasible"
        in caplog.text
    )


def test_dashboard_history_overrides_region_and_raises_on_missing_input(
    spark, tmp_path
):
    data_dir = made_up.append_input_files(
        tmp_path / "in", readings=made_up.make_series("Alder", 9)
    )
    assert (
        dashboard.dashboard_history(
            spark, data_dir, str(tmp_path), region="Northlands"
        ).count()
        == 5
    )
    assert to_tuples(load(spark, f"{tmp_path}/history").groupBy("region").count()) == [
        ("Northlands", 9)
    ]
    with pytest.raises(MissingInputError, match="nowhere/readings.parquet"):
        dashboard.dashboard_history(spark, f"{tmp_path}/nowhere")


def test_panel_merge_is_order_independent_and_idempotent(spark, tmp_path):
    day = made_up.month_end(0)
    old, new = (
        made_up.make_reading("A", day, co2, received_at=datetime(2020, 1, n))
        for n, co2 in ((1, 1.0), (2, None))
    )
    other = made_up.make_reading("B", day, 3.0)
    panel = PanelTable(spark, str(tmp_path))
    for batch_no, rows in ((5, [new]), (2, [old, other]), (3, [new, other])):
        panel.merge(made_up.make_dataframe(spark, "readings", rows), batch_no)
    stored_df = panel.read().select(
        "series_key", "co2_per_capita", "first_batch", "last_batch"
    )
    assert_same_rows(stored_df, [("a", None, 5, 5), ("b", 3.0, 2, 2)])


def test_hadoop_only_file_system_supports_tables_but_rejects_standalone_files(
    spark, tmp_path
):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./shared", tmp_path.as_uri()
    )
    data_dir = made_up.append_input_files(
        tmp_path / "in", readings=made_up.make_series("Alder", 40)
    )
    with pytest.raises(ValueError, match="pyarrow can open"):
        evaluation.render_holdout_charts(spark, data_dir, "viewfs://test/shared/out")
    assert load(spark, "viewfs://test/shared/out/holdout_predictions").count() == 4


def test_outputs_default_to_the_shared_folder(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert session.resolve_output_folder(spark).startswith(f"{tmp_path}/")
    assert session.resolve_output_folder(spark) != session.resolve_output_folder(spark)


def test_shared_folder_falls_back_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_spark = SimpleNamespace(sparkContext=context, conf={})
    assert (
        session.get_shared_folder(local_spark)
        == session.get_shared_folder(local_spark)
        == str(next(tmp_path.iterdir()))
    )


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(100)
    for _ in range(8):
        df = session.checkpoint(
            df.join(df.alias("again"), "id").join(df.alias("and_again"), "id")
        )
    assert df.count() == 100 and session.estimate_source_bytes(df) <= 1 << 256
