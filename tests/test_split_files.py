"""Tests for split-based reads of large files and committed file writes. All malformed lines are synthetic."""

import logging
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from panelcast import session
from panelcast.plans import landed_files
from panelcast.plans.inputs import read_panel
from panelcast.schema import MEASURES
from panelcast.sources import files, panel_files
from panelcast.sources.split_files import SplitFiles
from panelcast.sources.store import load
from tests import made_up
from tests.compare import assert_same_rows, get_file_mtimes, to_tuples
from tests.probes import stopped_before_writing

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("broadcast_bytes", [session.BROADCAST_BYTES, 0])
def test_lines_are_numbered_across_splits_and_files(
    spark, tmp_path, settings, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(session, "BROADCAST_BYTES", broadcast_bytes)
    rng, expected = random.Random(0), []
    for name, n_lines in {
        "large.csv": 900,
        "50% é+.csv": 3,
        "header only.csv": 1,
        "small.csv": 5,
    }.items():
        lines = [
            name,
            *rng.choices(
                ["", "a,b", "lone\rreturn", "長" * 9, "x" * 3000],
                [9, 50, 9, 30, 1],
                k=n_lines - 1,
            ),
        ]
        text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
        (tmp_path / name).write_bytes(text.encode() + b"\xffcut" * (n_lines == 3))
        expected += [
            (name, name, *line)
            for line in enumerate(lines + ["�cut"] * (n_lines == 3), 1)
        ]
    settings(
        {
            MAX_PARTITION_BYTES_KEY: "1000",
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    source = SplitFiles(spark, str(tmp_path))
    # Change the split boundaries Spark would choose, as happens when executors are lost between the two passes.
    settings({MAX_PARTITION_BYTES_KEY: "777"})
    lines = source.lines_of(source.files).select(
        "file_name", "header", "line_no", "line_text", spark_partition_id()
    )
    rows = lines.collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert max(Counter(row[4] for row in rows).values()) < len(rows) / 2


def test_parsing_files_on_disk_matches_parsing_table_contents(
    spark, tmp_path, settings
):
    settings({MAX_PARTITION_BYTES_KEY: "3000"})
    text = made_up.csv_text(made_up.make_series("Any", 2))
    special_key_files = [
        made_up.panel_file(key, text)
        for key in ("a/b", "a%2fb", "_x", "a+b c", "[*]", "é" * 200)
    ]
    writes = made_up.make_edge_case_tables()["panel_files"] + special_key_files
    latest_writes_df = panel_files.get_latest_writes(
        made_up.make_dataframe(spark, "panel_files", writes)
    )
    files.write_files(
        latest_writes_df.selectExpr("file_name", "csv_text AS content"), str(tmp_path)
    )
    actual_df = panel_files.parse_split_files(
        SplitFiles(spark, str(next(tmp_path.glob("files-*"))))
    )
    expected_df = panel_files.parse_lines(latest_writes_df).drop(
        "file_id", "written_at"
    )
    assert_same_rows(
        actual_df.filter("line_text != ''").select(expected_df.columns), expected_df
    )


def test_combined_file_split_reports_every_line_and_reruns_only_on_change(
    spark, tmp_path, settings, caplog
):
    settings({MAX_PARTITION_BYTES_KEY: "1500"})
    rng = random.Random(1)
    out_dir = tmp_path / "out"
    combined_path = tmp_path / "all [v2].csv"
    key_by_name = {"Ash": "ash", "ASH": "ash", '"Elm, ""Old"""': 'elm,_"old"'}
    valid_records = [
        (
            rng.choice(list(key_by_name)),
            made_up.month_end(rng.randrange(9)),
            rng.random(),
        )
        for _ in range(300)
    ]
    invalid_lines = {
        "": "empty",
        "1,Ash": "field_count",
        "1,Ash,soon": "bad_date",
        "x,Ash,2000-01-31": "bad_number",
    }
    combined_path.write_text(
        "\n".join(
            [
                "temp_avg,country,date",
                *invalid_lines,
                *(f"{temp},{name},{day}" for name, day, temp in valid_records),
            ]
        )
    )
    rows = {
        n: (key_by_name[name], day, None, None, temp, None)
        for n, (name, day, temp) in enumerate(valid_records, 6)
    }
    latest_line_nos = {row[:2]: n for n, row in rows.items()}
    expected = [
        (n, "current" if latest_line_nos[row[:2]] == n else "superseded", *row)
        for n, row in rows.items()
    ]
    expected += [
        (n, reason, *[None] * 6) for n, reason in enumerate(invalid_lines.values(), 2)
    ]

    def run_split():
        return landed_files.split_combined_file(
            spark, "unused", str(combined_path), str(out_dir)
        )

    with stopped_before_writing("series_files"):
        run_split()
    with caplog.at_level(logging.INFO, "panelcast"):
        assert_same_rows(run_split(), expected, tolerance=0)
    assert (
        "into 2 series" in caplog.text
        and "18 current, 1 empty, 1 field_count, 282 superseded" in caplog.text
    )
    quarantine_df = load(spark, f"{out_dir}/checked_lines").filter(
        "verdict = 'quarantine'"
    )
    expected_rejects = [
        (combined_path.name, n, text) for n, text in enumerate(invalid_lines, 2) if text
    ]
    assert_same_rows(
        quarantine_df["file_name", "line_no", "line_text"], expected_rejects
    )
    for key, _, path in load(spark, f"{out_dir}/series_files").collect():
        header, *lines = Path(path.removeprefix("file:")).read_text().splitlines()
        assert header == made_up.CSV_HEADER
        expected_temps = [
            rows[n][4]
            for (series_key, _), n in sorted(latest_line_nos.items())
            if series_key == key
        ]
        assert [float(line.split(",")[-2]) for line in lines] == expected_temps
    assert_same_rows(
        read_panel(spark, "unused", str(out_dir)),
        [rows[n] for n in latest_line_nos.values()],
    )

    mtimes_before = get_file_mtimes(out_dir)
    assert (
        run_split().count() == len(expected)
        and get_file_mtimes(out_dir) == mtimes_before
    )
    combined_path.write_text("date,country\n2000-01-31,Oak\n")
    assert (
        to_tuples(run_split()["line_no", "series_key"]) == [(2, "oak")]
        and load(spark, f"{out_dir}/series_files").count() == 1
    )


def test_add_line_outcomes_avoids_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text_exprs = (
        "'Ash' AS country",
        "string(NULL) AS line_text",
        "string(NULL) AS reason",
    )
    value_exprs = "DATE'2000-01-31' AS obs_date", *(
        f"1D AS {name}" for name in MEASURES
    )
    lines_df = spark.range(2, 100_000).selectExpr(
        "id AS line_no", *text_exprs, *value_exprs
    )
    current_line_nos = [
        2,
        8,
        9,
        *range(120, 140),
        32_767,
        32_768,
        32_769,
        65_536,
        99_999,
    ]
    outcomes_df = panel_files.add_line_outcomes(
        lines_df, lines_df.filter(col("line_no").isin(current_line_nos))
    )
    assert (
        "hashpartitioning"
        not in outcomes_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        sorted(
            row.line_no for row in outcomes_df.filter("outcome = 'current'").collect()
        )
        == current_line_nos
    )
    assert outcomes_df.filter(
        "outcome = 'superseded'"
    ).count() == lines_df.count() - len(current_line_nos)


def test_missing_combined_file_is_logged_and_nothing_is_written(
    spark, tmp_path, caplog
):
    assert landed_files.split_combined_file(
        spark, "unused", f"{tmp_path}/gone.csv", str(tmp_path)
    ).isEmpty()
    assert "gone.csv" in caplog.text and not get_file_mtimes(tmp_path)


def test_hidden_file_skipped_by_spark_is_logged(spark, tmp_path, caplog):
    for name in ("_lead_timeseries.csv", "plain_timeseries.csv"):
        (tmp_path / name).write_text(made_up.CSV_HEADER)
    assert (
        SplitFiles(spark, str(tmp_path)).files.count() == 1
        and "_lead_timeseries.csv" in caplog.text
    )


def test_failed_write_commits_no_files_and_preserves_index(spark, tmp_path):
    def write(content_expr: str):
        return files.write_files(
            spark.range(40).selectExpr("id || '.txt' AS file_name", content_expr),
            str(tmp_path),
        )

    index = to_tuples(write("'first' AS content"))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="stop"):
        write("if(id = 39, raise_error('stop'), 'second') AS content")
    assert {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if "_attempts" not in str(path)
    } == mtimes_before
    assert_same_rows(load(spark, str(tmp_path)), index)
    assert {Path(path.removeprefix("file:")).read_text() for (path,) in index} == {
        "first"
    }


def test_partial_duplicate_and_late_attempts_do_not_modify_committed_file(tmp_path):
    def write_attempt(content: str) -> list[pa.RecordBatch]:
        batch = pa.record_batch({"file_name": ["a.csv"], "content": [content]})
        return list(files._write_attempt(str(folder), [batch]))

    folder = tmp_path / "files"
    folder.mkdir()
    write_attempt("who")
    successful_attempt = write_attempt("whole")
    assert not get_file_mtimes(folder)
    for _ in range(2):
        list(files._commit_files(str(folder), successful_attempt))
        write_attempt("late")
        assert {path.name: path.read_text() for path in get_file_mtimes(folder)} == {
            "a.csv": "whole"
        }
