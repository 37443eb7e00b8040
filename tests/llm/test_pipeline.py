import shutil
from collections import Counter

import pytest

import corpus_pipeline
from panelcast.llm import jobs
from panelcast.sources.store import load
from tests.compare import get_file_mtimes
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DIRTY_ROWS,
    create_documents_df,
    write_corpus,
    generate_text,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_applies_every_stage_and_rerun_is_noop(spark, tmp_path):
    clean_rows = [(n, f"{generate_text(n, 150)}\nAll about us") for n in range(60)]
    benchmark_text = generate_text(900, 30)
    bad_rows = [
        (100, "too short"),
        (
            101,
            " ".join(f"{word.upper()}!!" for word in generate_text(901, 150).split()),
        ),
        (102, f"{generate_text(3, 150)} with a new end"),
        (103, f"{generate_text(902, 80)} {benchmark_text} {generate_text(903, 80)}"),
    ]
    data_dir = write_corpus(
        tmp_path,
        clean_rows + bad_rows,
        [(n, 1, 0) for n in range(40)],
        [(0, benchmark_text)],
    )
    out_dir = tmp_path / "out"
    packed_rows = corpus_pipeline.run(spark, data_dir, str(out_dir)).collect()

    stage_outputs = {
        name: load(spark, f"{out_dir}/{name}").collect() for name in STAGES
    }
    remaining_bad_ids = [
        sorted({row.doc_id for row in rows} ^ set(range(60)))
        for rows in stage_outputs.values()
    ]
    assert remaining_bad_ids == [[102, 103], [102, 103], [103], [], []]
    assert all(
        (row.text, row.n_chars) == (generate_text(row.doc_id, 150), len(row.text))
        for row in stage_outputs["decontamination"]
    )
    assert all(len(row.ids) == 4 * row.doc_tokens for row in packed_rows)

    mtimes_before = get_file_mtimes(out_dir)
    corpus_pipeline.run(spark, data_dir, str(out_dir))
    assert get_file_mtimes(out_dir) == mtimes_before


def test_rerun_recomputes_from_first_stage_with_changed_input(
    spark, tmp_path, monkeypatch
):
    def make_spy_stage(name: str):
        return name, lambda spark, docs, sf_dir: executed_stages.append(name) or docs

    def run_pipeline(data_dir) -> tuple:
        executed_stages.clear()
        return [
            row.doc_id
            for row in corpus_pipeline.run(
                spark, str(data_dir), f"{tmp_path}/out"
            ).collect()
        ], executed_stages

    executed_stages = []
    stage_names = ["line_dedup", "decontamination", "packing"]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_spy_stage, stage_names))
    )
    (other_dir := tmp_path / "other").mkdir()
    assert run_pipeline(write_corpus(tmp_path, [(1, "one")])) == ([1], stage_names)
    assert run_pipeline(
        write_corpus(other_dir, [(2, "two")], benchmark=[(0, "an item")])
    ) == ([2], stage_names)
    shutil.copy(tmp_path / "benchmark.parquet", other_dir)
    assert run_pipeline(other_dir) == ([2], stage_names[1:])


@pytest.mark.parametrize(
    ("name", "lost"),
    [
        ("quality_rules", [-3, -2, -1, 0, 1, 2, 3, 4, 6, 7, None]),
        ("line_dedup", []),
        ("near_dedup", [2, 50]),
        ("decontamination", [None, None]),
    ],
)
def test_stages_handle_dirty_rows_and_preserve_schema(spark, tmp_path, name, lost):
    docs_df = create_documents_df(spark, DIRTY_ROWS)
    result_df = STAGES[name](
        spark,
        docs_df,
        write_corpus(
            tmp_path,
            [],
            [(None, None, None)],
            [(None, None), (1, generate_text(5, 60))],
        ),
    )
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in rows) + Counter(lost) == Counter(
        doc_id for doc_id, _ in DIRTY_ROWS
    )
    assert all(
        row[column] == "extra" for row in rows for column in CONFLICTING_COLUMN_NAMES
    )


def test_empty_corpus_returns_no_rows(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        jobs.licence_report,
        jobs.quality_report,
        jobs.secret_report,
        jobs.common_line_report,
    ],
)
def test_scan_and_rule_plans_have_no_python_udfs_or_cross_joins(
    spark, tiny_dir, capsys, job
):
    job(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
