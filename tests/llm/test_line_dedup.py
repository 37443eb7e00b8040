import hashlib
from collections import Counter

from panelcast.llm.jobs import common_line_report
from panelcast.llm.line_dedup import drop_common_lines
from panelcast.sql_twins import load_equivalent_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import DIRTY_ROWS, create_documents_df


def test_report_matches_equivalent_sql(spark, corpus_dir):
    assert_matches_sql(
        common_line_report(spark, corpus_dir),
        corpus_dir,
        load_equivalent_sql("common_line_report"),
    )


def test_report_matches_python_reference(spark, corpus, corpus_dir):
    doc_lines = [
        (doc_id, (text or "").encode().split(b"\n")) for doc_id, text in corpus
    ]
    doc_freq = Counter(
        key
        for _, lines in doc_lines
        for key in {line.strip().lower() for line in lines}
        if key
    )
    expected = []
    for doc_id, lines in doc_lines:
        retained_lines = [line for line in lines if doc_freq[line.strip().lower()] < 10]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                hashlib.sha256(b"\n".join(retained_lines)).hexdigest(),
            )
        )
    assert_same_rows(common_line_report(spark, corpus_dir), expected)


def test_dedup_key_ignores_only_surrounding_whitespace_and_ascii_case(spark):
    rows = [
        (1, "Menu\nÉté\n\nown\nmenu"),
        (2, " \tMENU\r\nété\n\nown "),
        (3, "menu\v"),
        (4, "x\nx\nx\nx"),
    ]
    expected = [
        (1, "Été\n\nown", 5, 2),
        (2, "été\n\nown ", 4, 1),
        (3, "", 1, 1),
        (4, "x\nx\nx\nx", 4, 0),
    ]
    assert_same_rows(
        drop_common_lines(create_documents_df(spark, rows), min_docs=2), expected
    )


def test_thresholds_are_inclusive(spark):
    rows = [(1, "abc\nab\ntwo"), (2, "abc\nab\ntwo"), (None, "abc\nab")]
    cleaned_df = drop_common_lines(
        create_documents_df(spark, rows), min_docs=3, min_chars=3, carry=["kept"]
    )
    expected = [(1, "ab\ntwo", "extra"), (2, "ab\ntwo", "extra"), (None, "ab", "extra")]
    assert_same_rows(cleaned_df.select("doc_id", "text", "carried.kept"), expected)


def test_rows_with_same_id_count_once_and_are_cleaned_separately(spark):
    rows = [
        (1, "same\nshared"),
        (1, "same\nshared"),
        (1, "shared\nsame"),
        (2, "shared"),
    ]
    cleaned_df = drop_common_lines(create_documents_df(spark, rows), min_docs=2)
    assert_same_rows(cleaned_df, [*[(1, "same", 2, 1)] * 3, (2, "", 1, 1)])


def test_dirty_rows_without_common_lines_retain_all_lines(spark):
    expected = [
        (doc_id, text or "", (text or "").count("\n") + 1, 0)
        for doc_id, text in DIRTY_ROWS
    ]
    assert_same_rows(
        drop_common_lines(create_documents_df(spark, DIRTY_ROWS)), expected
    )


def test_empty_corpus_returns_no_rows(spark, empty_dir):
    assert common_line_report(spark, empty_dir).collect() == []
