import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import repeated_spans
from panelcast.llm.jobs import repeated_span_report
from panelcast.llm.repeated_spans import remove_repeated_spans
from panelcast.llm.suffix_arrays import (
    SeenWindows,
    compute_anchors,
    build_lcp_array,
    first_windows,
    build_suffix_array,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import create_documents_df, generate_text

TEXTS = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9, b"\0" * 7]), max_size=40
).map(b"".join)


def reference_remove_spans(rows, width: int) -> list[tuple]:
    """Return each document's ID, size, removed spans and kept bytes, using an in-memory set of all windows."""
    seen, result = set(), []
    for doc_id, text in sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ):
        removed = bytearray(len(text))
        for offset in range(len(text) - width + 1):
            if text[offset : offset + width] in seen:
                removed[offset : offset + width] = b"x" * width
            seen.add(text[offset : offset + width])
        kept = bytes(byte for byte, is_removed in zip(text, removed) if not is_removed)
        result.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"x+", removed)],
                kept,
            )
        )
    return result


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_reference(text, limit):
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )
    suffixes = [text[offset : offset + limit] for offset in suffix_array]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(text, suffix_array, limit).tolist() == expected


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, max_size=4), st.integers(1, 20))
def test_merge_returns_exactly_the_unseen_windows(texts, width):
    merged, seen = SeenWindows(width), {}
    for text_index, text in enumerate(texts):
        starts = range(len(text) - width + 1)
        expected = [
            pos
            for pos in starts
            if seen.setdefault(text[pos : pos + width], (text_index, pos))
            == (text_index, pos)
        ]
        first_occurrences = first_windows(
            text, np.arange(len(text)) < len(starts), width
        )
        assert sorted(merged.merge(text, first_occurrences)) == expected


@given(TEXTS, st.integers(1, 60))
def test_anchor_depends_only_on_its_window(text, width):
    anchors = compute_anchors(text, width)
    assert all(
        anchors[pos] == compute_anchors(text[pos : pos + width], width)[0]
        for pos in range(0, len(text) - width + 1, 7)
    )


def test_report_matches_reference(spark, corpus, corpus_dir):
    expected = [
        (doc_id, size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for doc_id, size, spans, kept in reference_remove_spans(corpus, 100)
    ]
    assert_same_rows(repeated_span_report(spark, corpus_dir), expected)


@pytest.mark.parametrize("width", [7, 30])
def test_small_chunks_shards_and_buckets_match_reference(spark, monkeypatch, width):
    for name, value in {
        "PIECE_WINDOWS": 90,
        "FEW_SHARDS": 3,
        "BUCKET_WINDOWS": 150,
    }.items():
        monkeypatch.setattr(repeated_spans, name, value)
    rng = random.Random(0)
    passages = [generate_text(n, 3 + 2 * n) for n in range(12)]
    rows = [
        (
            n * 37 % 101,
            f"{rng.choice(passages)}{generate_text(50 + n, 9)}{rng.choice(passages)}",
        )
        for n in range(101)
    ]
    deduplicated_df = remove_repeated_spans(
        create_documents_df(spark, rows), width, shard_bytes=500
    )
    assert sorted(deduplicated_df.collect()) == reference_remove_spans(rows, width)


def test_respects_document_boundaries_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "abc"),
        (2, "def"),
        (3, "bcde"),
        (4, "wxyz!"),
        (4, "wxyz!"),
        (None, "bcde?"),
        (5, "aaaaa"),
        (6, None),
    ]
    rows += [(7, "1234"), (7, "1234-")]
    actual = [
        (row.doc_id, row.kept)
        for row in remove_repeated_spans(create_documents_df(spark, rows), 4).collect()
    ]
    expected = [
        (1, b"abc"),
        (2, b"def"),
        (3, b"bcde"),
        (4, b"wxyz!"),
        (4, b"wxyz!"),
        (None, b"?"),
        (5, b"a"),
        (6, b""),
    ]
    assert_same_rows([row for row in actual if row[0] != 7], expected)
    assert sorted(text for doc_id, text in actual if doc_id == 7) in (
        [b"", b"1234-"],
        [b"-", b"1234"],
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert repeated_span_report(spark, empty_dir).collect() == []
