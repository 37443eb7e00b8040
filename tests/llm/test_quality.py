import math
import re
from collections import Counter

import pytest
import xxhash

from panelcast.llm.jobs import quality_report
from panelcast.llm.quality import fit_likelihood_ratios, evaluate_quality
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    DIRTY_ROWS,
    create_documents_df,
    generate_text,
    read_stored_rows,
)


def expected_base_columns(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def ngram_buckets(text):
    def xxhash64(data: bytes) -> int:
        return int.from_bytes(xxhash.xxh64_digest(data, seed=42), signed=True)

    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    unigram_hashes = [xxhash64(word.encode()) for word in words]
    bigram_hashes = [
        word_hash >> 32 ^ next_hash
        for word_hash, next_hash in zip(unigram_hashes, [*unigram_hashes[1:], 0])
    ]
    first_last_char_hashes = [
        xxhash64(((ord(word[0]) << 21) + ord(word[-1])).to_bytes(8, "little"))
        for word in words
    ]
    return [
        feature_hash % 2**15
        for feature_hash in unigram_hashes + bigram_hashes + first_last_char_hashes
    ]


def reference_scores(rows, trusted_ids) -> dict:
    buckets_by_doc = {doc_id: ngram_buckets(text) for doc_id, text in rows}
    raw_counts, target_counts = (
        Counter(bucket for doc_id in ids for bucket in buckets_by_doc[doc_id])
        for ids in (buckets_by_doc, trusted_ids)
    )
    target_fraction = target_counts.total() / raw_counts.total()
    log_ratios = {
        bucket: round(
            math.log((target_counts[bucket] + 2) / (count * target_fraction + 2)), 4
        )
        for bucket, count in raw_counts.items()
    }
    return {
        doc_id: sum(map(log_ratios.get, buckets)) / max(len(buckets), 1)
        for doc_id, buckets in buckets_by_doc.items()
    }


def test_report_matches_python_reference(spark, corpus, corpus_dir):
    report = quality_report(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:7] for row in report], [expected_base_columns(*row) for row in corpus]
    )
    scores = reference_scores(
        corpus,
        [
            row[0]
            for row in read_stored_rows(corpus_dir, "labels", 3)
            if row[1:] == (1, 0)
        ],
    )
    assert_same_rows([(row.doc_id, row.score) for row in report], scores.items())
    assert all(
        row.kept == (not row.base_failed and scores[row.doc_id] >= -0.3)
        for row in report
    )


def test_handles_dirty_rows_and_threshold_boundaries(spark):
    repeated_prefix = "a b c d e - a b c d e "
    boundary_texts = [
        generate_text(7, 9),
        generate_text(7, 10),
        repeated_prefix + generate_text(8, 39),
        repeated_prefix + generate_text(8, 38),
        "a\n \n \na\na \nA\n#<|>",
    ]
    rows = DIRTY_ROWS + list(enumerate(boundary_texts, 100))
    scored = evaluate_quality(create_documents_df(spark, rows), [0.0]).collect()
    assert_same_rows(
        [row[:7] for row in scored], [expected_base_columns(*row) for row in rows]
    )
    assert sorted(
        row.doc_id for row in scored if row.kept and (row.doc_id or 0) >= 100
    ) == [101, 102]


def test_likelihood_ratio_classifies_quality_on_held_out_labels(spark, small_dir):
    docs_df = create_documents_df(spark, read_stored_rows(small_dir))
    labels = dict(read_stored_rows(small_dir, "labels"))
    trusted_df = create_documents_df(
        spark,
        [
            (doc_id, None)
            for doc_id, is_high_quality in labels.items()
            if is_high_quality and doc_id % 2
        ],
    )
    scored_df = evaluate_quality(
        docs_df, fit_likelihood_ratios(docs_df, trusted_df)
    ).filter("NOT base_failed AND doc_id % 2 = 0")
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in scored_df.collect()
    )
    assert confusion_matrix[1, True] > 100 and confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]


def test_score_is_normalised_by_length(spark):
    scored_df = evaluate_quality(
        create_documents_df(
            spark, enumerate([generate_text(1, 20), generate_text(2, 2000), None])
        ),
        [-0.5],
    ).orderBy("doc_id")
    assert [(row.score, row.kept) for row in scored_df.collect()] == [
        (-0.5, False),
        (-0.5, False),
        (0, False),
    ]


@pytest.mark.parametrize(
    "trusted", [[], [(1, None), (1, None), (2, None), (None, None)]]
)
def test_ratios_are_zero_if_none_or_all_are_trusted(spark, trusted):
    docs_df = create_documents_df(
        spark, [(1, generate_text(1, 50)), (2, generate_text(2, 50))]
    )
    assert (
        fit_likelihood_ratios(docs_df, create_documents_df(spark, trusted), buckets=16)
        == [0] * 16
    )


def test_max_trusted_caps_number_of_trusted_documents(spark):
    docs_df = create_documents_df(spark, [(n, f"word{n}") for n in range(400)])
    # Each single-word trusted document increases the ratio of at most three buckets.
    assert (
        10
        < sum(
            ratio > 0
            for ratio in fit_likelihood_ratios(docs_df, docs_df, max_trusted=20)
        )
        <= 3 * 20
    )


def test_empty_corpus_returns_no_rows(spark, empty_dir):
    assert quality_report(spark, empty_dir).collect() == []
