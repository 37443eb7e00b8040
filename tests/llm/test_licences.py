import math
import re
from collections import Counter

import pytest

from panelcast.llm.jobs import licence_report
from panelcast.llm.licence_templates import (
    BASE_PHRASES,
    LICENCE_NOTICES,
    LicenceTemplate,
)
from panelcast.llm.licences import compute_licence_word_idf, scan_licences
from tests.compare import assert_same_rows
from tests.llm.corpora import DIRTY_ROWS, create_documents_df, write_corpus

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
EDGE_CASE_TEXTS = [
    "CC BY-NC cc_by_nc, UNDER\nthe (MIT) license; Apache License, Version 2.0",
    "cc by nc",
    "cc cc by by nc nc under the mit licenses, apache license version 20",
    "under the MİT license or écc by nc or cc by nc",
    "nc",
]


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_base_columns(doc_id, text):
    words = reference_tokenize(text)
    matches = [
        (pos, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in PHRASES.items()
        )
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def expected_labels_and_scores(rows):
    """Yield each document's labels and best score, aligning each template at every match of its first mandatory word."""
    tokenised = [
        (doc_id, dict(enumerate(reference_tokenize(text)))) for doc_id, text in rows
    ]
    doc_freq = Counter(word for _, words in tokenised for word in set(words.values()))
    for doc_id, words in tokenised:
        matches = []
        for label, template_words in (
            (template.label, template.words())
            for template in BASE_PHRASES + LICENCE_NOTICES
        ):
            weights = [
                1 + math.log((1 + len(rows)) / (1 + doc_freq[word]))
                for word, _ in template_words
            ]
            anchor_index = [is_mandatory for _, is_mandatory in template_words].index(
                True
            )
            for start in [
                pos - anchor_index
                for pos, word in words.items()
                if word == template_words[anchor_index][0]
            ]:
                match_mask = [
                    words.get(pos) == word
                    for pos, (word, _) in enumerate(template_words, start)
                ]
                score = sum(
                    weight for weight, is_match in zip(weights, match_mask) if is_match
                ) / sum(weights)
                if score >= 0.5 and all(
                    is_match
                    for is_match, (_, is_mandatory) in zip(match_mask, template_words)
                    if is_mandatory
                ):
                    matches.append((score, label))
        yield doc_id, ",".join(sorted({label for _, label in matches})), max(
            matches, default=[0.0]
        )[0]


def test_report_matches_brute_force_search(spark, corpus, tmp_path):
    rows = corpus + DIRTY_ROWS + list(enumerate(EDGE_CASE_TEXTS))
    report = licence_report(spark, write_corpus(tmp_path, rows)).collect()
    assert_same_rows(
        [row[:6] for row in report], [expected_base_columns(*row) for row in rows]
    )
    assert_same_rows(
        [(row.doc_id, row.labels, row.score) for row in report],
        expected_labels_and_scores(rows),
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.5 <= row.score <= 1 if row.labels else row.score == 0
    assert any("gpl-3" in row.labels for row in report)


def test_detects_every_notice_at_correct_offset(spark):
    rows = [
        (doc_id, f"two words {template.notice} and more")
        for doc_id, template in enumerate(LICENCE_NOTICES)
    ]
    for row in scan_licences(
        create_documents_df(spark, rows), LICENCE_NOTICES
    ).collect():
        assert (2, row.doc_id, LICENCE_NOTICES[row.doc_id].label, 1.0) in row.matches


def test_match_requires_mandatory_phrases_and_optional_words_only_affect_score(spark):
    templates = [
        LicenceTemplate("own", "shared under [harbour terms] in their [third edition]")
    ]
    texts = [
        "shared under harbour terms in their third edition",
        "harbour terms of the third edition",
        "shared under harbour terms in their second edition",
        "third edition of the harbour terms",
    ]
    matches = {
        row.doc_id: row.matches
        for row in scan_licences(
            create_documents_df(spark, enumerate(texts)), templates, 0
        ).collect()
    }
    assert [[match.start for match in matches[doc_id]] for doc_id in range(4)] == [
        [0],
        [-2],
        [],
        [],
    ]
    assert 0 < matches[1][0].score < matches[0][0].score == 1


def test_rarer_words_have_higher_idf(spark):
    idf = compute_licence_word_idf(
        create_documents_df(spark, enumerate(["the the mit", "The", None])),
        [LicenceTemplate("x", "[the mit act]")],
    )
    assert 1 < idf["the"] < idf["mit"] < idf["act"]


def test_rejects_template_without_mandatory_phrase(spark):
    with pytest.raises(ValueError, match="mandatory"):
        scan_licences(
            create_documents_df(spark, []), [LicenceTemplate("own", "no brackets")]
        )


def test_empty_corpus_returns_no_rows(spark, empty_dir):
    assert licence_report(spark, empty_dir).collect() == []
