import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.jobs import secret_report
from panelcast.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from tests.llm.corpora import create_documents_df, write_corpus

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        True,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20, True),
    ("hex", "[0-9a-f]+", 0, 24, True),
]
# All credentials in this file are fake test values.
TEXT_FRAGMENTS = [
    "token",
    "API_Key",
    "PassWD",
    "toKen",
    "=",
    " : ",
    "'",
    "AKIA",
    "EXAMPLE0",
    "0123abcd0123",
    "😀",
    " ",
    "x",
]
SAMPLE_SECRETS = {
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 12,
    "google": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "x" * 24,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nxxxx\n-----END RSA PRIVATE KEY-----",
}


def reference_spans(text, rules):
    return sorted(
        (
            start := match.start(0 if use_full_match else group),
            rule_index,
            f"{kind}:{start}:{match.end(group)}",
        )
        for rule_index, (kind, pattern, group, min_length, use_full_match) in enumerate(
            rules
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def expected_base_columns(doc_id, text):
    spans = reference_spans(text, REFERENCE_RULES)
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def matches_query(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z]+", Query(True, ("aki", "kia"))),
        ("abc.*(def)+", Query(True, ("abc", "def"))),
        ("[0-9a-f]{24,}", MATCH_ALL),
        ("abc|d", MATCH_ALL),
        ("(abc)?", MATCH_ALL),
        (r"abc\p{L}", MATCH_ALL),
        ("[a[b]]cd", MATCH_ALL),
    ],
)
def test_builds_trigram_query_from_regex(pattern, query):
    assert build_trigram_query(pattern) == query


REGEX_TEMPLATES = st.sampled_from(["{}{}", "({}|{})", "({})?{}", "{}({})+", "({})*{}"])
REGEX_PATTERNS = st.recursive(
    st.sampled_from(["a", "bC", "abc", "[ab]", "[^a]", ".", "[a-c]"]),
    lambda children: st.builds(str.format, REGEX_TEMPLATES, children, children),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None)
@given(st.data(), REGEX_PATTERNS)
def test_trigram_query_has_no_false_negatives(data, pattern):
    assert matches_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcC")),
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert secret_report(spark, empty_dir).collect() == []
