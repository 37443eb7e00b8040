import random

import pytest
from tokenizers import Tokenizer, models

from panelcast.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_report
from panelcast.llm.token_counts import count_tokens, find_single_token_strings
from panelcast.llm.tokenizing import load_tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpora import DIRTY_ROWS, create_documents_df


def reference_token_counts(rows, limit: int) -> list[tuple]:
    encoded = load_tokenizer(COUNTING_TOKENIZER).encode_batch(
        [text or "" for _, text in rows]
    )
    return [
        (row[0], len((row[1] or "").encode()), len(ids), len(ids) > limit)
        for row, ids in zip(rows, encoded)
    ]


def test_report_matches_tokenizer(spark, corpus, corpus_dir):
    assert_same_rows(
        token_report(spark, corpus_dir).drop("n_direct"),
        reference_token_counts(corpus, 512),
    )


def test_handles_dirty_rows_and_mixed_whitespace(spark):
    rng = random.Random(0)
    fragments = [*"   \n\t 　\x1c\x85᠎'sa1.é😀", "'ll", "<|endoftext|>", "<|"]
    rows = DIRTY_ROWS + [
        (n, "".join(rng.choices(fragments, k=12))) for n in range(100, 3000)
    ]
    counts_df = count_tokens(
        create_documents_df(spark, rows), COUNTING_TOKENIZER, limit=10
    )
    assert_same_rows(counts_df.drop("n_direct"), reference_token_counts(rows, 10))


def test_single_token_strings_are_counted_without_bpe_merges(spark):
    row = count_tokens(
        create_documents_df(spark, [(1, "the cat zxqvkj sat")]), COUNTING_TOKENIZER
    ).first()
    assert row.n_direct == 3 < row.n_tokens - 1


def test_single_token_strings_exclude_unreachable_vocabulary_entries():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert find_single_token_strings(tokenizer) == {"a", "b", "c", "ab", "bc"}


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(create_documents_df(spark, []), PACKING_TOKENIZER)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert token_report(spark, empty_dir).collect() == []
