import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from panelcast.llm import language_model
from panelcast.llm.jobs import language_model_scores
from panelcast.llm.language_model import TrainingConfig, score_documents
from panelcast.llm.maxent import LEAF_BITS, TREE_ARITY, ClassTree, MaxEnt
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    DIRTY_ROWS,
    create_documents_df,
    generate_text,
    split_words,
)


def expected_base_columns(rows, is_held_out) -> list[tuple]:
    tokenised = [(doc_id, [*split_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenised
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenised
    ]


def test_report_has_exact_counts_and_beats_unigram_baseline_on_held_out_docs(
    spark, corpus, corpus_dir
):
    report = language_model_scores(spark, corpus_dir).collect()
    expected = expected_base_columns(
        corpus, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_same_rows([row[:6] for row in report], expected)
    assert all(-math.inf < row.score < 0 for row in report)
    beats_baseline = [row.score > row.base_score for row in report if row.held_out]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)


def test_scores_dirty_rows_with_joined_counts_and_multiple_shards(spark):
    config = TrainingConfig(
        steps=2, shard_tokens=4000, hash_bits=10, broadcast_words=20
    )
    scored = score_documents(
        create_documents_df(spark, DIRTY_ROWS), col("doc_id") % 3 != 0, config
    ).collect()
    expected = expected_base_columns(
        DIRTY_ROWS, lambda doc_id: not doc_id or doc_id % 3 == 0
    )
    assert_same_rows([row[:6] for row in scored], expected)
    assert all(-math.inf < row.score < 0 for row in scored)


def test_learns_word_order_with_multi_level_averaging(spark, monkeypatch):
    monkeypatch.setattr(language_model, "AVERAGING_FAN_IN", 2)

    def make_sequence(start: int) -> list[str]:
        return [f"w{(start + offset) % 50}" for offset in range(60)]

    rows = [(n, " ".join(make_sequence(n))) for n in range(300)]
    rows += [
        (-1, " ".join(make_sequence(7))),
        (-2, " ".join(random.Random(0).sample(make_sequence(7), 60))),
    ]
    scored_df = score_documents(
        create_documents_df(spark, rows),
        col("doc_id") >= 0,
        TrainingConfig(shard_tokens=2500),
    )
    shuffled, ordered = sorted(scored_df.filter("held_out").collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 5 * ordered.score


@pytest.mark.parametrize("broadcast_words", [0, 10_000])
def test_distinguishes_thousands_of_words_with_same_suffix(spark, broadcast_words):
    def make_sequence(start: int) -> list[str]:
        return [f"w{(start + offset) % 3000}ing" for offset in range(100)]

    rows = [(n, " ".join(make_sequence(n))) for n in range(3000)]
    rows += [
        (-1, " ".join(make_sequence(7))),
        (-2, " ".join(random.Random(0).sample(make_sequence(7), 100))),
    ]
    scored_df = score_documents(
        create_documents_df(spark, rows),
        col("doc_id") >= 0,
        TrainingConfig(broadcast_words=broadcast_words),
    )
    shuffled, ordered = sorted(scored_df.filter("held_out").collect())
    assert shuffled.score < ordered.base_score < 1.5 * ordered.score


def test_score_matches_per_token_reference_with_same_weights(spark, monkeypatch):
    def capture_result(func):
        return lambda *args: captured.append(func(*args)) or captured[-1]

    def fibonacci_hash(value: int) -> int:
        return value * 0x9E3779B1 % 2**32

    def mix_hash(value: int) -> int:
        return fibonacci_hash(fibonacci_hash(value) ^ fibonacci_hash(value) >> 15)

    def leaf_probability(leaf: int, prev3: int, prev2: int, prev1: int) -> float:
        values = (
            prev1,
            mix_hash(prev1) ^ prev2,
            prev2,
            prev3,
            int(tree.families[prev1 % 2**LEAF_BITS]),
        )
        features = [
            mix_hash(value + fibonacci_hash(feature_type))
            for feature_type, value in enumerate(values, 1)
        ]
        probability = 1.0
        for paths, target, n_active in (
            (tree.to_family, tree.families[leaf], 5),
            (tree.in_family, leaf, 2),
        ):
            for branch in paths.places[
                paths.bounds[target] : paths.bounds[target + 1]
            ].tolist():
                weight_rows = [
                    (feature + fibonacci_hash(branch // TREE_ARITY)) % 2**32 >> 20
                    for feature in features[:n_active]
                ]
                exp_logits = np.exp(
                    tree.prior[branch // TREE_ARITY]
                    + model.weights[weight_rows].sum(axis=0, dtype=float)
                )
                probability *= exp_logits[branch % TREE_ARITY] / exp_logits.sum()
        return probability

    captured = []
    rows = [(n, generate_text(n % 40, 150)) for n in range(60)] + [
        (-1, f"{generate_text(99, 80)} unseen"),
        (-2, None),
    ]
    for name in ("_untrained", "_train"):
        monkeypatch.setattr(
            language_model, name, capture_result(getattr(language_model, name))
        )
    scored_df = score_documents(
        create_documents_df(spark, rows),
        col("doc_id") >= 0,
        TrainingConfig(hash_bits=12, broadcast_words=200),
    )
    vocabulary = captured[0].vocabulary
    model = captured[1]
    tree = captured[1].tree

    words = sorted({word for _, text in rows for word in split_words(text)})
    token_by_word = dict(
        zip(words, vocabulary.tokens(pa.array(words).cast(pa.binary())).tolist())
    ) | {None: 0}
    counts = Counter(
        word
        for doc_id, text in rows
        if doc_id >= 0
        for word in [*split_words(text), None]
    )
    leaf_counts = Counter(range(len(vocabulary.words), len(tree.families)))
    for word, count in counts.items():
        leaf_counts[token_by_word[word] % 2**LEAF_BITS] += count + 1
    expected = []
    for doc_id, text in rows[-4:]:
        history, log_prob = [0, 0, 0], 0.0
        for word in [*split_words(text), None]:
            leaf = token_by_word[word] % 2**LEAF_BITS
            log_prob += math.log10(
                leaf_probability(leaf, *history[-3:])
                * (counts[word] + 1)
                / leaf_counts[leaf]
            )
            history.append(token_by_word[word])
        expected.append((doc_id, log_prob))
    assert_same_rows(
        scored_df.filter("doc_id NOT BETWEEN 0 AND 57")["doc_id", "score"],
        expected,
        tolerance=1e-5,
    )


def test_all_tokens_are_unknown_without_training_rows(spark):
    rows = [(1, "a b"), (2, None)]
    scored = score_documents(create_documents_df(spark, rows), lit(False)).collect()
    assert_same_rows(
        [row[:6] for row in scored], expected_base_columns(rows, lambda _: True)
    )
    assert [row.score / row.n_tokens for row in scored] == pytest.approx(
        [scored[0].score / scored[0].n_tokens] * 2
    )


def test_probabilities_sum_to_one_and_use_skip_gram_features():
    rng = np.random.default_rng(0)
    first_tokens = rng.integers(0, 4, 20_000)
    tokens = np.column_stack(
        (
            first_tokens,
            *rng.integers(100, 900, (2, len(first_tokens))),
            first_tokens + 40,
        )
    ).ravel()
    leaves = np.arange(1024)
    model = MaxEnt.untrained(
        ClassTree.grow(1 + np.bincount(tokens, minlength=1024), leaves % 37),
        hash_bits=18,
    )
    model.descend(tokens, np.full(len(first_tokens), 4))
    test_tokens = np.column_stack(
        (np.tile([2, 950, 951], (len(leaves), 1)), leaves)
    ).ravel()
    last_token_probs = np.exp(
        model.log_probabilities(test_tokens, np.full(len(leaves), 4))
    )[3::4]
    assert (
        last_token_probs.sum() == pytest.approx(1, abs=1e-4)
        and last_token_probs.argmax() == 42
    )


def test_model_copy_is_memory_aligned_independent_and_trains_identically():
    tokens = np.random.default_rng(0).integers(0, 300, 9000)
    lengths = np.full(90, 100)
    model = MaxEnt.untrained(
        ClassTree.grow(1 + np.bincount(tokens), np.arange(300) % 17), hash_bits=12
    )
    model_copy = model.copy()
    assert (
        model_copy.weights.ctypes.data % 64
        == model_copy.tree.prior.ctypes.data % 64
        == 0
    )
    model_copy.descend(tokens, lengths)
    assert model_copy.weights.any() and not model.weights.any()
    model.descend(tokens, lengths)
    assert np.array_equal(model_copy.weights, model.weights)


def test_empty_corpus_returns_no_rows(spark, empty_dir):
    assert language_model_scores(spark, empty_dir).collect() == []
