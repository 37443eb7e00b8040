"""Exact token counts for byte-level BPE, skipping the merge step for pre-tokens that are already single tokens."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers

from panelcast.llm.batches import split_batches_by_bytes
from panelcast.llm.corpus import select_texts
from panelcast.llm.tokenizing import WordCache, load_tokenizer

# A byte-level pre-token never contains a space after a non-whitespace character, so it is safe to split there.
_SAFE_SPLIT_PATTERN = re.compile(r" (?<=\S )")
# A segment's direct count (high bits) and token count (low bits) are packed into one integer, so one sum adds both.
_DIRECT = 1 << 32


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary entries that encode to exactly one token on their own.

    Vocabulary membership is not enough, as the merge rules may never produce an entry, so each is tokenized once here.
    """
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    tokenize = tokenizer.model.tokenize
    return frozenset(entry for entry in vocabulary if len(tokenize(entry)) == 1)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Count each text's tokens exactly as the tokenizer would, excluding BOS and EOS tokens.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` (more than ``limit`` tokens) and ``n_direct``, the
    number of tokens counted without merging. A special token that appears in a text counts as one token.

    Every row is counted independently, including duplicates and rows with a null id. A null or empty text has zero
    tokens, and long texts are not truncated. Empty input produces empty output. No shuffle is required, and the
    broadcast size is bounded by the vocabulary.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    _require_byte_level(tokenizer)
    added_tokens = sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    special_pattern = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": tokenizer, "whole": find_single_token_strings(tokenizer)}
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single_tokens = broadcast_state.value["whole"]
        worker_tokenizer = broadcast_state.value["tokenizer"]
        pre_tokenize = worker_tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = worker_tokenizer.model.tokenize

        def count_segment(segment: str) -> int:
            return sum(
                [
                    (
                        _DIRECT + 1
                        if pre_token in single_tokens
                        else len(tokenize(pre_token))
                    )
                    for pre_token, _ in pre_tokenize(segment)
                ]
            )

        # A worker keeps its copy of a broadcast value, so a cache stored there is reused across all its tasks.
        word_cache = broadcast_state.value.setdefault(
            "memo", WordCache(lambda word: count_segment(" " + word))
        )

        def count_text(text: str) -> int:
            parts = special_pattern.split(text)
            total = (len(parts) - 1) * (_DIRECT + 1)
            for first, *rest in map(_SAFE_SPLIT_PATTERN.split, parts):
                total += count_segment(first) + sum(map(word_cache.__getitem__, rest))
            return total

        for batch in split_batches_by_bytes(batches):
            n_direct, n_tokens = np.divmod(
                [count_text(text) for text in batch["text"].to_pylist()], _DIRECT
            )
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": n_tokens,
                    "n_direct": n_direct,
                }
            )

    counts = select_texts(docs).mapInArrow(
        count_batches, "doc_id long, n_bytes long, n_tokens long, n_direct long"
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        "n_direct",
    )


def _require_byte_level(tokenizer: Tokenizer) -> None:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not (
        isinstance(model, models.BPE)
        and not model.dropout
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        raise ValueError(
            "Token counts need a plain byte-level BPE tokenizer, without normaliser or prefix space."
        )
