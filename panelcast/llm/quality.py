"""Text quality filtering with count-based heuristics and a likelihood ratio of trusted texts to the raw corpus."""

import json
import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    broadcast,
    btrim,
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from panelcast.functions.barrier import with_pushdown_barrier
from panelcast.llm.corpus import WHITESPACE, select_texts

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
# Up to this many repeats, a linear search locates a text's repeated windows faster than sorting them with positions.
SMALL_REPEAT_COUNT = 32
# Pseudocount added to each bucket's observed and expected trusted counts, which shrinks its ratio towards one.
PRIOR_COUNT = 2.0


def fit_likelihood_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 1 << 15,
    max_trusted: int = 100_000,
) -> list[float]:
    """Return the log-likelihood ratio of trusted texts to all texts for each bucket of hashed n-grams.

    The raw multinomial counts every document. The target multinomial counts those whose ``doc_id`` is in ``trusted``,
    downsampled by hash to at most ``max_trusted`` ids to bound the broadcast. Both are computed in one pass that
    shuffles at most ``buckets`` partial sums per task. If there are no trusted words, all log ratios are zero.
    """
    trusted_ids = (
        trusted.select("doc_id")
        .dropna()
        .distinct()
        .withColumn("lot", xxhash64("doc_id"))
    )
    downsampled = trusted_ids.filter(
        pmod("lot", lit(max(trusted_ids.count(), 1))) < max_trusted
    )
    sampled_ids = (
        downsampled.orderBy("lot", "doc_id")
        .limit(max_trusted)
        .select("doc_id", lit(True).alias("trusted"))
    )
    tokenised = _with_words(
        select_texts(docs).join(broadcast(sampled_ids), "doc_id", "left")
    )
    bigrams = arrays_zip("words", F.slice("words", 2, size("words")))
    next_hash = when(isnotnull("next_word"), xxhash64("next_word"))
    counts = (
        tokenised.select("trusted", inline(bigrams).alias("word", "next_word"))
        .withColumn(
            "bucket",
            explode(
                array(
                    *_ngram_buckets(col("word"), xxhash64("word"), next_hash, buckets)
                )
            ),
        )
        .groupBy("bucket")
        .agg(count("*").alias("raw"), count("trusted").alias("target"))
        .collect()
    )
    target_fraction = sum(row.target for row in counts) / max(
        1, sum(row.raw for row in counts)
    )
    log_ratios = [0.0] * buckets
    for bucket, raw_count, target_count in counts:
        log_ratios[bucket] = round(
            math.log(
                (target_count + PRIOR_COUNT)
                / (raw_count * target_fraction + PRIOR_COUNT)
            ),
            4,
        )
    return log_ratios


def evaluate_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_score: float = -0.3,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute quality metrics for every text and flag whether to keep it, without a shuffle.

    Returns ``doc_id`` and
    - ``n_words`` and ``word_chars``: the number and total length of the runs of non-whitespace characters;
    - ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words in
      any five-word window that occurs more than once in the text);
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeated;
    - ``kept``: not ``base_failed``, and ``score`` (the mean of ``log_ratios`` over its n-grams) >= ``min_score``;
    - ``carried``: a struct of the passthrough columns named in ``carry``.

    Every row is evaluated independently and in full, including duplicates and rows with a null id. A null or empty
    text gets zero for all counts and its score, and fails the word count check. Empty input yields empty output.
    """
    passthrough_cols = ["carried"] if carry else []
    n_words = size("words").cast("long")
    lines = F.filter(
        split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE)) != ""
    )
    ratio_lookup = from_json(lit(json.dumps(list(log_ratios))), "array<double>")

    def score_word(word: Column, i: Column) -> Column:
        bucket_ids = _ngram_buckets(
            word, get("hashes", i), get("hashes", i + 1), len(log_ratios)
        )
        return reduce(
            operator.add, (ratio_lookup[bucket] for bucket in bucket_ids)
        ) / len(bucket_ids)

    total_score = aggregate(
        transform("words", score_word), lit(0.0), lambda acc, score: acc + score
    )
    metrics = {
        "n_words": n_words,
        "word_chars": length(array_join("words", "")).cast("long"),
        "n_symbols": regexp_count("text", lit(f"[{SYMBOLS}]")).cast("long"),
        "n_dup_lines": (size("lines") - size(array_distinct("lines"))).cast("long"),
        "n_repeat_words": _count_repeated_words(col("windows"), col("twins")).cast(
            "long"
        ),
        "score": total_score / greatest(size("words"), lit(1)),
    }
    scored = (
        _with_words(select_texts(docs, carry))
        .withColumns(
            {"lines": lines, "hashes": transform("words", lambda word: xxhash64(word))}
        )
        .withColumn("windows", _windows(col("hashes")))
        .withColumn("ordered", sort_array("windows"))
        .withColumn(
            "twins",
            F.filter("ordered", lambda window, i: window == get("ordered", i + 1)),
        )
        .select(
            "doc_id",
            *passthrough_cols,
            with_pushdown_barrier(
                *(value.alias(name) for name, value in metrics.items())
            ),
        )
    )
    base_failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    flags = [
        base_failed.alias("base_failed"),
        (~base_failed & (col("score") >= min_score)).alias("kept"),
    ]
    return scored.select(
        "doc_id",
        *(name for name in metrics if name != "score"),
        *flags,
        "score",
        *passthrough_cols,
    )


def _with_words(texts: DataFrame) -> DataFrame:
    normalised = col("text")
    for char in WHITESPACE.replace(" ", ""):
        normalised = replace(normalised, lit(char), lit(" "))
    # Splitting on a single literal character is several times faster than splitting on a regex.
    return texts.withColumn("words", array_remove(split(normalised, " "), ""))


def _ngram_buckets(
    word: Column, word_hash: Column, next_hash: Column, buckets: int
) -> list[Column]:
    """Return the buckets of a word's unigram, its bigram with the next word or end of text, and its word shape.

    The shape (first and last character) captures all caps, numbers and markup even in words too rare to have their
    own ratio.
    """
    bigram_hash = shiftright(word_hash, 32).bitwiseXOR(coalesce(next_hash, lit(0)))
    shape_hash = xxhash64(
        shiftleft(F.ascii(word).cast("long"), 21) + F.ascii(substring(word, -1, 1))
    )
    return [
        pmod(ngram, lit(buckets)).cast("int")
        for ngram in (word_hash, bigram_hash, shape_hash)
    ]


def _windows(hashes: Column) -> Column:
    """Hash each sliding window of ``REPEAT_WINDOW`` words."""
    offsets = range(1, REPEAT_WINDOW)
    first_hashes = F.slice(hashes, 1, greatest(size(hashes) - len(offsets), lit(0)))
    return transform(
        first_hashes,
        lambda first, i: xxhash64(first, *(hashes[i + offset] for offset in offsets)),
    )


def _count_repeated_words(windows: Column, duplicates: Column) -> Column:
    """Count the words covered by ``duplicates``, the windows that occur more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == get(sorted_windows, i - 1).window) | (
                entry.window == get(sorted_windows, i + 1).window
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        widths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(widths, lit(0), lambda acc, width: acc + width)

    starts_by_search = array_compact(
        transform(
            windows, lambda window, i: when(array_contains(duplicates, window), i)
        )
    )
    indexed_windows = transform(
        windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
    )
    starts = when(size(duplicates) <= SMALL_REPEAT_COUNT, starts_by_search).otherwise(
        _bind_once(sort_array(indexed_windows), find_duplicate_starts)
    )
    return when(size(duplicates) == 0, 0).otherwise(
        _bind_once(starts, count_covered_words)
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func`` as a lambda variable, so that it is evaluated once rather than at each reference."""
    return transform(array(value), func)[0]
