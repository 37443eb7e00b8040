"""Detection of documents that leak benchmark items, even when an item's passages are reordered."""

import logging
import unicodedata
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    lower,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
)

from panelcast.llm.batches import (
    PUNCTUATION_TRANSLATION,
    WordSpans,
    split_batches_by_bytes,
    distinct,
    build_list_array,
    positions_within_segments,
    split_words,
)
from panelcast.llm.corpus import DOC_KEY_TYPE, select_keyed_texts, lookup
from panelcast.llm.tiling import greedy_string_tiling
from panelcast.session import checkpoint, repartition_across_cores

log = logging.getLogger(__name__)

# Document seeds are prefiltered with a Bloom filter of the benchmark's seeds. Its size is fixed at 8 MB.
BLOOM_FILTER_WORDS = 1 << 20

# Scripts that are written without spaces. Each of their characters counts as a word.
UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Khmer", "Lao", "Myanmar", "Thai")

# Texts with only printable ASCII and the most common accented letters skip Unicode normalization; a byte table suffices.
_NEEDS_UNICODE = r"[^\t-\r -~ß-öø-ÿ]"
_UNSPACED_CHAR_PATTERN = "([{}]\\pM*)".format(
    "".join(rf"\p{{{script}}}" for script in UNSPACED_SCRIPTS)
)
_TILES_TYPE = pa.list_(
    pa.struct([(name, pa.int32()) for name in ("item_start", "doc_start", "length")])
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    seed_words: int = 4,
    long_tile: int = 13,
) -> DataFrame:
    """Return one row for each document and each ``benchmark`` item (``item_id``, ``text``) that it leaks.

    Words are runs of letters, digits and accents in any script, or single characters of ``UNSPACED_SCRIPTS``. They
    are lowercased, NFKC-normalized and stripped of invisible characters before comparison. Documents and items are
    joined on shared seeds (n-grams of ``seed_words`` words), and each pair is aligned by greedy string tiling, which
    takes the longest matches in any order. A pair is reported if its tiles cover at least ``min_coverage`` of the
    item, or if any tile has at least ``long_tile`` words.

    Returns ``doc_id``, ``item_id``, ``item_words``, ``covered_words``, ``coverage`` and the ``tiles`` (``item_start``,
    ``doc_start`` and ``length``, in words). Only seeds that pass a Bloom filter are shuffled, never texts. Candidate
    pairs come from each item's rarer seeds, so a common phrase does not cross join all items and documents containing it.

    Texts that are null, empty or shorter than a seed match nothing, and a warning is logged for such items. Long texts
    are not truncated. Ties in match length go to the first match. Rows with the same id and text are deduplicated,
    and null ids are reported as null. The result is empty if either input is empty.
    """
    items = _lowercase_texts(
        benchmark.selectExpr("item_id AS doc_id", "text")
    ).mapInArrow(
        partial(_extract_item_seeds, seed_words),
        f"item {DOC_KEY_TYPE}, words array<long>, seeds array<long>",
    )
    items = _filter_searchable_items(
        checkpoint(items.dropDuplicates(["item"])), seed_words
    )
    item_seeds = items.select(
        "item",
        size("words").alias("item_words"),
        posexplode("seeds").alias("at", "seed"),
    )

    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    doc_seeds = checkpoint(
        _lowercase_texts(docs).mapInArrow(
            partial(_extract_doc_seeds, seed_words, bloom_filter),
            f"doc {DOC_KEY_TYPE}, seed long, doc_at long",
        )
    )
    shared_seeds = checkpoint(
        lookup(item_seeds, doc_seeds.groupBy("seed").count(), "seed")
    )
    seeds_by_item = shared_seeds.groupBy("item", "item_words").agg(
        collect_list(struct("at", "seed", "count")).alias("shared")
    )
    probes = seeds_by_item.mapInArrow(
        partial(_select_probes, seed_words, min_coverage, long_tile),
        f"item {DOC_KEY_TYPE}, seed long",
    )
    candidates = (
        doc_seeds.join(probes.hint("shuffle_hash"), "seed")
        .select("doc", "item")
        .distinct()
    )
    first_positions = shared_seeds.groupBy("item", "item_words", "seed").agg(
        F.min("at").alias("item_at")
    )

    # A tile of n words contains n - seed_words + 1 seeds, which prunes most pairs that share seeds by chance.
    n_hits = size("hits")
    pairs = (
        candidates.join(first_positions, "item")
        .join(doc_seeds, ["doc", "seed"])
        .groupBy("doc", "item", "item_words")
        .agg(sort_array(collect_set(array("doc_at", "item_at"))).alias("hits"))
        .filter(
            (n_hits * seed_words >= min_coverage * col("item_words"))
            | (n_hits + seed_words > long_tile)
        )
        .join(items.select("item", "words"), "item")
        .select(
            "doc.doc_id",
            col("item.doc_id").alias("item_id"),
            "item_words",
            "words",
            "hits",
        )
    )
    tiled = repartition_across_cores(pairs).mapInArrow(
        partial(_tile_batches, seed_words),
        "doc_id long, item_id long, item_words int, tiles array<struct<item_start int, doc_start int, length int>>",
    )
    covered_words = aggregate(
        "tiles.length", lit(0), lambda total, length: total + length
    )
    with_coverage = tiled.withColumns(
        {"covered_words": covered_words, "coverage": covered_words / col("item_words")}
    )
    leaks = with_coverage.filter(
        (col("coverage") >= min_coverage) | (array_max("tiles.length") >= long_tile)
    )
    return leaks.select(
        "doc_id", "item_id", "item_words", "covered_words", "coverage", "tiles"
    )


def select_probe_positions(
    counts: np.ndarray, seed_words: int, min_coverage: float, long_tile: int
) -> np.ndarray:
    """Return a mask of the item seeds to search for, given their corpus frequencies. Every leak contains at least one.

    The most frequent seeds are skipped as long as they cover too few words to reach ``min_coverage``. The rarest seed
    in each window of ``long_tile`` words is always kept, provided it occurs in the corpus.
    """
    rank = np.argsort(np.argsort(counts, kind="stable"))
    max_rank_per_word = sliding_window_view(
        np.pad(rank, seed_words - 1), seed_words
    ).max(axis=1)
    n_words = len(max_rank_per_word)
    min_covered_words = int(np.clip(min_coverage * n_words, 1, n_words))
    is_probe = rank <= np.sort(max_rank_per_word)[-min_covered_words]
    if (seeds_per_tile := max(1, long_tile - seed_words + 1)) <= len(rank):
        is_probe |= np.isin(rank, sliding_window_view(rank, seeds_per_tile).min(axis=1))
    return is_probe & (counts > 0)


def _lowercase_texts(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).select("doc", lower("text").alias("text"))


def _tokenize(texts: pa.Array) -> WordSpans:
    needs_normalization = pc.match_substring_regex(texts, _NEEDS_UNICODE)
    normalized = pa.array(
        [
            unicodedata.normalize("NFKC", text).lower()
            for text in texts.filter(needs_normalization).to_pylist()
        ]
    )
    normalized = normalized.cast(texts.type)
    for pattern, replacement in (
        (r"\p{Cf}", ""),
        (r"[^\pL\pM\pN -~]", " "),
        (_UNSPACED_CHAR_PATTERN, r" \1 "),
    ):
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    return split_words(
        pc.replace_with_mask(texts, needs_normalization, normalized),
        PUNCTUATION_TRANSLATION,
    )


def _filter_searchable_items(items: DataFrame, seed_words: int) -> DataFrame:
    is_short = size("words") < seed_words
    n_short, example_id = (
        items.filter(is_short).agg(count("*"), F.min("item.doc_id")).first()
    )
    if n_short:
        log.warning(
            "%d benchmark items, such as %s, are too short to search for.",
            n_short,
            example_id,
        )
    return items.filter(~is_short)


def _extract_item_seeds(
    seed_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        words = _tokenize(batch["text"])
        seeds, counts = words.shingles(seed_words)
        list_columns = build_list_array(
            words.per_text, words.hashes().view(np.int64)
        ), build_list_array(counts, seeds)
        yield pa.record_batch([batch["doc"], *list_columns], ["item", "words", "seeds"])


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets two bits of one 64-bit word."""
    bits = expr(
        "shiftleft(1L, int(seed >> 32 & 63)) | shiftleft(1L, int(seed >> 40 & 63))"
    )
    blocks = item_seeds.groupBy(
        pmod("seed", lit(BLOOM_FILTER_WORDS)).alias("word")
    ).agg(bit_or(bits).alias("bits"))
    blocks = blocks.toArrow()
    bloom_filter = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[blocks["word"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom_filter


def _extract_doc_seeds(
    seed_words: int, sieve: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        seeds, counts = _tokenize(batch["text"]).shingles(seed_words)
        bits = sieve.value[seeds & (BLOOM_FILTER_WORDS - 1)]
        hit_indices = np.flatnonzero(
            bits >> (seeds >> 32 & 63) & bits >> (seeds >> 40 & 63) & 1
        )
        doc_keys = batch["doc"].take(
            np.repeat(np.arange(len(batch)), counts)[hit_indices]
        )
        yield pa.record_batch(
            {
                "doc": doc_keys,
                "seed": seeds[hit_indices],
                "doc_at": positions_within_segments(counts)[hit_indices],
            }
        )


def _select_probes(
    seed_words: int,
    min_coverage: float,
    long_tile: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def select_item_probes(item_words: int, shared_seeds: pa.ListScalar) -> np.ndarray:
        positions, seeds, corpus_counts = (
            field.to_numpy() for field in shared_seeds.values.flatten()
        )
        counts = np.zeros(item_words - seed_words + 1, np.int64)
        counts[positions] = corpus_counts
        return distinct(
            seeds[
                select_probe_positions(counts, seed_words, min_coverage, long_tile)[
                    positions
                ]
            ]
        )

    for batch in filter(len, batches):
        seeds = list(
            map(select_item_probes, batch["item_words"].to_pylist(), batch["shared"])
        )
        item_keys = batch["item"].take(
            np.repeat(np.arange(len(batch)), list(map(len, seeds)))
        )
        yield pa.record_batch({"item": item_keys, "seed": np.concatenate(seeds)})


def _tile_batches(
    seed_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["words"], batch["hits"])
        tiles = [
            _tile_pair(words.as_py(), hits.as_py(), seed_words) for words, hits in pairs
        ]
        yield batch.drop_columns(["words", "hits"]).append_column(
            "tiles", pa.array(tiles, _TILES_TYPE)
        )


def _tile_pair(
    item_hashes: list[int], hits: list[list[int]], seed_words: int
) -> list[tuple]:
    """Tile an item against the document spans reconstructed from its seed hits. No tile can lie outside those spans."""
    doc_hashes = {
        doc_pos + offset: item_hashes[item_pos + offset]
        for doc_pos, item_pos in hits
        for offset in range(seed_words)
    }
    positions = sorted({*doc_hashes, *(doc_pos + seed_words for doc_pos, _ in hits)})
    tiles = greedy_string_tiling(
        item_hashes, [doc_hashes.get(position) for position in positions], seed_words
    )
    return [(tile.item_start, positions[tile.doc_start], tile.length) for tile in tiles]
