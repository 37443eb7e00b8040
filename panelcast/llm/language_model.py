"""Score documents with a maximum-entropy language model trained on the corpus itself.

Text is split on whitespace, ASCII-lowercased and terminated with one end-of-sequence (EOS) token. Features hash whole
words regardless of frequency. For prediction, words are grouped into classes by their byte suffix. Within a class, each
frequent word has its own leaf in the model's tree, and rare words are assigned to extra leaves by a whole-word hash.
Words that collide in a leaf split its probability in proportion to their add-one smoothed counts, with one count
reserved for out-of-vocabulary words.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from panelcast.llm.batches import (
    WordSpans,
    lengths_to_offsets,
    split_batches_by_bytes,
    group_batches_by_key,
    concat_bytes,
    build_list_array,
    to_utf8_bytes,
    split_words,
)
from panelcast.llm.corpus import broadcast_factory, select_texts
from panelcast.llm.maxent import LEAF_BITS, TOKEN_TYPE, ClassTree, MaxEnt
from panelcast.session import checkpoint, repartition_across_cores

SUFFIX_BYTES = 3
N_WORD_CLASSES = 512
# Hashed leaves per word class. Each class gets just one if all words are frequent.
HASHED_LEAVES = 256
# Weight deltas are shuffled in WEIGHT_SLICES slices and averaged by tree aggregation, AVERAGING_FAN_IN shards at a time.
WEIGHT_SLICES = 256
AVERAGING_FAN_IN = 1024

_WORD_BATCH_BYTES = 4 << 20
_WEIGHT_DELTA_DDL = "shard long, slice long, tokens long, change binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for one training epoch, split into ``steps`` steps, of a model with ``2 ** hash_bits`` weight rows.

    In each step, every shard of about ``shard_tokens`` tokens runs gradient descent from the current weights, and the
    deltas are averaged. Counts for up to ``broadcast_words`` frequent words are broadcast; the rest are joined.
    """

    steps: int = 3
    shard_tokens: int = 1_500_000
    hash_bits: int = 17
    broadcast_words: int = 1 << 18

    def __post_init__(self):
        if self.broadcast_words >= (
            limit := (1 << LEAF_BITS) - N_WORD_CLASSES * HASHED_LEAVES
        ):
            raise ValueError(f"Fewer than {limit} words can be broadcast.")


class Vocabulary(NamedTuple):
    """The frequent ``words`` and their ``counts`` (EOS first), and the number of hashed leaves per word class."""

    words: pa.Array
    counts: np.ndarray
    n_hashed: int

    def hashed_leaves(self, bins: np.ndarray) -> np.ndarray:
        """Map rare words' bins, from :func:`compute_word_bins`, to leaf ids."""
        return (
            len(self.words)
            + bins // HASHED_LEAVES * self.n_hashed
            + bins % HASHED_LEAVES % self.n_hashed
        )

    def tokens(self, words: pa.Array) -> np.ndarray:
        """Encode frequent words as their rank, and other words as their leaf id with extra hash bits above it."""
        ranks = pc.index_in(words, self.words)
        tokens = ranks.fill_null(0).to_numpy().astype(TOKEN_TYPE)
        bins, hashes = compute_word_bins(words.filter(ranks.is_null()))
        tokens[np.asarray(ranks.is_null())] = (hashes >> 32 << LEAF_BITS).view(
            np.int64
        ) | self.hashed_leaves(bins)
        return tokens


class LanguageModel(NamedTuple):
    """Model state learned from a corpus. ``masses`` holds each leaf's total add-one smoothed word count."""

    vocabulary: Vocabulary
    masses: np.ndarray
    maxent: MaxEnt


def score_documents(
    docs: DataFrame, is_training: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two
    log10 probabilities of the text: ``base_score`` from add-one smoothed unigram counts, and ``score`` from the model.

    Each row is counted and scored independently without truncation, including duplicates and rows with a null id. A
    null or empty text has only the EOS token. Rows where ``is_training`` is null are held out. With no training rows,
    all tokens are unknown and the model is uniform. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    flagged = docs.select(
        "doc_id", "text", (~is_training.eqNullSafe(True)).alias("held_out")
    )
    texts = select_texts(flagged, carry=["held_out"]).select(
        "doc_id", "carried.held_out", "text"
    )

    counts = (
        texts.filter("NOT held_out")
        .select("text")
        .mapInArrow(_count_words, "word binary, bin int, n long")
    )
    counts = checkpoint(counts.groupBy("word", "bin").agg(F.sum("n").alias("n")))
    train_tokens, n_words = counts.agg(coalesce(F.sum("n"), lit(0)), count("*")).first()
    vocabulary, masses, initial_model = _untrained(counts, n_words, config)

    encoded = texts.mapInArrow(
        partial(_encode_batches, broadcast_factory(spark, lambda: vocabulary)),
        "doc_id long, held_out boolean, n_known long, log_counts double, tokens binary, rare array<binary>",
    )
    encoded = checkpoint(encoded.withColumn("row_id", monotonically_increasing_id()))
    model = _train(encoded.filter("NOT held_out"), initial_model, train_tokens, config)

    rare = encoded.select("row_id", explode("rare").alias("word")).join(
        counts.hint("shuffle_hash"), "word"
    )
    rare = rare.groupBy("row_id").agg(
        count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare")
    )
    scored = encoded.drop("rare").mapInArrow(
        partial(
            _score_batches,
            broadcast_factory(spark, lambda: (model.copy(), np.log(masses))),
        ),
        "doc_id long, held_out boolean, n_known long, log_counts double, row_id long, n_tokens long, log_rest double",
    )
    log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
    return scored.join(rare, "row_id", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * math.log10(train_tokens + n_words + 1)).alias(
            "base_score"
        ),
        (log_counts + col("log_rest")).alias("score"),
    )


def compute_word_bins(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's bin (``word_class * HASHED_LEAVES + hash % HASHED_LEAVES``) and its full hash."""
    lengths = pc.binary_length(words).to_numpy().astype(np.int64)
    data = concat_bytes(words)
    ends = np.cumsum(lengths)
    word_hash, suffix_hash = (
        WordSpans(data, ends - n, n, None).hashes()
        for n in (lengths, np.minimum(lengths, SUFFIX_BYTES))
    )
    return (
        suffix_hash % N_WORD_CLASSES * HASHED_LEAVES + word_hash % HASHED_LEAVES
    ).astype(np.int32), word_hash


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts per batch. EOS is counted as the empty word, with a null bin."""
    for batch in split_batches_by_bytes(batches, _WORD_BATCH_BYTES):
        words, counts = pc.value_counts(split_words(batch["text"]).strings()).flatten()
        yield pa.record_batch(
            {"word": words, "bin": compute_word_bins(words)[0], "n": counts}
        )
        yield pa.record_batch(
            {"word": [b""], "bin": pa.nulls(1, pa.int32()), "n": [len(batch)]}
        )


def _untrained(
    counts: DataFrame, n_words: int, config: TrainingConfig
) -> LanguageModel:
    """Initialise a model from word counts. A histogram selects the frequent words, so no task sorts all counts."""
    bucketed = counts.withColumn("level", floor(8 * log2("n")))
    histogram = sorted(bucketed.groupBy("level").count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in histogram)
    frequent_levels = [
        row.level
        for row, size in zip(histogram, cumulative_sizes)
        if size <= config.broadcast_words
    ]
    is_frequent = (col("level") >= min(frequent_levels, default=math.inf)) | isnull(
        "bin"
    )
    frequent = (
        bucketed.filter(is_frequent)
        .select("word", "n", expr("bin IS NULL AS is_end"))
        .toArrow()
    )
    frequent = frequent.sort_by(
        [("is_end", "descending"), ("n", "descending"), ("word", "ascending")]
    )
    words = pa.concat_arrays([pa.array([b""]), *frequent["word"][1:].chunks])
    n_hashed = HASHED_LEAVES if n_words > len(frequent) else 1
    vocabulary = Vocabulary(
        words, frequent["n"].to_numpy() if n_words else np.zeros(1, np.int64), n_hashed
    )

    bin_masses = (
        bucketed.filter(~is_frequent)
        .groupBy("bin")
        .agg(F.sum(col("n") + 1).alias("mass"))
        .toArrow()
    )
    masses = np.concatenate((vocabulary.counts + 1, np.ones(N_WORD_CLASSES * n_hashed)))
    np.add.at(
        masses,
        vocabulary.hashed_leaves(bin_masses["bin"].to_numpy()),
        bin_masses["mass"].to_numpy(),
    )
    word_classes = compute_word_bins(words[1:])[0] // HASHED_LEAVES
    leaf_classes = np.concatenate(
        ([N_WORD_CLASSES], word_classes, np.arange(N_WORD_CLASSES).repeat(n_hashed))
    )
    return LanguageModel(
        vocabulary,
        masses,
        MaxEnt.untrained(ClassTree.grow(masses, leaf_classes), config.hash_bits),
    )


def _encode_batches(
    shared: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token ids, the score contribution of its frequent words, and its rare words."""
    vocabulary = shared()
    counts = np.append(vocabulary.counts, 0)
    n_frequent = len(vocabulary.words)
    log_counts = np.log10(counts + 1)
    for batch in split_batches_by_bytes(batches, _WORD_BATCH_BYTES):
        words = split_words(batch["text"])
        strings, ends, starts = (
            words.strings(),
            lengths_to_offsets(words.per_text)[1:],
            lengths_to_offsets(words.per_text + 1),
        )
        tokens = vocabulary.tokens(strings)
        rare_indices, tokens = np.flatnonzero(tokens >= n_frequent), np.insert(
            tokens, ends, 0
        )
        ranks = np.minimum(tokens, n_frequent)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_known": np.add.reduceat(counts[ranks] > 0, starts[:-1]),
                "log_counts": np.add.reduceat(log_counts[ranks], starts[:-1]),
                "tokens": [
                    doc_tokens.tobytes()
                    for doc_tokens in np.split(tokens, starts[1:-1])
                ],
                "rare": build_list_array(
                    np.diff(np.searchsorted(rare_indices, ends), prepend=0),
                    strings.take(rare_indices),
                ),
            }
        )


def _unpack_tokens(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise a token column into a flat token array and per-document token counts."""
    buffers = to_utf8_bytes(encoded)
    return np.frombuffer(b"".join(buffers), TOKEN_TYPE), np.array(
        [len(buf) // TOKEN_TYPE.itemsize for buf in buffers]
    )


def _train(
    encoded: DataFrame, model: MaxEnt, n_tokens: int, config: TrainingConfig
) -> MaxEnt:
    n_shards = n_tokens // (config.steps * config.shard_tokens) + 1
    sharded = encoded.select("tokens", xxhash64("doc_id", "tokens").alias("lot"))
    sharded = sharded.withColumn("shard", pmod(shiftright("lot", 16), lit(n_shards)))
    tree = broadcast_factory(encoded.sparkSession, lambda tree=model.tree: tree)
    for step in range(config.steps):
        current = encoded.sparkSession.sparkContext.broadcast(model.weights)
        step_rows = sharded.filter(pmod("lot", lit(config.steps)) == step)
        shards = step_rows.repartitionById(
            n_shards, col("shard").cast("int")
        ).sortWithinPartitions("lot")
        deltas = shards.mapInArrow(partial(_descend, tree, current), _WEIGHT_DELTA_DDL)
        if slices := sorted(_average_weight_deltas(deltas, n_shards).collect()):
            delta = np.frombuffer(b"".join(row.change for row in slices), np.float16)
            model = model._replace(
                weights=model.weights + delta.reshape(model.weights.shape)
            )
        current.destroy()
    return model


def _descend(
    tree: Callable, current: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run gradient descent on one shard and yield its weight delta as float16 slices."""
    model, n_tokens = MaxEnt(tree(), current.value).copy(), 0
    for batch in split_batches_by_bytes(batches, column="tokens"):
        tokens, lengths = _unpack_tokens(batch["tokens"])
        model.descend(tokens, lengths)
        n_tokens += len(tokens)
    if n_tokens:
        delta = (model.weights - current.value).astype(np.float16)
        slices = [part.tobytes() for part in np.array_split(delta, WEIGHT_SLICES)]
        shard, tokens = (
            pa.repeat(value, WEIGHT_SLICES) for value in (batch["shard"][0], n_tokens)
        )
        yield pa.record_batch(
            {
                "shard": shard,
                "slice": np.arange(WEIGHT_SLICES),
                "tokens": tokens,
                "change": slices,
            }
        )


def _average_weight_deltas(deltas: DataFrame, n_shards: int) -> DataFrame:
    """Average the shards' weight deltas, weighted by token count, into one row per slice."""
    while n_shards > 1:
        grouped = deltas.withColumn(
            "group", expr(f"shard DIV {AVERAGING_FAN_IN} * {WEIGHT_SLICES} + slice")
        )
        deltas = (
            repartition_across_cores(grouped, "group")
            .sortWithinPartitions("group")
            .mapInArrow(_average_delta_batches, _WEIGHT_DELTA_DDL)
        )
        n_shards = math.ceil(n_shards / AVERAGING_FAN_IN)
    return deltas


def _average_delta_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for group, group_batches in group_batches_by_key(batches, "group"):
        total, n_tokens = 0.0, 0
        for batch in split_batches_by_bytes(group_batches, column="change"):
            for tokens, delta in zip(
                batch["tokens"].to_pylist(), batch["change"].to_pylist()
            ):
                total = total + tokens * np.frombuffer(delta, np.float16).astype(float)
                n_tokens = n_tokens + tokens
        (shard, slice_id), mean = divmod(group, WEIGHT_SLICES), (
            total / n_tokens
        ).astype(np.float16)
        yield pa.record_batch(
            {
                "shard": [shard],
                "slice": [slice_id],
                "tokens": [n_tokens],
                "change": [mean.tobytes()],
            }
        )


def _score_batches(
    trained: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum log10(leaf probability / leaf mass) over each document's tokens."""
    model, log_masses = trained()
    for batch in split_batches_by_bytes(batches, column="tokens"):
        tokens, lengths = _unpack_tokens(batch["tokens"])
        log_ratios = (
            model.log_probabilities(tokens, lengths)
            - log_masses[tokens % (1 << LEAF_BITS)]
        )
        doc_sums = np.add.reduceat(
            log_ratios, lengths_to_offsets(lengths)[:-1]
        ) / math.log(10)
        with_counts = batch.drop_columns("tokens").append_column(
            "n_tokens", pa.array(lengths)
        )
        yield with_counts.append_column("log_rest", pa.array(doc_sums))
