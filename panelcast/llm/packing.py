"""Pack tokenised documents into training sequences using Karmarkar-Karp multiway differencing."""

import math
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from panelcast.llm.batches import split_batches_by_bytes, group_batches_by_key
from panelcast.llm.corpus import compute_corpus_bytes, choose_task_count, select_texts
from panelcast.llm.tokenizing import load_tokenizer
from panelcast.llm.word_encoder import ID_TYPE, WordEncoder

# sequence_id = pool * SEQUENCES_PER_POOL + the sequence's index within the pool.
SEQUENCES_PER_POOL = 1 << 32
# A pass has stalled if more than this fraction of the overflow remains. Windows are then added: enough to hold the
# overflow, and at least one per OVERFULL_PER_NEW_WINDOW overfull windows.
STALL_RATIO = 0.95
OVERFULL_PER_NEW_WINDOW = 64
# Documents are split further only while padding exceeds this fraction of their pool's windows, and never to fill a
# gap smaller than this fraction of a window.
PADDING_RATIO = 0.01
_NUMBER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")


class Piece(NamedTuple):
    """A contiguous span of token ids from one document in a pool."""

    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenise all texts, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within a document of ``doc_tokens`` tokens,
    ``sequence_id`` and ``offset`` within that sequence, and ``ids`` as little-endian 32-bit integers. Documents are
    hash-partitioned into pools of about ``pool_bytes`` of text that are packed independently, so there is one shuffle,
    task memory is bounded, and the result does not depend on input order or partitioning.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only ``end_id``,
    and a long text spans as many sequences as it needs. Other documents are split only to keep padding near 1%.
    Ties in piece length are broken by id and text. Empty input yields empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id.")
    spark = docs.sparkSession
    texts = select_texts(docs)
    broadcast = spark.sparkContext.broadcast(
        {"tokenizer": load_tokenizer(tokenizer_path)}
    )
    end_bytes = np.array([end_id], ID_TYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each worker caches its copy of the broadcast, so an encoder stored there is reused across its tasks.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = WordEncoder(broadcast.value["tokenizer"])
        for pool, pool_batches in group_batches_by_key(batches, "pool"):
            next_id = pool * SEQUENCES_PER_POOL
            # Only duplicate rows can skew a pool far beyond its target size. Such a pool is packed in chunks.
            for chunk in _rebatch_by_bytes(pool_batches, 2 * pool_bytes):
                encoded = [
                    ids + end_bytes
                    for ids in broadcast.value["encoder"].encode(chunk["text"])
                ]
                sequences = plan_sequences(
                    [len(ids) // ID_TYPE.itemsize for ids in encoded], capacity
                )
                yield _build_piece_batch(
                    sequences, next_id, chunk["doc_id"].to_pylist(), encoded
                )
                next_id += len(sequences)

    n_bytes = compute_corpus_bytes(texts)
    pooled = texts.withColumn(
        "pool", pmod(xxhash64("doc_id", "text"), lit(n_bytes // pool_bytes + 1))
    )
    partitioned = pooled.repartitionById(
        choose_task_count(spark, n_bytes), col("pool").cast("int")
    )
    ordered = partitioned.sortWithinPartitions("pool", "doc_id", "text")
    return ordered.mapInArrow(
        pack_partition,
        ", ".join(f"{name} long" for name in _NUMBER_COLUMNS) + ", ids binary",
    )


def plan_sequences(doc_lengths: Sequence[int], capacity: int) -> list[list[Piece]]:
    """Assign documents of the given lengths to sequences: split off full sequences, then bin-pack the remainders."""
    full_sequences, remainders = [], []
    for document, length in enumerate(doc_lengths):
        aligned_length = length - length % capacity
        full_sequences += [
            [Piece(document, start, capacity)]
            for start in range(0, aligned_length, capacity)
        ]
        if aligned_length < length:
            remainders.append(Piece(document, aligned_length, length - aligned_length))
    windows = pack_windows([piece.length for piece in remainders], capacity)
    return full_sequences + split_to_fit(
        [[remainders[item] for item in sorted(items)] for items in windows], capacity
    )


def split_to_fit(windows: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Split pieces to cut excess padding, which is otherwise unavoidable if all are just over 1/2 or 1/3 of a window.

    The emptiest windows are removed, and their pieces are split into a partition whose imbalance offsets that of the
    rest. One more differencing step merges the two: the largest part goes to the emptiest window, and so on.
    """
    windows = sorted(windows, key=_load)
    gaps = [capacity - _load(window) for window in windows]
    min_gap = PADDING_RATIO * capacity
    padding, usable_space, n_removed = (
        sum(gaps),
        sum(gap for gap in gaps if gap > min_gap),
        0,
    )
    while usable_space >= capacity and padding > min_gap * (len(windows) - n_removed):
        padding, usable_space, n_removed = (
            padding - capacity,
            usable_space - capacity,
            n_removed + 1,
        )
    unassigned = [piece for window in windows[:n_removed] for piece in window]
    return [
        window + _take_tokens(unassigned, gap)
        for window, gap in zip(windows[n_removed:], gaps[n_removed:])
    ]


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items no longer than ``capacity`` into few windows of that size, and return each window's item indices.

    Items are first balanced over the fewest windows that could hold them. Each overfull window is then rebalanced
    with one of the emptiest. Windows are added whenever this stalls while capacity is still exceeded.
    """
    windows, prev_overflow = (
        balance_windows(lengths, -(-sum(lengths) // capacity)),
        math.inf,
    )
    while overflows := [load - capacity for load, _ in windows if load > capacity]:
        total_overflow = sum(overflows)
        if total_overflow > STALL_RATIO * prev_overflow:
            windows += [(0, [])] * (
                1
                + max(
                    total_overflow // capacity,
                    len(overflows) // OVERFULL_PER_NEW_WINDOW,
                )
            )
        windows, prev_overflow = sorted(windows), total_overflow
        for rank in range(min(len(overflows), len(windows) // 2)):
            items = windows[rank][1] + windows[~rank][1]
            rebalanced = sorted(balance_windows([lengths[item] for item in items], 2))
            if rebalanced[1][0] < windows[~rank][0]:
                windows[rank], windows[~rank] = (
                    (load, [items[i] for i in indices]) for load, indices in rebalanced
                )
    return [items for _, items in windows if items]


def balance_windows(
    lengths: Sequence[int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Balance items by the largest differencing method, and return each non-empty window's load and item indices.

    Each item starts as its own partition. The two most imbalanced partitions are merged, pairing the fullest window of
    one with the emptiest of the other, until one remains. A partition is stored as a heap of its non-empty windows.
    """
    partitions = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, max_load, windows), (_, _, other_max_load, other_windows) = (
            heappop(partitions),
            heappop(partitions),
        )
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        overlap = range(len(windows) + len(other_windows) - n_windows)
        ascending, descending = [heappop(windows) for _ in overlap], [
            heappop(other_windows) for _ in overlap
        ][::-1]
        merged = [
            (load + other_load, items + other_items)
            for (load, items), (other_load, other_items) in zip(ascending, descending)
        ]
        for window in other_windows + merged:
            heappush(windows, window)
        max_load = max(max_load, other_max_load, *(load for load, _ in merged))
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heappush(partitions, (min_load - max_load, tiebreaker, max_load, windows))
    return partitions[0][3] if partitions else []


def _load(window: list[Piece]) -> int:
    return sum(piece.length for piece in window)


def _take_tokens(unassigned: list[Piece], budget: int) -> list[Piece]:
    """Pop up to ``budget`` tokens from ``unassigned``, splitting the last piece taken if it does not fit."""
    taken = []
    while unassigned and budget:
        document, start, length = unassigned.pop()
        taken.append(Piece(document, start, min(length, budget)))
        if length > budget:
            unassigned.append(Piece(document, start + budget, length - budget))
        budget -= taken[-1].length
    return taken


def _rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks of about ``target_bytes`` of text, independent of the input batch boundaries."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        while len(chunk := next(split_batches_by_bytes([rows], target_bytes))) < len(
            rows
        ):
            yield chunk
            rows = rows.slice(len(chunk))
        pending = [rows]
    yield from pending


def _build_piece_batch(
    sequences: list[list[Piece]], first_id: int, doc_ids: list, encoded: list[bytes]
) -> pa.RecordBatch:
    metadata, ids, itemsize = [], [], ID_TYPE.itemsize
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for document, start, length in pieces:
            metadata.append(
                (
                    doc_ids[document],
                    start,
                    length,
                    len(encoded[document]) // itemsize,
                    sequence_id,
                    offset,
                )
            )
            ids.append(
                encoded[document][start * itemsize : (start + length) * itemsize]
            )
            offset += length
    columns = [pa.array(column, pa.int64()) for column in zip(*metadata)]
    return pa.record_batch(
        [*columns, pa.array(ids, pa.binary())], [*_NUMBER_COLUMNS, "ids"]
    )
