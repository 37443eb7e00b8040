"""Exact substring deduplication with suffix arrays.

1. Texts are hash-partitioned, and each partition is split into small shards. A shard's suffix array and LCP array
   identify the duplicate windows within it.
2. Comparing all pairs of shards would be quadratic. Instead, every window has an anchor (a minimizer of its bytes),
   and only windows whose anchor also occurs in another shard are shuffled to that anchor's bucket.
3. Each bucket reads its excerpts in corpus order, suffix-sorts them run by run, and merges each run into the sorted
   windows of the earlier runs by binary search. A window that is already present is a duplicate.
4. An anchor with too many windows for one bucket is salted. The first occurrences from each of its buckets are then
   merged in a second pass, bucketed by the hash of the whole window.

Hashes are only used for routing. Window equality is always checked on the bytes.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    first,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    substring,
    when,
    xxhash64,
)

from panelcast.llm.batches import (
    lengths_to_offsets,
    split_batches_by_bytes,
    group_batches_by_key,
    distinct,
    to_utf8_bytes,
    find_run_starts,
)
from panelcast.llm.corpus import (
    DOC_KEY_TYPE,
    compute_corpus_bytes,
    select_keyed_texts,
    choose_task_count,
)
from panelcast.llm.suffix_arrays import (
    MAX_TEXT_BYTES,
    SeenWindows,
    compute_anchors,
    compute_fingerprints,
    first_windows,
)

# Long texts are split into overlapping chunks of this many windows, which may land in different shards.
PIECE_WINDOWS = 1 << 15
# An anchor found in more than FEW_SHARDS shards gets its own bucket, plus another for every BUCKET_WINDOWS windows.
FEW_SHARDS = 32
BUCKET_WINDOWS = 1 << 22

# An excerpt is ``windows`` consecutive windows from byte ``start`` of a document. Duplicates have null text; other
# excerpts are routed to ``bucket``, one of their anchor's ``n_buckets`` buckets.
_EXCERPT_DDL = f"doc {DOC_KEY_TYPE}, start long, windows long, bucket long, n_buckets long, text binary"
_SETTLED, _REPEATED = -1, -2
# The low bits of a bucket id hold the salt, which distinguishes the buckets of one anchor.
_SALT_BITS = 24


def remove_repeated_spans(
    docs: DataFrame, width: int = 100, shard_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Substrings never cross
    documents and are matched against the original input, not the cleaned text. Returns ``doc_id``, ``n_bytes``, the
    maximal ``removed`` spans (``start``, exclusive ``end``) and the ``kept`` bytes, which may hold partial characters.

    Each input row produces one output row. Rows with the same id and text count as one document. Different texts with
    the same id are ordered by hash, and null ids sort last. A null or empty text has zero bytes; a long text is split
    across several shards. Empty input produces empty output.
    """
    if not (0 < width <= PIECE_WINDOWS and 1 < shard_bytes <= MAX_TEXT_BYTES // 2):
        raise ValueError(
            f"The width may be up to {PIECE_WINDOWS} bytes, and a shard up to {MAX_TEXT_BYTES // 2}."
        )
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    n_partitions = choose_task_count(docs.sparkSession, compute_corpus_bytes(texts))

    def count_anchors(pieces: pa.Table) -> pa.Table:
        return _count_anchors(
            _iter_shards(pieces, width, shard_bytes), pieces["part"][0], n_partitions
        )

    def sort_shards(pieces: pa.Table, routes: pa.Table) -> pa.Table:
        routes = routes.sort_by("anchor").combine_chunks()
        return pa.Table.from_batches(
            [
                _sort_shard(shard, routes)
                for shard in _iter_shards(pieces, width, shard_bytes)
            ]
        )

    def remove_spans(whole: pa.Table, duplicates: pa.Table) -> pa.Table:
        return _remove_spans(whole, duplicates, width)

    def merge_buckets(excerpts: DataFrame) -> DataFrame:
        sort_keys = "bucket", col("doc.doc_id").asc_nulls_last(), "doc.variant", "start"
        bucketed = excerpts.repartition(n_partitions, "bucket").sortWithinPartitions(
            *sort_keys
        )
        return bucketed.mapInArrow(
            partial(_merge_buckets, width, shard_bytes // 2), _EXCERPT_DDL
        )

    def partition_by_doc(df: DataFrame) -> DataFrame:
        part = pmod(xxhash64("doc"), lit(n_partitions)).cast("int")
        return df.withColumn("part", part).repartitionById(n_partitions, "part")

    # All three passes over the texts reuse this shuffle.
    unique_docs = partition_by_doc(texts.select("doc", "text")).groupBy("part", "doc")
    unique_docs = unique_docs.agg(
        first("text").alias("text"), count("*").alias("n_rows")
    )
    chunks = _chunk_texts(unique_docs, width).groupBy("part")
    anchor_counts = chunks.applyInArrow(
        count_anchors, "anchor long, part int, holders long, home long, windows long"
    )
    routes = (
        _build_anchor_routes(anchor_counts)
        .repartitionById(n_partitions, "part")
        .groupBy("part")
    )
    duplicates = merge_buckets(
        merge_buckets(chunks.cogroup(routes).applyInArrow(sort_shards, _EXCERPT_DDL))
    )
    cleaned = unique_docs.groupBy("part").cogroup(
        partition_by_doc(duplicates.select("doc", "start", "windows")).groupBy("part")
    )
    cleaned = cleaned.applyInArrow(
        remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary, n_rows long",
    )
    return cleaned.withColumn("n_rows", explode(sequence(lit(1), "n_rows"))).drop(
        "n_rows"
    )


def _chunk_texts(texts: DataFrame, width: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window falls in exactly one chunk."""
    last_start = length("text") - width
    starts = when(
        last_start >= 0, sequence(lit(0).cast("long"), last_start, lit(PIECE_WINDOWS))
    )
    chunk = substring("text", col("start").cast("int") + 1, PIECE_WINDOWS + width - 1)
    return texts.withColumn("start", explode(starts)).select(
        "part", "doc", "start", chunk.alias("text")
    )


def _build_anchor_routes(anchor_counts: DataFrame) -> DataFrame:
    """Return each partition's anchors that occur in multiple shards, with their base ``bucket`` and bucket count.

    A rare anchor is routed to the bucket keyed by the first shard that contains it. Neighbouring anchors in a copied
    passage then share that bucket, so the passage is shuffled as one excerpt. Even a hot anchor has only one row per
    partition.
    """
    anchor_window = Window.partitionBy("anchor")
    totals = anchor_counts.withColumns(
        {
            "holders": F.sum("holders").over(anchor_window),
            "home": F.min("home").over(anchor_window),
            "n_buckets": ceil(F.sum("windows").over(anchor_window) / BUCKET_WINDOWS),
        }
    )
    is_rare = (col("holders") <= FEW_SHARDS) & (col("n_buckets") == 1)
    bucket_key = when(is_rare, col("home")).otherwise(
        pmod("anchor", lit(1 << 62 - _SALT_BITS))
    )
    bucket = shiftleft(bucket_key, _SALT_BITS).alias("bucket")
    return totals.filter("holders > 1").select("part", "anchor", bucket, "n_buckets")


class _Shard:
    """Rows of ``doc``, ``start`` and ``text``, with the texts concatenated into one buffer."""

    def __init__(self, rows: pa.RecordBatch, width: int):
        raw_texts = to_utf8_bytes(rows["text"])
        self.rows = rows
        self.width = width
        self.text = b"".join(raw_texts)
        self.bounds = lengths_to_offsets([len(text) for text in raw_texts])
        self.is_window = np.ones(len(self.text), bool)
        self.is_window[self.bounds[1:, None] - np.arange(1, width)] = False

    def first_windows(self) -> np.ndarray:
        return first_windows(self.text, self.is_window, self.width)

    def stretches(
        self,
        first_starts: np.ndarray,
        buckets: np.ndarray | int,
        n_buckets: np.ndarray | int,
    ) -> pa.RecordBatch:
        """Return an excerpt for each run of duplicates and each run of first occurrences still routed to a bucket."""
        is_first = np.zeros(len(self.text), bool)
        is_first[first_starts] = True
        destinations = np.where(
            is_first, buckets, np.where(self.is_window, _REPEATED, _SETTLED)
        )
        n_buckets = np.broadcast_to(n_buckets, destinations.shape)
        split_points = distinct(
            np.concatenate(
                (find_run_starts(destinations), find_run_starts(n_buckets), self.bounds)
            )
        )
        should_emit = destinations[split_points[:-1]] != _SETTLED
        starts = split_points[:-1][should_emit]
        ends = split_points[1:][should_emit]
        row_indices = np.searchsorted(self.bounds, starts, "right") - 1
        is_duplicate = destinations[starts] == _REPEATED
        docs = self.rows["doc"].take(row_indices)
        doc_offsets = (
            self.rows["start"].to_numpy()[row_indices]
            + starts
            - self.bounds[row_indices]
        )
        # Duplicates are only passed through, so any bucket key that avoids skew works.
        passthrough_buckets = docs.field("doc_id").fill_null(0).to_numpy() + starts
        texts = [
            self.text[start : end + self.width - 1]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return pa.record_batch(
            {
                "doc": docs,
                "start": doc_offsets,
                "windows": ends - starts,
                "bucket": np.where(
                    is_duplicate, passthrough_buckets, destinations[starts]
                ),
                "n_buckets": n_buckets[starts],
                "text": pa.array(texts, pa.binary(), mask=is_duplicate),
            }
        )


def _iter_shards(pieces: pa.Table, width: int, shard_bytes: int) -> Iterator[_Shard]:
    order = pc.sort_indices(
        pieces.flatten(),
        [(key, "ascending") for key in ("doc.doc_id", "doc.variant", "start")],
    )
    return (
        _Shard(rows, width)
        for rows in split_batches_by_bytes(
            pieces.take(order).combine_chunks().to_batches(), shard_bytes
        )
    )


def _count_anchors(
    shards: Iterator[_Shard], part: pa.Scalar, n_partitions: int
) -> pa.Table:
    """Return the shard count, first shard id and window count for each anchor in a partition."""
    runs = []
    for shard_index, shard in enumerate(shards):
        shard_anchors = compute_anchors(shard.text, shard.width)[shard.is_window]
        starts = find_run_starts(shard_anchors)
        shard_id = shard_index * n_partitions + part.as_py()
        runs.append(
            (
                shard_anchors[starts],
                np.full(len(starts), shard_id),
                np.diff(starts, append=len(shard_anchors)),
            )
        )
    anchors, shard_ids, window_counts = map(np.concatenate, zip(*runs))
    order = np.argsort(anchors, kind="stable")
    group_starts = find_run_starts(anchors[order])
    shard_ids = shard_ids[order]
    is_new_shard = np.diff(shard_ids, prepend=-1) != 0
    is_new_shard[group_starts] = True
    return pa.table(
        {
            "anchor": anchors[order[group_starts]],
            "part": pa.repeat(part, len(group_starts)),
            "holders": np.add.reduceat(is_new_shard, group_starts),
            "home": shard_ids[group_starts],
            "windows": np.add.reduceat(window_counts[order], group_starts),
        }
    )


def _sort_shard(shard: _Shard, routes: pa.Table) -> pa.RecordBatch:
    """Return the duplicates within a shard, plus excerpts for windows that may also occur in other shards."""
    anchors = compute_anchors(shard.text, shard.width)
    run_starts = find_run_starts(anchors)
    shared_anchors = routes["anchor"].to_numpy()
    route_indices = np.searchsorted(shared_anchors, anchors[run_starts])
    shard_routes = routes.take(
        pa.array(
            route_indices,
            mask=route_indices
            == np.searchsorted(shared_anchors, anchors[run_starts], "right"),
        )
    )
    n_buckets = shard_routes["n_buckets"].fill_null(1).to_numpy()
    buckets = (
        shard_routes["bucket"].fill_null(_SETTLED).to_numpy()
        + shard.rows["part"][0].as_py() % n_buckets
    )
    run_lengths = np.diff(run_starts, append=len(anchors))
    return shard.stretches(
        shard.first_windows(),
        np.repeat(buckets, run_lengths),
        np.repeat(n_buckets, run_lengths),
    )


def _merge_buckets(
    width: int, run_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicates in each bucket and, for salted buckets, the remaining excerpts for a second pass."""
    bucket, seen = None, None
    for batch in batches:
        yield batch.filter(batch["text"].is_null())
        for key, excerpts in group_batches_by_key(
            [batch.filter(batch["text"].is_valid())], "bucket"
        ):
            if key != bucket:
                bucket, seen = key, SeenWindows(width)
            for run in (
                _Shard(rows, width)
                for rows in split_batches_by_bytes(excerpts, run_bytes)
            ):
                yield run.stretches(
                    seen.merge(run.text, run.first_windows()),
                    _get_final_buckets(run, bucket),
                    1,
                )


def _get_final_buckets(run: _Shard, bucket: int) -> np.ndarray | int:
    """Return the second-pass bucket for each window of a salted anchor, so that all its copies are co-located."""
    n_buckets = run.rows["n_buckets"].to_numpy()
    if n_buckets.max() == 1:
        return _SETTLED
    n_buckets = np.repeat(n_buckets, np.diff(run.bounds))
    salts = (compute_fingerprints(run.text, run.width) >> _SALT_BITS) % n_buckets
    return np.where(
        n_buckets > 1, (bucket >> _SALT_BITS << _SALT_BITS) + salts, _SETTLED
    )


def _remove_spans(whole: pa.Table, duplicates: pa.Table, width: int) -> pa.Table:
    """Merge overlapping or adjacent duplicate spans and remove them from a partition's texts."""
    duplicates, bounds_by_doc = duplicates.sort_by("start").flatten(), defaultdict(list)
    columns = (
        duplicates[name].to_pylist()
        for name in ("doc.doc_id", "doc.variant", "start", "windows")
    )
    for doc_id, variant, start, n_windows in zip(*columns):
        span_bounds, end = bounds_by_doc[doc_id, variant], start + n_windows + width - 1
        if span_bounds and start <= span_bounds[-1]:
            span_bounds[-1] = end
        else:
            span_bounds += [start, end]

    whole = whole.flatten()
    removed_spans = []
    cleaned_texts = []
    for key, text in zip(
        zip(whole["doc.doc_id"].to_pylist(), whole["doc.variant"].to_pylist()),
        whole["text"],
    ):
        starts, ends, text = (
            bounds_by_doc[key][::2],
            bounds_by_doc[key][1::2],
            text.as_py(),
        )
        removed_spans.append(list(zip(starts, ends)))
        cleaned_texts.append(
            b"".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )
        )
    return pa.table(
        {
            "doc_id": whole["doc.doc_id"],
            "n_bytes": pc.binary_length(whole["text"]).cast(pa.int64()),
            "removed": pa.array(
                removed_spans,
                pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
            ),
            "kept": pa.array(cleaned_texts, pa.binary()),
            "n_rows": whole["n_rows"],
        }
    )
