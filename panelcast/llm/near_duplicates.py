"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch each text as the ``k`` smallest hashes of its word shingles. Texts with identical shingle sets are merged
   immediately.
2. Apply prefix filtering. Similar texts must share most of their sketch values, and so at least one of the rarest.
   Only those are indexed, which keeps boilerplate out of the inverted index without capping any posting list.
3. Group posting lists by their minimum component id and process each group in tiles of bounded size. Within a tile,
   the posting lists generate candidate pairs, the union sketch estimates their similarity, and exact Jaccard on the
   full sets verifies them. Texts that are already connected are not compared, and a tile emits only spanning edges.
4. Re-index large groups that do not merge, such as pages from one template, on their full shingle sets before
   comparing their blocks pairwise. This exact bound prunes every text whose own shingles already rule out a match.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.batches import (
    lengths_to_offsets,
    split_batches_by_bytes,
    distinct,
    build_list_array,
    find_run_starts,
    split_words,
)
from panelcast.llm.components import connected_components
from panelcast.llm.corpus import DOC_KEY_TYPE, select_keyed_texts, lookup
from panelcast.session import checkpoint, repartition_across_cores

# Per-text overhead added to the shingle count when sizing blocks. It also bounds the number of texts per block.
TEXT_WEIGHT = 250
# A group's blocks are compared pairwise once at most MAX_SINGLE_PASS_BLOCKS lie outside its largest component.
# Larger groups are first merged within blocks for up to MERGE_PASSES passes, with texts rehashed to blocks each pass.
MAX_SINGLE_PASS_BLOCKS = 3
MERGE_PASSES = 3
# Number of hash buckets used to prefilter texts before the shuffle join with their sketches. Bounds the broadcast size.
PREFILTER_SLOTS = 1 << 22
_SENTINEL_VALUE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MinHashConfig:
    """Texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``percent``.

    ``miss_chance`` bounds the false-negative probability for a pair at the threshold; it is far lower above it.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-7
    block_shingles: int = 500_000

    def shared_values_needed(self) -> int:
        """Return how many union sketch values matching texts share with probability at least ``1 - miss_chance``."""
        size = self.sketch_size
        threshold = self.percent / 100
        cdf = accumulate(
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size + 1)
        )
        return max(1, sum(probability <= self.miss_chance for probability in cdf))


def find_near_duplicate_groups(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Words are runs of non-whitespace characters with A-Z lowercased. A text with too few words is a single shingle.
    Returns ``doc_id``, ``n_shingles`` (distinct count), ``component_id`` (the minimum id in the group) and ``kept``
    (whether the document has that id). Shingles are compared as 64-bit hashes.

    Every input row yields an output row. A null, empty or blank text has no shingles and no matches. Rows that share
    an id count as one document with the matches of all their texts. A row with a null id matches nothing and is kept.
    Empty input yields empty output.
    """
    sketches, components = _find_components(select_keyed_texts(docs), method)
    joined = sketches.select("doc.doc_id", "n_shingles").join(
        components, col("doc_id") == col("node"), "left"
    )
    return joined.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` marks as ``kept``, with all their columns.

    Rows with the same id and text are deduplicated, keeping the first when ordered by the other columns cast to
    string. A null text is returned as an empty string.
    """
    sketches, components = _find_components(select_keyed_texts(docs), method)
    duplicate_keys = (
        sketches.join(components, col("doc.doc_id") == col("node"))
        .select("doc")
        .distinct()
    )
    keyed_docs = select_keyed_texts(
        docs, carry=[name for name in docs.columns if name != "text"]
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc").orderBy(col("carried").cast("string"))
    )
    deduped = (
        keyed_docs.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(duplicate_keys, "doc", "left_anti")
    )
    return deduped.select(
        *(
            deduped.text if name == "text" else deduped.carried[name].alias(name)
            for name in docs.columns
        )
    )


def _find_components(
    texts: DataFrame, method: MinHashConfig
) -> tuple[DataFrame, DataFrame]:
    schema = f"doc {DOC_KEY_TYPE}, n_shingles long, digest binary, sketch array<long>"
    sketches = checkpoint(
        texts.select("doc", "text").mapInArrow(
            partial(_compute_sketches, method), schema
        )
    )
    eligible = sketches.filter("doc.doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = eligible.groupBy("digest").agg(
        F.min(struct("doc", "n_shingles", "sketch")).alias("first")
    )
    distinct_sets = checkpoint(
        distinct_sets.select(
            "digest", "first.*", monotonically_increasing_id().alias("set_id")
        )
    )
    exact_matches = eligible.selectExpr("digest", "doc.doc_id AS node").join(
        distinct_sets.selectExpr("digest", "doc.doc_id AS other"), "digest"
    )

    members = _join_texts(
        checkpoint(_prefix_filter_sketches(distinct_sets, method)), texts
    )
    members = checkpoint(
        members.withColumns(
            {"component": col("doc.doc_id"), "n_leading": F.size("values")}
        )
    )
    edges = exact_matches.select("node", "other")
    for passes_left in reversed(range(MERGE_PASSES + 1)):
        if not passes_left:
            members = checkpoint(_prefix_filter_full_sets(members, method))
        assignments = checkpoint(_assign_tiles(members, method, passes_left))
        components = connected_components(
            edges.unionByName(_verified_links(assignments, members, method))
        )
        unfinished = assignments.filter("NOT finished")
        if not unfinished.count():
            break
        edges = components.toDF("node", "other")
        members = checkpoint(_get_unfinished_members(unfinished, members, components))
    return sketches, components


def _build_shingle_sets(texts: pa.Array, method: MinHashConfig) -> list[np.ndarray]:
    hashes, counts = split_words(texts).shingles(method.shingle_words)
    return [
        distinct(shingles)
        for shingles in np.split(hashes, lengths_to_offsets(counts)[1:-1])
    ]


def _compute_sketches(
    method: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        shingle_sets = _build_shingle_sets(batch["text"], method)
        sketches = [shingles[: method.sketch_size] for shingles in shingle_sets]
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "sketch": build_list_array(
                    [len(sketch) for sketch in sketches], np.concatenate(sketches)
                ),
            }
        )


def _prefix_filter_sketches(
    distinct_sets: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Return the candidate sets, with the prefix ``values`` to index them under.

    If a sketch of s values must share n of them, it shares one of its s - n + 1 rarest. Values unique to one sketch
    are the rarest of all and need no posting list, so most sets are never indexed.
    """
    min_overlap = least(
        expr(f"(n_shingles * {method.percent} + 99) div 100"),
        lit(method.shared_values_needed()),
    )
    candidates = distinct_sets.join(
        _rank_shared_values_by_rarity(
            distinct_sets.select("set_id", explode("sketch").alias("value"))
        ),
        "set_id",
    )
    return candidates.select(
        "set_id", "doc", "n_shingles", _rarest_prefix(min_overlap).alias("values")
    ).filter("size(values) > 0")


def _prefix_filter_full_sets(members: DataFrame, method: MinHashConfig) -> DataFrame:
    """Return the members that may match another, indexed under their rarest shingles across all members.

    At threshold t, the overlap must cover a fraction t of either set and 2t / (1 + t) of the smaller. So the rarest
    shingle shared by two matching sets is in the ``values`` of both, and in the first ``n_leading`` of the smaller's.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingle_sets = _build_shingle_sets(batch["text"], method)
            set_ids = np.repeat(
                batch["set_id"].to_numpy(), list(map(len, shingle_sets))
            )
            yield pa.record_batch(
                {"set_id": set_ids, "value": np.concatenate(shingle_sets)}
            )

    postings = checkpoint(
        members.select("set_id", "text").mapInArrow(
            explode_shingles, "set_id long, value long"
        )
    )
    min_overlap, min_overlap_if_smaller = (
        expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}")
        for numerator, denominator in (
            (method.percent, 100),
            (2 * method.percent, 100 + method.percent),
        )
    )
    candidates = members.join(_rank_shared_values_by_rarity(postings), "set_id")
    candidates = candidates.withColumns(
        {
            "values": _rarest_prefix(min_overlap),
            "n_leading": F.size(_rarest_prefix(min_overlap_if_smaller)),
        }
    )
    return candidates.filter("size(values) > 0").drop("shared")


def _rank_shared_values_by_rarity(postings: DataFrame) -> DataFrame:
    """For each ``set_id``, collect the values that also occur in another set, rarest first."""
    shared_postings = lookup(
        postings, postings.groupBy("value").count().filter("count > 1"), "value"
    )
    return shared_postings.groupBy("set_id").agg(
        sort_array(collect_list(struct("count", "value"))).alias("shared")
    )


def _rarest_prefix(min_overlap: Column) -> Column:
    """Return the shortest prefix of ``shared`` that intersects every subset of ``min_overlap`` shared values."""
    return F.slice(
        "shared.value",
        1,
        greatest(F.size("shared") - min_overlap + 1, lit(0)).cast("int"),
    )


def _join_texts(listed: DataFrame, texts: DataFrame) -> DataFrame:
    bucket = pmod(xxhash64("doc"), lit(PREFILTER_SLOTS)).alias("slot")
    prefiltered = texts.select("doc", "text", bucket).join(
        broadcast(listed.select(bucket).distinct()), "slot", "semi"
    )
    return (
        prefiltered.drop("slot")
        .join(listed.hint("shuffle_hash"), "doc")
        .dropDuplicates(["doc"])
    )


def _assign_tiles(
    members: DataFrame, method: MinHashConfig, passes_left: int
) -> DataFrame:
    """Return a row per text and group (``home``), with the text's ``values`` in that group and its target ``tiles``.

    A group is ``finished`` in this pass if every pair of its texts with different ``side`` values shares a tile.
    Texts with the same ``side`` need no comparison: they are already one component or, if ``side`` is null, none of
    them has one of its first ``n_leading`` values in the group.
    """
    postings = members.selectExpr(
        "doc",
        "component",
        "n_shingles",
        "n_leading",
        "posexplode(values) AS (at, value)",
    )
    has_leading_value = bool_or(col("at") < col("n_leading"))
    posting_lists = postings.groupBy("value").agg(
        F.min("component").alias("home"),
        ((F.min("component") < F.max("component")) & has_leading_value).alias(
            "is_open"
        ),
    )
    assignments = checkpoint(
        lookup(postings, posting_lists.filter("is_open").drop("is_open"), "value")
        .groupBy("home", "doc", "component", "n_shingles")
        .agg(
            collect_set("value").alias("values"),
            when(has_leading_value, col("component")).alias("side"),
        )
    )
    weight = least(col("n_shingles") + TEXT_WEIGHT, lit(method.block_shingles))
    side_loads = assignments.groupBy("home", "side").agg(F.sum(weight).alias("load"))
    group_stats = side_loads.groupBy("home").agg(
        F.sum("load").alias("total"), F.max(struct("load", "side")).alias("largest")
    )

    # The largest side fills the last blocks, which need not be compared with each other.
    block_size = method.block_shingles
    salted_hash = xxhash64("doc", lit(passes_left))
    n_other_blocks = ceil((col("total") - col("largest.load")) / block_size)
    n_largest_blocks = ceil(col("largest.load") / block_size)
    in_largest_side = col("side").eqNullSafe(col("largest.side"))
    block = when(
        in_largest_side, n_other_blocks + pmod(salted_hash, n_largest_blocks)
    ).otherwise(pmod(salted_hash, n_other_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_largest_side, n_other_blocks).otherwise(
            n_other_blocks + n_largest_blocks
        )
        - 1,
    )
    pairwise_tiles = transform(
        paired_blocks, lambda paired_block: sort_array(array(block, paired_block))
    )
    single_block_tile = array(array(pmod(salted_hash, ceil(col("total") / block_size))))
    finished = (n_other_blocks <= MAX_SINGLE_PASS_BLOCKS) | lit(passes_left == 0)
    tiles = when(finished & (col("total") > block_size), pairwise_tiles).otherwise(
        single_block_tile
    )
    return lookup(assignments, group_stats, "home").select(
        *assignments.columns, tiles.alias("tiles"), finished.alias("finished")
    )


def _verified_links(
    seats: DataFrame, members: DataFrame, method: MinHashConfig
) -> DataFrame:
    def find_edges(rows: pa.Table) -> pa.Table:
        return _find_tile_edges(rows, method)

    tiles = seats.join(members.select("doc", "text"), "doc")
    tiles = tiles.select(
        "home", explode("tiles").alias("tile"), "component", "values", "text"
    )
    return (
        repartition_across_cores(tiles, "home", "tile")
        .groupBy("home", "tile")
        .applyInArrow(find_edges, "node long, other long")
    )


def _get_unfinished_members(
    seats: DataFrame, members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of unfinished groups, with only those groups' values and with updated component ids."""
    remaining_values = seats.groupBy("doc").agg(
        flatten(collect_list("values")).alias("values")
    )
    unfinished = members.drop("values", "component").join(remaining_values, "doc")
    unfinished = unfinished.join(
        components, col("doc.doc_id") == col("node"), "left"
    ).drop("node")
    return unfinished.withColumn("component", coalesce("component", "doc.doc_id"))


class _Tile:
    """The shingle sets of one tile's texts, with hashes remapped to dense ids that preserve their order."""

    def __init__(self, texts: pa.Array, method: MinHashConfig):
        shingle_sets = _build_shingle_sets(texts, method)
        self.method = method
        self.needed = method.shared_values_needed()
        self.sizes = np.array(list(map(len, shingle_sets)))
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        offsets = lengths_to_offsets(self.sizes)
        self.sets = np.split(shingle_ids, offsets[1:-1])
        self.marks = np.zeros(len(doc_freqs), bool)
        self.shareable = np.add.reduceat(doc_freqs[shingle_ids] > 1, offsets[:-1])
        self.sketches = np.full(
            (len(shingle_sets), method.sketch_size), _SENTINEL_VALUE, np.int32
        )
        for sketch, shingles in zip(self.sketches, self.sets):
            sketch[: len(shingles)] = shingles[: method.sketch_size]

    def linked(self, text: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to the text at index ``text`` meets the threshold."""
        candidates = self._reaching(
            text,
            candidates,
            np.minimum(self.shareable[text], self.shareable[candidates]),
        )
        candidates = candidates[self._estimated_similar(text, candidates)]
        if not len(candidates):
            return candidates
        self.marks[self.sets[text]] = True
        hits = self.marks[
            np.concatenate([self.sets[candidate] for candidate in candidates])
        ]
        self.marks[self.sets[text]] = False
        return self._reaching(
            text,
            candidates,
            np.add.reduceat(hits, lengths_to_offsets(self.sizes[candidates])[:-1]),
        )

    def _reaching(
        self, text: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return candidates[
            100 * overlap
            >= self.method.percent
            * (self.sizes[text] + self.sizes[candidates] - overlap)
        ]

    def _estimated_similar(self, text: int, candidates: np.ndarray) -> np.ndarray:
        """Flag likely matches by counting shared values in the union sketch, the bottom k of both sketches merged."""
        candidate_sketches = self.sketches[candidates]
        merged = np.sort(
            np.hstack(
                (
                    candidate_sketches,
                    np.broadcast_to(self.sketches[text], candidate_sketches.shape),
                )
            )
        )
        is_duplicate = merged[:, 1:] == merged[:, :-1]
        in_union_sketch = (
            np.cumsum(~is_duplicate, axis=1) < self.method.sketch_size
        ) & (merged[:, 1:] != _SENTINEL_VALUE)
        n_shared = (is_duplicate & in_union_sketch).sum(axis=1)
        return (n_shared >= self.needed) | (
            100 * n_shared >= self.method.percent * self.sizes[text]
        )


def _find_tile_edges(rows: pa.Table, method: MinHashConfig) -> pa.Table:
    tile = _Tile(rows["text"], method)
    prefixes = rows["values"].combine_chunks()
    values = prefixes.flatten().to_numpy()
    row_indices = prefixes.value_parent_indices().to_numpy()
    order = np.argsort(values)
    starts = find_run_starts(values[order])
    inverted_index = dict(
        zip(values[order[starts]].tolist(), np.split(row_indices[order], starts[1:]))
    )
    old_labels = rows["component"].to_numpy()
    labels = old_labels.copy()
    for row, prefix in enumerate(prefixes.to_pylist()):
        unconnected = row + np.flatnonzero(labels[row:] != labels[row])
        if len(unconnected):
            is_candidate = np.zeros(len(labels), bool)
            is_candidate[
                np.concatenate([inverted_index[value] for value in prefix])
            ] = True
            matched_labels = labels[
                np.append(tile.linked(row, unconnected[is_candidate[unconnected]]), row)
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return pa.table(
        {
            "node": old_labels[old_labels != labels],
            "other": labels[old_labels != labels],
        }
    )
