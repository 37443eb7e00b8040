"""Merkle tree manifest of a dataset: one root digest covering every row, with a short inclusion proof per row.

Each row is a leaf, ordered by ``doc_id`` within its source. Each run of ``fan_out`` consecutive nodes is hashed into a
parent until one node, the source's subroot, remains. The subroots, ordered by source, are combined into the root in the
same way. All digests are lower-case hex SHA-256, and a parent is the digest of its concatenated children.

Spark builds the tree bottom-up and propagates paths top-down, one level at a time, so no step aggregates more than one
run, regardless of the size or number of sources. Rows are verified by recomputing the root through :class:`ParentNode`
objects, which resume from a cached hash state instead of rehashing the left siblings.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.corpus import lookup
from panelcast.operators.numbering import add_global_row_number
from panelcast.session import checkpoint, get_parallelism
from panelcast.sources import store

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Keep batches small, since each proof takes about 1 KB per tree level.
_BATCH_ROWS = 512
# Per-task LRU cache size for ancestor nodes, which adjacent blocks share.
_PARENT_CACHE_SIZE = 256
# Skew threshold: a block matched by more rows than this (due to duplicate ids) is replicated once per this many rows.
CLAIMS_PER_BLOCK = 4096
_AUDIT_DDL = """doc_id long, leaf string, subroot string, root string, proof array<struct<slot int, siblings string>>,
    folded_root string"""


class ParentNode:
    """An internal Merkle node that caches the hash state before each child's slot.

    A hex digest fills exactly one SHA-256 block, so each cached state covers all the preceding children.
    """

    def __init__(self, children: Sequence[str]):
        self._children = children
        self._states = []
        state = hashlib.sha256()
        for child in children:
            self._states.append(state.copy())
            state.update(child.encode())
        self._right_of = [
            "".join(children[slot + 1 :]).encode() for slot in range(len(children))
        ]

    def fold(self, slot: int, replacement: str) -> str:
        """Compute this node's digest with the child at ``slot`` replaced by ``replacement``."""
        state = self._states[slot].copy()
        state.update(replacement.encode())
        state.update(self._right_of[slot])
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        """Concatenate the digests of all children except the one at ``slot``, left to right."""
        return "".join(self._children[:slot] + self._children[slot + 1 :])


class Manifest(NamedTuple):
    """A Merkle tree stored as two tables.

    A block is a node two levels above the leaves, identified by the number of its first leaf.

    ``leaves`` holds each row's ``doc_id`` and ``leaf`` digest, its ``block``, its ``run`` within the block and its
    ``slot`` within the run. ``blocks`` holds each ``block`` with its ``subroot``, the ``root``, its ``runs`` of leaves,
    its direct ``children``, and its ``path`` to the root: each ancestor's children and the slot leading to the block.
    """

    leaves: DataFrame
    blocks: DataFrame

    def root(self) -> str | None:
        """Return the root digest to publish, or None for an empty dataset."""
        return next((row.root for row in self.blocks.select("root").take(1)), None)

    def save(self, path: str) -> "Manifest":
        """Save and reload the manifest. Uses one write so a failure cannot leave tables from different trees."""
        store.save(self.leaves.unionByName(self.blocks, allowMissingColumns=True), path)
        return Manifest.load(self.leaves.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load the manifest stored at ``path``."""
        nodes = store.load(spark, path)
        return cls(
            nodes.where("leaf IS NOT NULL").select(
                "doc_id", "leaf", "block", "run", "slot"
            ),
            nodes.where("root IS NOT NULL").select(
                "block", "subroot", "root", "runs", "children", "path"
            ),
        )


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Hash a row, serialising each value as ``<UTF-8 byte length>:<text>``, or as ``-`` if null."""
    values = (col(name).cast("string") for name in columns)
    fields = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in fields)), 256)


def build_manifest(
    df: DataFrame,
    columns: Sequence[str] = LEAF_COLUMNS,
    source_col: str = "source",
    fan_out: int = 16,
) -> Manifest:
    """Build a Merkle manifest over the given ``columns``. Text is read once, in full, and never shuffled.

    Every row becomes a leaf, including duplicates. Null sources and ids sort first, sources compare as UTF-8 bytes, and
    ties are broken by leaf digest. Null and empty strings hash differently. Empty input returns an empty manifest.
    """
    if fan_out < 2:
        raise ValueError("A parent must have room for at least two children.")
    digests = df.select(
        col(source_col).alias("source"), _doc_id(), leaf_digest(columns).alias("digest")
    )
    leaves = checkpoint(
        _assign_tree_positions(
            add_global_row_number(checkpoint(digests), ["source", "doc_id", "digest"])
        )
    )
    max_width, n_sources = leaves.agg(
        F.max("width"), count_if(col("position") == 0)
    ).first()
    runs, blocks, *upper_levels = _build_parent_levels(
        leaves, max_width or 1, fan_out, at_least=2
    )

    subroots = add_global_row_number(
        [blocks, *upper_levels][-1].selectExpr("tree AS source_tree", "digest"),
        ["source_tree"],
    )
    subroots = subroots.selectExpr(
        "*", "0L AS tree", "number AS position", f"{n_sources}L AS width"
    )
    *global_levels, root_node = subroots, *_build_parent_levels(
        subroots, n_sources, fan_out
    )
    empty_path = (
        "CAST(array() AS array<struct<slot int, children array<string>>>) AS path"
    )
    source_paths = _propagate_paths_down(
        root_node.selectExpr("*", "digest AS root", empty_path),
        global_levels,
        ["root"],
        fan_out,
    )

    *source_levels, source_roots = blocks, *upper_levels
    source_roots = source_roots.join(
        source_paths.selectExpr(
            "source_tree AS tree", "digest AS subroot", "root", "path"
        ),
        "tree",
    )
    runs_by_block = runs.groupBy("tree", _parent_position(fan_out)).agg(
        _collect_ordered("children").alias("runs")
    )
    blocks = _propagate_paths_down(
        source_roots, source_levels, ["subroot", "root"], fan_out
    ).join(runs_by_block, ["tree", "position"])
    return Manifest(
        leaves.selectExpr(
            "doc_id",
            "digest AS leaf",
            f"tree + position - position % {fan_out**2} AS block",
            f"int(position DIV {fan_out} % {fan_out}) AS run",
            f"int(position % {fan_out}) AS slot",
        ),
        blocks.selectExpr(
            f"tree + position * {fan_out**2} AS block",
            "subroot",
            "root",
            "runs",
            "children",
            "path",
        ),
    )


def audit_rows(
    manifest: Manifest,
    df: DataFrame,
    columns: Sequence[str] = LEAF_COLUMNS,
    published_root: str | None = None,
) -> DataFrame:
    """Verify each row against a manifest by substituting its digest at its id's leaf and recomputing the root.

    Returns ``doc_id``; the manifest's ``leaf``, ``subroot``, ``root`` and ``proof`` for that position (``slot`` and
    ``siblings`` per level, bottom-up); the ``folded_root`` recomputed from the row; and ``verified``, which is true if
    that equals the root. Each row is verified independently of changes to other rows.

    Anyone who can tamper with the rows may be able to tamper with the manifest too. Pass ``published_root``
    (case-insensitive hex) to verify against that trusted root instead.

    Returns one row per input row, including duplicates. Ids are matched null-safely. If an id occurs more than once in
    the manifest, a row uses the first position with a matching leaf digest, falling back to the id's first position. A
    row whose id is not in the manifest fails verification and has nulls in the other columns. Empty input returns an
    empty DataFrame.
    """
    join_key = struct("doc_id").alias("key")
    first_position = F.min(struct("block", "run", "slot"))
    by_id = manifest.leaves.groupBy(join_key).agg(first_position.alias("by_id"))
    by_leaf = manifest.leaves.groupBy(join_key, col("leaf").alias("claim")).agg(
        first_position.alias("by_leaf")
    )
    row_digests = df.select(_doc_id(), leaf_digest(columns).alias("claim")).select(
        "*", join_key
    )
    row_digests = lookup(
        lookup(row_digests, by_id, "key", "left"), by_leaf, ["key", "claim"], "left"
    )
    row_digests = row_digests.select(
        "doc_id", "claim", coalesce("by_leaf", "by_id").alias("place")
    )

    # Sort each block directly before its rows. Unmatched rows can go to any partition.
    combined = manifest.blocks.unionByName(
        row_digests.select("doc_id", "claim", "place.*"), allowMissingColumns=True
    )
    combined = checkpoint(
        combined.withColumn("block", coalesce("block", xxhash64("claim")))
    )
    partitioned = _salt_skewed_blocks(combined).repartitionByRange(
        get_parallelism(df.sparkSession), "block", "share"
    )
    ordered = partitioned.sortWithinPartitions("block", "share", "claim")
    schema = StructType.fromDDL(_AUDIT_DDL)
    row_type = pa.struct(to_arrow_schema(schema))

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = _verify_claims(batches)
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    trusted_root = (
        col("root") if published_root is None else lit(published_root.lower())
    )
    return ordered.mapInArrow(verify_partition, schema).withColumn(
        "verified", (col("folded_root") == trusted_root).eqNullSafe(True)
    )


def find_missing_rows(manifest: Manifest, df: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``leaf`` of manifest entries whose id is missing from ``df``."""
    present_ids = df.select(_doc_id().alias("present")).distinct()
    return manifest.leaves.join(present_ids, expr("doc_id <=> present"), "anti").select(
        "doc_id", "leaf"
    )


def _doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def _parent_position(fan_out: int) -> Column:
    return expr(f"position DIV {fan_out} AS position")


def _collect_ordered(col_name: str) -> Column:
    return sort_array(collect_list(struct("position", col_name)))[col_name]


def _assign_tree_positions(leaves: DataFrame) -> DataFrame:
    """Add each numbered leaf's ``position`` and its source's ``tree`` (first leaf number) and ``width`` (leaf count).

    The join key includes the sort partition as well as the source, so a large source does not become a hot key.
    """
    leaves = leaves.withColumn("stretch", struct("part", "source"))
    segments = leaves.groupBy("stretch").agg(
        F.min("number").alias("first"), count("*").alias("size")
    )
    source_window = "OVER (PARTITION BY stretch.source)"
    trees = segments.selectExpr(
        "stretch",
        f"min(first) {source_window} AS tree",
        f"sum(size) {source_window} AS width",
    )
    return leaves.join(trees, "stretch").selectExpr(
        "doc_id", "digest", "tree", "width", "number - tree AS position"
    )


def _build_parent_levels(
    nodes: DataFrame, max_width: int, fan_out: int, at_least: int = 0
) -> list[DataFrame]:
    """Build parent levels bottom-up until every tree is reduced to one node.

    A tree that reaches its root early passes its digest up unchanged, through nodes with empty ``children``.
    """
    levels = []
    while max_width > fan_out ** len(levels) or len(levels) < at_least:
        runs = nodes.groupBy("tree", "width", _parent_position(fan_out)).agg(
            _collect_ordered("digest").alias("children")
        )
        parents = runs.selectExpr(
            "tree",
            "position",
            f"(width + {fan_out - 1}) DIV {fan_out} AS width",
            "if(width > 1, sha2(array_join(children, ''), 256), children[0]) AS digest",
            "if(width > 1, children, array()) AS children",
        )
        levels.append(nodes := checkpoint(parents))
    return levels


def _propagate_paths_down(
    nodes: DataFrame,
    levels: Sequence[DataFrame],
    inherited_cols: Sequence[str],
    fan_out: int,
) -> DataFrame:
    """Propagate ``path`` and ``inherited_cols`` from ``nodes`` down through ``levels`` and return the lowest level."""
    for level in reversed(levels):
        parents = nodes.selectExpr(
            "tree", "position AS parent", "children AS run", "path", *inherited_cols
        )
        step = expr(
            f"array(struct(int(position % {fan_out}) AS slot, run AS children))"
        )
        joined = level.withColumn("parent", expr(f"position DIV {fan_out}")).join(
            parents, ["tree", "parent"]
        )
        nodes = joined.withColumn("path", concat(step, "path")).drop("parent", "run")
    return nodes


def _salt_skewed_blocks(combined: DataFrame) -> DataFrame:
    """Add a salt column, ``share``. A skewed block is replicated for every salt, and each of its rows gets one salt."""
    salt_counts = (
        combined.where("run IS NOT NULL")
        .groupBy("block")
        .agg(ceil(count("*") / CLAIMS_PER_BLOCK).alias("shares"))
    )
    skewed_blocks = checkpoint(salt_counts.where("shares > 1"))
    if skewed_blocks.isEmpty():
        return combined.withColumn("share", lit(0))
    # Duplicate rows differ only by physical position, which the checkpoint keeps stable across task retries.
    joined = lookup(
        combined.withColumn("lot", xxhash64(monotonically_increasing_id())),
        skewed_blocks,
        "block",
        "left",
    )
    salt = expr(
        "explode(if(claim IS NULL, sequence(0, shares - 1), array(pmod(lot, shares))))"
    )
    return joined.fillna({"shares": 1}).withColumn("share", salt).drop("lot", "shares")


def _verify_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row's proof and recomputed root from a stream in which every block is followed by its rows."""
    get_ancestor = lru_cache(_PARENT_CACHE_SIZE)(ParentNode)
    for batch in batches:
        rows = zip(
            *(batch[name].to_pylist() for name in ("doc_id", "claim", "run", "slot"))
        )
        for row_index, (doc_id, digest, run, slot) in enumerate(rows):
            if digest is None:
                block = batch.slice(row_index, 1).to_pylist()[0]
                run_nodes = [
                    ParentNode(leaves) if leaves else None for leaves in block["runs"]
                ]
                block_node = (
                    ParentNode(block["children"]) if block["children"] else None
                )
                upper_path = [
                    (step["slot"], get_ancestor(tuple(step["children"])))
                    for step in block["path"]
                    if step["children"]
                ]
            elif run is None:
                yield doc_id, None, None, None, None, None
            else:
                path = [
                    step
                    for step in ((slot, run_nodes[run]), (run, block_node))
                    if step[1]
                ] + upper_path
                for child_slot, parent in path:
                    digest = parent.fold(child_slot, digest)
                leaf = block["runs"][run][slot] if run_nodes[run] else block["subroot"]
                proof = [
                    (child_slot, parent.siblings(child_slot))
                    for child_slot, parent in path
                ]
                yield doc_id, leaf, block["subroot"], block["root"], proof, digest
