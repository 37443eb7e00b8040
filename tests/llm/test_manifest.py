"""Tests for Merkle manifests and audits. All documents and modifications in this module are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from panelcast.llm.jobs import audit_report, manifest_report
from panelcast.llm.manifest import (
    CLAIMS_PER_BLOCK,
    ParentNode,
    audit_rows,
    build_manifest,
    find_missing_rows,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, DIRTY_ROWS, write_corpus
from tests.llm.plain_merkle import ReferenceMerkleTree, leaf_of, sha256_hex

TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
INTERNAL_COLUMN_NAMES = (
    "leaf",
    "digest",
    "root",
    "tree",
    "position",
    "number",
    "part",
    "block",
    "claim",
    "key",
    "path",
)


def table(spark, docs: list[dict]):
    df = spark.createDataFrame(pa.Table.from_pylist(docs, pa.schema(TYPES)))
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *INTERNAL_COLUMN_NAMES)
        ),
    )


def make_documents_by_source(sizes: dict) -> list[dict]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        {
            "doc_id": n * 7919 % 10007 - 5000,
            "text": f"Téxt {n}",
            "lang": "en",
            "source": source,
            "n_chars": n or None,
        }
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    ("fan_out", "sizes"),
    [
        (
            16,
            {
                None: 2,
                "": 1,
                "full": 16,
                "over": 17,
                "square": 256,
                "￿": 257,
                "😀": 4097,
            },
        ),
        (
            3,
            {f"source {size}": size for size in (1, 2, 3, 4, 8, 9, 10, 26, 27, 28, 82)},
        ),
        (16, {"only": 40}),
        (16, {"lone": 1}),
    ],
)
def test_audit_matches_reference_merkle_tree(spark, fan_out, sizes):
    docs = make_documents_by_source(sizes)
    changes = [
        {},
        {"text": "forged"},
        {},
        {"lang": None},
        {},
        {"source": "elsewhere"},
        {},
    ]
    audited_docs = [doc | changes[n % len(changes)] for n, doc in enumerate(docs)]
    tree = ReferenceMerkleTree(docs, fan_out)
    manifest = build_manifest(table(spark, docs), fan_out=fan_out)
    report = audit_report(manifest, table(spark, audited_docs)).collect()
    assert manifest.root() == tree.root
    assert_same_rows(report, map(tree.report, audited_docs))
    assert {row.doc_id for row in report if row.verified} == {
        a["doc_id"] for a, b in zip(docs, audited_docs) if a == b
    }


def test_dirty_rows_have_leaves_and_independently_verifiable_proofs(spark):
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in DIRTY_ROWS]
    audited_docs = [
        *docs[1:],
        {"doc_id": 51, "text": "a third text"},
        {"doc_id": 999, "text": "a stranger"},
    ]
    manifest = build_manifest(table(spark, docs[::-1]).repartition(3), fan_out=4)
    tree = ReferenceMerkleTree(docs, 4)
    assert_same_rows(
        audit_report(manifest, table(spark, audited_docs)),
        map(tree.report, audited_docs),
    )
    assert find_missing_rows(manifest, table(spark, audited_docs)).collect() == [
        (docs[0]["doc_id"], leaf_of(docs[0]))
    ]
    for row in audit_rows(manifest, table(spark, docs)).collect():
        digest = row.leaf
        for slot, siblings in row.proof:
            digest = sha256_hex(siblings[: 64 * slot], digest, siblings[64 * slot :])
        assert row.verified and digest == tree.root


def test_stored_manifest_detects_modified_and_missing_documents(
    spark, corpus, corpus_dir, tmp_path, caplog
):
    assert manifest_report(spark, corpus_dir, f"{tmp_path}/out").filter(
        "verified"
    ).count() == len(corpus)
    modified_dir = write_corpus(tmp_path, [(corpus[0][0], "replaced"), *corpus[3:]])
    failed_rows = (
        manifest_report(spark, modified_dir, f"{tmp_path}/out")
        .filter("NOT verified")
        .collect()
    )
    assert [row.doc_id for row in failed_rows] == [
        corpus[0][0]
    ] and "2 documents of the manifest are missing" in caplog.text


def test_replaced_manifest_fails_verification_against_published_root(
    spark, tmp_path, caplog
):
    docs = make_documents_by_source({"only": 3})
    original_df = table(spark, docs)
    published_root = ReferenceMerkleTree(docs).root.upper()
    assert (
        audit_rows(
            build_manifest(original_df), original_df, published_root=published_root
        )
        .filter("verified")
        .count()
        == 3
    )
    tampered_dir = write_corpus(tmp_path, [(doc["doc_id"], "forged") for doc in docs])
    assert [
        row.verified
        for row in manifest_report(
            spark, tampered_dir, published_root=published_root
        ).collect()
    ] == [False] * 3
    assert "not the one that was published" in caplog.text


def test_audit_spreads_skewed_id_across_partitions(spark):
    docs = make_documents_by_source({"a": 300, "b": 5})
    tampered_docs = [docs[0] | {"text": f"forged {n}"} for n in range(CLAIMS_PER_BLOCK)]
    audited_docs = [
        *docs,
        *[docs[0]] * (4 * CLAIMS_PER_BLOCK),
        *tampered_docs,
        {"doc_id": 10**6},
    ]
    report_df = audit_report(
        build_manifest(table(spark, docs)), table(spark, audited_docs)
    )
    rows = report_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:-1] for row in rows) == Counter(
        map(ReferenceMerkleTree(docs).report, audited_docs)
    )
    assert max(Counter(row.task for row in rows).values()) < 2 * CLAIMS_PER_BLOCK


def test_parent_node_reuses_hash_states_without_mutating_them():
    children = [sha256_hex(str(n)) for n in range(5)]
    parent = ParentNode(children)
    for slot in (4, 0, 2, 2):
        assert parent.fold(slot, sha256_hex("other")) == sha256_hex(
            *children[:slot], sha256_hex("other"), *children[slot + 1 :]
        )
        assert parent.fold(slot, children[slot]) == sha256_hex(*children)


def test_empty_corpus_returns_no_root_and_no_rows(spark, empty_dir):
    assert build_manifest(table(spark, [])).root() is None
    assert manifest_report(spark, empty_dir).collect() == []
