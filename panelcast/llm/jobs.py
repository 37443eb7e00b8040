"""Jobs that run each operator on a data directory's ``documents`` table, reporting counts and hashes instead of text."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from panelcast.llm.corpus import read_corpus_table
from panelcast.llm.decontamination import find_contamination
from panelcast.llm.infilling import apply_fill_in_middle, restore_original_text
from panelcast.llm.language_model import score_documents
from panelcast.llm.licence_templates import BASE_PHRASES
from panelcast.llm.licences import scan_licences
from panelcast.llm.line_dedup import drop_common_lines
from panelcast.llm.manifest import (
    Manifest,
    audit_rows,
    build_manifest,
    find_missing_rows,
)
from panelcast.llm.near_duplicates import MinHashConfig, find_near_duplicate_groups
from panelcast.llm.packing import pack_documents
from panelcast.llm.quality import fit_likelihood_ratios, evaluate_quality
from panelcast.llm.repeated_spans import remove_repeated_spans
from panelcast.llm.secret_scan import BASE_RULES, scan_secrets
from panelcast.llm.sentence_pieces import encode_documents
from panelcast.llm.token_counts import count_tokens
from panelcast.session import resolve_output_folder
from panelcast.sources.store import StoredTable

log = logging.getLogger(__name__)

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus's ``documents`` table."""
    return read_corpus_table(spark, data_dir, "documents")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents that are labelled high quality and not labelled toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def with_ids_crc32(chunks: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of the token ids to each packed chunk."""
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Report the position of each document chunk after packing into 2048-token sequences."""
    return with_ids_crc32(
        pack_documents(read_documents(spark, data_dir), tokenizer, END_ID)
    ).drop("ids")


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences and best score, plus the count and position range of its base phrase matches."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    scanned = scan_licences(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.template < len(BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer: str = COUNTING_TOKENIZER
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds 512 tokens."""
    return count_tokens(read_documents(spark, data_dir), tokenizer)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one seventh from training by CRC32 of ``doc_id``."""
    return score_documents(
        read_documents(spark, data_dir), crc32(col("doc_id").cast("string")) % 7 != 2
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one row per document and ``benchmark`` item it leaks. Uncontaminated documents are omitted."""
    leaks = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return leaks.withColumns(
        {"n_tiles": size("tiles"), "longest_tile": array_max("tiles.length")}
    ).drop("tiles")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and verdict, using the trusted documents as the target distribution."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality(
        docs, fit_likelihood_ratios(docs, read_trusted_ids(spark, data_dir))
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, plus counts and a hash of the ``BASE_RULES`` matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in BASE_RULES),
        sha2(
            format_spans(F.filter("spans", lambda span: span.rule < len(BASE_RULES))),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using an 85% similarity threshold on five-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), MinHashConfig(percent=85)
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier spans of 100+ bytes, with a hash of the remaining text."""
    return remove_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's lines occur in ten or more documents, with a hash of the remaining text."""
    cleaned = drop_common_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def audit_report(
    manifest: Manifest, docs: DataFrame, published_root: str | None = None
) -> DataFrame:
    """Report whether each document verifies against the manifest, with a hash of its Merkle proof."""
    proof_hash = sha2(array_join("proof.siblings", ""), 256).alias("proof_sha256")
    audited = audit_rows(manifest, docs, published_root=published_root)
    return audited.select(
        "doc_id", "leaf", "subroot", "root", proof_hash, "folded_root", "verified"
    )


def manifest_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    published_root: str | None = None,
) -> DataFrame:
    """Verify every document against the Merkle manifest in the output folder, creating it on the first run.

    If ``published_root`` is given and the stored manifest has been replaced, every document fails verification.
    """
    docs = read_documents(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir)}/manifest"
    manifest_exists = StoredTable(spark, path, schema=None).exists()
    manifest = (
        Manifest.load(spark, path)
        if manifest_exists
        else build_manifest(docs).save(path)
    )
    root = manifest.root()
    log.info("The manifest at %s has the root %s.", path, root)
    if published_root is not None and root != published_root.lower():
        log.warning("The manifest at %s is not the one that was published.", path)
    if manifest_exists and (n_missing := find_missing_rows(manifest, docs).count()):
        log.warning("%d documents of the manifest are missing.", n_missing)
    return audit_report(manifest, docs, published_root)


def infilling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle transformation, with hashes of the output and the restored text."""
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restore_original_text(), 256),
    }
    return (
        apply_fill_in_middle(read_documents(spark, data_dir))
        .withColumns(digests)
        .drop("output")
    )


def sentence_piece_report(
    spark: SparkSession, data_dir: str, tokenizer: str = SENTENCEPIECE_MODEL
) -> DataFrame:
    """Report each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    decoded = encode_documents(
        read_documents(spark, data_dir), tokenizer, decode_again=True
    )
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("text", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)
