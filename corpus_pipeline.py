"""Pipeline from raw documents to packed training sequences: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage reads the full output of the previous stage. All stages except the last preserve their input columns,
regardless of column names. Nulls in columns other than ``doc_id`` and ``text`` pass through, long texts are not
truncated, and empty input produces empty output.
"""

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from panelcast import __version__
from panelcast.llm.corpus import read_corpus_table, exclude_doc_ids
from panelcast.llm.decontamination import find_contamination
from panelcast.llm.jobs import (
    END_ID,
    PACKING_TOKENIZER,
    read_documents,
    read_trusted_ids,
    with_ids_crc32,
)
from panelcast.llm.line_dedup import drop_common_lines
from panelcast.llm.near_duplicates import drop_near_duplicates
from panelcast.llm.packing import pack_documents
from panelcast.llm.quality import fit_likelihood_ratios, evaluate_quality
from panelcast.session import build_session, resolve_output_folder
from panelcast.sources.provenance import Provenance
from panelcast.sources.store import StoredTable
from panelcast.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null and empty texts fail; duplicate rows get the same result."""
    ratios = fit_likelihood_ratios(docs, read_trusted_ids(spark, sf_dir))
    return (
        evaluate_quality(docs, ratios, carry=docs.columns)
        .filter("kept")
        .select("carried.*")
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and update ``n_chars``. Rows left empty are retained."""
    cleaned_df = drop_common_lines(
        docs, carry=[name for name in docs.columns if name != "text"]
    )
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("long")}
    return cleaned_df.select(
        *(
            updated_cols.get(name, col("carried")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping one row per cluster (the lowest id)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Rows with the same id, including null, are dropped together."""
    return exclude_doc_ids(
        docs, find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning one row per chunk with its position and token ids."""
    return with_ids_crc32(pack_documents(docs, PACKING_TOKENIZER, END_ID))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]
# Stage dependencies other than the input documents and the stage's own source code.
STAGE_EXTRA_INPUTS = {"quality_rules": ["labels"], "decontamination": ["benchmark"]}
STAGE_SETTINGS = {"packing": {"tokenizer": PACKING_TOKENIZER, "end_id": END_ID}}


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage is materialised as a Parquet table named after it. When ``out_dir`` holds a previous run, a stage is
    skipped if it completed with the same input files and definition. Otherwise it and all downstream stages are rerun.
    """
    output_root = resolve_output_folder(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    input_paths = [table_path(sf_dir, "documents")]
    for name, stage in STAGES:
        table = StoredTable(spark, f"{output_root}/{name}", schema=None)
        input_paths += [
            table_path(sf_dir, table_name)
            for table_name in STAGE_EXTRA_INPUTS.get(name, ())
        ]
        settings = {
            "version": __version__,
            "definition": _get_stage_source(stage),
            **STAGE_SETTINGS.get(name, {}),
        }
        provenance = Provenance(
            spark, f"{output_root}/provenance/{name}", input_paths, [table], settings
        )
        if not provenance.is_current():
            table.overwrite(stage(spark, docs, sf_dir))
            provenance.record()
        docs, input_paths = table.read(), table.folders()
    return docs


def _get_stage_source(stage: Callable) -> str:
    try:
        return inspect.getsource(stage)
    except (OSError, TypeError):
        return repr(stage)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out_dir", help="where to write the stages")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.out_dir)


if __name__ == "__main__":
    main()
