"""Small test corpora. All texts in this module are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "words",
        "lines",
        "kept",
        "score",
        "carried",
        "start",
        "shard",
        "pool",
        "held_out",
        "copy",
        "values",
    ),
    *(
        "component",
        "node",
        "dropped",
        "trusted",
        "n_words",
        "spans",
        "meets",
        "bucket",
        "odd.name`",
    ),
)


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate multi-line text of random pseudo-words, a few of which occur frequently."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "té", "ra", "vo", "di", "pe", "zu", "ßa"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "One",
    "one\n",
    "ÉTÉ été İstanbul K ΣΟΦΟΣ é ́x 漢字😀 no break here\x85too\x1c",
    "nul\x00byte \x00\x00\x00\x00\x00\x00\x00\x00\x00 nul\x00",
    "it's  two spaces,\ttab\r\nwe'll 12345 <|endoftext|>x <|startoftext|> <|ENDOFTEXT|> end.  ",
    "again " * 400,
    "x" * 40_000,
    generate_text(1, 30_000),
]
EDGE_CASE_ROWS = [(doc_id - 3, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
# The edge-case rows plus a duplicate row, one ID with two different texts, and rows with a null ID.
DIRTY_ROWS = [
    *EDGE_CASE_ROWS,
    *[(50, generate_text(2, 60))] * 2,
    (51, generate_text(3, 60)),
    (51, generate_text(4, 60)),
    (None, generate_text(5, 60)),
    (None, None),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], id_column: str = "doc_id"
) -> DataFrame:
    """Create a multi-partition DataFrame of (ID, text) rows, with extra columns to expose name collisions."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(
    data_dir: Path,
    documents: Iterable[Sequence],
    labels: Iterable = (),
    benchmark: Iterable = (),
) -> str:
    """Write the corpus tables to `data_dir` as Parquet and return its path."""
    tables = {
        "documents": (documents, {"doc_id": pa.int64(), "text": pa.string()}),
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (benchmark, {"item_id": pa.int64(), "text": pa.string()}),
    }
    for name, (rows, column_types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_stored_rows(
    data_dir: str, table_name: str = "documents", n_columns: int = 2
) -> list[tuple]:
    """Read the first `n_columns` columns of a Parquet table as tuples."""
    return [
        tuple(row.values())[:n_columns]
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]
