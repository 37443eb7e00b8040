"""Corpus table schemas and DataFrame helpers shared by all text operators."""

import string
from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    translate,
    xxhash64,
)

from panelcast.functions.barrier import with_pushdown_barrier
from panelcast.session import broadcast_if_small, get_parallelism
from panelcast.sources.tables import check_input_exists

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
DOC_KEY_TYPE = "struct<doc_id long, variant long>"
WHITESPACE = " \t\n\v\f\r"

# Target bytes per task for stages whose cost scales with text length.
TASK_BYTES = 32 << 20
# Per-row overhead added to the text size, so that batches of empty texts are bounded too.
ROW_BYTES = 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``CORPUS_TABLES`` from ``data_dir``."""
    path = f"{data_dir}/{name}.parquet"
    check_input_exists(spark, path)
    return spark.read.schema(CORPUS_TABLES[name]).parquet(path)


def select_texts(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``. Columns in ``carry`` are passed through in the ``carried`` struct."""
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in carry]
    passthrough_cols = [struct(*quoted_names).alias("carried")] if carry else []
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        *passthrough_cols,
    )


def select_keyed_texts(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Like :func:`select_texts`, but add ``doc``, a join key that handles null ids and ids with multiple texts."""
    return select_texts(docs, carry).withColumn(
        "doc", struct("doc_id", xxhash64("text")).cast(DOC_KEY_TYPE)
    )


def exclude_doc_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` appears in ``excluded_docs``, using a null-safe anti join."""
    ids = broadcast_if_small(
        excluded_docs.select(col("doc_id").alias("doc_id")).distinct()
    )
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")


def compute_corpus_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, including per-row overhead, for choosing a partition count."""
    return texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0


def choose_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the number of tasks to use for ``n_bytes`` of text."""
    return max(get_parallelism(spark), n_bytes // TASK_BYTES)


def broadcast_factory(spark: SparkSession, factory: Callable) -> Callable:
    """Broadcast a factory function and its closure. Each worker calls it once and caches the result across tasks.

    It is serialized with cloudpickle, like task code. A plain broadcast of this package's classes would require the
    package to be installed on the executors.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create():
        if "result" not in broadcast.value:
            broadcast.value["result"] = cloudpickle.loads(broadcast.value["build"])()
        return broadcast.value["result"]

    return get_or_create


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to ``lookup_df``, which has one row per key.

    Spark splits skewed join partitions only if both sides come directly from a shuffle, which is not the case after
    an aggregation on the join key. The generator barrier forces ``lookup_df`` to be reshuffled, so the skew join
    optimization applies.
    """
    return df.join(
        lookup_df.select(with_pushdown_barrier(*lookup_df.columns)), key, how
    )
