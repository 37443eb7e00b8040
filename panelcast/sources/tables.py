"""Readers for the input tables: each is a ``NAME.parquet`` file or folder, read with an explicit schema."""

import logging
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from panelcast.schema import TABLES
from panelcast.session import create_empty_df, get_parallelism
from panelcast.sources import paths

log = logging.getLogger(__name__)

OnMissing = Literal["error", "empty"]

# Maximum input bytes per task in a micro-batch, which bounds the batch size when a stream processes a backlog.
BATCH_BYTES_PER_TASK = 256 * 1024 * 1024


class MissingInputError(FileNotFoundError):
    """Raised when a required input does not exist."""


def check_input_exists(
    spark: SparkSession, path: str, on_missing: OnMissing = "error"
) -> bool:
    """Return whether an input exists. A missing input raises, or only logs a warning with ``on_missing="empty"``."""
    if paths.exists(spark, path):
        return True
    if on_missing == "error":
        raise MissingInputError(f"Input not found: {path}")
    log.warning("Input not found, skipping it: %s", path)
    return False


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the schema of the named input table."""
    return create_empty_df(spark, TABLES[name])


def read_table(
    spark: SparkSession, data_dir: str, name: str, on_missing: OnMissing = "error"
) -> DataFrame:
    """Read an input table. With ``on_missing="empty"``, return an empty DataFrame if the table is missing."""
    path = table_path(data_dir, name)
    if not check_input_exists(spark, path, on_missing):
        return empty_table(spark, name)
    return spark.read.schema(TABLES[name]).parquet(path)


def add_file_row_index(df: DataFrame) -> DataFrame:
    """Add ``file_row``, each row's index within its file. ``df`` must come directly from :func:`read_table`.

    The index distinguishes exact duplicates and is deterministic across task retries.
    """
    return df.selectExpr("*", "_metadata.row_index AS file_row")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    path = table_path(data_dir, name)
    check_input_exists(spark, path)
    if paths.is_file(spark, path):
        # Spark can stream folders and glob patterns but not a single file, so match the file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    batch_bytes = BATCH_BYTES_PER_TASK * get_parallelism(spark)
    return (
        spark.readStream.schema(TABLES[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
