"""Spark session setup and helpers for parallelism, shared storage, checkpointing and caching."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, struct
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short, similar stages, so reuse generated code and reduce planning overhead.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A table gets a broadcast hint only if its measured size, including per-row overhead, is within this threshold.
BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32
# Checkpoints retain Spark's size estimate, and joins multiply estimates. In a loop, the number of digits grows
# exponentially until planning takes hours, so estimates above this threshold are discarded.
_UNKNOWN_SIZE_BYTES = 1 << 256


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under spark-submit, which sets it."""
    builder = SparkSession.builder.appName("panelcast").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target tasks per stage: the larger of the cluster's core count and configured shuffle partitions."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def repartition_across_cores(
    rows: DataFrame, *keys: str, tasks_per_core: int = 1
) -> DataFrame:
    """Repartition across all cores, hashing by ``keys`` or using round-robin if none are given.

    Spark sizes stages by bytes, so it would create too few tasks for small inputs that expand or are costly to process.
    """
    spark = rows.sparkSession
    return rows.repartition(
        max(
            tasks_per_core * spark.sparkContext.defaultParallelism,
            get_parallelism(spark),
        ),
        *keys,
    )


def repartition_if_few_splits(
    rows: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Repartition evenly if ``source`` (``rows`` by default) has fewer input splits than there are cores.

    Intended for highly compressed text that is expensive to parse. Large tables are returned unchanged.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_splits = (rows if source is None else source).rdd.getNumPartitions()
    return rows.repartition(n_cores) if n_splits < n_cores else rows


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach and that outlives any of them: ``spark.checkpoint.dir``.

    Only a single-machine session without that setting gets a temporary folder instead.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for this run under the shared folder."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/panelcast-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    checkpointed = rows.checkpoint()
    return (
        pin_input_splits(checkpointed)
        if estimate_source_bytes(checkpointed) > _UNKNOWN_SIZE_BYTES
        else checkpointed
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint and measure the smaller side of a join, and broadcast it if it fits to avoid shuffling the other."""
    rows = checkpoint(rows)
    size_bytes = (
        rows.agg(
            F.sum(octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    return rows.hint("broadcast" if size_bytes <= BROADCAST_BYTES else "shuffle_hash")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in fields])
        .limit(0)
    )


def pin_input_splits(rows: DataFrame) -> DataFrame:
    """Plan a scan once so that all actions use the same input splits, without materializing any data.

    Spark otherwise recomputes file splits for each action from the core count, which changes when an executor is lost.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )


def estimate_source_bytes(rows: DataFrame) -> int:
    """Return the planner's total size estimate for a DataFrame's sources. Unknown sizes yield a very large value."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context for reuse across writes. Lost blocks are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently so that small jobs use idle cores, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
