"""Run streaming jobs with exactly-once writes to stored tables.

Arbitrarily late rows must be processed, so no watermark could ever expire streaming state. The queries are therefore
stateless. Each micro-batch is reduced to its own changes and written to stored tables with the batch number as the
version. After a restart Spark replays the unfinished batch, and tables that have already committed it skip it.
"""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.sources.store import StoredTable
from panelcast.sources.tables import stream_table


class StreamJob(Protocol):
    """A job that processes micro-batches of the input table ``source`` and writes to its own ``folder``."""

    source: str
    folder: str

    def update(self, batch: DataFrame, version: int) -> None:
        """Apply a micro-batch. Batches are numbered from 1 and may be replayed after a restart."""

    def read(self) -> DataFrame:
        """Return the job's current result."""


def start(
    job: StreamJob, stream: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a job on a stream. Trigger every ``interval`` if given; otherwise process the available input and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: job.update(batch, batch_id + 1)
        )
        .option("checkpointLocation", f"{job.folder}/progress")
        .trigger(**trigger)
        .start()
    )


def process_new_files(job: StreamJob, spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a job on the files that have arrived since its last run, and return its result."""
    start(job, stream_table(spark, data_dir, job.source)).awaitTermination()
    return job.read()


def filter_new_rows(batch: DataFrame, table: StoredTable, id_column: str) -> DataFrame:
    """Deduplicate the batch and return the rows whose ``id_column`` value is not yet in the table.

    The table is clustered by a date that duplicates share, so the lookup only needs to scan the batch's dates.
    """
    distinct_df = batch.distinct()
    return (
        distinct_df.join(table.read_around(batch), id_column, "anti")
        if table.exists()
        else distinct_df
    )
