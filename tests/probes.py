"""Test helpers for collecting scan metrics, injecting write failures and decoding PNG output."""

import re
import struct
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pytest

from panelcast.sources.store import StoredTable


def count_scanned_rows(spark, path, action) -> int:
    """Run ``action`` and return the number of rows output by Parquet scans under ``path``, per Spark's SQL metrics."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    listener_bus.waitUntilEmpty()
    previous_execution_id = status_store.executionsList().last().executionId()
    action()
    listener_bus.waitUntilEmpty()
    counts = {}
    for execution_id in range(
        previous_execution_id + 1,
        status_store.executionsList().last().executionId() + 1,
    ):
        metrics = dict(
            re.findall(
                r"^(\d+) -> ([\d,]+)$",
                status_store.executionMetrics(execution_id).mkString("\n"),
                re.MULTILINE,
            )
        )
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet") and str(path) in node.desc():
                metric_id = re.search(
                    r"number of output rows,(\d+)", node.metrics().toString()
                )[1]
                counts[execution_id, metric_id] = int(
                    metrics.get(metric_id, "0").replace(",", "")
                )
    return sum(counts.values())


@contextmanager
def stopped_before_writing(table_name: str) -> Iterator[None]:
    """Inject a failure just before ``table_name`` is written, and assert that the enclosed job raises it."""
    original_write = StoredTable._write

    def write_or_fail(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise OSError("stopped by the test")
        original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "_write", write_or_fail)
        yield


def read_png(image: bytes) -> tuple[str, np.ndarray]:
    """Verify a PNG's chunk checksums and return its embedded title and pixels."""
    data = image.removeprefix(b"\x89PNG\r\n\x1a\n")
    chunks = {}
    while data:
        end = 8 + int.from_bytes(data[:4])
        assert zlib.crc32(data[4:end]) == int.from_bytes(data[end : end + 4])
        chunks[data[4:8]], data = data[8:end], data[end + 4 :]
    width, height = struct.unpack(">II", chunks[b"IHDR"][:8])
    pixels = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
    return chunks[b"iTXt"].decode(), pixels.reshape(height, width + 1)
