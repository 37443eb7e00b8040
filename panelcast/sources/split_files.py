"""Read text files of any size as numbered lines, with each file split across many tasks.

Spark divides a large file into splits but does not expose their starting line numbers. A first pass therefore collects
each split's line count and first line. Cumulative sums over this small table give each split's starting line number,
and a second pass joins these and the file headers onto the lines. Files are never copied or loaded whole into memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, min_by

from panelcast.session import (
    broadcast_if_small,
    checkpoint,
    create_empty_df,
    pin_input_splits,
)
from panelcast.sources.files import FILE_ID, resolve_file_pattern, resolve_file_metadata
from panelcast.sources.tables import OnMissing, check_input_exists

_SCAN_COLUMNS = {
    "path string": "_metadata.file_path",
    "modified timestamp": "_metadata.file_modification_time",
    "split_start bigint": "_metadata.file_block_start",
    "row_id bigint": "monotonically_increasing_id()",
    "line_text string": r"if(endswith(value, '\r'), left(value, length(value) - 1), value)",
}
_IN_FILE_ORDER = (
    "OVER (PARTITION BY path ORDER BY split_start ROWS UNBOUNDED PRECEDING)"
)


class SplitFiles:
    """Line reader for the files matching a path or glob pattern, or the files in a directory with a given extension.

    ``files`` lists each file's ``file_id``, actual ``file_name``, ``written_at`` time and ``header`` (its first line).
    Lines may end in LF or CRLF, a byte order mark is dropped, and invalid UTF-8 bytes become U+FFFD. Spark skips
    zero-byte files. The files must not change until their lines have been read.
    """

    def __init__(
        self,
        spark: SparkSession,
        pattern: str,
        extension: str = ".csv",
        on_missing: OnMissing = "error",
    ):
        pattern = resolve_file_pattern(spark, pattern, extension)
        self._scan = create_empty_df(spark, ", ".join(_SCAN_COLUMNS))
        if check_input_exists(spark, pattern, on_missing):
            scan = spark.read.text(pattern, lineSep="\n").selectExpr(
                *_SCAN_COLUMNS.values()
            )
            self._scan = pin_input_splits(scan.toDF(*self._scan.columns))
        # Including collect_set makes Spark use hash-based aggregation. It would otherwise sort all the lines.
        splits = self._scan.groupBy("path", "split_start").agg(
            collect_set("modified")[0].alias("modified"),
            count("*").alias("n_lines"),
            F.min("row_id").alias("first_id"),
            min_by("line_text", "row_id").alias("opening"),
        )
        self._splits = checkpoint(
            splits.selectExpr(
                "path",
                "modified",
                "split_start",
                f"sum(n_lines) {_IN_FILE_ORDER} - n_lines + 1 - first_id AS id_to_line_no",
                "if(split_start = 0, make_valid_utf8(opening), NULL) AS header",
            )
        )
        first_splits = self._splits.filter("split_start = 0")
        self.files = resolve_file_metadata(
            first_splits.select("path", "modified", "header"), pattern
        )

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Return each line of the given ``files``, with its file's columns, a 1-based ``line_no`` and its ``line_text``.

        If there are too many splits to broadcast, a shuffle join is used, with at most one split's lines per join key.
        """
        splits = self._splits.selectExpr(FILE_ID, "split_start", "id_to_line_no").join(
            files, "file_id"
        )
        lines = self._scan.selectExpr("*", FILE_ID).join(
            broadcast_if_small(splits), ["file_id", "split_start"]
        )
        line_text_expr = "make_valid_utf8(line_text) AS line_text"
        return lines.selectExpr(
            *files.columns, "row_id + id_to_line_no AS line_no", line_text_expr
        )
