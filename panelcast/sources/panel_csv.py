"""Read and write CSV datasets in the panel file layout: a header, then ``date``, ``country`` and the four measures."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
)
from pyspark.sql.types import StringType, StructField, StructType

from panelcast.functions.cleaning import series_key
from panelcast.functions.csv_text import parse_strict_date, parse_number
from panelcast.schema import MEASURES, MEASURES_DDL, PANEL_DDL
from panelcast.session import create_empty_df, get_parallelism
from panelcast.sources.panel_files import (
    FILE_COLUMNS,
    line_reject_reason,
    parse_split_files,
    clear_valid_line_text,
)
from panelcast.sources.split_files import SplitFiles
from panelcast.sources.store import StoredTable, replace_by_key
from panelcast.sources.tables import OnMissing

FILE_DDL = f"date date, country string, {MEASURES_DDL}"
LINE_ORDER = ("written_at", "file_name", "line_no")

# Names round-trip exactly, including leading and trailing whitespace, quotes and line breaks.
# Multiline CSV is not splittable, so cap the number of records per file instead.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "2000000",
}

# Corrupt record column, where Spark puts lines whose field count differs from the header's.
_MALFORMED_REASON = "misshapen_line"
_VALIDATED_LINES_DDL = f"{PANEL_DDL}, written_at timestamp, file_name string, line_no bigint, reason string, line_text string"
_INFINITIES = ("Infinity", "-Infinity", "inf", "-inf")


def csv_table(
    spark: SparkSession, path: str, schema: StructType | str = FILE_DDL, **kwargs
) -> StoredTable:
    """Return a stored table backed by CSV files with a header."""
    return StoredTable(spark, path, schema, format="csv", options=CSV_OPTIONS, **kwargs)


def scan_panel_csv(
    spark: SparkSession, pattern: str, on_missing: OnMissing = "error"
) -> DataFrame:
    """Read CSV files of any size in parallel splits, returning each line with its ``LINE_ORDER`` columns.

    Columns are resolved by name from each file's header, without schema inference. Infinities, as written by Spark
    and pandas, are treated as missing. Invalid lines have a ``reason`` and keep their ``line_text``.
    """
    lines = parse_split_files(
        SplitFiles(spark, pattern, on_missing=on_missing), missing=_INFINITIES
    )
    return _format_validated_lines(
        lines.where("line_text != ''"), series_key("country")
    )


def read_validated_lines(table: StoredTable, names_are_keys: bool) -> DataFrame:
    """Read a stored CSV table and validate it as in :func:`scan_panel_csv`, since other tools may have edited it.

    Records may span lines, so ``line_no`` increases monotonically within a file but is not an actual line number.
    """
    if not table.exists():
        return create_empty_df(table.spark, _VALIDATED_LINES_DDL)
    schema = StructType(
        [StructField(name, StringType()) for name in (*FILE_COLUMNS, _MALFORMED_REASON)]
    )
    for name in table.partition_by:
        schema.add(name, "integer")
    # An empty key is valid and is written in quotes. This nullValue lets the reader distinguish it from a missing name.
    options = {
        **table.options,
        "columnNameOfCorruptRecord": _MALFORMED_REASON,
        "nullValue": "\0",
    }
    order_cols = (
        col("_metadata.file_modification_time"),
        col("_metadata.file_name"),
        monotonically_increasing_id(),
    )
    raw_table = replace(table, schema=schema, options=options)
    line_text = coalesce(
        _MALFORMED_REASON,
        concat_ws(",", *(coalesce(name, lit("")) for name in FILE_COLUMNS)),
    )
    lines = (
        raw_table.read(
            lambda update: update.withColumns(dict(zip(LINE_ORDER, order_cols)))
        )
        .replace(list(_INFINITIES), "NaN", list(MEASURES))
        .withColumn("obs_date", parse_strict_date("date"))
        .withColumns(
            {
                "reason": line_reject_reason(
                    isnotnull(_MALFORMED_REASON), isnull("country")
                ),
                "line_text": line_text,
            }
        )
        .withColumns({name: parse_number(name) for name in MEASURES})
    )
    return _format_validated_lines(
        lines, col("country") if names_are_keys else series_key("country")
    )


def _format_validated_lines(lines: DataFrame, key: Column) -> DataFrame:
    columns = (
        key.alias("series_key"),
        "obs_date",
        *MEASURES,
        *LINE_ORDER,
        "reason",
        "line_text",
    )
    return clear_valid_line_text(lines).select(*columns)


def to_file_layout(df: DataFrame, name: str = "series_key") -> DataFrame:
    """Project panel rows onto the file schema, using the column given by ``name`` as ``country``."""
    return df.selectExpr("obs_date AS date", f"{name} AS country", *MEASURES)


class SeriesCsv:
    """CSV storage for many series, with lookups and upserts by series key.

    One file per series would create millions of small files, and keys are not safe file names. Series are instead
    hash-partitioned into buckets and sorted by key and date, so a lookup reads only one bucket.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = csv_table(
            spark,
            path,
            f"{FILE_DDL}, buckets int, bucket int",
            merge=replace_by_key("country"),
            partition_by=("buckets", "bucket"),
        )

    def overwrite(self, panel: DataFrame) -> None:
        """Overwrite the table with the given series."""
        self.table.overwrite(self._bucketed(panel))

    def replace_series(self, panel: DataFrame) -> None:
        """Upsert the given series, replacing each in full and leaving the others unchanged."""
        self.table.update(self._bucketed(panel))

    def read(self, series_key: str | None = None) -> DataFrame:
        """Return the panel rows for one series, or for all series if no key is given."""
        df = self.table.read().fillna({"country": ""})
        if series_key is not None:
            key = lit(series_key)
            df = df.where(
                (col("bucket") == pmod(F.hash(key), "buckets"))
                & (col("country") == key)
            )
        return df.selectExpr("country AS series_key", "date AS obs_date", *MEASURES)

    @staticmethod
    def _bucketed(panel: DataFrame) -> DataFrame:
        num_buckets = get_parallelism(panel.sparkSession)
        return (
            to_file_layout(panel)
            .repartition(num_buckets, "country")
            .selectExpr(
                "*",
                f"{num_buckets} AS buckets",
                f"pmod(hash(country), {num_buckets}) AS bucket",
            )
            .sortWithinPartitions("buckets", "bucket", "country", "date")
        )
