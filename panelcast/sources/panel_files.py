"""Parse landed panel CSV files into typed rows. Each input row holds the full text of one version of a file."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    bitmap_bucket_number,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from panelcast.functions.barrier import with_pushdown_barrier
from panelcast.functions.cleaning import series_key
from panelcast.functions.csv_text import (
    is_number_or_missing,
    find_header_index,
    quote,
    split_fields,
    parse_strict_date,
    parse_number,
    unquote,
)
from panelcast.operators.latest import get_latest_records
from panelcast.operators.panel import PANEL_KEY
from panelcast.schema import MEASURES, PANEL_DDL
from panelcast.session import broadcast_if_small, repartition_if_few_splits
from panelcast.sources.split_files import SplitFiles

FILE_SUFFIX = "_timeseries.csv"
FILE_COLUMNS = ("date", "country", *MEASURES)
WRITE_ORDER = ("written_at", "file_id")

GOOD_ROWS_DDL = f"file_id bigint, line_no int, file_name string, {PANEL_DDL}"
REJECTS_DDL = "file_id bigint, line_no int, reason string, line_text string"


def get_latest_writes(files: DataFrame) -> DataFrame:
    """Return the latest version of each file name, even if it is empty."""
    return repartition_if_few_splits(
        get_latest_records(files, ["file_name"], WRITE_ORDER), files
    )


def line_reject_reason(is_malformed: Column, is_country_missing: Column) -> Column:
    """Return a line's first validation error, or null. Expects a parsed ``obs_date`` and measures as raw strings."""
    return (
        when(is_malformed, "field_count")
        .when(isnull("obs_date"), "bad_date")
        .when(is_country_missing, "no_country")
        .when(~reduce(and_, map(is_number_or_missing, MEASURES)), "bad_number")
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse files into one row per non-empty line after the header, keeping each file's other columns.

    Columns are resolved by name from each file's header. ``reason`` is null for a valid line, otherwise the first of
    ``field_count``, ``bad_date``, ``no_country`` and ``bad_number`` to apply. Empty, NaN and absent measures are null.
    """
    passthrough_cols = [name for name in files.columns if name != "csv_text"]
    with_positions = _add_header_positions(
        files.selectExpr(*passthrough_cols, r"split(csv_text, r'\r?\n') AS lines"),
        "lines[0]",
    )
    lines = with_positions.selectExpr(
        "* EXCEPT (lines)", "posexplode_outer(lines) AS (line_index, line_text)"
    )
    return _parse_fields(
        lines.filter("line_index > 0 AND line_text != ''").selectExpr(
            "*", "line_index + 1 AS line_no"
        ),
        passthrough_cols,
    )


def parse_split_files(
    source: SplitFiles, files: DataFrame | None = None, missing: Sequence[str] = ()
) -> DataFrame:
    """Parse all or a subset of the files on disk like :func:`parse_lines`, but keep empty lines.

    ``missing`` lists additional strings to treat as a missing measure.
    """
    files = source.files if files is None else files
    lines = source.lines_of(
        _add_header_positions(files, "header").drop("header")
    ).filter("line_no > 1")
    return _parse_fields(lines, files.drop("header").columns, missing)


def clear_valid_line_text(lines: DataFrame) -> DataFrame:
    """Set ``line_text`` to null on valid lines, so raw text is only stored for rejected ones."""
    return lines.withColumn("line_text", when(isnotnull("reason"), col("line_text")))


def _add_header_positions(files: DataFrame, header: str) -> DataFrame:
    positions = [
        find_header_index("names", name).alias(f"{name}_at") for name in FILE_COLUMNS
    ]
    with_names = files.withColumn("names", split_fields(header))
    return with_names.select(
        *files.columns, array_size("names").alias("width"), *positions
    )


def _parse_fields(
    lines: DataFrame, passthrough_cols: Sequence[str], missing: Sequence[str] = ()
) -> DataFrame:
    raw_fields = (
        lines.withColumn("fields", split_fields("line_text"))
        .withColumns(
            {name: unquote(f"get(fields, {name}_at)") for name in FILE_COLUMNS}
        )
        .withColumn("obs_date", parse_strict_date("date"))
    )
    if missing:
        raw_fields = raw_fields.replace(list(missing), "NaN", list(MEASURES))
    reason = line_reject_reason(
        expr("(array_size(fields) = width) IS NOT TRUE"),
        expr("coalesce(country, '') = ''"),
    )
    measures = [parse_number(name).alias(name) for name in MEASURES]
    parsed_cols = with_pushdown_barrier(
        reason.alias("reason"), "obs_date", "country", *measures
    )
    return raw_fields.select(*passthrough_cols, "line_no", "line_text", parsed_cols)


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that match the panel schema, with a ``series_key`` derived from their country."""
    return (
        lines.filter("reason IS NULL")
        .drop("reason", "line_text")
        .withColumn("series_key", series_key("country"))
    )


def to_valid_rows(lines: DataFrame) -> DataFrame:
    """Convert valid lines to panel rows that include their source file and line number."""
    return filter_valid_lines(lines).select(
        "file_id", "line_no", "file_name", "series_key", "obs_date", *MEASURES
    )


def filter_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their file ID, line number, reject reason and raw text."""
    return lines.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "line_text"
    )


def map_files_to_series(files: DataFrame) -> DataFrame:
    """Return the file versions whose name ends in ``FILE_SUFFIX``, with the ``series_key`` extracted from the name."""
    return files.filter(f"endswith(file_name, '{FILE_SUFFIX}')").selectExpr(
        "*", f"left(file_name, length(file_name) - {len(FILE_SUFFIX)}) AS series_key"
    )


def get_latest_place_files(places: DataFrame, files: DataFrame) -> DataFrame:
    """Return the latest version of each place's series file, with its ``series_key``."""
    place_files = get_latest_records(
        map_files_to_series(files), ["series_key"], WRITE_ORDER
    ).join(places, "series_key", "semi")
    return repartition_if_few_splits(place_files, files)


def find_places_without_file(places: DataFrame, files: DataFrame) -> DataFrame:
    """Return the keys of the places that have no landed series file."""
    return places.select("series_key").join(
        map_files_to_series(files).select("series_key").distinct(), "series_key", "anti"
    )


def find_unmatched_files(places: DataFrame, files: DataFrame) -> DataFrame:
    """Return the file names that do not match any place."""
    expected_names = places.select(
        concat("series_key", lit(FILE_SUFFIX)).alias("file_name")
    )
    return (
        files.select("file_name").distinct().join(expected_names, "file_name", "anti")
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the last line per series and date, with its ``line_no``. Expects valid lines from one file per series."""
    return get_latest_records(lines, PANEL_KEY, ["line_no"]).select(
        *PANEL_KEY, "line_no", *MEASURES
    )


def add_line_outcomes(lines: DataFrame, current_lines: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each parsed line of one file, given the lines kept by :func:`deduplicate_lines`.

    Joining by line number avoids skew from heavily duplicated dates. The kept line numbers are encoded as bitmaps,
    one bit per line, so the lines are shuffled only if the bitmaps are too large to broadcast.
    """
    block = bitmap_bucket_number("line_no").alias("block")
    bit_position = "bitmap_bit_position(line_no)"
    by_block = (
        current_lines.select(block, "line_no").repartition("block").groupBy("block")
    )
    bitmaps = broadcast_if_small(
        by_block.agg(expr(f"bitmap_construct_agg({bit_position}) AS kept"))
    )
    bitmap_byte = (
        f"int(conv(hex(substr(kept, int({bit_position} DIV 8) + 1, 1)), 16, 10))"
    )
    outcome = f"""CASE
        WHEN line_text = '' THEN 'empty'
        ELSE coalesce(reason, if(bit_get({bitmap_byte}, int({bit_position} % 8)) = 1, 'current', 'superseded'))
    END"""
    with_bitmaps = lines.select("*", block).join(bitmaps, "block", "left")
    value_cols = (
        when(isnull("reason"), col(name)).alias(name)
        for name in (*PANEL_KEY, *MEASURES)
    )
    keyed = with_bitmaps.withColumn("series_key", series_key("country"))
    return keyed.select("line_no", expr(outcome).alias("outcome"), *value_cols)


def build_panel_from_place_files(places: DataFrame, files: DataFrame) -> DataFrame:
    """Build the panel from each place's series file, keyed by file name rather than by the ``country`` column."""
    return deduplicate_lines(
        parse_lines(get_latest_place_files(places, files)).filter("reason IS NULL")
    ).drop("line_no")


def build_panel_from_files(files: DataFrame) -> DataFrame:
    """Apply :func:`build_panel_from_lines` to the latest version of each file."""
    return build_panel_from_lines(parse_lines(get_latest_writes(files)))


def build_panel_from_lines(lines: DataFrame) -> DataFrame:
    """Build the panel, taking each series and its ``file_id`` from the latest file that has valid rows for it.

    The last line for each date is kept. Deduplicating by date first avoids skew when a series appears in many files.
    """
    return (
        get_latest_records(
            filter_valid_lines(lines), PANEL_KEY, [*WRITE_ORDER, "line_no"]
        )
        .selectExpr(
            "*",
            "max(struct(written_at, file_id)) OVER (PARTITION BY series_key) AS newest_file",
        )
        .filter("file_id = newest_file.file_id")
        .select(*PANEL_KEY, *MEASURES, "file_id")
    )


def to_series_files(panel: DataFrame) -> DataFrame:
    """Serialize the panel to one row per series, with ``n_rows``, ``file_name`` and CSV ``content`` sorted by date.

    Fields cannot span lines, so line breaks in a key are replaced with spaces in the ``country`` column.
    """
    country = quote(r"translate(series_key, '\r\n', '  ')")
    measure_strings = [expr(f"coalesce(string({name}), '')") for name in MEASURES]
    return (
        panel.withColumn("line", concat_ws(",", "obs_date", country, *measure_strings))
        .groupBy("series_key")
        .agg(
            count("*").alias("n_rows"),
            expr("sort_array(collect_list(struct(obs_date, line))).line AS lines"),
        )
        .select(
            "series_key",
            "n_rows",
            concat("series_key", lit(FILE_SUFFIX)).alias("file_name"),
            concat_ws("\n", lit(",".join(FILE_COLUMNS)), "lines", lit("")).alias(
                "content"
            ),
        )
    )
