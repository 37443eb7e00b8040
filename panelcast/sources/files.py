"""Read raw CSV and JSON files into the input table schemas, and write one file per row.

All file names survive a round trip. Characters unsupported by file systems or Spark's readers are percent-encoded as
``%XX`` on disk. If the encoded name is too long, or the name is only an extension, it is replaced by its hash and the
original is stored in a ``.name`` sidecar file.
"""

import hashlib
import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from panelcast.session import checkpoint, create_empty_df, get_shared_folder
from panelcast.sources import paths
from panelcast.sources.store import save
from panelcast.sources.tables import OnMissing, check_input_exists

log = logging.getLogger(__name__)

# File systems limit names to 255 bytes. Leave room for Hadoop's checksum file, whose name is slightly longer.
MAX_NAME_BYTES = 240
NAME_FILE_SUFFIX = ".name"
FILE_ID = "shiftrightunsigned(xxhash64(path, modified), 1) AS file_id"

# Spark skips files that begin with a dot or an underscore, and treats characters such as brackets as glob syntax.
_UNSAFE_CHARS_RE = re.compile(r'^[._]|[\x00-\x1f\x7f%/\\:*?"<>|\[\]{}]')
_EXTENSION_RE = re.compile(r"(\.\w{1,8})?\Z")
_DIGEST_PREFIX = "%%"
_WHOLE_FILES_DDL = "path string, modified timestamp, text string"


def resolve_file_pattern(spark: SparkSession, pattern: str, extension: str) -> str:
    """Convert a folder to a glob for ``extension``, leaving other paths unchanged. Warn about skipped hidden files."""
    if paths.is_folder(spark, pattern):
        pattern = f"{pattern}/*{extension}"
    folder, separator, name = pattern.rpartition("/")
    if name.startswith(("*", "_", ".")):
        for hidden_file in paths.expand_glob(
            spark, folder + separator + re.sub(r"^\*", "[_.]*", name)
        ):
            log.warning(
                "Skipping %s: Spark cannot read a file whose name begins with a dot or an underscore.",
                hidden_file,
            )
    return pattern


def resolve_file_metadata(files: DataFrame, pattern: str) -> DataFrame:
    """Replace the ``path`` (a URL) and ``modified`` columns with ``file_id``, ``file_name`` and ``written_at``."""

    def url_decode_expr(expr: str) -> str:
        return f"coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr})"

    spark = files.sparkSession
    sidecar_glob = pattern + NAME_FILE_SUFFIX
    sidecars = (
        _read_whole_files(spark, sidecar_glob)
        if paths.exists(spark, sidecar_glob)
        else create_empty_df(spark, _WHOLE_FILES_DDL)
    )
    disk_name_expr = url_decode_expr("substring_index(path, '/', -1)")
    long_names = sidecars.selectExpr(
        f"left(path, length(path) - {len(NAME_FILE_SUFFIX)}) AS path",
        "text AS long_name",
    )
    return files.join(long_names, "path", "left").selectExpr(
        FILE_ID,
        f"coalesce(long_name, {url_decode_expr(disk_name_expr)}) AS file_name",
        "convert_timezone('UTC', CAST(modified AS timestamp_ntz)) AS written_at",
        "* EXCEPT (path, modified, long_name)",
    )


def read_panel_files(
    spark: SparkSession, pattern: str, on_missing: OnMissing = "error"
) -> DataFrame:
    """Read small CSV files from a path, folder or glob pattern into the ``panel_files`` schema, one row per file.

    For files of any size, see :class:`.split_files.SplitFiles`.
    """
    return _read_files_with_metadata(
        spark, pattern, ".csv", on_missing
    ).withColumnRenamed("text", "csv_text")


def read_responses(
    spark: SparkSession, pattern: str, on_missing: OnMissing = "error"
) -> DataFrame:
    """Read response bodies saved as ``CODE.json`` into the ``indicator_responses`` schema."""
    return _read_files_with_metadata(spark, pattern, ".json", on_missing).selectExpr(
        "file_id AS response_id",
        r"regexp_replace(file_name, r'\.json\z', '') AS indicator_code",
        "written_at AS fetched_at",
        "200 AS http_status",
        "text AS body",
    )


def write_files(files: DataFrame, path: str) -> DataFrame:
    """Write files with :func:`put_files`, then overwrite the table at ``path`` with their index."""
    return save(put_files(files, path), path)


def put_files(files: DataFrame, path: str) -> DataFrame:
    """Write each row's ``content`` to its ``file_name`` from the executors, in a new folder under ``path``.

    Returns an index with the remaining columns and each file's ``path``. Spark's writers cannot set file names, so this
    uses Arrow with the same commit protocol. Each task attempt writes to its own hidden staging folder. Once all tasks
    succeed, files from the attempts that Spark accepted are renamed into place, so failed, duplicate or late attempts
    never modify an indexed file. Staging folders are always cleaned up, and on failure so are the output files.
    """
    folder = paths.qualify_path(
        files.sparkSession, f"{path}/files-{uuid.uuid4().hex[:8]}"
    )
    uri = _resolve_shared_uri(files.sparkSession, folder)
    metadata = files.drop("file_name", "content")
    file_system, root = FileSystem.from_uri(uri)
    cleanup_dirs = [_get_staging_dir(root), root]
    for directory in cleanup_dirs:
        file_system.create_dir(directory)
    try:
        schema = metadata.withColumns({"attempt": lit(""), "on_disk": lit("")}).schema
        staged_files = checkpoint(
            files.mapInArrow(partial(_write_attempt, uri), schema)
        )
        staged_files.select("attempt", "on_disk").mapInArrow(
            partial(_commit_files, uri), "on_disk string"
        ).count()
        cleanup_dirs.remove(root)
    finally:
        for directory in cleanup_dirs:
            with suppress(OSError):
                file_system.delete_dir(directory)
    return staged_files.select(
        *metadata.columns, concat(lit(f"{folder}/"), "on_disk").alias("path")
    )


def _get_staging_dir(root: str) -> str:
    parent, _, name = root.rpartition("/")
    return f"{parent}/_attempts-{name}"


def _write_attempt(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    attempt_dir = f"{_get_staging_dir(root)}/{uuid.uuid4().hex}"
    file_system.create_dir(attempt_dir)

    def write_file(disk_name: str, content: bytes | pa.Buffer) -> str:
        with file_system.open_output_stream(
            f"{attempt_dir}/{disk_name}", compression=None
        ) as file:
            file.write(content)
        return disk_name

    def write_with_safe_name(name: str, content: pa.Scalar) -> str:
        disk_name = _UNSAFE_CHARS_RE.sub(lambda match: f"%{ord(match[0]):02X}", name)
        extension = _EXTENSION_RE.search(name)[0]
        if not (
            0 < len(disk_name.encode()) <= MAX_NAME_BYTES
            and disk_name.endswith(extension)
        ):
            disk_name = (
                _DIGEST_PREFIX + hashlib.sha256(name.encode()).hexdigest() + extension
            )
            write_file(disk_name + NAME_FILE_SUFFIX, name.encode())
        return write_file(disk_name, content.as_buffer())

    for batch in batches:
        disk_names = pa.array(
            map(write_with_safe_name, batch["file_name"].to_pylist(), batch["content"]),
            pa.string(),
        )
        metadata = batch.drop_columns(["file_name", "content"])
        yield metadata.append_column(
            "attempt", pa.repeat(attempt_dir, len(batch))
        ).append_column("on_disk", disk_names)


def _commit_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rename staged files into place, tolerating files already moved by an earlier attempt of this task."""
    file_system, root = FileSystem.from_uri(uri)

    def commit_file(attempt_dir: str, disk_name: str) -> None:
        try:
            file_system.move(f"{attempt_dir}/{disk_name}", f"{root}/{disk_name}")
        except OSError:
            if not file_system.get_file_info(f"{root}/{disk_name}").is_file:
                raise

    for batch in batches:
        for attempt_dir, disk_name in zip(
            batch["attempt"].to_pylist(), batch["on_disk"].to_pylist()
        ):
            if disk_name.startswith(_DIGEST_PREFIX):
                commit_file(attempt_dir, disk_name + NAME_FILE_SUFFIX)
            commit_file(attempt_dir, disk_name)
        yield batch.select(["on_disk"])


def _read_whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    columns = (
        "_metadata.file_path AS path",
        "modificationTime AS modified",
        "make_valid_utf8(string(content)) AS text",
    )
    return spark.read.format("binaryFile").load(pattern).selectExpr(*columns)


def _read_files_with_metadata(
    spark: SparkSession, pattern: str, extension: str, on_missing: OnMissing
) -> DataFrame:
    pattern = resolve_file_pattern(spark, pattern, extension)
    exists = check_input_exists(spark, pattern, on_missing)
    return resolve_file_metadata(
        (
            _read_whole_files(spark, pattern)
            if exists
            else create_empty_df(spark, _WHOLE_FILES_DDL)
        ),
        pattern,
    )


def _resolve_shared_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder as an Arrow URI, raising if it is executor-local or on a file system Arrow cannot open."""
    is_executor_local = folder.startswith(
        "file:"
    ) and not spark.sparkContext.master.startswith("local")
    if is_executor_local and not folder.startswith(
        paths.qualify_path(spark, get_shared_folder(spark))
    ):
        raise ValueError(
            f"Each executor would write {folder} to its own disk. Name a folder that they share."
        )
    uri = re.sub(r"^s3[an]:", "s3:", folder).removeprefix("file:")
    try:
        FileSystem.from_uri(uri)
    except (OSError, pa.ArrowException) as error:
        raise ValueError(
            f"Loose files need a file system that pyarrow can open, unlike that of {folder}."
        ) from error
    return uri
