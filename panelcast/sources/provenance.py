"""Track the lineage of a stage's outputs, so the stage is skipped only while they are up to date."""

import logging
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, lit

from panelcast.session import checkpoint, get_parallelism
from panelcast.sources import paths
from panelcast.sources.store import StoredTable

log = logging.getLogger(__name__)

# Maximum number of changes to log.
_MAX_NAMES_SHOWN = 3


class Provenance:
    """A stored manifest of a stage's input files, settings and committed writes.

    Create it before the stage runs to snapshot the inputs, and call :meth:`record` afterwards. Files are identified by
    path, size and modification time, which executors list without reading any content. The manifest includes the
    writes, so outputs later replaced by an interrupted run or another job are never mistaken for the recorded ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inputs: Sequence[str],
        outputs: Sequence[StoredTable],
        settings: Mapping[str, object] | None = None,
    ):
        """``inputs`` are files, directories or glob patterns, and need not exist. ``settings`` are compared as strings."""
        self.table = StoredTable(spark, path, "kind string, name string, state string")
        self._outputs = outputs
        self._given = self._entries(
            "setting", {name: str(value) for name, value in (settings or {}).items()}
        )
        if existing_inputs := [
            pattern for pattern in inputs if paths.exists(spark, pattern)
        ]:
            files = spark.read.load(
                existing_inputs, "binaryFile", recursiveFileLookup=True
            ).coalesce(get_parallelism(spark))
            state_expr = "concat(length, ' bytes at ', unix_millis(modificationTime))"
            self._given = self._given.union(
                checkpoint(files.selectExpr("'input'", "path", state_expr))
            )

    def changes(self) -> DataFrame:
        """Diff against the stored manifest, returning ``kind``, ``name`` and ``change`` (added, removed or altered)."""
        recorded = self.table.read().withColumnRenamed("state", "recorded")
        diff = (
            self._manifest()
            .join(recorded, ["kind", "name"], "full")
            .filter("NOT state <=> recorded")
        )
        change_expr = "CASE WHEN recorded IS NULL THEN 'added' WHEN state IS NULL THEN 'removed' ELSE 'altered' END"
        return diff.selectExpr("kind", "name", f"{change_expr} AS change")

    def is_current(self) -> bool:
        """Return whether the outputs were built from exactly these inputs and settings, logging what changed if not."""
        if not self.table.exists():
            return False
        changes = self.changes().sort("kind", "name").take(_MAX_NAMES_SHOWN)
        for kind, name, change in changes:
            log.warning(
                "The %s %s was %s since %s was recorded.",
                kind,
                name,
                change,
                self.table.path,
            )
        return not changes

    def record(self) -> None:
        """Write the manifest, marking the current outputs as built from these inputs and settings."""
        self.table.overwrite(self._manifest())

    def _manifest(self) -> DataFrame:
        folders = [folder for table in self._outputs for folder in table.folders()]
        return self._given.union(
            self._entries("output", dict.fromkeys(folders, "finished"))
        )

    def _entries(self, kind: str, states: Mapping[str, str]) -> DataFrame:
        state_map = create_map(*map(lit, chain(*states.items()))).cast(
            "map<string, string>"
        )
        single_row_df = self.table.spark.range(1, numPartitions=1)
        return single_row_df.select(
            lit(kind).alias("kind"), explode(state_map).alias("name", "state")
        )
