"""Skew-resistant running sums, lags and nearest non-null values over ordered groups of any size.

A plain window sends each group to a single task, which fails when one group holds a third of a table. This module
splits oversized groups along their sort order into task-sized chunks. Window functions run within each chunk, and
cross-chunk state (sums, trailing values) comes from a summary table with one row per chunk.

As in Spark's range partitioning, chunk boundaries are picked from a sample. They affect only how balanced the chunks
are: every row is processed, and only floating-point sums can differ, due to rounding. Use :mod:`.ladders` for sums
that drive decisions and must be reproducible. With no oversized groups, the plan is a plain window. Unless the input
is small, it is scanned twice: once for sampling and once for the computation.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    lit,
    struct,
)

from panelcast.operators.latest import get_latest_records
from panelcast.session import cached, checkpoint, get_parallelism, estimate_source_bytes

# Groups are split only if one exceeds roughly this many rows. The session setting overrides the default.
LONG_GROUP_ROWS_SETTING = "spark.panelcast.longGroupRows"
LONG_GROUP_ROWS = 100_000
# Skip sampling when the source files total at most this many bytes times the row threshold above,
# which is less than a typical task's input.
SMALL_BYTES_PER_ROW = 100

# Chunks are hash-partitioned, so the load is balanced only if each task gets several.
CHUNKS_PER_TASK = 4

# Chunk size grows with the table to cap the number of boundaries at about MAX_CUTS. This bounds the size of the
# sample, and of the boundaries and chunk summaries, which are the only data broadcast.
MAX_CUTS = 40_000
SAMPLES_PER_CHUNK = 10

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class OrderedGroups:
    """Window operations over rows grouped by the column ``by`` and sorted ascending by the SQL expressions ``order``.

    The constructor estimates group sizes from ``df``, which may be any inexpensive DataFrame with the same
    distribution as the real input. Pass the real input through :meth:`place` before calling the other methods.
    Rows that tie on ``order`` stay in the same chunk, so end it with a tie-breaker column. If the bigint expression
    ``flags`` is given, the same pass computes its bitwise OR over all rows and stores it in the ``flags`` attribute.
    """

    def __init__(
        self, df: DataFrame, by: str, order: Sequence[str], flags: str | None = None
    ):
        self._by = by
        self._order = list(order)
        self._position = "struct({})".format(
            ", ".join(f"{key} AS key_{i}" for i, key in enumerate(order))
        )
        self._place = F.expr(f"struct({by} AS key, _chunk AS chunk)")
        long_group_rows = int(
            df.sparkSession.conf.get(LONG_GROUP_ROWS_SETTING, str(LONG_GROUP_ROWS))
        )
        self._rate = min(SAMPLES_PER_CHUNK * CHUNKS_PER_TASK / long_group_rows, 1.0)
        self._cuts = None
        self._most_cuts = 0
        self.flags = 0
        if estimate_source_bytes(df) > SMALL_BYTES_PER_ROW * long_group_rows:
            with cached(self._sample(df, flags or "0L")) as sample_df:
                n_rows, max_group_rows, self.flags = self._measure(sample_df)
                n_tasks = min(
                    2 * get_parallelism(df.sparkSession), MAX_CUTS / CHUNKS_PER_TASK
                )
                self._cuts, self._most_cuts = self._pick_cuts(
                    sample_df, max_group_rows, max(long_group_rows, n_rows / n_tasks)
                )
        elif flags:
            self.flags = df.selectExpr(f"bit_or({flags})").first()[0] or 0
        self._partition = [by, "_is_long", "_chunk"] if self.is_split else [by]

    @property
    def is_split(self) -> bool:
        """Whether any group is large enough to be split into chunks."""
        return self._most_cuts > 0

    def place(self, df: DataFrame) -> DataFrame:
        """Assign rows to chunks. If any group is split, checkpoint the result so summaries and windows can reuse it."""
        return checkpoint(self._assign(df)) if self.is_split else df

    def _assign(self, df: DataFrame) -> DataFrame:
        """Add the chunk columns. They depend only on a row's values, so task retries give the same assignment."""
        if not self.is_split:
            return df
        boundaries_df = broadcast(self._cuts.withColumnRenamed(self._by, "_group"))
        chunked_df = df.join(
            boundaries_df, F.expr(f"{self._by} <=> _group"), "left"
        ).withColumns(
            {
                "_is_long": isnotnull("_cuts"),
                "_position": F.expr(self._position),
                "_chunk": lit(0),
            }
        )
        # Binary search over the boundaries, unrolled into one projection per step to stay within codegen.
        for step in (1 << bit for bit in reversed(range(self._most_cuts.bit_length()))):
            bisect_expr = (
                f"_chunk + if(get(_cuts, _chunk + {step - 1}) <= _position, {step}, 0)"
            )
            chunked_df = chunked_df.withColumn("_chunk", F.expr(bisect_expr))
        return chunked_df.drop("_group", "_cuts", "_position")

    def release(self, chunked_df: DataFrame) -> DataFrame:
        """Drop the columns that :meth:`place` added."""
        return chunked_df.drop("_is_long", "_chunk")

    def attach(
        self, chunked_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a lookup table with one row per group, replicating that row to each chunk to avoid join skew."""
        if self.is_split:
            lookup_df = lookup_df.join(
                broadcast(self._cuts), self._by, "left"
            ).selectExpr(
                "* EXCEPT (_cuts)",
                "_cuts IS NOT NULL AS _is_long",
                "explode(sequence(0, coalesce(array_size(_cuts), 0))) AS _chunk",
            )
        return chunked_df.join(lookup_df, self._partition, how)

    def look_up(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Assign chunks, left-join ``lookup_df`` and drop the chunk columns. Use this when only the join is needed."""
        return self.release(self.attach(self._assign(df), lookup_df, "left"))

    def with_sums(
        self,
        chunked_df: DataFrame,
        before: Mapping[str, str] | None = None,
        total: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add sums over the group's preceding rows (``before``) or over the whole group (``total``).

        Both arguments map an output column name to the SQL expression to sum.
        """
        sums = [
            (name, expr, _PRECEDING_ROWS_FRAME) for name, expr in (before or {}).items()
        ]
        sums += [(name, expr, _UNBOUNDED_FRAME) for name, expr in (total or {}).items()]
        partial_df = chunked_df.selectExpr(
            "*",
            *[
                f"coalesce(sum({expr}) {self._in_chunk(frame)}, 0) AS {name}"
                for name, expr, frame in sums
            ],
        )
        if not self.is_split:
            return partial_df
        summary_df = self._summarise(
            chunked_df, [f"sum({expr}) AS {name}" for name, expr, _ in sums]
        )
        carry_exprs = {
            name: f"sum({name}) {self._across_chunks(frame)}" for name, _, frame in sums
        }
        merge_exprs = {
            name: f"{name} + coalesce(_carried.{name}, 0)" for name in before or {}
        }
        merge_exprs |= {
            name: f"coalesce(_carried.{name}, {name})" for name in total or {}
        }
        return self._carry(partial_df, summary_df, carry_exprs, merge_exprs)

    def with_lags(
        self, chunked_df: DataFrame, column: str, lags: Mapping[str, int]
    ) -> DataFrame:
        """Add a one-based ``row_no``, the group's ``n_rows``, and a lag of ``column`` per name/offset in ``lags``."""
        partial_df = chunked_df.selectExpr(
            "*",
            f"bigint(row_number() {self._in_chunk()}) AS row_no",
            f"count(*) {self._in_chunk(_UNBOUNDED_FRAME)} AS n_rows",
            *[
                f"lag({column}, {lag}) {self._in_chunk()} AS {name}"
                for name, lag in lags.items()
            ],
        )
        if not self.is_split:
            return partial_df
        max_lag = max(lags.values())
        tail_df = get_latest_records(
            chunked_df.filter("_is_long"), self._partition, self._order, max_lag
        )
        last_values_expr = f"sort_array(collect_list(struct({self._position} AS position, {column} AS value))).value"
        summary_df = self._summarise(chunked_df, ["count(*) AS n_rows"]).join(
            self._summarise(tail_df, [f"{last_values_expr} AS last_values"]), "_place"
        )
        recent_chunks = self._across_chunks(
            f"ROWS BETWEEN {max_lag} PRECEDING AND 1 PRECEDING"
        )
        carry_exprs = {
            "n_before": f"sum(n_rows) {self._across_chunks(_PRECEDING_ROWS_FRAME)}",
            "n_rows": f"sum(n_rows) {self._across_chunks(_UNBOUNDED_FRAME)}",
            "newest_first": f"slice(reverse(flatten(collect_list(last_values) {recent_chunks})), 1, {max_lag})",
        }
        merge_exprs = {
            "row_no": "row_no + coalesce(_carried.n_before, 0)",
            "n_rows": "coalesce(_carried.n_rows, n_rows)",
        }
        for name, lag in lags.items():
            merge_exprs[name] = (
                f"if(row_no > {lag}, {name}, get(_carried.newest_first, int({lag} - row_no)))"
            )
        return self._carry(partial_df, summary_df, carry_exprs, merge_exprs)

    def with_neighbours(
        self, chunked_df: DataFrame, column: str, prev_col: str, next_col: str
    ) -> DataFrame:
        """Add the previous and next non-null values of ``column`` in the group as ``prev_col`` and ``next_col``."""
        partial_df = chunked_df.selectExpr(
            "*",
            f"lag({column}) IGNORE NULLS {self._in_chunk()} AS {prev_col}",
            f"lead({column}) IGNORE NULLS {self._in_chunk()} AS {next_col}",
        )
        if not self.is_split:
            return partial_df
        sort_key = f"CASE WHEN {column} IS NOT NULL THEN {self._position} END"
        summary_df = self._summarise(
            chunked_df,
            [
                f"min_by({column}, {sort_key}) AS opening",
                f"max_by({column}, {sort_key}) AS closing",
            ],
        )
        carry_exprs = {
            prev_col: f"lag(closing) IGNORE NULLS {self._across_chunks()}",
            next_col: f"lead(opening) IGNORE NULLS {self._across_chunks()}",
        }
        return self._carry(
            partial_df,
            summary_df,
            carry_exprs,
            {name: f"coalesce({name}, _carried.{name})" for name in carry_exprs},
        )

    def _sample(self, df: DataFrame, flags: str) -> DataFrame:
        """Sample group keys and sort positions, with one extra row holding the combined flags of unsampled rows."""
        sample_expr = f"if(rand(0) < {self._rate}, struct({self._by} AS key, {self._position} AS position), NULL)"
        return (
            df.selectExpr(f"{sample_expr} AS drawn", f"{flags} AS flags")
            .filter("drawn IS NOT NULL OR flags != 0")
            .groupBy("drawn")
            .agg(count("drawn").alias("n_drawn"), bit_or("flags").alias("flags"))
            .selectExpr("drawn.key", "drawn.position", "n_drawn", "flags")
        )

    def _measure(self, sample_df: DataFrame) -> tuple[float, float, int]:
        """Return the estimated row counts of the table and its largest group, and the bitwise OR of all flags."""
        aggregates = map(
            F.expr,
            (
                "grouping(key) AS is_whole",
                "sum(n_drawn) AS n_drawn",
                "bit_or(flags) AS flags",
            ),
        )
        top_rows = (
            sample_df.rollup("key")
            .agg(*aggregates)
            .sort(desc("is_whole"), desc("n_drawn"))
            .take(2)
        )
        if not top_rows:
            return 0, 0, 0
        return (
            top_rows[0].n_drawn / self._rate,
            top_rows[1].n_drawn / self._rate,
            top_rows[0].flags,
        )

    def _pick_cuts(
        self, sample_df: DataFrame, max_group_rows: float, task_rows: float
    ) -> tuple[DataFrame | None, int]:
        """Return each oversized group's sorted chunk boundaries, and an upper estimate of the boundaries per group."""
        if max_group_rows <= task_rows:
            return None, 0
        chunk_rows = math.ceil(task_rows / CHUNKS_PER_TASK)
        stride = min(SAMPLES_PER_CHUNK, chunk_rows)
        # Use every stride-th sampled position in a group as a chunk boundary.
        boundaries = F.expr(
            f"filter(sort_array(collect_set(position)), (point, i) -> (i + 1) % {stride} = 0)"
        )
        subsample_df = sample_df.sample(
            min(stride / chunk_rows / self._rate, 1.0), seed=1
        )
        boundaries_df = subsample_df.groupBy(col("key").alias(self._by)).agg(
            boundaries.alias("_cuts")
        )
        return checkpoint(boundaries_df.filter("array_size(_cuts) > 1")), math.ceil(
            2 * max_group_rows / chunk_rows
        )

    def _in_chunk(self, frame: str = "") -> str:
        return f"OVER (PARTITION BY {', '.join(self._partition)} ORDER BY {', '.join(self._order)} {frame})"

    @staticmethod
    def _across_chunks(frame: str = "") -> str:
        return f"OVER (PARTITION BY _place.key ORDER BY _place.chunk {frame})"

    def _summarise(self, chunked_df: DataFrame, aggregates: Sequence[str]) -> DataFrame:
        return (
            chunked_df.filter("_is_long")
            .groupBy(self._place.alias("_place"))
            .agg(*map(F.expr, aggregates))
        )

    def _carry(
        self,
        partial_df: DataFrame,
        summary_df: DataFrame,
        carry_exprs: Mapping[str, str],
        merge_exprs: Mapping[str, str],
    ) -> DataFrame:
        """Compute each chunk's carry-over from the other chunks and merge it into the chunk's partial results.

        The carry-over values are checkpointed so that chained operations do not blow up the query plan.
        """
        carry_df = summary_df.selectExpr(
            "_place", *[f"{expr} AS {name}" for name, expr in carry_exprs.items()]
        )
        carry_df = checkpoint(
            carry_df.select("_place", struct(*carry_exprs).alias("_carried"))
        )
        return (
            partial_df.join(broadcast(carry_df), self._place == col("_place"), "left")
            .withColumns({name: F.expr(expr) for name, expr in merge_exprs.items()})
            .drop("_place", "_carried")
        )
