"""The fill-in-the-middle (FIM) transformation, which trains a left-to-right model to infill text.

Each text is split at two random positions, and the middle is moved to the end (Bavarian et al., 2022). All randomness
comes from a hash of the seed and the ``doc_id``, so results are deterministic and no shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    contains,
    conv,
    greatest,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from panelcast.llm.batches import (
    lengths_to_offsets,
    split_batches_by_bytes,
    concat_bytes,
)
from panelcast.llm.corpus import WHITESPACE, select_texts
from panelcast.llm.skip_list import SkipList

SplitUnit = Literal["char", "word", "line"]

# Output order of the parts in each FIM format. Each part is preceded by its sentinel.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}

_IS_WHITESPACE = np.isin(np.arange(256), list(WHITESPACE.encode()))
# For each split unit, a predicate for whether a UTF-8 byte starts a new unit, given the previous byte.
_UNIT_START_PREDICATES = {
    "char": lambda prev_byte, byte: byte & 0xC0 != 0x80,
    "word": lambda prev_byte, byte: _IS_WHITESPACE[prev_byte] & ~_IS_WHITESPACE[byte],
    "line": lambda prev_byte, byte: prev_byte == ord("\n"),
}
_PARTS_DDL = """doc_id long, form string, n long, prefix_chars long, middle_chars long,
    prefix string, middle string, suffix string"""


class FimSentinels(NamedTuple):
    """Sentinel strings that mark the start of the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


@dataclass(frozen=True)
class FimConfig:
    """FIM settings: ``percent`` of the texts are transformed, and ``spm_percent`` of those use the suffix-first format.

    Texts are split on ``unit`` boundaries: code points, words with trailing whitespace, or lines with their line ending.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    unit: SplitUnit = "char"
    markers: FimSentinels = FimSentinels()

    def __post_init__(self):
        if self.unit not in _UNIT_START_PREDICATES:
            raise ValueError(
                f"The unit must be one of {', '.join(_UNIT_START_PREDICATES)}."
            )
        is_nested = any(left in right for left, right in permutations(self.markers, 2))
        pairs = product(self.markers, repeat=2)
        if is_nested or any(
            right.startswith(left[i:])
            for left, right in pairs
            for i in range(1, len(left))
        ):
            raise ValueError(
                "Texts cannot be restored if markers contain or overlap each other or themselves."
            )


def apply_fill_in_middle(docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Apply the FIM transformation to texts. :func:`restore_original_text` reverses it.

    Returns ``doc_id``, the text's unit count ``n``, its ``form`` (``psm``, ``spm`` or ``plain``), ``prefix_chars`` and
    ``middle_chars`` (in code points, null if plain) and the ``output``. Any part may be empty; the middle is empty
    when the two split points coincide.

    Each input row produces one output row, and long texts are not truncated. Rows with the same id get the same random
    draws, as do all rows with a null id. Texts that are null, empty or contain a sentinel stay plain. Empty input
    produces empty output.
    """
    digest = sha2(
        concat(lit(f"{config.seed}:"), coalesce(col("doc_id").cast("string"), lit(""))),
        256,
    )
    split_draw_1, split_draw_2, fim_draw, format_draw = (
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    is_ineligible = greatest(
        col("text") == "",
        *(contains("text", lit(sentinel)) for sentinel in config.markers),
    )
    fim_format = when(is_ineligible | (fim_draw % 100 >= config.percent), "plain")
    fim_format = fim_format.when(
        format_draw % 100 < config.spm_percent, "spm"
    ).otherwise("psm")
    with_draws = select_texts(docs).withColumns(
        {"form": fim_format, "one": split_draw_1, "other": split_draw_2}
    )

    def concat_with_sentinels(order: tuple[str, ...]) -> Column:
        return concat(
            *(
                piece
                for part in order
                for piece in (lit(getattr(config.markers, part)), col(part))
            )
        )

    return with_draws.mapInArrow(partial(_split_texts, config.unit), _PARTS_DDL).select(
        "doc_id",
        "n",
        "form",
        *(
            when(col("form") != "plain", col(name)).alias(name)
            for name in ("prefix_chars", "middle_chars")
        ),
        _dispatch_on_format(
            col("form"),
            concat_with_sentinels,
            plain=concat("prefix", "middle", "suffix"),
        ).alias("output"),
    )


def restore_original_text(
    output_col: str = "output",
    format_col: str = "form",
    sentinels: FimSentinels = FimSentinels(),
) -> Column:
    """Reconstruct the original text using only the ``output`` and ``form`` columns of :func:`apply_fill_in_middle`."""

    def reassemble(order: tuple[str, ...]) -> Column:
        parts = {
            part: substring_index(output_col, getattr(sentinels, part), -1)
            for part in order
        }
        for part, next_part in zip(order, order[1:]):
            parts[part] = substring_index(parts[part], getattr(sentinels, next_part), 1)
        return concat(parts["prefix"], parts["middle"], parts["suffix"])

    return _dispatch_on_format(col(format_col), reassemble, plain=col(output_col))


def _dispatch_on_format(fim_format: Column, build_column, plain: Column) -> Column:
    return coalesce(
        *(
            when(fim_format == name, build_column(order))
            for name, order in FIM_FORMATS.items()
        ),
        plain,
    )


def _index_units(
    data: np.ndarray, text_offsets: np.ndarray, unit: SplitUnit
) -> tuple[SkipList, np.ndarray]:
    """Return a skip list of unit lengths (code points and bytes) over concatenated texts, and each text offset's rank."""
    is_unit_start = np.zeros(len(data) + 1, bool)
    is_unit_start[1:-1], is_unit_start[text_offsets] = (
        _UNIT_START_PREDICATES[unit](data[:-1], data[1:]),
        True,
    )
    unit_offsets = np.flatnonzero(is_unit_start).astype(np.int32)
    char_offsets = np.cumulative_sum(
        data & 0xC0 != 0x80, dtype=np.int32, include_initial=True
    )
    return SkipList(
        np.diff(char_offsets[unit_offsets]), np.diff(unit_offsets)
    ), np.searchsorted(unit_offsets, text_offsets.astype(np.int32))


def _split_texts(
    unit: SplitUnit, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each text into prefix, middle and suffix by slicing the batch's bytes, without decoding them."""
    for batch in split_batches_by_bytes(batches):
        data = concat_bytes(batch["text"])
        text_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        unit_index, start_ranks = _index_units(
            np.frombuffer(data, np.uint8), text_offsets, unit
        )
        n_units = np.diff(start_ranks)
        split_points = np.sort(
            np.column_stack(
                [
                    batch[draw_col].to_numpy() % (n_units + 1)
                    for draw_col in ("one", "other")
                ]
            )
        )
        ranks = start_ranks[:-1, None] + np.pad(split_points, ((0, 0), (1, 0)))
        char_offsets, byte_offsets = unit_index.offsets(
            np.append(ranks, start_ranks[-1])
        )
        parts = pa.StringArray.from_buffers(
            ranks.size, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)
        )
        part_indices = np.arange(ranks.size).reshape(-1, 3).T
        columns = {"doc_id": batch["doc_id"], "form": batch["form"], "n": n_units}
        columns |= zip(
            ("prefix_chars", "middle_chars"),
            (np.diff(char_offsets)[indices] for indices in part_indices),
        )
        yield pa.record_batch(
            columns
            | dict(zip(("prefix", "middle", "suffix"), map(parts.take, part_indices)))
        )
