"""Line-level deduplication: remove boilerplate lines that occur in many documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
)

from panelcast.llm.corpus import WHITESPACE, ascii_lower, select_keyed_texts, lookup
from panelcast.session import checkpoint


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, carry: Sequence[str] = ()
) -> DataFrame:
    """Drop every line whose deduplication key occurs in at least ``min_docs`` documents.

    The key is the line with surrounding whitespace trimmed and ASCII letters lowercased. Lines with keys shorter than
    ``min_chars`` characters are never dropped. Returns ``doc_id``, the remaining ``text``, ``n_lines`` (before
    dropping), ``n_dropped`` and a ``carried`` struct of the passthrough columns named in ``carry``.

    Lines are counted by 128-bit hash and joined back as positions, so the text is shuffled at most once.

    Returns one row per input row. Rows that share an id count as one document, as do all rows with a null id. A null or
    empty text counts as one empty line, and a text with all its lines dropped becomes empty. Empty input returns an
    empty DataFrame.
    """
    texts = select_keyed_texts(docs, carry)
    lines = split("text", "\n")
    trimmed_line = btrim("line", lit(WHITESPACE))
    line_hashes = checkpoint(
        texts.select("doc", posexplode(lines).alias("position", "line"))
        .filter(length(trimmed_line) >= min_chars)
        .select(
            "doc", "position", unhex(md5(ascii_lower(trimmed_line))).alias("line_hash")
        )
    )
    hash_doc_pairs = line_hashes.select("line_hash", "doc.doc_id").distinct()
    common_hashes = (
        hash_doc_pairs.groupBy("line_hash")
        .count()
        .filter(col("count") >= min_docs)
        .select("line_hash")
    )
    dropped_positions = (
        lookup(line_hashes, common_hashes, "line_hash")
        .groupBy("doc")
        .agg(collect_set("position").alias("dropped"))
    )

    joined = texts.join(
        dropped_positions.hint("shuffle_hash"), "doc", "left"
    ).withColumns({"lines": lines, "dropped": coalesce("dropped", array())})
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_positions, lambda position: col("lines")[position]), "\n"
    )
    return joined.select(
        "doc_id",
        when(size("dropped") == 0, col("text")).otherwise(cleaned_text).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
        *(["carried"] if carry else []),
    )
