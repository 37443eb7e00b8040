"""Detect licence notices using a positional inverted index of each template's rarest words."""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_intersect,
    array_remove,
    col,
    explode,
    flatten,
    floor,
    from_json,
    get,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from panelcast.functions.barrier import with_pushdown_barrier
from panelcast.llm.corpus import ascii_lower, select_texts
from panelcast.llm.licence_templates import (
    BASE_PHRASES,
    LICENCE_NOTICES,
    SEPARATORS,
    LicenceTemplate,
)

_CATALOGUE_TYPE = "array<struct<label string, words array<struct<word string, mandatory boolean, weight double>>>>"
_POSTINGS_TYPE = "map<string, array<struct<template int, offset int>>>"


def compute_licence_word_idf(
    docs: DataFrame, templates: Sequence[LicenceTemplate]
) -> dict[str, float]:
    """Compute the smoothed inverse document frequency (IDF) of each template word across all documents."""
    # Append the empty string to every document so that its frequency gives the total document count.
    vocabulary = sorted(
        {word for template in templates for word, _ in template.words()}
    )
    doc_words = array_append(
        array_intersect(_tokenize("text"), _json_literal(vocabulary, "array<string>")),
        "",
    )
    counts = dict(
        select_texts(docs)
        .select(explode(doc_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = BASE_PHRASES + LICENCE_NOTICES,
    min_score: float = 0.5,
) -> DataFrame:
    """Find all occurrences of licence notices, ignoring punctuation and ASCII case.

    Each template is indexed by its two mandatory words with the highest IDF. Occurrences of those words in a document
    are looked up in the index, and each posting gives a candidate start position. Where both postings agree, the
    mandatory phrases are verified and the match is scored as the IDF-weighted fraction of template words found at their
    expected positions. The index never misses a document that contains all mandatory phrases.

    Returns ``doc_id``, ``n_words`` and the ``matches`` scoring at least ``min_score``. Matches are sorted by ``start``
    (a 0-based word offset, negative if the text begins mid-notice) and also have ``template`` (its index), ``label``
    and ``score``. The index size is bounded by the templates and it is embedded in the plan, so no text is shuffled.

    Each row is scanned independently without truncation, including duplicates and rows with a null id. A null or empty
    text has no words and no matches. Empty input returns an empty DataFrame.
    """
    idf = compute_licence_word_idf(docs, templates)
    primary_postings, secondary_postings = _build_postings(templates, idf)
    catalogue = _json_literal(
        [_build_weighted_template(template, idf) for template in templates],
        _CATALOGUE_TYPE,
    )
    words = col("words")
    n_templates = len(templates)

    def find_alignments(postings: Mapping[str, list]) -> Column:
        """Look up the document's rare words and encode each posting's start position and template as one long."""
        index = _json_literal(postings, _POSTINGS_TYPE)

        def alignments_at(pos: Column) -> Column:
            hits = try_element_at(index, words[pos])
            return transform(
                hits,
                lambda posting: (pos - posting.offset).cast("long") * n_templates
                + posting.template,
            )

        return flatten(array_compact(transform("rare_places", alignments_at)))

    def decode_alignment(alignment: Column) -> Column:
        start = floor(alignment / n_templates)
        template = pmod(alignment, lit(n_templates))
        return struct(
            start.cast("int").alias("start"), template.cast("int").alias("template")
        )

    def score_candidate(candidate: Column) -> Column:
        def word_penalty(entry: Column, offset: Column) -> Column:
            is_match = get(words, candidate.start + offset) == entry.word
            return (
                when(is_match, 0.0)
                .when(entry.mandatory, math.inf)
                .otherwise(entry.weight)
            )

        template = catalogue[candidate.template]
        score = aggregate(
            transform(template.words, word_penalty),
            lit(1.0),
            lambda acc, penalty: acc - penalty,
        )
        return candidate.withField("label", template.label).withField("score", score)

    indexed_words = sorted({*primary_postings, *secondary_postings})
    rare_positions = array_compact(
        transform(words, lambda word, pos: when(word.isin(indexed_words), pos))
    )
    candidates = transform(
        sort_array(
            array_intersect(
                find_alignments(primary_postings), find_alignments(secondary_postings)
            )
        ),
        decode_alignment,
    )
    matches = F.filter(
        transform(candidates, score_candidate), lambda match: match.score >= min_score
    )
    return (
        select_texts(docs)
        .withColumn("words", _tokenize("text"))
        .withColumn("rare_places", rare_positions)
        .select(
            "doc_id",
            with_pushdown_barrier(
                size(words).cast("long").alias("n_words"), matches.alias("matches")
            ),
        )
    )


def _tokenize(text_col: str) -> Column:
    return array_remove(split(ascii_lower(text_col), SEPARATORS), "")


def _json_literal(value, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _build_postings(
    templates: Sequence[LicenceTemplate], idf: Mapping[str, float]
) -> tuple[dict, dict]:
    """Build two word-to-(template, offset) indexes, for each template's rarest and second-rarest mandatory word."""
    indexes = defaultdict(list), defaultdict(list)
    for template_id, template in enumerate(templates):
        ranked = sorted(
            (-idf[word], pos, word)
            for pos, (word, mandatory) in enumerate(template.words())
            if mandatory
        )
        if not ranked:
            raise ValueError(
                f"A template of {template.label} has no mandatory phrase in square brackets."
            )
        for index, (_, offset, word) in zip(indexes, ranked * 2):
            index[word].append({"template": template_id, "offset": offset})
    return indexes


def _build_weighted_template(
    template: LicenceTemplate, idf: Mapping[str, float]
) -> dict:
    total = sum(idf[word] for word, _ in template.words())
    words = [
        {"word": word, "mandatory": required, "weight": idf[word] / total}
        for word, required in template.words()
    ]
    return {"label": template.label, "words": words}
