"""Licence scanning with a positional inverted index of rare words, in pure Spark SQL.

The first pass computes the document frequency of each licence word. The highest-IDF words in a
template's first key phrase become its *anchors*, and the index maps each anchor to its templates
and offsets. The second pass looks up only the anchor words of each document. Each posting votes for
a template start position, and a position on which all of the template's anchors agree is verified
against its key phrases. Anchors come from a required phrase, so the index has no false negatives.

Documents are never shuffled, and the index size is bounded by the templates, not by the corpus.
"""

import json
import math
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.license_templates import TEMPLATES, WORD_PATTERN, LicenseTemplate
from fleetgauge.llm.text import text_or_empty

ANCHORS = 3
DRIFT_WORDS = 8

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_CATALOGUE_SCHEMA = (
    "array<struct<label: string, anchors: int, words: array<struct<word: string, offset: int, share: double>>, "
    "phrases: array<struct<offsets: array<int>, words: array<struct<word: string, offset: int>>>>>>"
)


def _tokenise(text_col: str) -> Column:
    lowercased = F.translate(
        text_or_empty(text_col), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _compute_idf(
    docs: DataFrame, vocabulary: Sequence[str], text_col: str
) -> dict[str, float]:
    # Emit a null sentinel per document to get the total document count in the same pass.
    vocabulary_words = F.filter(
        _tokenise(text_col), lambda word: word.isin(*vocabulary)
    )
    doc_words = docs.select(
        F.explode(
            F.array_union(vocabulary_words, F.array(F.lit(None).cast("string")))
        ).alias("word")
    )
    doc_freqs = dict(doc_words.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freqs.get(None, 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_index(
    templates: Sequence[LicenseTemplate],
    idf: Mapping[str, float],
    max_anchors: int,
    drift_words: int,
):
    """Build the anchor word postings and the catalogue used to verify and score each template."""
    postings, catalogue = defaultdict(list), []
    for template_index, template in enumerate(templates):
        first_offset, first_phrase = template.phrases[0]
        anchor_words = sorted(
            enumerate(first_phrase, first_offset), key=lambda entry: -idf[entry[1]]
        )[:max_anchors]
        for offset, word in anchor_words:
            postings[word].append({"template": template_index, "offset": offset})
        total_idf = sum(idf[word] for word in template.words)
        words = [
            {"word": word, "offset": i, "share": idf[word] / total_idf}
            for i, word in enumerate(template.words)
        ]
        phrases = [
            {
                "offsets": (
                    [offset]
                    if offset == first_offset
                    else list(range(offset - drift_words, offset + drift_words + 1))
                ),
                "words": [{"word": word, "offset": i} for i, word in enumerate(phrase)],
            }
            for offset, phrase in template.phrases
        ]
        catalogue.append(
            {
                "label": template.label,
                "anchors": len(anchor_words),
                "words": words,
                "phrases": phrases,
            }
        )
    return postings, catalogue


def _typed_literal(value, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _collect_anchor_votes(words: Column, postings: Mapping[str, list]) -> Column:
    """Return sorted (start, template) votes, one per posting of each anchor word in the document."""
    index = _typed_literal(postings, _POSTINGS_SCHEMA)

    def get_votes_at(position: Column) -> Column:
        def build_vote(posting: Column) -> Column:
            return F.struct(
                (position - posting.offset).alias("start"),
                posting.template.alias("template"),
            )

        return F.transform(index[F.get(words, position)], build_vote)

    anchor_positions = F.array_compact(
        F.transform(
            words, lambda word, position: F.when(word.isin(*postings), position)
        )
    )
    return F.sort_array(F.flatten(F.transform(anchor_positions, get_votes_at)))


def _find_matches(words: Column, votes: Column, catalogue: Column) -> Column:
    def word_matches(start: Column, entry: Column) -> Column:
        return F.get(words, start + entry.offset).eqNullSafe(entry.word)

    def has_all_anchors(vote: Column, vote_index: Column) -> Column:
        return F.get(
            votes, vote_index + catalogue[vote.template].anchors - 1
        ).eqNullSafe(vote)

    def has_all_phrases(vote: Column) -> Column:
        def phrase_matches(phrase: Column) -> Column:
            return F.exists(
                phrase.offsets,
                lambda offset: F.forall(
                    phrase.words, lambda w: word_matches(vote.start + offset, w)
                ),
            )

        return F.forall(catalogue[vote.template].phrases, phrase_matches)

    def build_match(vote: Column) -> Column:
        template = catalogue[vote.template]
        missing_words = F.filter(
            template.words, lambda entry: ~word_matches(vote.start, entry)
        )
        return F.struct(
            vote.template.alias("template"),
            template.label.alias("label"),
            (vote.start + template.phrases[0].offsets[0]).cast("long").alias("word"),
            F.aggregate(
                missing_words, F.lit(1.0), lambda acc, entry: acc - entry.share
            ).alias("score"),
        )

    return F.transform(
        F.filter(F.filter(votes, has_all_anchors), has_all_phrases), build_match
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    anchors: int = ANCHORS,
    drift_words: int = DRIFT_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all matches of ``templates``, including overlapping ones.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    requires the template's first key phrase, and every other key phrase within ``drift_words`` of its
    expected position. Each match holds the ``template`` index, its ``label``, the zero-based ``word``
    offset of the first key phrase, and a ``score``: the IDF-weighted fraction of template words found
    at their expected positions. A null or empty text has no words and no matches. Duplicate rows
    count as separate documents.
    """
    vocabulary = sorted({word for template in templates for word in template.words})
    idf = _compute_idf(docs, vocabulary, text_col)
    postings, catalogue = _build_index(templates, idf, anchors, drift_words)
    words = F.col("words")
    tokenised = docs.drop("n_words", "licenses").select(
        F.struct("*").alias("row"), _tokenise(text_col).alias("words")
    )
    return tokenised.withColumn("votes", _collect_anchor_votes(words, postings)).select(
        "row.*",
        F.size(words).cast("long").alias("n_words"),
        _find_matches(
            words, F.col("votes"), _typed_literal(catalogue, _CATALOGUE_SCHEMA)
        ).alias("licenses"),
    )
