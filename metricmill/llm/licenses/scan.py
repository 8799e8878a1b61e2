"""Licence notice detection using an inverted index, positional alignment and key phrase matching.

A key phrase must match exactly, so every occurrence contains the phrase's rarest word. Indexing
each phrase by that word therefore misses no notices. Each document only needs to look up words
whose inverse document frequency (IDF) is at least that of the most common indexed word.
"""

import math
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.llm.licenses.templates import TEMPLATES, WORD_PATTERN, Template
from metricmill.operators.reshape import create_literal_df
from metricmill.storage.workspace import materialize_to_storage

# Extra words allowed on each side of a notice, and the minimum score for a match.
SLACK_WORDS = 6
MIN_SCORE = 0.7

# ``shift`` and the notice's ``first`` and ``last`` possible positions are relative to the indexed word.
POSTING_SCHEMA = (
    "word string, companions array<struct<shift: int, word: string>>, first int, last int, "
    "label string, is_base boolean, key_phrases array<string>, "
    "terms array<struct<word: string, share: double>>"
)
FILE_KEY = ["doc_id", "text_hash", "n_words"]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, base phrase positions, labels and score.

    ``n_base`` counts base phrase occurrences, and ``first_word`` and ``last_word`` are their minimum
    and maximum zero-based start positions. ``base_labels`` and ``labels`` are sorted and
    comma-separated. A match is scored by the fraction of its template's words that it contains,
    weighted by IDF in ``docs``; ``score`` is the highest match score, or 0 if nothing matches.

    Texts are tokenized once, in full, and never shuffled; only words in the template vocabulary and
    their positions are retained. Only the templates and their words are broadcast or collected.

    Null text is treated as empty, and empty input returns no rows. IDF ties do not affect results.
    Rows are deduplicated by ``doc_id`` and text; a null id is treated like any other id.
    Other columns are ignored.
    """
    if not templates or not all(template.words for template in templates):
        raise ValueError("a scan needs templates, and each of them a word")
    vocabulary = sorted({word for template in templates for word in template.words})
    doc_hits = materialize_to_storage(
        _find_vocabulary_hits(docs, vocabulary), "licence-words"
    )
    idf = _compute_idf(doc_hits, vocabulary)
    postings = [
        posting for template in templates for posting in _build_postings(template, idf)
    ]
    min_idf = min(idf[word] for word, *_ in postings)
    rare_words = [word for word in vocabulary if idf[word] >= min_idf]

    index = create_literal_df(docs.sparkSession, postings, POSTING_SCHEMA)
    radius = max(len(template.words) for template in templates) + SLACK_WORDS
    matches = _find_candidates(
        _find_rare_word_hits(doc_hits, rare_words, radius), index
    ).withColumn("score", _score())
    accepted = F.col("score") >= MIN_SCORE
    is_base = accepted & F.col("is_base")

    def collect_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ","
        )

    base_matches = F.collect_set(F.when(is_base, F.struct("start", "label", "passage")))
    return (
        matches.groupBy(*FILE_KEY)
        .agg(
            F.size(base_matches).cast("long").alias("n_base"),
            F.min(F.when(is_base, F.col("start"))).alias("first_word"),
            F.max(F.when(is_base, F.col("start"))).alias("last_word"),
            collect_labels(is_base).alias("base_labels"),
            collect_labels(accepted).alias("labels"),
            F.max(F.when(accepted, F.round("score", 9)).otherwise(0.0)).alias("score"),
        )
        .drop("text_hash")
    )


def _find_vocabulary_hits(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return each document's ``hits``: the ``position`` and ``word`` of every vocabulary match."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)

    def to_hit(word: Column, position: Column) -> Column:
        hit = F.struct(position.alias("position"), word.alias("word"))
        return F.when(word.isin(*vocabulary), hit)

    tokenized = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), words.alias("words")
    )
    return tokenized.select(
        "doc_id",
        "text_hash",
        F.size("words").cast("long").alias("n_words"),
        F.array_compact(F.transform("words", to_hit)).alias("hits"),
    )


def _compute_idf(doc_hits: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute each word's smoothed IDF, using an empty-string sentinel to count the documents."""
    doc_words = doc_hits.select(
        F.explode(F.array_append(F.array_distinct("hits.word"), "")).alias("word")
    )
    doc_freqs = dict(doc_words.groupBy("word").count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_postings(template: Template, idf: Mapping[str, float]) -> list[tuple]:
    """Build one ``POSTING_SCHEMA`` row for each of the template's key phrases."""
    words = template.words
    slack = 0 if template.is_base else SLACK_WORDS
    unique_words = sorted(set(words))
    terms = [
        {"word": word, "share": idf[word] / sum(map(idf.get, unique_words))}
        for word in unique_words
    ]
    template_fields = template.label, template.is_base, template.key_phrases, terms
    postings = []
    for phrase_positions in template.key_places:
        anchor, *other_positions = sorted(
            phrase_positions, key=lambda pos: -idf[words[pos]]
        )
        companions = [
            {"shift": pos - anchor, "word": words[pos]} for pos in other_positions
        ]
        bounds = -anchor - slack, len(words) - 1 - anchor + slack
        postings.append((words[anchor], companions, *bounds, *template_fields))
    return postings


def _find_rare_word_hits(
    doc_hits: DataFrame, rare_words: Sequence[str], radius: int
) -> DataFrame:
    """Return one row per occurrence of a rare ``word``, and at least one row per document.

    ``hits`` holds up to ``radius`` hits on each side, and ``place`` is the word's index in that array.
    """

    def with_context(hit: Column, hit_index: Column) -> Column:
        n_before = F.least(hit_index, F.lit(radius))
        context = F.slice(
            "hits", hit_index - n_before + 1, n_before + 1 + radius
        ).alias("hits")
        record = F.struct(hit.word.alias("word"), n_before.alias("place"), context)
        return F.when(hit.word.isin(*rare_words), record)

    rare_hits = F.array_compact(F.transform("hits", with_context))
    return doc_hits.select(*FILE_KEY, F.inline_outer(rare_hits))


def _find_candidates(rare_hits: DataFrame, index: DataFrame) -> DataFrame:
    """Join rare words to their postings and compute each candidate's ``start`` position.

    If all of a posting's ``companions`` match at their relative offsets, ``passage`` holds the
    surrounding vocabulary words, with ``|`` marking each gap.
    """

    def hit_at(offset: Column | int) -> Column:
        return F.get("hits", F.col("place") + offset)

    def is_aligned(companion: Column) -> Column:
        hit = hit_at(companion.shift)
        return (hit.position - hit_at(0).position == companion.shift) & (
            hit.word == companion.word
        )

    def format_hit(offset: Column) -> Column:
        gap = F.when(
            hit_at(offset).position - hit_at(offset - 1).position > 1, "| "
        ).otherwise("")
        in_window = (hit_at(offset).position - hit_at(0).position).between(
            F.col("first"), F.col("last")
        )
        return F.when(in_window, F.concat(gap, hit_at(offset).word))

    context = F.array_join(F.transform(F.sequence("first", "last"), format_hit), " ")
    passage = F.when(
        F.forall("companions", is_aligned), F.concat(F.lit(" "), context, F.lit(" "))
    )
    return rare_hits.join(F.broadcast(index), "word", "left").withColumns(
        {
            "start": (hit_at(0).position + F.col("first")).cast("long"),
            "passage": passage,
        }
    )


def _score() -> Column:
    """Return a candidate's score, or null unless its passage contains every key phrase."""

    def contains_phrase(phrase: Column) -> Column:
        return F.contains("passage", F.concat(F.lit(" "), phrase, F.lit(" ")))

    matched_terms = F.filter("terms", lambda term: contains_phrase(term.word))
    return F.when(
        F.forall("key_phrases", contains_phrase),
        F.aggregate(matched_terms, F.lit(0.0), lambda score, term: score + term.share),
    )
