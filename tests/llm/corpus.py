"""Small test corpora. All words and sentences are synthetic."""

import math
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.operators.reshape import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": "th er in on an re ed st ly ing".split(),
    "bb": "sch ung ge ei ö ü keit pf tz be".split(),
    "cc": "ка ло ми ну ст ра ве ще ны по".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "é\u00a0ß \u2003 😀",
    "a\x00b c",
    "\n\nx\n\nx\n",
]

EDGE_CASE_VECTORS = [
    None,
    [None, 1.0, 2.0],
    [math.nan, 1.0, 2.0],
    [1.0, -math.inf, 2.0],
]


def words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random text with one sentence per line."""
    tokens = words(rng, num_words, lang)
    lines = (" ".join(tokens[start : start + 12]) for start in range(0, num_words, 12))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with random word substitutions, deletions and insertions."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    padded_rows = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    return create_literal_df(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(3)


def make_pages(spark: SparkSession, rows) -> DataFrame:
    return create_literal_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


def make_embeddings(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    return create_literal_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to ``'mine'`` whose names collide with an operator's internal columns."""
    conflicting_names = ("row", "doc", "variant", "count", "_salt", "with.dot", *names)
    return df.select("*", *(F.lit("mine").alias(name) for name in conflicting_names))
