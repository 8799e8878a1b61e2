"""Tests for license detection: base phrases, fuzzy matches, and notices missing a key phrase."""

import math
import random
import re
from collections import Counter

import pytest

from metricmill.llm.licenses.scan import MIN_SCORE, SLACK_WORDS, scan_licenses
from metricmill.llm.licenses.templates import TEMPLATES, Template
from metricmill.llm.queries import license_labels
from metricmill.llm.sql import BASE_LICENSE_PHRASES
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    plain_words,
    with_conflicting_columns,
)


def scan_texts(spark, texts, *templates):
    return sorted(
        scan_licenses(make_documents(spark, enumerate(texts)), *templates).collect()
    )


def test_counts_every_base_phrase_occurrence(spark):
    texts = [
        "UNDER the\nMIT-License, or CC_BY_NC; under the mit license",
        "x " * 100_000 + "Apache License, Version 2.0",
        "the mit license under the mit",
        "under the mit licenses, under the mït license, cc by ncé, cc by the nc",
    ]
    assert [row[1:6] for row in scan_texts(spark, texts)] == [
        (12, 3, 0, 8, "cc-by-nc,mit"),
        (100_005, 1, 100_000, 100_000, "apache-2"),
        (6, 0, None, None, ""),
        (15, 0, None, None, ""),
    ]


def test_detects_every_template_individually_and_concatenated(spark):
    notices = [re.sub("[{}]", "", template.text) for template in TEMPLATES]
    *individual, combined = scan_texts(spark, [*notices, "\n".join(notices)])
    assert [(row.labels, row.score) for row in individual] == [
        (template.label, 1.0) for template in TEMPLATES
    ]
    assert combined.labels.split(",") == sorted(
        {template.label for template in TEMPLATES}
    )


def test_fuzzy_match_requires_exact_key_phrases(spark):
    notice = (
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License"
    )
    reworded = notice.replace("as published by", "as it was first issued by")
    texts = [
        reworded,
        notice.replace("version 3", "version 9"),
        notice.replace("General", "Kind"),
    ]
    actual = scan_texts(spark, [*texts, " ".join(sorted(notice.split()))])
    assert [row.labels for row in actual] == ["gpl-3", "", "", ""]
    assert 0.7 < actual[0].score < 1 and actual[0].n_base == 0


def test_detects_spdx_identifiers_and_older_versions(spark):
    notices = [
        f"SPDX-License-Identifier: {name}"
        for name in ("LGPL-2.1", "AGPL-3.0", "MPL-2.0")
    ]
    actual = scan_texts(spark, [*notices, "Creative Commons Attribution 3.0"])
    assert [row.labels for row in actual] == ["lgpl", "agpl-3", "mpl-2", "cc-by"]


def brute_force(texts):
    """Return each text's labels and best score by matching every template at every position."""
    docs = list(map(plain_words, texts))
    doc_freqs = Counter(word for words in docs for word in set(words))
    matches = [[] for _ in docs]
    for template in TEMPLATES:
        template_words, key_positions = template.words, template.key_places
        slack = 0 if template.is_base else SLACK_WORDS
        idf = {
            word: 1 + math.log((1 + len(docs)) / (1 + doc_freqs[word]))
            for word in template_words
        }
        for words, doc_matches in zip(docs, matches):
            word_at = dict(enumerate(words)).get
            for start in range(-len(template_words), len(words)):
                if any(
                    all(word_at(start + n) == template_words[n] for n in phrase)
                    for phrase in key_positions
                ):
                    window = words[
                        max(start - slack, 0) : start + len(template_words) + slack
                    ]
                    score = sum(idf.get(word, 0) for word in set(window)) / sum(
                        idf.values()
                    )
                    has_key_phrases = all(
                        f" {key} " in f" {' '.join(window)} "
                        for key in template.key_phrases
                    )
                    doc_matches += [(template.label, score)] * (
                        has_key_phrases and score >= MIN_SCORE
                    )
    return [
        (
            ",".join(sorted(dict(doc_matches))),
            pytest.approx(max((s for _, s in doc_matches), default=0)),
        )
        for doc_matches in matches
    ]


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(0)
    # Apply random edits to the notices to exercise fuzzy matching.
    notices = [
        apply_random_edits(rng, template.words * 2, rng.randint(0, 5))
        for template in TEMPLATES * 12
    ]
    offsets = (rng.randrange(len(words)) for words in notices)
    texts = [
        " ".join(words[offset:] + rng.choice(notices)[:9])
        for words, offset in zip(notices, offsets)
    ]
    actual = [(row.labels, row.score) for row in scan_texts(spark, texts)]
    assert actual == brute_force(texts)
    assert len({score for _, score in actual}) > 5


def test_counts_overlapping_phrase_matches(spark):
    (row,) = scan_texts(
        spark, ["la la la la"], [Template("song", "la la"), Template("note", "la")]
    )
    assert (row.n_base, row.last_word, row.labels) == (7, 3, "note,song")


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "cc by nc"),
        (None, "cc by nc"),
        (None, "cc by sa"),
    ]
    actual = scan_licenses(
        with_conflicting_columns(make_documents(spark, rows), "words", "score")
    ).collect()
    assert {tuple(row) for row in actual} == {
        *(
            (n, len(plain_words(text)), 0, None, None, "", "", 0.0)
            for n, text in rows[:-3]
        ),
        (None, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1.0),
        (None, 3, 0, None, None, "", "cc-by-sa", 1.0),
    }
    assert len(actual) == len(rows) - 1


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError):
        scan_texts(spark, [], [Template("none", "...")])


def test_license_labels_matches_sql_without_python_udfs(spark, sample_dir, capsys):
    result = license_labels(spark, sample_dir)
    assert_matches_sql(result.drop("labels", "score"), BASE_LICENSE_PHRASES, sample_dir)
    result.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
