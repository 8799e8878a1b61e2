"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from metricmill.llm.queries import repeated_passages
from metricmill.llm.sql import REPEATED_PASSAGES
from metricmill.llm.substrings.anchors import SHARD_OCCURRENCES
from metricmill.llm.substrings.dedup import drop_repeated_passages, remove_repeats
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    spaced_words,
    with_conflicting_columns,
    words,
)


def brute_force(rows, window):
    seen, tokens_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        tokens, removed = spaced_words(text), set()
        for start in range(len(tokens) - window + 1):
            ngram = tuple(tokens[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        tokens_by_doc[doc_id] = [
            token for pos, token in enumerate(tokens) if pos not in removed
        ]
    return tokens_by_doc


def assert_matches_brute_force(spark, texts, window):
    expected = brute_force(enumerate(texts), window)
    actual = remove_repeats(make_documents(spark, enumerate(texts)), window).collect()
    assert {row.doc_id: spaced_words(row.text) for row in actual} == expected
    for row in actual:
        original = texts[row.doc_id]
        assert row.n_words == len(spaced_words(original))
        assert row.n_removed == row.n_words - len(expected[row.doc_id])
        assert (
            sum(len(spaced_words(original[start:end])) for start, end in row.removed)
            == row.n_removed
        )
        assert row.n_removed or row.text == original


def test_dedup_handles_duplicates_shared_passages_and_long_texts(spark, as_if_large):
    rng = random.Random(1)
    passage = words(rng, 45)
    line = words(rng, 14)
    long_doc = words(rng, 120_000)
    texts = [
        long_doc,
        apply_random_edits(rng, long_doc, 300),
        ["again"] * 30_000,
        words(rng, 7) * 40,
    ]
    texts += [
        apply_random_edits(rng, long_doc[:400], rng.randint(0, 12)) for _ in range(30)
    ]
    texts += [long_doc[500:519], long_doc[600:620], long_doc[700:721]]
    for _ in range(3 * SHARD_OCCURRENCES):
        shared = rng.choice(
            [passage, passage, apply_random_edits(rng, passage, 2), line]
        )
        texts.append(
            words(rng, rng.randint(0, 15)) + shared + words(rng, rng.randint(0, 15))
        )
    joined = [
        rng.choice([" ", "\n", " \t"]).join(text) for text in texts
    ] + EDGE_CASE_TEXTS
    rng.shuffle(joined)
    assert_matches_brute_force(spark, joined, 20)


@pytest.mark.parametrize("window", [1, 6])
def test_dedup_handles_small_vocabulary_where_every_anchor_repeats(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("aAé", [9, 3, 1], k=rng.randint(0, 60)))
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, texts, window)


def test_dedup_preserves_line_breaks_and_drops_fully_duplicated_documents(spark):
    rows = [
        (1, "a b c"),
        (2, " é a b c\ny\n"),
        (3, "a b c  z"),
        (4, "w\na b\nc"),
        (5, "a b c\n"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*rows, (6, None)]), "n_removed", "marks", "edits"
    )
    deduped_df = drop_repeated_passages(docs_df, 3)
    assert deduped_df.columns == docs_df.columns
    assert {row.doc_id: (row.text, row.n_removed) for row in deduped_df.collect()} == {
        1: ("a b c", "mine"),
        2: (" é\ny\n", "mine"),
        3: ("z", "mine"),
        4: ("w", "mine"),
        6: (None, "mine"),
    }


def test_identical_rows_count_as_one_occurrence_and_null_ids_sort_last(spark):
    rows = [(None, "a b c"), (9, "a b c"), (9, "a b c"), (4, "x y z 1"), (4, "x y z 2")]
    result_df = remove_repeats(
        with_conflicting_columns(make_documents(spark, rows), "N_WORDS"), 3
    )
    actual = [
        (row.doc_id or 0, row.n_words, row.n_removed) for row in result_df.collect()
    ]
    assert sorted(actual) == [(0, 3, 3), (4, 4, 0), (4, 4, 3), (9, 3, 0), (9, 3, 0)]


def test_repeated_passages_query_matches_sql_and_shuffles_texts_once(
    spark, sample_dir, capsys
):
    result_df = repeated_passages(spark, sample_dir)
    assert_matches_sql(result_df, REPEATED_PASSAGES, sample_dir)
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == final_plan.count("ReusedExchange") == 1
