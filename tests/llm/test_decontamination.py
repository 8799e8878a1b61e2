"""Tests for benchmark decontamination against a brute-force n-gram index."""

import random
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from metricmill.llm.decontamination import (
    BenchmarkAutomaton,
    drop_contaminated,
    find_contamination,
)
from metricmill.llm.queries import benchmark_overlap
from metricmill.llm.sql import BENCHMARK_OVERLAP
from metricmill.operators.reshape import create_literal_df
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    plain_words,
    with_conflicting_columns,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force(texts, items, window):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = plain_words(text)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            ngram_index[tuple(tokens[start : start + window])].add(item_id)
    for tokens in map(plain_words, texts):
        hits, ids = set(), set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(tokens) - size + 1):
                if matched_ids := ngram_index.get(tuple(tokens[start : start + size])):
                    hits.update(range(start, start + size))
                    ids |= matched_ids
        yield sorted(hits), sorted(map(str, ids - {None})), bool(hits) and 20 * len(
            hits
        ) >= len(tokens)


def assert_matches_brute_force(spark, texts, items, window, **options):
    docs = make_documents(spark, enumerate(texts))
    benchmark = create_literal_df(spark, items, ITEMS_SCHEMA)
    actual = sorted(
        find_contamination(docs, benchmark, window=window, **options).collect()
    )
    for row, (hits, ids, contaminated) in zip(
        actual, brute_force(texts, items, window), strict=True
    ):
        tokens = plain_words(row.text)
        assert (row.n_words, row.n_hit, row.item_ids) == (len(tokens), len(hits), ids)
        assert row.contaminated == contaminated
        assert [pos for span in row.spans for pos in range(*span[:2])] == hits
        for first_word, end_word, start_char, end_char in row.spans:
            assert (
                plain_words(row.text[start_char:end_char])
                == tokens[first_word:end_word]
            )


def test_excerpts_with_varied_length_offset_case_and_punctuation(spark):
    rng = random.Random(1)
    question = words(rng, 40, "bb")
    short_item = words(rng, 4, "cc")
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:25])),
        (2, ", ".join(short_item)),
    ]
    items += [(2, ", ".join(short_item)), (3, None), (4, "?!"), (None, "nameless item")]
    texts = [
        "é ".join(words(rng, 2))
        + " "
        + " -\n".join(question[start : start + size]).title()
        for start in range(28)
        for size in (12, 13, 14, 21)
    ]
    texts += [" ".join(question[start : start + 13]) for start in range(28)]
    texts += [" ".join(words(rng, size) + short_item) for size in (76, 77, 100_000)]
    texts += [
        " ".join(short_item[:2]),
        " ".join(short_item[2:]),
        "A NAMELESS item",
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, texts, items, 13)


@pytest.mark.parametrize("window", [1, 6, 7, 9])
def test_overlapping_matches_in_a_tiny_vocabulary(spark, window):
    rng = random.Random(window)

    def make_text(max_words):
        return " ".join(rng.choices("abc", k=rng.randint(4, max_words)))

    items = [(n, make_text(20)) for n in range(14)]
    texts = [make_text(60) for _ in range(200)]
    assert_matches_brute_force(spark, texts, items, window)


def test_rejects_benchmark_exceeding_size_limit(spark):
    with pytest.raises(ValueError, match="holds 12 bytes"):
        assert_matches_brute_force(
            spark, [], [(1, "some item")], 13, max_benchmark_bytes=11
        )


def test_scan_memory_does_not_grow_with_items_sharing_a_seed():
    prompt = "choose the best answer to this question"
    peaks = []
    texts = pa.array(
        [f"{prompt} {' '.join(words(random.Random(n), 9))}" for n in range(500)]
    )
    for num_items in (10, 5000):
        ids = [str(n) for n in range(num_items)]
        items = pa.table(
            {"item_id": ids, "text": [f"{prompt} a b c d e f{n}" for n in ids]}
        )
        automaton = BenchmarkAutomaton(items, 13)
        tracemalloc.start()
        assert not automaton.scan(texts).field("spans").flatten()
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.2 * peaks[0]


def test_drop_contaminated_matches_columns_separately_and_preserves_clean_rows(spark):
    items = [(1, "what is the made up answer", "forty two")]
    benchmark = create_literal_df(
        spark, items, "item_id long, question string, answer string"
    )
    rows = [(1, "Forty-two!"), (2, "made up answer forty"), (None, None), (None, None)]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "contaminated", "found"
    )
    clean_df = drop_contaminated(docs, benchmark, ["question", "answer"])
    assert Counter(clean_df.collect()) == Counter(
        docs.filter("doc_id IS DISTINCT FROM 1").collect()
    )


def test_prompt_shared_by_all_items_is_matched_in_bounded_memory():
    prompt = " ".join(f"w{n}" for n in range(14))
    ids = [str(n) for n in range(1500)]
    automaton = BenchmarkAutomaton(
        pa.table({"item_id": ids, "text": [f"{prompt} q{n}" for n in ids]}), 13
    )
    tracemalloc.start()
    contaminated, clean = automaton.scan(
        pa.array([f"{prompt} other " * 1500, "w0 w1"])
    ).to_pylist()
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    spans = [(span["first_word"], span["end_word"]) for span in contaminated["spans"]]
    assert spans == [(15 * n, 15 * n + 14) for n in range(1500)]
    assert (contaminated["item_ids"], clean["item_ids"]) == (ids, [])
    assert peak < 100 << 20


def test_empty_benchmark_produces_no_matches(spark):
    assert_matches_brute_force(spark, EDGE_CASE_TEXTS, [], 13)


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        benchmark_overlap(spark, sample_dir), BENCHMARK_OVERLAP, sample_dir
    )
