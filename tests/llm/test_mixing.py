"""Tests for temperature mixing: exponent selection and weighted sampling of sources."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metricmill.llm.mixing import MixTarget, choose_exponent, temperature_mix
from metricmill.llm.queries import source_mix
from tests.llm.corpus import make_documents, spaced_words, with_conflicting_columns

SIZES = np.array([100, 1000, 100_000])
COUNTS = np.array([3, 1, 1])
TOTAL = int(SIZES @ COUNTS)


def expected_weights(exponent):
    scaled = np.repeat(SIZES, COUNTS) ** exponent
    return scaled / scaled.sum()


def test_exponent_meets_entropy_target():
    weights = expected_weights(
        choose_exponent(SIZES, COUNTS, TOTAL, MixTarget(0.8, math.inf))
    )
    assert -weights @ np.log(weights) / math.log(5) == pytest.approx(0.8)


def test_max_epochs_overrides_entropy_target():
    weights = expected_weights(
        choose_exponent(SIZES, COUNTS, TOTAL, MixTarget(1.0, max_epochs=4))
    )
    assert TOTAL * weights[0] / 100 == pytest.approx(4)


def test_sources_are_not_reweighted_when_entropy_target_is_met():
    assert choose_exponent(SIZES, COUNTS, TOTAL, MixTarget(entropy=0.01)) == 1
    assert choose_exponent(SIZES[:1], COUNTS[1:2], 100, MixTarget()) == 1


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        choose_exponent(SIZES, COUNTS, 5 * TOTAL, MixTarget(max_epochs=4))


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    sources = ["hot"] * 1500 + [None] * 150 + [""] * 100
    rows = [
        (n, "w " * rng.randint(1, 40), "aa", source) for n, source in enumerate(sources)
    ]
    return make_documents(spark, rows)


def test_each_source_fills_budget_with_full_epochs_first(skewed, as_if_large):
    samples = temperature_mix(
        skewed, MixTarget(entropy=0.9, block_tokens=300)
    ).collect()
    by_source = defaultdict(list)
    for row in sorted(samples, key=lambda row: row.token_offset):
        by_source[row.source].append(row)
    assert sum(rows[0].weight for rows in by_source.values()) == pytest.approx(1)

    for source, rows in by_source.items():
        end_offsets = np.cumsum([row.n_tokens for row in rows])
        assert [row.token_offset for row in rows] == [0, *end_offsets[:-1]]
        assert abs(end_offsets[-1] - rows[0].source_budget) <= 20
        first_quarter_tokens = sum(
            row.n_tokens for row in rows if row.mix_position < 0.25
        )
        assert abs(first_quarter_tokens - rows[0].source_budget / 4) <= 20
        repeat_counts = set(Counter(row.doc_id for row in rows).values())
        assert (
            repeat_counts == {1}
            if source == "hot"
            else repeat_counts == {rows[-1].epoch, rows[-1].epoch + 1}
        )

    orders = [
        [row.block for row in by_source[None] if row.epoch == epoch] for epoch in (0, 1)
    ]
    assert orders[0] != orders[1] and sorted(orders[0]) == sorted(orders[1])


def test_sampling_depends_on_seed_but_not_partitioning(skewed):
    def collect_samples(docs, seed):
        mix = temperature_mix(docs, MixTarget(budget=5000, seed=seed), F.length("text"))
        return sorted(mix.select("doc_id", "token_offset").collect())

    assert (
        collect_samples(skewed.repartition(7), 1)
        == collect_samples(skewed, 1)
        != collect_samples(skewed, 2)
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, " "), (None, "a b"), (3, "c"), (3, "c"), (4, "d " * 200_000)]
    samples = temperature_mix(
        with_conflicting_columns(make_documents(spark, rows), "draw", "Epoch")
    ).collect()
    assert Counter(
        (row.doc_id, row.n_tokens, row.epoch, row.draw) for row in samples
    ) == {
        (None, 2, 0, "mine"): 1,
        (3, 1, 0, "mine"): 2,
        (4, 200_000, 0, "mine"): 1,
    }


def test_source_mix_matches_budgets_from_exponent_grid_search(spark, sample_dir):
    sizes, max_doc_tokens = Counter(), 0
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        sizes[row["source"]] += len(spaced_words(row["text"]))
        max_doc_tokens = max(max_doc_tokens, len(spaced_words(row["text"])))

    def get_weights(exponent):
        total = sum(size**exponent for size in sizes.values())
        return {source: size**exponent / total for source, size in sizes.items()}

    def meets_entropy_target(exponent):
        return (
            -sum(w * math.log(w, len(sizes)) for w in get_weights(exponent).values())
            >= 0.95
        )

    def within_max_epochs(exponent):
        return all(
            w * sizes.total() <= 4 * sizes[name]
            for name, w in get_weights(exponent).items()
        )

    grid = [step / 10_000 for step in range(10_001)]
    expected = get_weights(
        max(
            max(filter(meets_entropy_target, grid)),
            min(filter(within_max_epochs, grid)),
        )
    )
    by_source = (
        source_mix(spark, sample_dir)
        .groupBy("source", "weight")
        .sum("n_tokens")
        .collect()
    )
    assert {source: weight for source, weight, _ in by_source} == pytest.approx(
        expected, rel=1e-3
    )
    assert all(
        abs(n_tokens - w * sizes.total()) <= max_doc_tokens / 2 + 1
        for _, w, n_tokens in by_source
    )
