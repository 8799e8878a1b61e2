"""Tests for the Jaccard self-join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricmill.concurrency import run_concurrently
from metricmill.llm.common.frames import read_corpus_table
from metricmill.llm.jaccard import screening, spanning, verification
from metricmill.llm.jaccard.cliques import find_cliques
from metricmill.llm.jaccard.join import (
    drop_near_duplicates,
    near_duplicate_components,
    near_duplicate_groups,
)
from metricmill.llm.jaccard.segments import layouts
from metricmill.llm.queries import similar_documents
from metricmill.llm.sql import LINKED_DOCUMENTS, SIMILAR_DOCUMENTS
from metricmill.operators.reshape import create_literal_df
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    ascii_lower,
    spaced_words,
    with_conflicting_columns,
    words,
)


def brute_force(texts, shingle_size, threshold):
    shingle_sets = []
    for tokens in (spaced_words(ascii_lower(text)) for text in texts):
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    component_ids, degrees = list(range(len(texts))), Counter()
    for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2):
        overlap = len(x & y)
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(x) + len(y) - overlap
        ):
            degrees.update((a, b))
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (n, len(shingle_sets[n]), component_ids[n], degrees[n])
        for n in range(len(texts))
    ]


def with_group_sizes(rows):
    sizes = Counter(row[2] for row in rows)
    return [(*row[:3], sizes[row[2]]) for row in rows]


def assert_matches_brute_force(spark, texts, shingle_size, threshold):
    docs = make_documents(spark, enumerate(texts))
    expected = brute_force(texts, shingle_size, threshold)
    group_rows, component_rows = run_concurrently(
        spark,
        [
            lambda: near_duplicate_groups(docs, shingle_size, threshold).collect(),
            lambda: near_duplicate_components(docs, shingle_size, threshold).collect(),
        ],
    )
    assert sorted(map(tuple, group_rows)) == expected
    assert sorted(map(tuple, component_rows)) == with_group_sizes(expected)


def make_loose_duplicates(n_copies, edit_counts):
    """Return copies of a text with random words replaced, so few pairs reach 0.9 similarity."""
    rng = random.Random(n_copies)
    texts = []
    for copy in range(n_copies):
        replaced = rng.sample(range(300), rng.choice(edit_counts))
        texts.append(
            " ".join(f"x{copy}" if n in replaced else f"w{n}" for n in range(300))
        )
    return texts


@pytest.fixture
def tile_rows(monkeypatch):
    """Record how many rows each connected-components pass sends to its comparison tiles."""
    row_counts = []

    def compare_spy(df, tile_assignments, threshold):
        row_counts.append(df.select(F.explode(tile_assignments)).count())
        return verification.compare(df, tile_assignments, threshold)

    monkeypatch.setattr(spanning, "compare", compare_spy)
    return row_counts


@pytest.mark.parametrize(("length", "threshold"), [(3, 0.9), (5, 0.8)])
def test_matches_brute_force_on_varied_lengths_chains_and_boilerplate(
    spark, length, threshold
):
    rng = random.Random(length)
    texts = []
    for size in (4, 12, 20, 34, 37, 66, 70, 130, 140, 260, 1030):
        original = words(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + size // 40))
            for _ in range(8)
        ]
        texts += [
            original[: size - cut] for cut in (1, size // 10, size // 6, size // 5)
        ]
    chain_text, template, long_text = (
        words(rng, 200),
        words(rng, 90),
        words(rng, 60_000),
    )
    texts += [chain_text := apply_random_edits(rng, chain_text, 3) for _ in range(25)]
    texts += [template + words(rng, rng.randint(0, 30)) for _ in range(160)]
    texts += [long_text, apply_random_edits(rng, long_text, 200)]
    joined = [
        rng.choice([str, str.upper])(" ".join(text)) for text in texts
    ] + 2 * EDGE_CASE_TEXTS
    rng.shuffle(joined)
    assert_matches_brute_force(spark, joined, length, threshold)


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_matches_brute_force_with_small_vocabulary_and_many_tiles(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(verification, "BLOCK_SETS", 16)
    monkeypatch.setattr(verification, "MATRIX_CELLS", 256)
    monkeypatch.setattr(screening, "MERGE_KEYS", 8)
    monkeypatch.setattr(screening, "TOKENS_PER_BUCKET", 200)
    rng = random.Random(7)
    vocabulary = [f"w{n}" for n in range(60)]
    base_sets = [rng.sample(vocabulary, rng.randint(2, 40)) for _ in range(25)]
    subsets = (
        [word for word in rng.choice(base_sets) if rng.random() < 0.85]
        for _ in range(300)
    )
    texts = [
        " ".join(subset + rng.sample(vocabulary, rng.randint(0, 2)))
        for subset in subsets
    ]
    assert_matches_brute_force(spark, texts, 1, threshold)


def test_finds_all_edges_in_dense_clusters_with_outliers(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(verification, "BLOCK_SETS", 8)
    rng = random.Random(11)
    first, second = words(rng, 120), words(rng, 131)
    texts = [
        apply_random_edits(rng, first, rng.choice([0, 1, 1, 1, 2, 3, 5]))
        for _ in range(220)
    ]
    texts += [second + words(rng, 1) for _ in range(90)]
    texts += [first[:-cut] for cut in range(1, 30)]
    assert_matches_brute_force(spark, [" ".join(text) for text in texts], 5, 0.8)


def test_unmatched_sets_fall_back_to_full_group_comparison(
    spark, monkeypatch, tile_rows
):
    monkeypatch.setattr(verification, "BLOCK_SETS", 12)
    texts = make_loose_duplicates(600, [3, 3, 3, 3, 4, 5])
    actual = near_duplicate_components(
        make_documents(spark, enumerate(texts)), 3, 0.9
    ).collect()
    assert sorted(map(tuple, actual)) == with_group_sizes(brute_force(texts, 3, 0.9))
    assert len(tile_rows) > 1


def test_tile_replication_is_bounded_for_sparse_cluster(spark, tile_rows):
    size = 5000
    docs = make_documents(spark, enumerate(make_loose_duplicates(size, [3])))
    components = near_duplicate_components(docs, 3, 0.9).select(
        "component_id", "group_size"
    )
    assert [tuple(row) for row in components.distinct().collect()] == [(0, size)]
    assert sum(tile_rows) < 3.5 * size


def test_few_stages_use_all_shuffle_partitions_on_small_chain(spark, configure):
    partitions = 23
    configure(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 100))
        for start in range(0, 120, 4)
    ]
    tracker = spark.sparkContext.statusTracker()
    last_job = max(tracker.getJobIdsForGroup(), default=-1)
    actual = near_duplicate_components(
        make_documents(spark, enumerate(texts)), 3, 0.9
    ).collect()
    assert sorted(map(tuple, actual)) == with_group_sizes(brute_force(texts, 3, 0.9))

    jobs = (
        tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup() if job > last_job
    )
    stages = filter(
        None, map(tracker.getStageInfo, {n for job in jobs for n in job.stageIds})
    )
    assert 0 < sum(stage.numCompletedTasks >= partitions for stage in stages) <= 25


def test_clique_includes_sets_within_half_max_distance_of_centre(spark):
    centre = list(range(100))
    token_lists = [
        centre,
        centre[10:],
        centre[:-11],
        [*centre, *range(200, 212)],
        list(range(113)),
    ]
    rows = [(n, n + 1, tokens, len(tokens)) for n, tokens in enumerate(token_lists)]
    sets = create_literal_df(
        spark, rows, "set_id long, copies long, tokens array<long>, n_shingles int"
    )
    members = sets.selectExpr("set_id", "0L AS group")
    group_sizes = create_literal_df(spark, [(0, len(rows))], "group long, size long")
    actual = find_cliques(sets, members, group_sizes, Fraction(4, 5)).collect()
    assert sorted(map(tuple, actual)) == [(0, 0, 6), (1, 0, 5), (3, 0, 3)]


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (5, 8, 9, 10)]
)
def test_compatible_sizes_share_a_band_and_probe_more_units_than_max_differences(
    threshold,
):
    required_units = {size: {} for size in range(1, 300)}
    for layout in layouts(np.arange(300), threshold):
        assert (layout.needed <= layout.n_segments).all()
        for size, band, n_units in zip(layout.sets, layout.band, layout.needed):
            required_units[size][band] = n_units
    for small in required_units:
        for large in range(small, min(300, int(small / threshold) + 1)):
            max_differences = (1 - threshold) / (1 + threshold) * (small + large)
            band = max(required_units[small])
            assert (
                min(required_units[small][band], required_units[large][band])
                > max_differences
            )


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, as_if_large
):
    rng = random.Random(9)
    a, b, c, d = (" ".join(words(rng, 100)) for _ in range(4))
    rows = [
        (5, a),
        (5, a),
        (6, f"{a} more"),
        (None, a),
        (7, b),
        (7, c),
        (None, d),
        (None, d),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (8, None), (8, None), (9, "")]), "one_stays"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [(5, a), (7, b), (7, c), (None, d), (8, None), (8, None), (9, "")]
    )


def test_rejects_threshold_below_half(spark):
    with pytest.raises(ValueError):
        near_duplicate_groups(make_documents(spark, []), threshold=0.4)


def test_similar_documents_matches_sql(spark, sample_dir):
    assert_matches_sql(
        similar_documents(spark, sample_dir), SIMILAR_DOCUMENTS, sample_dir
    )


def test_edge_counts_match_sql(spark, sample_dir):
    groups = near_duplicate_groups(
        read_corpus_table(spark, sample_dir, "documents"), 3, 0.9
    )
    assert_matches_sql(groups, LINKED_DOCUMENTS, sample_dir)
