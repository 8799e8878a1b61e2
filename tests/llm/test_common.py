"""Tests for the array, tokenization and fitting helpers against pure Python references."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metricmill.errors import ConvergenceError
from metricmill.llm.common.arrays import merge_intervals, duplicate_mask
from metricmill.llm.common.batches import slices_by_weight, rebatch_by_key
from metricmill.llm.common.frames import training_sample
from metricmill.llm.common.lbfgs import minimize
from metricmill.llm.common.words import ALPHANUMERIC, TokenizedTexts
from tests.llm.corpus import plain_words, spaced_words

TEXTS = st.lists(
    st.text("aAzZ09 \t\n\x0b\x1c\x00.,_é\u00a0\u212a😀", max_size=40), max_size=5
)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    encoded = [text.encode() for text in texts]
    for tokenized, tokenize in (
        (TokenizedTexts(encoded), spaced_words),
        (TokenizedTexts(encoded, ALPHANUMERIC, lower=True), plain_words),
    ):
        expected = [word for text in texts for word in tokenize(text)]
        assert [word.decode() for word in tokenized.to_arrow().to_pylist()] == expected
        assert tokenized.counts.tolist() == [len(tokenize(text)) for text in texts]
        hashes = tokenized.hashes().tolist()
        assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None)
@given(TEXTS)
def test_char_spans_use_code_point_offsets(texts):
    tokenized = TokenizedTexts(text.encode() for text in texts)
    indices = np.arange(len(tokenized.starts))
    spans = zip(
        tokenized.text_of(indices), *tokenized.char_spans(indices, indices + 1).values()
    )
    expected = [word for text in texts for word in spaced_words(text)]
    assert [
        texts[text_index][start:end] for text_index, start, end in spans
    ] == expected


def test_long_word_hash_depends_on_every_byte():
    variants = [b"x" * pos + b"y" + b"x" * (99 - pos) for pos in range(100)]
    assert len(set(TokenizedTexts(variants).hashes().tolist())) == 100


def test_intervals_merge_within_a_group_only():
    starts, ends, groups = np.array(
        [[4, 6, 0], [0, 4, 0], [1, 2, 0], [6, 7, 1], [8, 9, 1]]
    ).T
    assert np.stack(merge_intervals(starts, ends, groups), 1).tolist() == [
        [0, 6, 0],
        [6, 7, 1],
        [8, 9, 1],
    ]


def test_duplicate_mask_flags_all_occurrences():
    assert duplicate_mask(np.array([5, 1, 5, 2, 5])).tolist() == [
        True,
        False,
        True,
        False,
        True,
    ]


def test_slices_by_weight_covers_all_rows_including_oversized():
    actual = slices_by_weight(np.array([3, 3, 50, 0, 1]), 5)
    assert actual == [slice(0, 2), slice(2, 3), slice(3, 5)]


def test_rebatch_by_key_never_splits_a_group():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [2, 3, 4])
    ]
    actual = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert actual == [[1, 1, 1], [2, 2, 2, 3], [4]]


def test_minimize_converges_or_raises_convergence_error():
    scales = np.geomspace(1, 1000, 30)
    optimum = np.arange(30.0)

    def quadratic_loss(weights):
        return scales @ (weights - optimum) ** 2, 2 * scales * (weights - optimum)

    assert minimize(quadratic_loss, 30, tolerance=1e-12) == pytest.approx(
        optimum, abs=1e-4
    )
    with pytest.raises(ConvergenceError):
        minimize(quadratic_loss, 30, max_steps=3)


def test_training_sample_is_capped_per_group_and_independent_of_partitioning(spark):
    df = spark.range(3000).withColumn("group", F.col("id") >= 4)
    sample, repartitioned_sample = (
        sorted(training_sample(input_df, F.col("id"), 20, "group").collect())
        for input_df in (df, df.repartition(5))
    )
    assert sample == repartitioned_sample
    assert Counter(row.group for row in sample) == {True: 10, False: 4}
