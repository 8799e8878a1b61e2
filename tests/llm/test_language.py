"""Tests for forward-backward against brute force, and language identification on synthetic text."""

import random
import zlib
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricmill.llm.common.frames import read_corpus_table
from metricmill.llm.language.chain_crf import Chains, forward_backward
from metricmill.llm.language.labelling import identify_languages
from metricmill.llm.language.training import train_language_model
from metricmill.llm.queries import document_languages
from tests.llm.corpus import make_documents, prose, with_conflicting_columns


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (None, prose(rng, 80, lang), lang)
        for lang in ["aa"] * 300 + ["bb"] * 40 + ["cc"] * 3
    ]
    invalid_rows = [(1, None, "xx"), (2, "12 34", "xx"), (3, prose(rng, 80), None)]
    return train_language_model(
        make_documents(spark, rows + invalid_rows), max_docs=150
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(2)
    lengths = np.array([2, 0, 4, 1])
    emissions = rng.uniform(0.1, 2, (7, 3))
    transitions = rng.uniform(0.1, 2, (3, 3))
    edges = [*pairwise(range(2)), *pairwise(range(2, 6))]
    marginals = np.zeros((7, 3))
    transition_counts = np.zeros((3, 3))
    for labels in product(range(3), repeat=7):
        transition_indices = tuple(zip(*((labels[a], labels[b]) for a, b in edges)))
        weight = (
            emissions[range(7), labels].prod() * transitions[transition_indices].prod()
        )
        marginals[range(7), labels] += weight
        np.add.at(transition_counts, transition_indices, weight)

    chains = Chains(lengths)
    normalizer = marginals[0].sum()
    actual = forward_backward(chains, emissions[chains.order], transitions)
    assert actual[0] == pytest.approx(marginals[chains.order] / normalizer)
    assert actual[1] == pytest.approx(transition_counts / normalizer)
    assert actual[2] == pytest.approx(np.log(normalizer))


def test_model_includes_rare_languages_and_favours_self_transitions(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_splits_code_switched_text_at_language_boundaries(spark, model):
    rng = random.Random(3)
    sizes = [("bb", 30), ("cc", 5), ("aa", 60_000), ("bb", 8)]
    parts = [(lang, prose(rng, size, lang).removesuffix(".")) for lang, size in sizes]
    text = " 12 ".join(part for _, part in parts)
    (row,) = identify_languages(
        make_documents(spark, [(1, text, "cc")]), model
    ).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    assert row.lang_pred == "aa" and 0.95 < row.score < 1


def test_decodes_long_text_as_single_chain(spark, model):
    rng = random.Random(4)
    text = " ".join(
        prose(rng, size, lang) for lang, size in (("bb", 3000), ("aa", 2500))
    )
    sticky_transitions = np.where(np.eye(3), 0.0, -60.0)
    weak_emission_model = replace(
        model, weights=model.weights / 1000, transitions=sticky_transitions
    )
    (row,) = identify_languages(
        make_documents(spark, [(1, text)]), weak_emission_model
    ).collect()
    assert len(row.spans) == 1


def test_tie_resolves_to_first_language(spark, model):
    uniform_model = replace(
        model, weights=model.weights * 0, transitions=model.transitions * 0
    )
    (row,) = identify_languages(
        make_documents(spark, [(1, "щены")]), uniform_model
    ).collect()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(1 / 3))


def test_held_out_labels_do_not_leak_into_training(spark, output):
    rng = random.Random(5)
    languages = ["aa", "bb"] * 20
    docs = make_documents(
        spark, [(n, prose(rng, 9, lang), lang) for n, lang in enumerate(languages)]
    )
    relabelled = docs.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    )
    predictions = []
    for name, df in (("real", docs), ("relabelled", relabelled)):
        df.write.parquet(f"{output}/{name}/documents.parquet")
        predictions.append(
            sorted(document_languages(spark, f"{output}/{name}").collect())
        )
    assert predictions[0] == predictions[1]


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 + 34", "😀 — ©", "12 + 34"]
    rows = [*((None, text) for text in texts), (1, "ЩЕНЫ!"), (2, "漢字")]
    predictions = identify_languages(
        with_conflicting_columns(make_documents(spark, rows), "score", "result"), model
    )
    sorted_rows = sorted(predictions.collect(), key=lambda row: row.doc_id or 0)
    assert [(row.lang_pred, row.score, row.spans) for row in sorted_rows[:-2]] == [
        ("und", 0, [])
    ] * 6
    assert (
        sorted_rows[-2].lang_pred == "cc"
        and sorted_rows[-1].lang_pred in model.languages
    )


def test_handles_training_data_with_zero_or_one_language(spark):
    for lang, expected in ((None, ("und", 0.0)), ("aa", ("aa", 1.0))):
        docs = make_documents(spark, [(1, "some words", lang)])
        (row,) = identify_languages(docs, train_language_model(docs)).collect()
        assert (row.lang_pred, row.score) == expected


def test_accuracy_on_held_out_documents(spark, sample_dir):
    ground_truth = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    predictions = (
        document_languages(spark, sample_dir).join(ground_truth, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.97
    )
