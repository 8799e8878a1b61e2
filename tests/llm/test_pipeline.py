"""Tests for the five pipeline stages on injected bad records, and every query on empty tables."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from metricmill.llm import queries
from metricmill.operators.reshape import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_embeddings,
    make_pages,
    prose,
    with_conflicting_columns,
)


def write_tables(spark, corpus_dir, doc_rows, benchmark_rows):
    docs = make_documents(spark, doc_rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    with_conflicting_columns(docs, "kept", "n_words", "spans").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark = create_literal_df(spark, benchmark_rows, "item_id long, text string")
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    make_pages(spark, []).write.parquet(f"{corpus_dir}/pages.parquet")
    make_embeddings(spark, []).write.parquet(f"{corpus_dir}/embeddings.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), [], [])


def test_each_stage_removes_only_its_injected_cases(spark, output):
    rng = random.Random(1)
    clean_texts = [prose(rng, rng.randint(100, 300)) for _ in range(150)]
    passage = prose(rng, 60)
    question = prose(rng, 30)
    unique_text = prose(rng, 100)
    injected = {
        200: prose(rng, 100).upper().replace(" ", "!! "),
        201: clean_texts[0],
        202: clean_texts[1] + " Indeed.",
        203: f"{prose(rng, 100)}\n{passage}",
        204: f"{passage}\n{unique_text}",
        205: f"{prose(rng, 100)}\n{question}",
    }
    rows = [
        (n, text, "aa", "web" if n % 10 else None) for n, text in enumerate(clean_texts)
    ]
    rows += [rows[5], *injected.items(), *enumerate(EDGE_CASE_TEXTS, 300)]
    corpus_dir = write_tables(spark, output, rows, [(1, question)])

    docs, ids_by_stage = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, corpus_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
        ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())

    assert ids_by_stage["quality_rules"] == sorted(
        [*range(150), 5, 201, 202, 203, 204, 205]
    )
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["substring_dedup"]
        == [*range(150), 203, 204, 205]
    )
    assert ids_by_stage["decontamination"] == [*range(150), 203, 204]
    expected = dict(enumerate(clean_texts)) | {203: injected[203], 204: unique_text}
    before_mixing = spark.read.parquet(f"{output}/decontamination").collect()
    assert {row.doc_id: row.text for row in before_mixing} == expected
    assert all(
        row.n_chars == len(row.text) and row.kept == "mine" for row in before_mixing
    )
    assert ids_by_stage["source_mixing"].count(10) > 1 and len(
        set(ids_by_stage["source_mixing"])
    ) < len(expected)


def test_run_deduplicates_long_text_without_truncating_it(spark, output):
    rng = random.Random(2)
    texts = [prose(rng, size) for size in (100_000, 200, 200)]
    rows = [*enumerate(texts), (7, texts[0]), (8, None)]
    mix = corpus_pipeline.run(spark, write_tables(spark, output, rows, []))
    assert sorted(mix.select("doc_id", "text", "kept").collect()) == [
        (doc_id, text, "mine") for doc_id, text in enumerate(texts)
    ]


def test_stages_after_quality_rules_keep_null_and_empty_texts_until_mixing(
    spark, output
):
    rows = [
        (None, None, None, None),
        (None, None, None, None),
        (1, ""),
        (2, "a few words"),
    ]
    corpus_dir = write_tables(spark, output, rows, [(None, None)])
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filter_stages, (_, mixing_stage) = corpus_pipeline.STAGES[1:]
    for _, stage in filter_stages:
        assert Counter(stage(spark, docs, corpus_dir).collect()) == Counter(
            docs.collect()
        )
    assert [row.doc_id for row in mixing_stage(spark, docs, corpus_dir).collect()] == [
        2
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.license_labels,
        queries.archived_pages,
        queries.repeated_passages,
        queries.source_mix,
        queries.main_texts,
        queries.similar_documents,
        queries.document_languages,
        queries.benchmark_overlap,
        queries.whitened_embeddings,
        queries.best_matches,
        queries.source_divergence,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
