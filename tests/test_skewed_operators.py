"""Tests for the large-table and data-skew code paths of joins, cubes and connected components."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from metricmill.operators.components import connected_components
from metricmill.operators.cubes import (
    MAX_PROFILE_LENGTH,
    count_distinct_by_grouping_sets,
)
from metricmill.operators.joins import Lookup, salted_join
from metricmill.operators.reshape import create_literal_df
from metricmill.plans.audience.queries import messenger_contact_groups
from metricmill.plans.audience.sql import MESSENGER_CONTACT_GROUPS
from metricmill.plans.experiments.queries import experiment_scorecard
from metricmill.plans.experiments.sql import EXPERIMENT_SCORECARD
from metricmill.plans.studies.queries import comment_tfidf
from metricmill.plans.studies.sql import COMMENT_TFIDF
from metricmill.settings import BROADCAST_BYTES
from metricmill.streaming.queries import stream_experiment_monitor
from metricmill.streaming.sql import STREAM_EXPERIMENT_MONITOR
from tests.compare import assert_matches_sql

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_lookup_spreads_hot_key_across_partitions_and_keeps_all_matches(spark):
    rows = [(None if n % 10 else n, n) for n in range(3000)]
    lookup_rows = [(None, "hot"), (None, "hotter"), (10, "cold"), (11, "unused")]
    lookup = Lookup(
        create_literal_df(spark, lookup_rows, "key int, name string"), ["key"]
    )
    joined_df = lookup.attach_to(
        create_literal_df(spark, rows, "key int, n int").repartition(3), "left"
    )
    actual = joined_df.withColumn("task", F.spark_partition_id()).collect()

    expected = [
        (key, n, name)
        for key, n in rows
        for name in [x for k, x in lookup_rows if k == key] or [None]
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert max(Counter(row["task"] for row in actual).values()) < len(actual) / 3


def test_salted_join_with_precomputed_counts_spreads_rows_with_map_columns(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 10 = 0, id, -1) AS key", "map('n', id) AS tags"
    )
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"], counted_in="count")
    actual = joined_df.selectExpr(
        "tags.n", "count", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, 2700 if n % 10 else 1) for n in range(3000)
    ]
    assert max(Counter(row["task"] for row in actual).values()) < len(actual) / 3


@pytest.mark.parametrize("known", [[1], [1, None]])
def test_broadcast_lookup_is_null_safe(spark, configure, known):
    configure({BROADCAST_BYTES.key: BROADCAST_BYTES.default})
    lookup_df = create_literal_df(
        spark, ((key, True) for key in known), "key int, found boolean"
    )
    lookup = Lookup(lookup_df, ["key"])
    joined_df = lookup.attach_to(
        create_literal_df(spark, zip([1, 2, None]), "key int"), "left"
    )
    assert lookup.is_small
    assert dict(joined_df.collect()) == {
        key: key in known or None for key in (1, 2, None)
    }


def test_cube_distinct_counts_are_exact_for_short_and_long_profiles(spark):
    rng = random.Random(3)
    values = [None, *range(MAX_PROFILE_LENGTH)]
    units = [*range(200), *range(200), *[-1, -2] * 30]
    rows = {(unit, rng.choice(values), rng.choice(values[:3]), 1) for unit in units}
    grouping_sets = {"none": [], "a": ["a"], "b": ["b"], "both": ["a", "b"]}

    cells = defaultdict(list)
    for unit, a, b, _ in rows:
        for name, columns in grouping_sets.items():
            cells[
                name, a if "a" in columns else None, b if "b" in columns else None
            ].append(unit)
    df = create_literal_df(spark, rows, "unit int, a int, b int, n int")
    actual = set(
        map(
            tuple,
            count_distinct_by_grouping_sets(
                df, [], "unit", grouping_sets, ["n"]
            ).collect(),
        )
    )
    assert actual == {
        (*cell, len(set(members)), len(members)) for cell, members in cells.items()
    }


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(4).sample(range(1000, 2000), 200)
    edges = [*zip(chain, chain[1:]), *((0, leaf) for leaf in range(1, 150))]
    edges_df = create_literal_df(
        spark, [*edges, (-5, -6), (-6, -5), (-9, -9)], "a long, b long"
    )
    members = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        {-9},
        {-5, -6},
        set(range(150)),
        set(chain),
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(comment_tfidf, COMMENT_TFIDF, id="tfidf"),
        pytest.param(experiment_scorecard, EXPERIMENT_SCORECARD, id="scorecard"),
        pytest.param(messenger_contact_groups, MESSENGER_CONTACT_GROUPS, id="contacts"),
        pytest.param(stream_experiment_monitor, STREAM_EXPERIMENT_MONITOR, id="stream"),
    ],
)
def test_queries_match_reference_sql_without_broadcast_joins(
    spark, awkward_dir, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
