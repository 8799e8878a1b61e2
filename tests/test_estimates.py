"""Tests that approximate queries stay within their stated error bounds."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricmill.functions.sketches import estimate_union_cardinality, build_sketch
from metricmill.plans.audience import queries
from metricmill.plans.audience.sql import APP_ACTIVITY_SLICES, EXACT_USERS_BY_COUNTRY
from metricmill.streaming.queries import stream_active_users_approx
from metricmill.streaming.sql import EXACT_USERS_BY_SERVICE
from tests.compare import duckdb_rows, collect_rows

ESTIMATED_COLUMNS = ("active_users", "num_users", "dau", "per_user")

parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])


def estimates_by_exact_columns(rows):
    return {
        frozenset(item for item in row.items() if item[0] not in ESTIMATED_COLUMNS): [
            row[name] for name in ESTIMATED_COLUMNS if name in row
        ]
        for row in rows
    }


@parametrize_datasets
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.activity_slices_approx, APP_ACTIVITY_SLICES, id="slices"),
        pytest.param(
            queries.active_users_rollup_approx, EXACT_USERS_BY_COUNTRY, id="rollup"
        ),
        pytest.param(stream_active_users_approx, EXACT_USERS_BY_SERVICE, id="stream"),
    ],
)
def test_approx_user_counts_are_within_five_percent(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    rows = collect_rows(query(spark, data_dir))
    estimated, exact = map(
        estimates_by_exact_columns, (rows, duckdb_rows(sql, data_dir))
    )
    assert estimated.keys() == exact.keys() and len(rows) == len(exact)
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05)


def test_sketch_union_estimates_one_million_distinct_users(spark):
    visits_df = spark.range(3_000_000).selectExpr(
        "id % 1000000 AS user_id", "id % 7 AS day"
    )
    sketches_df = visits_df.groupBy("day").agg(build_sketch("user_id").alias("users"))
    estimate, max_bytes = sketches_df.agg(
        estimate_union_cardinality("users"), F.max(F.length("users"))
    ).first()
    assert estimate == pytest.approx(1_000_000, rel=0.03)
    assert max_bytes < 17_000


@parametrize_datasets
def test_approx_percentile_rank_error_is_within_half_a_point(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    samples = defaultdict(list)
    for user in duckdb_rows(
        """SELECT date_trunc('week', time::DATE)::DATE AS week,
                  count(*) FILTER (action = 'view') AS views,
                  count(*) FILTER (action = 'like') AS likes, likes / nullif(views, 0) AS ctr
           FROM feed_actions GROUP BY week, user_id""",
        data_dir,
    ):
        for metric in ("views", "likes", "ctr"):
            if user[metric] is not None:
                samples[user["week"], metric].append(user[metric])

    rows = collect_rows(queries.user_activity_quantiles_approx(spark, data_dir))
    assert len(rows) == 3 * len(samples)
    for row in rows:
        values = np.array(samples[row["week_start"], row["metric"]])
        assert row["num_users"] == len(values) and row["estimate"] in values
        assert 100 * np.mean(values < row["estimate"]) <= row["pct"] + 0.5
        assert 100 * np.mean(values <= row["estimate"]) >= row["pct"] - 0.5
