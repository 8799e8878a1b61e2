"""Fixture for checking built-in queries against hand-computed results on small inputs."""

import pytest

from metricmill.catalog import get_builtin_queries
from tests.compare import assert_same_rows, collect_rows
from tests.tables import write_part

QUERIES = get_builtin_queries()


@pytest.fixture
def check(spark, tmp_path_factory):
    """Return a helper asserting that a query's rows, filtered by ``where``, match ``expected``."""

    def assert_query_result(name, tables, expected, where="true"):
        data_dir = tmp_path_factory.mktemp(name)
        for table, rows in tables.items():
            write_part(data_dir, table, rows)
        result = QUERIES[name](spark, str(data_dir))
        expected_rows = [
            dict(zip(result.columns, row, strict=True)) for row in expected
        ]
        assert_same_rows(collect_rows(result.filter(where)), expected_rows)

    return assert_query_result
