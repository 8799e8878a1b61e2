"""Test every built-in query that has a SQL equivalent against DuckDB on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from metricmill.catalog import get_builtin_queries
from metricmill.plans.audience import sql as audience
from metricmill.plans.experiments import sql as experiments
from metricmill.plans.logs import sql as logs
from metricmill.plans.mart import sql as mart
from metricmill.plans.models import sql as models
from metricmill.plans.monitoring import sql as monitoring
from metricmill.plans.reports import sql as reports
from metricmill.plans.studies import sql as studies
from metricmill.streaming import sql as streaming
from tests.compare import assert_matches_sql

QUERIES = get_builtin_queries()
MODULES = (
    streaming,
    mart,
    reports,
    monitoring,
    experiments,
    audience,
    logs,
    studies,
    models,
)
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]),
            SQL_STATEMENTS[name],
            data_dirs[tables],
        )

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [item.callspec.params for item in selected]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in cases
        }


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
