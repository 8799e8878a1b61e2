"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from metricmill.plans.audience import queries as audience
from metricmill.plans.experiments import queries as experiments
from metricmill.plans.logs import queries as logs
from metricmill.plans.mart import queries as mart
from metricmill.plans.models import queries as models
from metricmill.plans.monitoring import queries as monitoring
from metricmill.plans.reports import queries as reports
from metricmill.plans.studies import queries as studies
from metricmill.streaming import queries as streaming

QUERY_MODULES = (
    logs,
    mart,
    reports,
    monitoring,
    experiments,
    audience,
    streaming,
    studies,
    models,
)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions by name; each requires only ``(spark, data_dir)``."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
