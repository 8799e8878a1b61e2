"""Helpers for measuring query cost from the SQL metrics of the executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def run_and_sum_metric(df: DataFrame, metric_name: str) -> int:
    """Execute ``df`` and sum a metric such as ``shuffleBytesWritten`` across its plan nodes."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    metrics = (
        node.metrics().get(metric_name) for node in _walk_plan(execution.executedPlan())
    )
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


def _walk_plan(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for i in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(i))
