"""Product analytics on Spark: experiments, a daily mart, KPI reports and anomaly alerts."""

from metricmill.errors import ConvergenceError, SchemaError, ValidationError
from metricmill.periods import Period
from metricmill.session import build_session

__all__ = [
    "ConvergenceError",
    "Period",
    "SchemaError",
    "ValidationError",
    "build_session",
]
