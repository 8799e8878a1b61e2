"""Input drift monitoring for stored models: compares scoring data with training data.

Labels arrive weeks after scoring, if at all, whereas input drift is detectable on the first day.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from metricmill.concurrency import run_concurrently
from metricmill.operators.drift import measure_drift
from metricmill.operators.reshape import union_with_label
from metricmill.plans.models.scoring import MODEL_SPECS
from metricmill.plans.models.store import ModelStore
from metricmill.storage.tables import publish
from metricmill.storage.workspace import materialize, get_shared_dir


def input_drift(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Measure drift between new rows and ``for_training`` rows, per ``model`` and input column."""
    spark = next(iter(inputs.values())).sparkSession
    get_shared_dir(spark)

    def measure_model_drift(name: str) -> DataFrame:
        profile = materialize(
            MODEL_SPECS[name].profile(inputs[name].filter("for_training"))
        )
        return measure_drift(profile, inputs[name].filter("NOT for_training"))

    reports = run_concurrently(
        spark, (partial(measure_model_drift, name) for name in inputs)
    )
    return union_with_label("model", dict(zip(inputs, reports)))


def run_drift_check(
    inputs: Mapping[str, DataFrame],
    models_dir: str,
    output: str,
    run_id: object,
    version: int | None = None,
) -> DataFrame:
    """Publish and return the ``input_drift`` report, using each model's stored training profile."""
    spark = next(iter(inputs.values())).sparkSession
    reports = {
        name: measure_drift(
            ModelStore(spark, f"{models_dir}/{name}").profile(version), df
        )
        for name, df in inputs.items()
    }
    report = materialize(union_with_label("model", reports))
    publish(output, run_id, {"input_drift": report})
    return report
