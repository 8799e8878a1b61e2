"""Champion/challenger review that selects the model version used for scoring.

Once a version has been released, training only adds challengers. A challenger is promoted when it
significantly outperforms the champion on labelled rows that neither was trained on.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.concurrency import run_concurrently
from metricmill.operators.reshape import create_literal_df
from metricmill.operators.significance import ALPHA
from metricmill.plans.models.scoring import MODEL_SPECS, ModelSpec
from metricmill.plans.models.store import ModelStore
from metricmill.storage.tables import publish
from metricmill.storage.workspace import get_shared_dir

BETTER = "better"
WORSE = "worse"
UNDECIDED = "undecided"

REVIEW_SCHEMA = (
    "model string, old_version int, new_version int, judged bigint, old_quality double, "
    "new_quality double, gain double, std_error double, p_value double, verdict string, "
    "released_version int"
)


def compare_versions(
    spec: ModelSpec,
    store: ModelStore,
    old_version: int,
    new_version: int,
    df: DataFrame,
) -> DataFrame:
    """Run the spec's paired test on two versions, scoring both in one scan without a shuffle."""
    scored = df.filter(F.expr(spec.target).isNotNull())
    for role, version in {"old": old_version, "new": new_version}.items():
        scored = store.load(version).with_score(scored, f"_{role}")
    return spec.compare(
        scored.select("label", "_old", "_new").toDF("label", "old", "new")
    )


def run_release_review(
    scoring_inputs: Mapping[str, DataFrame],
    models_dir: str,
    output_dir: str,
    run_id: object,
) -> DataFrame:
    """Test each model's latest version against the released one, and release the winner.

    If nothing has been released yet, the second-latest version is the champion. The champion is
    retained without a significant gain, e.g. when there are too few labels. A previously released
    version never becomes a challenger again, so a rerun reverts neither a release nor a rollback.
    The review is published to ``release_reviews``, keyed by run ID and the compared versions.
    """
    spark = next(iter(scoring_inputs.values())).sparkSession
    get_shared_dir(spark)

    def review_model(name: str) -> tuple:
        store = ModelStore(spark, f"{models_dir}/{name}")
        champion, challenger = _get_champion_and_challenger(store)
        comparison = compare_versions(
            MODEL_SPECS[name], store, champion, challenger, scoring_inputs[name]
        ).first()
        verdict = _classify_comparison(comparison.gain, comparison.p_value)
        return (
            name,
            champion,
            challenger,
            *comparison,
            verdict,
            challenger if verdict == BETTER else champion,
        )

    reviews = run_concurrently(
        spark, (partial(review_model, name) for name in scoring_inputs)
    )
    report = create_literal_df(spark, reviews, REVIEW_SCHEMA)
    # Publish the report first so that an interrupted job never leaves a release without one.
    version_pairs = (
        f"{name}{champion}-{challenger}" for name, champion, challenger, *_ in reviews
    )
    publish(
        output_dir, "_".join([str(run_id), *version_pairs]), {"release_reviews": report}
    )
    for name, *_, winner in reviews:
        ModelStore(spark, f"{models_dir}/{name}").release(winner)
    return report


def _get_champion_and_challenger(store: ModelStore) -> tuple[int, int]:
    active_version = store.in_use()
    versions = store.versions()
    released_versions = store.releases()
    if not released_versions:
        return min(versions[-2:]), active_version
    return active_version, (
        active_version if versions[-1] in released_versions else versions[-1]
    )


def _classify_comparison(gain: float | None, p_value: float | None) -> str:
    if p_value is None or p_value > ALPHA:
        return UNDECIDED
    return BETTER if gain > 0 else WORSE
