"""Persist fitted models to shared storage so that training and scoring can be separate jobs.

Each version directory is self-contained, so scoring does not depend on the training code's
settings: ``pipeline`` is the MLlib model with its imputation values, ``categories`` is the target
encoding table, and ``manifest`` holds the SQL expressions for the features and the score.
``profile`` summarizes the training data for drift detection.
Alongside the versions, ``releases`` is an ordered log of which versions were released.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.errors import SchemaError
from metricmill.operators.joins import Lookup
from metricmill.operators.reshape import create_literal_df
from metricmill.plans.models.training import (
    CATEGORY_KEY,
    TargetEncoder,
    Features,
    Model,
)
from metricmill.storage import files
from metricmill.storage.tables import list_partition_values


@dataclass(frozen=True)
class Scorer:
    """A model, its row ``key`` column, and the SQL that converts an ``estimate`` to a score."""

    model: Model
    key: str
    score_sql: str

    def score(self, df: DataFrame) -> DataFrame:
        """Score each row independently, returning its key as ``row_id`` and its ``score``."""
        return (
            self.with_score(df, "_score")
            .select(self.key, "_score")
            .toDF("row_id", "score")
        )

    def with_score(self, df: DataFrame, score_col: str) -> DataFrame:
        """Append the score as ``score_col`` and move the key column to the front."""
        try:
            passthrough_cols = self.key, *df.drop(self.key).columns
            return self.model.estimate(df).select(
                *passthrough_cols, F.expr(self.score_sql).alias(score_col)
            )
        except AnalysisException as error:
            reason = error.getMessage().partition("\n")[0]
            raise SchemaError(f"the rows do not suit the model: {reason}") from error


@dataclass(frozen=True)
class ModelStore:
    """Numbered versions of one model under ``location``. Saved versions are immutable."""

    spark: SparkSession
    location: str

    def versions(self) -> list[int]:
        """List the fully written versions, oldest first."""
        return [
            n
            for n in self._begun()
            if files.list_data_files(self.spark, self._part(n, "manifest"))
        ]

    def save(self, scorer: Scorer, profile: DataFrame | None = None) -> int:
        """Save a model as the next version and return its number. Features must be SQL strings."""
        encoder = scorer.model.encoder
        version = max(self._begun(), default=0) + 1
        manifest = json.dumps(
            {
                "key": scorer.key,
                "score": scorer.score_sql,
                "features": asdict(encoder.features),
                "mean_target": encoder.mean_target,
            }
        )
        scorer.model.pipeline.write().session(self.spark).save(
            self._part(version, "pipeline")
        )
        if encoder.categories:
            encoder.categories.table.write.parquet(self._part(version, "categories"))
        if profile is not None:
            profile.write.parquet(self._part(version, "profile"))
        # Write the manifest last so that scoring never loads a partially written model.
        manifest_df = create_literal_df(self.spark, [[manifest]], "value string")
        manifest_df.write.text(self._part(version, "manifest"))
        return version

    def releases(self) -> list[int]:
        """List the released versions in release order."""
        return [version for _, version in self._release_entries()]

    def release(self, version: int) -> None:
        """Make a saved version the active one. Release an earlier version to roll back.

        Each log entry is an empty directory, so it is created atomically. If two jobs release
        concurrently, all readers resolve to the higher version.
        """
        version = self._chosen(version)
        entries = self._release_entries()
        sequence_number, current_version = max(entries, default=(0, None))
        if version != current_version:
            files.make_folder(
                self.spark,
                f"{self.location}/releases/entry={sequence_number + 1}-{version}",
            )

    def in_use(self) -> int:
        """Return the active version: the last one released, or the latest if none was released."""
        return self._chosen(None)

    def load(self, version: int | None = None) -> Scorer:
        """Load the given version, by default the active one."""
        version = self._chosen(version)
        manifest = json.loads(
            self.spark.read.text(self._part(version, "manifest")).first()[0]
        )
        features = Features(**manifest["features"])
        categories = None
        if features.categorical:
            categories_df = self.spark.read.parquet(self._part(version, "categories"))
            categories = Lookup(categories_df, CATEGORY_KEY)
        encoder = TargetEncoder(features, categories, manifest["mean_target"])
        pipeline = PipelineModel.load(self._part(version, "pipeline"))
        return Scorer(Model(encoder, pipeline), manifest["key"], manifest["score"])

    def profile(self, version: int | None = None) -> DataFrame:
        """Load the training data profile of the given version, by default the active one."""
        path = self._part(self._chosen(version), "profile")
        if not files.list_data_files(self.spark, path):
            raise FileNotFoundError(f"the model was stored without a profile at {path}")
        return self.spark.read.parquet(path)

    def _chosen(self, version: int | None) -> int:
        saved_versions = self.versions()
        if version is None and saved_versions:
            version = (self.releases() or saved_versions)[-1]
        if version not in saved_versions:
            raise FileNotFoundError(
                f"{self.location} holds no such model; its versions: {saved_versions}"
            )
        return version

    def _release_entries(self) -> list[tuple[int, ...]]:
        entries = list_partition_values(
            self.spark, f"{self.location}/releases", "entry"
        )
        return sorted(tuple(map(int, entry.split("-"))) for entry in entries)

    def _begun(self) -> list[int]:
        return sorted(
            map(int, list_partition_values(self.spark, self.location, "version"))
        )

    def _part(self, version: int, artifact: str) -> str:
        return f"{self.location}/version={version}/{artifact}"
