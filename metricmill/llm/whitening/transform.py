"""Fit, apply and evaluate a whitening transform for embeddings.

Vectors are never shuffled. Each partition is reduced to a summary whose size depends only on the
dimension, and the summaries are combined by tree aggregation.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.llm.common.batches import to_list_array
from metricmill.llm.common.frames import pack_rows, unpack_rows
from metricmill.llm.common.vectors import from_bytes, vectors_to_matrix, to_bytes
from metricmill.llm.whitening.spectrum import Scatter, Spectrum
from metricmill.operators.reshape import create_literal_df
from metricmill.storage.workspace import materialize

COMPONENTS = 8

# Extra directions in the refinement pass, to separate the last component from near-equal ones.
OVERSAMPLING_COMPONENTS = 8

# Variances below this fraction of the total are treated as rounding noise.
RELATIVE_NOISE_FLOOR = 1e-20

# Maximum number of summaries merged per group, in a task or on the driver.
FAN_IN = 8

Summary = Sequence[np.ndarray]


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``size`` vectors that sum to ``total``.

    The columns of ``components`` are unit eigenvectors of the population covariance (divisor
    ``size``), in descending order of ``variances``. Each is signed so that its largest-magnitude
    entry is positive. The full ``spectrum`` is retained to support incremental fitting.
    """

    size: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    spectrum: Spectrum

    @property
    def explained(self) -> list[float | None]:
        """Explained variance ratio of each component; ``None`` entries if all vectors are equal."""
        total = self.total_variance
        return [
            variance / total if total else None for variance in self.variances.tolist()
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model losslessly to a new folder."""
        serialized = to_bytes(
            self.components, self.variances, self.total_variance, *self.spectrum
        )
        create_literal_df(spark, [[serialized]], "model binary").write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save`` in any Spark session."""
        serialized = spark.read.parquet(folder).first().model
        axes, variances, total_variance, size, *spectrum_fields = from_bytes(serialized)
        spectrum = Spectrum(int(size), *spectrum_fields)
        return cls(
            spectrum.size,
            spectrum.total,
            axes,
            variances,
            float(total_variance),
            spectrum,
        )


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    components: int = COMPONENTS,
    earlier: WhiteningModel | None = None,
) -> WhiteningModel:
    """Fit a whitening model on all valid vectors, keeping up to ``components`` leading components.

    Each partition builds its spectrum with centred rank-one updates, and the spectra are merged
    the same way. A second pass then computes the covariance in the leading subspace and
    diagonalizes it (Rayleigh-Ritz) to remove the rounding error accumulated by the updates.

    A vector is invalid if it is null or empty, has a null or non-finite entry, or does not have
    the most common length. Duplicate rows are each counted. Components with equal variance are in
    arbitrary order. If there are no valid vectors, the model has no components.

    Pass an ``earlier`` model to fit incrementally. Its spectrum represents its vectors in both
    passes, so they are not read again. New vectors must then have the same dimension to be valid.
    """
    vectors = df.select(column).toDF("vector")
    prior = (
        earlier.spectrum
        if earlier and earlier.size
        else Spectrum.of((), _infer_dimension(vectors))
    )
    dimension = len(prior.total)
    spectrum = _tree_aggregate(
        vectors,
        dimension,
        Spectrum,
        lambda matrices: Spectrum.of(matrices, dimension),
        Spectrum.merged,
    ).merged(prior)
    if not spectrum.size:
        return WhiteningModel(
            0, spectrum.total, np.zeros((dimension, 0)), np.zeros(0), 0.0, spectrum
        )

    size = int(spectrum.size)
    mean = spectrum.total / spectrum.size
    basis = spectrum.vectors[:, ::-1][:, : components + OVERSAMPLING_COMPONENTS].copy()
    subspace_scatter = _compute_scatter(
        vectors, dimension, lambda matrix: (matrix - mean) @ basis
    )
    projected_total = (prior.total - prior.size * mean) @ basis
    subspace_scatter = subspace_scatter.plus(
        Scatter(prior.size, projected_total, prior.scatter().terms @ basis)
    )
    _, singular_values, rotation = np.linalg.svd(subspace_scatter.terms)
    variances = np.pad(
        singular_values**2 / size, (0, len(rotation) - len(singular_values))
    )[:components]
    axes = basis @ rotation[:components].T
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    total_variance = float(spectrum.values.sum() / size)
    variances[
        variances <= RELATIVE_NOISE_FLOOR * max(total_variance, mean @ mean * 1e-6)
    ] = 0.0
    total_variance *= bool(variances.any())
    return WhiteningModel(
        size, spectrum.total, axes, variances, total_variance, spectrum
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the centred vector projected onto each component, scaled to unit variance.

    The result is null for vectors that ``fit_whitening`` considers invalid, and an entry is null
    if its component has zero variance. Rows, including duplicates, are transformed without a
    shuffle, and empty input returns no rows. Other columns are preserved, but an existing
    ``whitened`` column is replaced.
    """
    mean = model.total / max(model.size, 1)
    zero_variance = model.variances == 0
    projection = model.components / np.sqrt(
        np.where(zero_variance, 1.0, model.variances)
    )

    def project(vectors: pa.Array) -> pa.Array:
        valid_indices, matrix = vectors_to_matrix(vectors, len(mean))
        entries = pa.array(
            ((matrix - mean) @ projection).ravel(),
            mask=np.tile(zero_variance, len(valid_indices)),
        )
        take_indices = np.full(len(vectors), -1)
        take_indices[valid_indices] = np.arange(len(valid_indices))
        whitened = to_list_array(
            entries, np.full(len(valid_indices), len(zero_variance))
        )
        return whitened.take(
            pa.array(take_indices, mask=(take_indices < 0) | (not len(zero_variance)))
        )

    projected = F.arrow_udf(project, "array<double>").asNondeterministic()(column)
    return unpack_rows(pack_rows(df, projected.alias("result")), {"whitened": "result"})


def identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    Computed on the given rows, over the components with nonzero variance. Returns 0 if there are
    no valid rows or no such components.
    """
    rank = int(np.count_nonzero(model.variances))
    scatter = _compute_scatter(
        whitened.select(F.slice("whitened", 1, rank)), rank, lambda matrix: matrix
    )
    if not scatter.size:
        return 0.0
    return float(
        np.abs(scatter.terms.T @ scatter.terms / scatter.size - np.eye(rank)).max()
    )


def _infer_dimension(vectors: DataFrame) -> int:
    """Return the most common length among non-empty vectors, preferring the shorter on ties."""
    length_counts = (
        vectors.groupBy(F.array_size("vector").alias("length"))
        .count()
        .filter("length > 0")
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    return most_common["length"] if most_common else 0


def _compute_scatter(
    vectors: DataFrame, dimension: int, project: Callable[[np.ndarray], np.ndarray]
) -> Scatter:
    def summarize(matrices: Iterator[np.ndarray]) -> Scatter:
        empty_scatter = Scatter.of(project(np.zeros((0, dimension))))
        return reduce(
            Scatter.plus,
            (Scatter.of(project(matrix)) for matrix in matrices),
            empty_scatter,
        )

    return _tree_aggregate(vectors, dimension, Scatter, summarize, Scatter.plus)


def _tree_aggregate[S: Summary](
    vectors: DataFrame,
    dimension: int,
    summary_cls: Callable[..., S],
    summarize: Callable[[Iterator[np.ndarray]], S],
    combine: Callable[[S, S], S],
) -> S:
    """Summarize the valid vectors in each partition, then combine the summaries level by level."""
    empty_summary = summarize(iter(()))
    if not dimension:
        return empty_summary

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = summarize(
            vectors_to_matrix(batch[0], dimension)[1] for batch in batches
        )
        yield pa.record_batch({"summary": [to_bytes(*summary)]})

    def merge_summaries(table: pa.Table) -> S:
        serialized = table.sort_by("part")["summary"].to_pylist()
        return reduce(
            combine,
            (summary_cls(*from_bytes(summary)) for summary in serialized),
            empty_summary,
        )

    def merge_group(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "summary": [to_bytes(*merge_summaries(table))],
                "part": table["parent"][:1],
            }
        )

    partition_id = F.spark_partition_id().cast("long")
    summaries = materialize(
        vectors.mapInArrow(summarize_partition, "summary binary").withColumn(
            "part", partition_id
        )
    )
    n_summaries = summaries.rdd.getNumPartitions()
    while n_summaries > FAN_IN:
        groups = summaries.withColumn(
            "parent", F.floor(F.col("part") / FAN_IN)
        ).groupBy("parent")
        summaries = groups.applyInArrow(merge_group, "summary binary, part long")
        n_summaries = math.ceil(n_summaries / FAN_IN)
    return merge_summaries(summaries.toArrow())
