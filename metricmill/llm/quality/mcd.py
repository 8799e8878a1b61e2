"""Minimum covariance determinant (MCD) estimation for many strata of any size.

Implements the parallel scheme of De Ketelaere, Hubert, Raymaekers, Rousseeuw and Vranckx (2020).
Each stratum is randomly partitioned into blocks, and each block selects its support: the half of
its rows with the smallest covariance determinant. The supports are pooled, and the pooled estimate
is then reweighted using all rows.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import row_sum
from metricmill.llm.common.arrays import find_runs
from metricmill.llm.common.batches import columns, rebatch_by_key
from metricmill.operators.joins import Lookup
from metricmill.storage.workspace import materialize

BLOCK_ROWS = 1024
SUPPORT_FRACTION = 0.5
REWEIGHTING_QUANTILE = 0.975

# An estimate is unreliable with only a few rows per dimension but already stable with twice as
# many, so its weight grows with this power of the sample size.
SHRINKAGE_EXPONENT = 4


def fit_mcd(points: DataFrame, resolutions: np.ndarray) -> DataFrame:
    """Return the ``size``, ``centre`` and ``scatter`` of the inlier ``vector``s in each ``stratum``.

    Vectors are deduplicated so that repeated rows cannot dominate the estimate. The scatter is
    estimated from the data and regularized only where the data cannot show a spread: each feature's
    variance is increased by its squared resolution times (fraction of zeros + 1 / row count).
    """
    points = materialize(points.select("stratum", "vector").distinct())
    sizes = points.groupBy("stratum").count()
    block = F.pmod(F.xxhash64("vector"), F.ceil(F.col("count") / BLOCK_ROWS))
    supports = (
        Lookup(sizes, ["stratum"])
        .attach_to(points)
        .select("stratum", block.alias("block"), "vector")
        .repartition("stratum", "block")
        .sortWithinPartitions("stratum", "block", "vector")
        .mapInArrow(
            lambda batches: _select_block_supports(batches, resolutions),
            "stratum long, vector array<double>",
        )
    )
    stratum_metric = shrinkage_metric(
        F.array(F.struct("size", "centre", "scatter")), 0
    ).alias("metric")
    metrics = _estimate_centre_and_scatter(
        supports, resolutions, SUPPORT_FRACTION
    ).select("stratum", stratum_metric)
    raw_estimates = Lookup(metrics.select("stratum", "metric.*"), ["stratum"])
    threshold = chi_square_quantile(REWEIGHTING_QUANTILE, len(resolutions))
    inliers = raw_estimates.attach_to(points).where(
        squared_mahalanobis_distance(len(resolutions)) <= threshold
    )
    return _estimate_centre_and_scatter(inliers, resolutions, REWEIGHTING_QUANTILE)


def shrinkage_metric(hierarchy: Column, equal_weight_size: int) -> Column:
    """Compute ``centre`` and ``whitening`` from an array of stratum estimates, broadest first.

    Each estimate is shrunk towards the combined result of the preceding ones. The two are weighted
    equally when the estimate is based on ``equal_weight_size`` rows.
    """

    def shrink(estimates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centre = estimates[0]["centre"]
        scatter = estimates[0]["scatter"]
        for child in estimates[1:]:
            weight = 1 / (1 + (equal_weight_size / child["size"]) ** SHRINKAGE_EXPONENT)
            delta = child["centre"] - centre
            between_scatter = weight * (1 - weight) * np.outer(delta, delta).ravel()
            centre = centre + weight * delta
            scatter = scatter + weight * (child["scatter"] - scatter) + between_scatter
        factor = np.linalg.cholesky(scatter.reshape(len(centre), -1))
        return centre, np.linalg.inv(factor).ravel()

    @F.pandas_udf("centre array<double>, whitening array<double>")
    def compute_metrics(hierarchies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(shrink, hierarchies), columns=["centre", "whitening"])

    return compute_metrics(hierarchy)


def squared_mahalanobis_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector``, given ``centre`` and ``whitening``."""
    vector = F.col("vector")
    centre = F.col("centre")
    whitening = F.col("whitening")
    centred = [vector[j] - centre[j] for j in range(n_features)]
    whitened = (
        row_sum(whitening[i * n_features + j] * centred[j] for j in range(i + 1))
        for i in range(n_features)
    )
    return row_sum(F.pow(coordinate, 2) for coordinate in whitened)


def find_mcd_support(vectors: np.ndarray, resolutions: np.ndarray) -> np.ndarray:
    """Find the MCD support indices using concentration steps (Rousseeuw and Van Driessen, 1999).

    A step never increases the determinant, and each initial subset is iterated until the determinant
    stops decreasing. The initial subsets are the rows nearest the median under three distance
    metrics. Distance ties are broken by row order.
    """
    support_size = min(len(vectors), (len(vectors) + len(resolutions) + 1) // 2)
    regularizer = np.diag(
        resolutions**2 * _resolution_weight((vectors == 0).mean(axis=0), len(vectors))
    )

    def find_nearest(centre: np.ndarray, scatter: np.ndarray) -> np.ndarray:
        centred = vectors - centre
        distances = np.einsum("ij,ij->i", centred @ np.linalg.inv(scatter), centred)
        return np.sort(np.argsort(distances, kind="stable")[:support_size])

    def run_c_steps(support: np.ndarray) -> tuple[float, np.ndarray]:
        best = math.inf, support
        while True:
            centre = vectors[support].mean(axis=0)
            centred = vectors[support] - centre
            scatter = centred.T @ centred / support_size + regularizer
            log_det = np.linalg.slogdet(scatter).logabsdet
            if log_det >= best[0]:
                return best
            best = (log_det, support)
            support = find_nearest(centre, scatter)

    median = np.median(vectors, axis=0)
    centred = vectors - median
    initial_scatters = (
        np.diag(np.median(centred**2, axis=0)),
        centred.T @ centred / len(vectors),
        0,
    )
    candidates = (
        run_c_steps(find_nearest(median, scatter + regularizer))
        for scatter in initial_scatters
    )
    return min(candidates, key=lambda result: result[0])[1]


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the power series of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    term = total = math.exp(shape * math.log(x) - x - math.lgamma(shape + 1))
    while term > total * 1e-17:
        shape += 1
        term *= x / shape
        total += term
    return total


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert the chi-square CDF by bisection."""
    low, high = 0.0, 10.0 * dof + 200
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _select_block_supports(
    batches: Iterator[pa.RecordBatch], resolutions: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "stratum", "block"):
        vectors = batch["vector"].flatten().to_numpy().reshape(-1, len(resolutions))
        supports = [
            start + find_mcd_support(vectors[start : start + size], resolutions)
            for start, size in zip(*find_runs(*columns(batch, "stratum", "block")))
        ]
        yield batch.select(["stratum", "vector"]).take(np.concatenate(supports))


def _resolution_weight[T: (np.ndarray, Column)](
    zero_fraction: T, n_rows: int | Column
) -> T:
    return zero_fraction + 1 / n_rows


def _estimate_centre_and_scatter(
    points: DataFrame, resolutions: np.ndarray, fraction: float
) -> DataFrame:
    """Estimate centre and scatter from points that form the central ``fraction`` of each stratum."""
    n_features = len(resolutions)
    consistency_factor = fraction / chi_square_cdf(
        chi_square_quantile(fraction, n_features), n_features + 2
    )
    features = [F.col("vector")[i] for i in range(n_features)]
    means = list(map(F.avg, features))

    def compute_scatter_entry(i: int, j: int) -> Column:
        covariance = consistency_factor * (
            F.avg(features[i] * features[j]) - means[i] * means[j]
        )
        if i != j:
            return covariance
        zero_fraction = F.avg((features[i] == 0).cast("double"))
        return covariance + _resolution_weight(zero_fraction, F.count("*")) * float(
            resolutions[i] ** 2
        )

    scatter = F.array(
        *(
            compute_scatter_entry(*sorted(pair))
            for pair in product(range(n_features), repeat=2)
        )
    )
    return points.groupBy("stratum").agg(
        F.count("*").alias("size"),
        F.array(*means).alias("centre"),
        scatter.alias("scatter"),
    )
