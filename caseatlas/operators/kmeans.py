"""Weighted k-means with k non-empty clusters and an explicit convergence check.

MLlib's initialisation ignores weights, which here span orders of magnitude, and it can return fewer
clusters than requested. This implementation initialises by weighted sampling from all points, then
runs Lloyd's algorithm until the measured gain from reassigning points is negligible.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from caseatlas.operators.ranking import top_k
from caseatlas.session import materialize

_INIT_SAMPLING_ROUNDS = 5
_INIT_TRIALS = 8
_INIT_ITERATIONS = 12
_MAX_ITERATIONS = 300
# Convergence thresholds: the maximum fraction of the cost that reassignment would save, and the
# maximum fraction of the weight that it would move.
_GAIN_TOLERANCE = 0.002
_REASSIGNMENT_TOLERANCE = 0.02


@dataclass(frozen=True)
class Clustering:
    """A fitted model: the ``centres`` used to assign points, and the weighted cluster ``means``."""

    centres: np.ndarray
    means: np.ndarray

    def cluster(self, vector: Column | str) -> Column:
        return _nearest_centre(vector, self.centres, self.centres)["cluster"]

    def mean(self, cluster: Column | str, dimension: int) -> Column:
        values = [float(mean[dimension]) for mean in self.means]
        return F.get(F.lit(values).cast("array<double>"), cluster)


def fit_kmeans(points: DataFrame, vector: Column, weight: Column, k: int) -> Clustering:
    """Cluster arrays of doubles by Euclidean distance. Weights must be positive.

    Returns exactly ``k`` clusters, or one per distinct vector if there are fewer than ``k``.
    """
    vectors = materialize(
        points.groupBy(vector.alias("vector")).agg(
            F.sum(weight).cast("double").alias("weight")
        )
    )
    return refine_centres(vectors, _init_centres(vectors, k))


def refine_centres(vectors: DataFrame, centres: np.ndarray) -> Clustering:
    """Run Lloyd's algorithm from ``centres`` over distinct rows of ``vector`` and ``weight``."""
    if not len(centres):
        return Clustering(centres, centres)
    previous = None
    for _ in range(_MAX_ITERATIONS):
        clusters = _assign_and_sum(
            vectors, centres, centres if previous is None else previous
        )
        if previous is not None and _has_converged(clusters):
            return Clustering(previous, centres)
        means = np.array([cluster.mean for cluster in clusters])
        if len(means) == len(centres):
            previous, centres = centres, means
        else:
            previous = None
            centres = _reseed_empty_clusters(vectors, means, len(centres))
    raise RuntimeError(f"k-means did not settle in {_MAX_ITERATIONS} passes")


def _nearest_centre(
    vector: Column | str, centres: np.ndarray, previous: np.ndarray
) -> Column:
    """Return the nearest centre's index, the squared distance to it, and the cost reduction
    compared with keeping the point's cluster assignment from the ``previous`` centres.
    """

    @F.arrow_udf("cluster int, cost double, gain double")
    def nearest(vectors: pa.Array) -> pa.Array:
        points = vectors.flatten().to_numpy().reshape(len(vectors), 1, centres.shape[1])
        costs, previous_costs = (
            ((points - c) ** 2).sum(axis=2) for c in (centres, previous)
        )
        min_cost = costs.min(axis=1)
        gain = costs[np.arange(len(costs)), previous_costs.argmin(axis=1)] - min_cost
        fields = [costs.argmin(axis=1).astype(np.int32), min_cost, gain]
        return pa.StructArray.from_arrays(fields, ["cluster", "cost", "gain"])

    return nearest(vector)


def _assign_and_sum(
    vectors: DataFrame, centres: np.ndarray, previous: np.ndarray
) -> list[Row]:
    """Assign points to their nearest centre and return statistics for each non-empty cluster."""
    weight = F.col("weight")
    mean = (
        F.sum(F.col("vector")[i] * weight) / F.sum(weight)
        for i in range(centres.shape[1])
    )
    clusters = (
        vectors.withColumn("nearest", _nearest_centre("vector", centres, previous))
        .groupBy("nearest.cluster")
        .agg(
            F.array(*mean).alias("mean"),
            F.sum(weight).alias("weight"),
            F.sum(weight * F.col("nearest.cost")).alias("cost"),
            F.sum(weight * F.col("nearest.gain")).alias("gain"),
            F.sum(weight * F.signum("nearest.gain")).alias("moved"),
        )
    )
    return sorted(clusters.collect())


def _has_converged(clusters: list[Row]) -> bool:
    weight, cost, gain, moved = (
        sum(cluster[name] for cluster in clusters)
        for name in ("weight", "cost", "gain", "moved")
    )
    return (
        gain <= _GAIN_TOLERANCE * (cost + gain)
        and moved <= _REASSIGNMENT_TOLERANCE * weight
    )


def _reseed_empty_clusters(
    vectors: DataFrame, centres: np.ndarray, k: int
) -> np.ndarray:
    """Reseed empty clusters at the points with the highest weighted cost."""
    costs = vectors.withColumn("cost", _weighted_cost(centres))
    seed_points = top_k(costs, [F.desc("cost"), "vector"], k - len(centres))
    return np.vstack([centres, *(point.vector for point in seed_points.collect())])


def _init_centres(vectors: DataFrame, k: int) -> np.ndarray:
    """Choose initial centres with k-means|| (Bahmani et al., "Scalable K-Means++", 2012).

    Each round samples 2k more candidates from all points, in proportion to weight times squared
    distance to the nearest existing candidate. Point weights are then summed by nearest candidate.
    Several k-means++ trials run on the result, and the one with the lowest cost over all points is
    returned.
    """
    candidates = []
    for round_index in range(_INIT_SAMPLING_ROUNDS):
        sampling_weight = (
            _weighted_cost(np.array(candidates)) if candidates else F.col("weight")
        )
        uniform = (
            F.pmod(F.xxhash64("vector", F.lit(round_index)), F.lit(2**40)) + 1
        ) / 2**40
        ranked = vectors.withColumn("priority", sampling_weight / uniform)
        sampled = top_k(ranked, [F.desc("priority"), "vector"], 2 * k).collect()
        candidates += [point.vector for point in sampled if point.priority > 0]
        if len(candidates) <= k:
            return np.array(candidates)
    clusters = _assign_and_sum(vectors, np.array(candidates), np.array(candidates[:1]))
    points, weights = (
        np.array([row[name] for row in clusters]) for name in ("mean", "weight")
    )
    rng = np.random.default_rng(0)
    trials = [_run_init_trial(points, weights, k, rng) for _ in range(_INIT_TRIALS)]
    return trials[
        np.argmin(
            vectors.agg(*(F.sum(_weighted_cost(trial)) for trial in trials)).first()
        )
    ]


def _weighted_cost(centres: np.ndarray) -> Column:
    return _nearest_centre("vector", centres, centres[:1])["cost"] * F.col("weight")


def _run_init_trial(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    seed_indices = []
    sampling_weights = weights
    costs = np.inf
    while len(seed_indices) < k and sampling_weights.any():
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        costs = np.minimum(
            costs, _squared_distances(points, points[seed_indices[-1:]])[:, 0]
        )
        sampling_weights = weights * costs
    centres = points[seed_indices]
    for _ in range(_INIT_ITERATIONS):
        assignments = _squared_distances(points, centres).argmin(axis=1)
        member_weights = (assignments == np.arange(len(centres))[:, None]) * weights
        cluster_weights = member_weights.sum(axis=1, keepdims=True)
        np.divide(
            member_weights @ points,
            cluster_weights,
            out=centres,
            where=cluster_weights > 0,
        )
    return centres


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, [axis]] - centres[:, axis]) ** 2 for axis in range(points.shape[1])
    )
