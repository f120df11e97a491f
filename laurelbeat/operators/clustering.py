"""Deterministic k-means with multiple restarts that share the same passes over the full dataset.

MLlib's k-means uses one initialization per fit, which depends on the partitioning, and may leave clusters empty.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from laurelbeat.operators.vectors import (
    ConvergenceError,
    as_matrix,
    knn_brute_force,
    sum_over_batches,
)
from laurelbeat.session import register_module_by_value

register_module_by_value(__name__)

STARTS = 24
MAX_ROUNDS = 100

# A restart has converged once at most this fraction of the points would be reassigned to another cluster.
UNSETTLED_SHARE = 0.02


class Clustering(NamedTuple):
    """K-means result. ``members`` has each point's ``id``, zero-based ``cluster`` and ``distance`` to its centroid."""

    members: DataFrame
    centres: np.ndarray
    sizes: list[int]


class _LloydIteration(NamedTuple):
    """Clusters from assigning points to ``centres``. ``cost`` is the sum of squared distances to their ``means``."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float


def k_means(points: DataFrame, k: int) -> Clustering:
    """Cluster a materialized DataFrame of (``id``, ``vector``) whose mean is near 0.

    Returns fewer than ``k`` clusters only if there are too few distinct points.
    """
    if points.isEmpty():
        members = points.select(
            "id", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
        return Clustering(members, np.empty((0, 0)), [])
    # Round the cost so that floating-point noise from the summation order cannot break ties between restarts.
    best = min(
        _run_lloyd_iterations(points, _init_centroids(points, k)),
        key=lambda run: (-len(run.sizes), float(f"{run.cost:.8e}")),
    )

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            cluster = knn_brute_force(vectors, best.centres, 1)[0][:, 0]
            distance = np.linalg.norm(vectors - best.means[cluster], axis=1)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "cluster": cluster.astype(np.int32),
                    "distance": distance,
                }
            )

    members = points.mapInArrow(
        assign_clusters, "id string, cluster int, distance double"
    )
    return Clustering(members, best.means, best.sizes.astype(int).tolist())


def _init_centroids(points: DataFrame, k: int) -> list[np.ndarray]:
    """Choose up to ``k`` initial centroids per restart with k-means++. Each pass adds one centroid to every restart.

    For weighted sampling, each point draws an exponential waiting time, divided by its squared distance to the nearest
    chosen centroid, and the smallest is selected. The draws are hashes of the ids.
    """
    chosen: list[list] = [[] for _ in range(STARTS)]
    for step in range(k):
        hashed = points.select("vector", xxhash64(lit(step), "id").alias("draw"))
        candidates = hashed.mapInArrow(
            partial(_sample_centroid_candidates, chosen),
            "start bigint, wait double, vector array<double>",
        )
        new_centroids = (
            candidates.groupBy("start").agg(min_by("vector", "wait")).collect()
        )
        if not new_centroids:
            break
        for restart, vector in new_centroids:
            chosen[restart].append(vector)
    return list(map(np.array, chosen))


def _sample_centroid_candidates(
    chosen: Sequence[list], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hash_multipliers = np.random.SeedSequence(0).generate_state(
        len(chosen), np.uint64
    ) | np.uint64(1)
    for batch in batches:
        vectors = as_matrix(batch["vector"])
        draws = batch["draw"].to_numpy().view(np.uint64)
        candidates = []
        for restart, centroids in enumerate(chosen):
            weights = (
                knn_brute_force(vectors, np.array(centroids), 1)[1][:, 0] ** 2
                if centroids
                else np.ones(len(vectors))
            )
            if len(indices := np.flatnonzero(weights)):
                wait_times = (
                    -np.log1p(
                        -((draws[indices] * hash_multipliers[restart] >> 11) / 2.0**53)
                    )
                    / weights[indices]
                )
                candidates.append(
                    {
                        "start": restart,
                        "wait": wait_times.min(),
                        "vector": vectors[indices[wait_times.argmin()]],
                    }
                )
        if candidates:
            yield pa.RecordBatch.from_pylist(candidates)


def _run_lloyd_iterations(
    points: DataFrame, initial_centroids: Sequence[np.ndarray]
) -> Iterator[_LloydIteration]:
    """Run Lloyd's algorithm for all restarts together, yielding each one as soon as it converges."""
    active_runs = [
        _LloydIteration(centroids, centroids, np.empty(0), np.inf)
        for centroids in initial_centroids
    ]
    max_clusters = max(map(len, initial_centroids))
    num_features = initial_centroids[0].shape[1]
    for _ in range(MAX_ROUNDS):
        sums = sum_over_batches(
            points.select("vector"),
            partial(_cluster_sums, active_runs, max_clusters),
            (len(active_runs), max_clusters, num_features + 3),
        )
        previous_runs, active_runs = active_runs, []
        for run, stats in zip(previous_runs, sums):
            non_empty = np.flatnonzero(stats[:, 0])
            (sizes, reassigned, sum_squares), shifts = (
                stats[non_empty, :3].T,
                stats[non_empty, 3:] / stats[non_empty, :1],
            )
            if len(run.sizes) and reassigned.sum() <= UNSETTLED_SHARE * sizes.sum():
                yield run
            else:
                cost = sum_squares.sum() - sizes @ (shifts**2).sum(axis=1)
                active_runs.append(
                    _LloydIteration(
                        run.means[non_empty], run.means[non_empty] + shifts, sizes, cost
                    )
                )
        if not active_runs:
            return
    raise ConvergenceError(f"k-means did not settle in {MAX_ROUNDS} rounds.")


def _cluster_sums(
    rounds: Sequence[_LloydIteration], most: int, batch: pa.RecordBatch
) -> np.ndarray:
    """Sum point counts, reassignments, squared distances and offsets from the centroid per restart and cluster."""
    vectors = as_matrix(batch["vector"])
    sums = np.zeros((len(rounds), most, vectors.shape[1] + 3))
    for restart, run in enumerate(rounds):
        cluster, distance = (
            values[:, 0] for values in knn_brute_force(vectors, run.means, 1)
        )
        reassigned = cluster != knn_brute_force(vectors, run.centres, 1)[0][:, 0]
        for column, weights in enumerate(
            [None, reassigned, distance**2, *(vectors - run.means[cluster]).T]
        ):
            sums[restart, :, column] = np.bincount(cluster, weights, most)
    return sums
