"""NumPy helpers for vector operations within a task, and for summing array results across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from laurelbeat.session import register_module_by_value

register_module_by_value(__name__)

# Distance matrices are computed in blocks of about this many entries, to fit in the CPU cache.
_BLOCK_ENTRIES = 1 << 17

# Minimum leaf size: a k-d tree node is split only if each child gets at least this many targets.
_BOX_TARGETS = 192


class ConvergenceError(ArithmeticError):
    """Raised when an iterative fit reaches its iteration limit without converging."""


class _KDNode(NamedTuple):
    """A k-d tree node: its bounding box, the indices of its targets, and its two children (none for a leaf)."""

    low: np.ndarray
    high: np.ndarray
    members: np.ndarray
    halves: tuple[_KDNode, ...] = ()


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays that ``batch_fn`` returns over all record batches. Each task shuffles one partial sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(shape))
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "term": partial_sum.ravel()}
        )

    cell_sums = (
        df.mapInArrow(sum_partition, "cell bigint, term double")
        .groupBy("cell")
        .sum("term")
        .toArrow()
    )
    sums = np.zeros(shape)
    sums.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return sums


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def knn_brute_force(
    points: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of and distances to each point's ``k`` nearest targets (all targets if there are fewer).

    Targets are ranked by a matrix product, which is fast but loses precision at very small distances. Affected points
    are re-ranked by direct subtraction, which is also how the returned distances are always computed.
    """
    k = min(k, len(targets))
    # With a 1 prepended to each point, one matrix product gives the squared distances minus the point's squared norm.
    augmented = np.insert(points, 0, 1, axis=1)
    factors = np.insert(
        -2 * targets.T, 0, np.einsum("ij,ij->i", targets, targets), axis=0
    )
    indices = np.empty((len(points), k), np.int64)
    step = max(1, _BLOCK_ENTRIES // len(targets))
    for start in range(0, len(points), step):
        indices[start : start + step] = _smallest_k_indices(
            augmented[start : start + step] @ factors, k
        )
    distances = np.linalg.norm(points[:, None] - targets[indices], axis=2)

    max_distances = distances.max(axis=1)
    for row in np.flatnonzero(
        (max_distances > 0) & (max_distances < 1e-6 * np.linalg.norm(points, axis=1))
    ):
        exact_distances = np.linalg.norm(targets - points[row], axis=1)
        indices[row] = _smallest_k_indices(exact_distances[None], k)[0]
        distances[row] = exact_distances[indices[row]]
    return indices, distances


def knn_kd_tree(
    points: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same neighbours as :func:`knn_brute_force`, sorted by distance and index, using a k-d tree.

    To avoid comparing all pairs, each point searches its own leaf first, and then only the nodes whose bounding box is
    no farther away than its current k-th neighbour.
    """
    k = min(k, len(targets))
    indices = np.zeros((len(points), k), np.int64)
    distances = np.full((len(points), k), np.inf)
    leaf_ids = np.empty(len(points), np.int64)

    def update_neighbors(rows: np.ndarray, members: np.ndarray) -> None:
        candidates, dists = knn_brute_force(points[rows], targets[members], k)
        candidates, dists = np.hstack([indices[rows], members[candidates]]), np.hstack(
            [distances[rows], dists]
        )
        order = np.lexsort((candidates, dists))[:, :k]
        indices[rows], distances[rows] = (
            np.take_along_axis(values, order, axis=1) for values in (candidates, dists)
        )

    def search_own_leaf(rows: np.ndarray, members: np.ndarray) -> None:
        leaf_ids[rows] = members[0]
        update_neighbors(rows, members)

    all_rows = np.arange(len(points))
    stack = [
        (
            _build_kd_tree(
                points, targets, all_rows, np.arange(len(targets)), k, search_own_leaf
            ),
            all_rows,
        )
    ]
    while stack:
        node, rows = stack.pop()
        deltas = points.take(rows, axis=0)
        deltas -= deltas.clip(node.low, node.high)
        rows = rows[np.einsum("ij,ij->i", deltas, deltas) <= distances[rows, -1] ** 2]
        if node.halves and len(rows):
            stack += [(child, rows) for child in node.halves]
        elif len(rows := rows[leaf_ids[rows] != node.members[0]]):
            min_distances = knn_brute_force(
                points.take(rows, axis=0), targets[node.members], 1
            )[1][:, 0]
            update_neighbors(rows[min_distances <= distances[rows, -1]], node.members)
    return indices, distances


def spatial_order(points: np.ndarray) -> np.ndarray:
    """Return the point indices in k-d tree leaf order, which keeps nearby points mostly together."""
    all_rows, leaves = np.arange(len(points)), []
    _build_kd_tree(
        points, points, all_rows, all_rows, 1, lambda rows, _: leaves.append(rows)
    )
    return np.concatenate(leaves)


def _build_kd_tree(
    points: np.ndarray,
    targets: np.ndarray,
    rows: np.ndarray,
    members: np.ndarray,
    k: int,
    on_leaf: Callable,
) -> _KDNode:
    """Build a k-d tree over the targets in ``members``, calling ``on_leaf`` with each leaf's point and target indices."""
    middle = len(members) // 2
    if middle < max(_BOX_TARGETS, k):
        on_leaf(rows, members)
        return _KDNode(
            targets[members].min(axis=0), targets[members].max(axis=0), members
        )
    axis = targets[members[:: middle // _BOX_TARGETS]].var(axis=0).argmax()
    members = members[np.argpartition(targets[members, axis], middle)]
    is_left = points[rows, axis] < targets[members[middle], axis]
    left = _build_kd_tree(points, targets, rows[is_left], members[:middle], k, on_leaf)
    right = _build_kd_tree(
        points, targets, rows[~is_left], members[middle:], k, on_leaf
    )
    return _KDNode(
        np.minimum(left.low, right.low),
        np.maximum(left.high, right.high),
        members,
        (left, right),
    )


def _smallest_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return (
        scores.argmin(axis=1)[:, None]
        if k == 1
        else np.argpartition(scores, k - 1, axis=1)[:, :k]
    )
