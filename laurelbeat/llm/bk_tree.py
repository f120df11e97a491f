"""An array-backed BK-tree of 64-bit fingerprints under Hamming distance (Burkhard and Keller, 1973)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from laurelbeat.llm.arrays import lengths_to_offsets, concat_ranges

BITS = 64

# Entry d is a bitmask over a node's ``edges`` that selects the children at distances 1 to d.
_DISTANCE_MASKS = np.array(
    [(1 << distance) - 1 for distance in range(BITS + 1)], np.uint64
)


@dataclass(frozen=True)
class BKTree:
    """A BK-tree with its nodes stored in breadth-first order.

    A node has at most one child per distance, and that child's entire subtree is at that distance from the node.
    Bit ``d - 1`` of a node's ``edges`` is set if it has a child at distance ``d``. Its children are stored
    contiguously from ``first_child``, in order of increasing distance.
    """

    values: np.ndarray
    edges: np.ndarray
    first_child: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree level by level from one or more distinct unsigned fingerprints."""
        values = fingerprints.copy()
        edges = np.zeros(len(fingerprints), np.uint64)
        pending = fingerprints[1:]
        parents = np.zeros(len(fingerprints) - 1, np.int64)
        n_nodes = 1
        while len(pending):
            distances = np.bitwise_count(pending ^ values[parents])
            _, first_idx, branch = np.unique(
                parents * (BITS + 1) + distances, return_index=True, return_inverse=True
            )
            values[n_nodes : n_nodes + len(first_idx)] = pending[first_idx]
            np.bitwise_or.at(
                edges, parents[first_idx], np.uint64(1) << (distances[first_idx] - 1)
            )
            pending = np.delete(pending, first_idx)
            parents = np.delete(n_nodes + branch, first_idx)
            n_nodes += len(first_idx)
        return cls._with_children(values, edges)

    @classmethod
    def from_bytes(cls, data: bytes) -> BKTree:
        """Deserialize a tree written by :meth:`to_bytes`."""
        return cls._with_children(*np.frombuffer(data, "<u8").reshape(2, -1))

    @classmethod
    def _with_children(cls, values: np.ndarray, edges: np.ndarray) -> BKTree:
        return cls(values, edges, 1 + lengths_to_offsets(np.bitwise_count(edges)))

    def to_bytes(self) -> bytes:
        """Serialize the tree using 16 bytes per node."""
        return np.concatenate([self.values, self.edges]).astype("<u8").tobytes()

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all pairs of a query and a tree value within Hamming distance ``radius``.

        By the triangle inequality, only edges ``d - radius`` to ``d + radius`` need to be followed from a node at
        distance ``d`` from the query. The traversal is vectorized across all queries.
        """
        nodes = np.zeros(len(queries), np.int64)
        matched_queries = [queries[:0]]
        matched_values = [queries[:0]]
        while len(nodes):
            values = self.values[nodes]
            edges = self.edges[nodes]
            distances = np.bitwise_count(queries ^ values).astype(np.int64)
            within_radius = distances <= radius
            matched_queries.append(queries[within_radius])
            matched_values.append(values[within_radius])
            n_skipped = np.bitwise_count(
                edges & _DISTANCE_MASKS.take(distances - radius - 1, mode="clip")
            )
            n_visits = (
                np.bitwise_count(
                    edges & _DISTANCE_MASKS.take(distances + radius, mode="clip")
                )
                - n_skipped
            )
            queries = np.repeat(queries, n_visits)
            nodes = concat_ranges(self.first_child[nodes] + n_skipped, n_visits)
        return np.concatenate(matched_queries), np.concatenate(matched_values)
