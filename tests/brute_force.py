"""Brute-force reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[j - 1] + 1,
                    prev_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    exceeds_limit = abs(len(a) - len(b)) > max_edits or len(set(a) - set(b)) > max_edits
    return not exceeds_limit and edit_distance(a, b) <= max_edits


def nearest_names(
    names: Iterable[str], known_names: Iterable[str]
) -> list[tuple[str, str, int]]:
    """Return (name, nearest known name, distance) for each name with a match within two edits."""
    candidates = (
        (
            name,
            [
                (edit_distance(name, k), k)
                for k in known_names
                if is_within_edit_distance(name, k, 2)
            ],
        )
        for name in names
    )
    return sorted(
        (name, min(matches)[1], min(matches)[0])
        for name, matches in candidates
        if matches
    )


def components(nodes: Iterable, edges: Iterable[tuple]) -> list[tuple]:
    """Return (node, smallest node in its connected component, component size) for each node."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return sorted(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )


def page_rank(
    nodes: list[str], weights: Mapping[tuple[str, str], int], rounds: int
) -> dict[str, tuple[int, float]]:
    """Return the degree and weighted PageRank score of each node."""
    neighbors = defaultdict(dict)
    for (a, b), weight in weights.items():
        neighbors[a][b] = neighbors[b][a] = weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(rounds):
        dangling_mass = sum(
            score for node, score in scores.items() if not neighbors[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for node in nodes:
            for neighbor, weight in neighbors[node].items():
                contributions[neighbor] += (
                    scores[node] * weight / sum(neighbors[node].values())
                )
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return {node: (len(neighbors[node]), scores[node]) for node in nodes}


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using batch gradient descent."""
    weights = np.zeros(features.shape[1])
    for _ in range(5000):
        residuals = labels - 1 / (1 + np.exp(-features @ weights))
        weights += (residuals @ features - penalties * weights) / len(features)
    return weights
