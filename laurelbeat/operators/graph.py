"""Connected components and PageRank for undirected graphs.

A graph is a DataFrame of distinct ``node`` values and a DataFrame of edges between nodes ``a`` and ``b``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from laurelbeat.operators.joins import lookup_join
from laurelbeat.operators.reshape import count_rows
from laurelbeat.session import register_module_by_value
from laurelbeat.sources.scratch import materialize, release

register_module_by_value(__name__)

# Number of Arrow batches a task processes at a time: one million edges at the default batch size.
BATCHES_PER_CHUNK = 100

# PageRank checkpoint interval, which bounds the plan depth and the recomputation after an executor is lost.
ROUNDS_PER_CHECKPOINT = 5


def connected_components(
    nodes: DataFrame, edges: DataFrame, batches_at_once: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by its smallest node, and the component's ``size``."""
    roots = component_representatives(edges, batches_at_once)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return nodes.join(lookup_join(roots, components, "leader"), "node", "left").select(
        "node",
        coalesce("component", "node").alias("component"),
        coalesce("size", lit(1)).alias("size"),
    )


def component_representatives(
    edges: DataFrame, batches_at_once: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Map each non-isolated ``node`` to the representative (``leader``) of its connected component.

    The graph is contracted until no edges remain: every node merges into the lowest-hash node it is known to be
    connected to. Rehashing in each iteration shrinks the graph by a constant factor on average, even for one long
    path (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each task first finds its
    local components, so an iteration reaches beyond direct neighbours and hubs are aggregated before the shuffle.
    """
    contractions: list[DataFrame] = []
    edges = _materialize_distinct_edges(edges)
    while not edges.isEmpty():
        representatives = materialize(
            _select_representatives(edges, len(contractions), batches_at_once),
            "leaders",
        )
        contractions.append(representatives)
        previous_edges = edges
        for end in "ab":
            edges = (
                lookup_join(edges, representatives.toDF(end, "leader"), end, "inner")
                .drop(end)
                .withColumnRenamed("leader", end)
            )
        edges = _materialize_distinct_edges(edges)
        release(previous_edges)

    roots = contractions.pop() if contractions else edges.toDF("node", "leader")
    for contraction in reversed(contractions):
        previous_roots = roots
        resolved = lookup_join(contraction, roots.toDF("leader", "root"), "leader")
        roots = materialize(
            resolved.select("node", coalesce("root", "leader").alias("leader")), "roots"
        )
        release(contraction, previous_roots)
    return roots


def page_rank(
    nodes: DataFrame, edges: DataFrame, rounds: int, damping: float
) -> DataFrame:
    """Return each ``node`` with its degree (``partners``) and ``score``, given distinct edges with a ``weight``.

    Isolated nodes distribute their score over all nodes. They all have the same score, so their contribution to an
    iteration is a scalar that needs no pass over the data.
    """
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    arcs = materialize(
        edges.select(inline(both_directions), "weight").toDF(
            "node", "target", "weight"
        ),
        "arcs",
    )
    degrees = arcs.groupBy("node").agg(
        count("*").alias("partners"), F.sum("weight").alias("strength")
    )
    # Iterate on numeric ids, which are much cheaper to shuffle and compare than names.
    degrees = materialize(
        degrees.withColumn("id", monotonically_increasing_id()), "degrees"
    )
    normalized_arcs = lookup_join(arcs, degrees, "node", "inner").withColumn(
        "share", col("weight") / col("strength")
    )
    indexed_arcs = lookup_join(
        normalized_arcs,
        degrees.select("node", "id").toDF("target", "target_id"),
        "target",
        "inner",
    )
    named_arcs = arcs
    arcs = materialize(indexed_arcs.select("id", "target_id", "share"), "arcs")
    release(named_arcs)

    counts = count_rows({"all": nodes, "linked": degrees})
    node_count = max(counts["all"], 1)
    isolated_count = counts["all"] - counts["linked"]
    base_score = 1 / node_count
    scores = checkpoint = degrees.select("id", lit(base_score).alias("score"))
    for iteration in range(1, rounds + 1):
        base_score = (1 - damping + damping * isolated_count * base_score) / node_count
        score = base_score + damping * F.sum(col("share") * col("score"))
        scores = (
            lookup_join(arcs, scores, "id", "inner")
            .groupBy("target_id")
            .agg(score)
            .toDF("id", "score")
        )
        if iteration % ROUNDS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
            release(checkpoint)
            checkpoint = scores
    scored_nodes = degrees.join(scores, "id").select("node", "partners", "score")
    return nodes.join(scored_nodes, "node", "left").fillna(
        {"partners": 0, "score": base_score}
    )


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b"), greatest("a", "b"))
        .toDF("a", "b")
    )
    return materialize(canonical_edges.distinct(), "edges")


def _select_representatives(
    edges: DataFrame, iteration: int, batches_at_once: int
) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.withColumns(
        {f"{end}_hash": xxhash64(lit(iteration), end) for end in "ab"}
    )
    candidates = hashed.mapInArrow(
        partial(_propose_representatives, batches_at_once),
        f"node {node_type}, leader {node_type}, leader_hash bigint",
    )
    return candidates.groupBy("node").agg(
        min_by("leader", "leader_hash").alias("leader")
    )


def _propose_representatives(
    batches_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, map every node to the lowest-hash node of its component within that chunk."""
    while chunk := list(islice(batches, batches_at_once)):
        endpoints = pa.concat_arrays(
            [batch[end] for end in "ab" for batch in chunk]
        ).dictionary_encode()
        indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[indices] = np.concatenate(
            [batch[f"{end}_hash"].to_numpy() for end in "ab" for batch in chunk]
        )
        hash_order = np.argsort(hashes)
        rank = np.argsort(hash_order)
        roots = hash_order[
            local_connected_components(*np.split(rank[indices], 2), len(rank))[rank]
        ]
        yield pa.record_batch(
            {
                "node": endpoints.dictionary,
                "leader": endpoints.dictionary.take(roots),
                "leader_hash": hashes[roots],
            }
        )


def local_connected_components(
    a: np.ndarray, b: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node id in each node's component, for an in-memory graph with zero-based ids."""
    root = np.arange(node_count)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root
