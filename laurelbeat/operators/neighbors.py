"""Approximate k-nearest-neighbour search with a fixed number of shuffled rows per point.

Points form layers, each a hash sample of the one below. A point is assigned to the cell of its nearest point in the
layer above, so dense regions get more cells and each cell holds about ``cell_size`` points regardless of the
distribution. Cells overlap: a point is replicated to its few nearest cells (its probes) and is a candidate in each. It
runs an exact search in its own cell only, so one shuffle gives its full result and no partial results need merging.
Every run measures its recall against an exact search for a sample of the points.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from laurelbeat.functions.numbers import deterministic_uniform
from laurelbeat.operators.joins import lookup_join
from laurelbeat.operators.ranking import top_per_key
from laurelbeat.operators.vectors import (
    as_matrix,
    knn_brute_force,
    knn_kd_tree,
    spatial_order,
)
from laurelbeat.session import register_module_by_value, shuffle_partitions
from laurelbeat.sources.scratch import materialize, release

log = logging.getLogger(__name__)
register_module_by_value(__name__)

# The top layer is shipped in the task closure. Layers are added until its expected size is at most this many points.
TOP_LAYER_POINTS = 4000

# Recall is measured against the exact neighbours of this many points. Probes are added until it reaches MIN_RECALL.
AUDITED_POINTS = 500
MIN_RECALL = 0.94

# Larger cells leave fewer neighbours outside the overlap, so cell size scales with the input instead of the probe count.
# Cells stay small enough to keep this many tasks busy, and for one cell plus its overlap to fit in task memory.
PARALLEL_CELLS = 32
MIN_CELL_SIZE = 1024
MAX_CELL_SIZE = 32_768

# Each task sorts its shuffle output. About this many rows fit in memory without spilling to disk.
VISITS_PER_TASK = 2_000_000

_NEAREST = "nearest array<struct<distance: double, id: string>>"


def nearest_neighbors(
    points: DataFrame,
    count: int,
    cell_size: int | None = None,
    top_layer_points: int = TOP_LAYER_POINTS,
) -> DataFrame:
    """Return ``count`` approximate nearest neighbours per (``id``, ``vector``) as (id, position, neighbor_id, distance).

    Distances are exact, and a point is never its own neighbour. ``points`` is read twice and should be materialized.
    By default, ``cell_size`` is derived from the number of points.
    """
    # Only the first count + 1 duplicates of a vector can be neighbours of any point. The rest bypass the search.
    search_points = materialize(
        top_per_key(points, ["vector"], ["id"], count + 1, "copy_no"),
        "points",
        compact=True,
    )
    knn_df = _search_with_recall_check(
        search_points.select("id", "vector"), count + 1, cell_size, top_layer_points
    )
    knn_df = knn_df.unionByName(
        _excess_duplicate_neighbors(points, search_points, count + 1)
    )
    neighbors = F.slice(
        F.filter("nearest", lambda neighbor: neighbor["id"] != col("id")), 1, count
    )
    return knn_df.select("id", posexplode(neighbors)).select(
        "id",
        (col("pos") + 1).alias("position"),
        col("col.id").alias("neighbor_id"),
        "col.distance",
    )


def _search_with_recall_check(
    points: DataFrame, count: int, cell_size: int | None, top_layer_points: int
) -> DataFrame:
    """Find each point's ``nearest`` points, including itself, doubling the probes until recall is high enough."""
    layer_hash = deterministic_uniform("id", "layer")
    num_points, min_hash = points.agg(
        F.count(layer_hash), coalesce(F.min(layer_hash), lit(0.0))
    ).first()
    cell_size = cell_size or min(
        max(num_points // PARALLEL_CELLS, MIN_CELL_SIZE), MAX_CELL_SIZE
    )
    top_level = 1
    while num_points / cell_size**top_level > top_layer_points:
        top_level += 1
    layers = [
        lit(True),
        *(
            layer_hash <= max(cell_size**-level, min_hash)
            for level in range(1, top_level + 1)
        ),
    ]

    sample = (
        points.orderBy(deterministic_uniform("id", "audit"))
        .limit(max(AUDITED_POINTS, count))
        .toArrow()
    )
    probes = count
    radii = _exact_knn_radii(points, sample, count)
    distances = F.slice("nearest.distance", 2, count)
    is_hit = explode(
        transform(distances, lambda distance: distance <= col("reach") * (1 + 1e-9))
    ).alias("is_right")
    while True:
        knn_df = _search_layers(
            points, num_points, layers, sample, count, probes, cell_size
        )
        knn_df = materialize(knn_df, "neighbors", compact=True)
        recall = (
            knn_df.join(radii, "id")
            .select(is_hit)
            .agg(avg(col("is_right").cast("int")))
            .first()[0]
        )
        log.info(
            "With %d probes, the share of audited neighbours that are right is %s",
            probes,
            recall,
        )
        if recall is None or recall >= MIN_RECALL or probes >= num_points:
            return knn_df
        release(knn_df)
        probes *= 2


def _exact_knn_radii(points: DataFrame, sample: pa.Table, count: int) -> DataFrame:
    """Return, for each sampled ``id``, the exact radius (``reach``) that contains its ``count`` nearest points."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        min_distances = np.empty((len(sample), 0))
        for batch in batches:
            distances = knn_brute_force(
                as_matrix(sample["vector"]), as_matrix(batch["vector"]), count
            )[1]
            min_distances = np.sort(np.hstack([min_distances, distances]))[:, :count]
        ids = (
            sample["id"]
            .combine_chunks()
            .take(np.arange(len(sample)).repeat(min_distances.shape[1]))
        )
        yield pa.record_batch({"id": ids, "distance": min_distances.ravel()})

    nearest = top_per_key(
        points.mapInArrow(search_partition, "id string, distance double"),
        ["id"],
        ["distance"],
        count,
    )
    return materialize(
        nearest.groupBy("id").agg(F.max("distance").alias("reach")), "reaches"
    )


def _search_layers(
    points: DataFrame,
    num_points: int,
    layers: Sequence[Column],
    fallback: pa.Table,
    count: int,
    probes: int,
    cell_size: int,
) -> DataFrame:
    """Search from the top layer down. ``layers`` holds one membership predicate per layer, lowest first."""
    num_partitions = max(
        shuffle_partitions(points.sparkSession),
        PARALLEL_CELLS,
        num_points // MAX_CELL_SIZE,
    )
    top_layer = points.filter(layers[-1]).toArrow().sort_by("id")
    routed = _search_top_layer(
        _slice_points(points, num_points * probes), top_layer, probes
    )
    for level in reversed(range(1, len(layers) - 1)):
        # All points below an upper cell query it, so salt them into groups the size of a full cell plus its overlap.
        num_groups = math.ceil(
            min(num_points, cell_size ** (level + 1)) / (probes * MAX_CELL_SIZE)
        )
        routed = _search_cells(
            _assign_to_cells(routed, layers[level], num_groups),
            points.columns,
            top_layer,
            probes,
            num_partitions,
        )
    return _search_cells(
        _assign_to_cells(routed, layers[0], 1), ["id"], fallback, count, num_partitions
    )


def _slice_points(points: DataFrame, shuffle_rows: int) -> DataFrame:
    """Split materialized points into enough partitions for ``shuffle_rows``. One scan per slice avoids a shuffle."""
    num_slices = math.ceil(
        shuffle_rows / VISITS_PER_TASK / max(points.rdd.getNumPartitions(), 1)
    )
    if num_slices <= 1:
        return points
    slice_id = pmod(xxhash64("id"), lit(num_slices))
    return reduce(
        DataFrame.union, (points.filter(slice_id == i) for i in range(num_slices))
    )


def _search_top_layer(points: DataFrame, layer: pa.Table, count: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "nearest", _nearest(as_matrix(batch["vector"]), layer, count)
            )

    return points.mapInArrow(search_partition, f"{points.schema.toDDL()}, {_NEAREST}")


def _assign_to_cells(routed: DataFrame, in_layer: Column, num_groups: int) -> DataFrame:
    """Assign each point as a query to one group of its own cell, and layer points as targets to all probed cells."""
    own_group = pmod(xxhash64("id"), lit(num_groups)).cast("int")
    assigned_groups = when(in_layer, sequence(lit(0), lit(num_groups - 1))).otherwise(
        array(own_group)
    )
    is_own_cell = col("probe") == 0
    assignments = routed.select(
        "id", "vector", posexplode("nearest.id").alias("probe", "cell")
    )
    assignments = assignments.filter(is_own_cell | in_layer).withColumn(
        "group", explode(assigned_groups)
    )
    role_flags = {
        "is_searcher": is_own_cell & (col("group") == own_group),
        "is_target": in_layer,
    }
    return assignments.withColumns(role_flags).drop("probe")


def _search_cells(
    assignments: DataFrame,
    columns: list[str],
    fallback: pa.Table,
    count: int,
    num_partitions: int,
) -> DataFrame:
    """Return each query's ``columns`` and ``nearest`` targets in its group, adding ``fallback`` targets if too few."""

    def search_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        queries = group.filter(group["is_searcher"])
        targets = group.select(["id", "vector"]).filter(group["is_target"])
        if not len(queries):
            return pa.table({})
        if len(targets) < count:
            extra_targets = fallback.filter(
                pc.invert(pc.is_in(fallback["id"], targets["id"].combine_chunks()))
            )
            targets = pa.concat_tables(
                [targets, extra_targets.cast(targets.schema)]
            ).sort_by("id")
        # Nearby points share neighbours, so their results compress better when stored together.
        queries = queries.take(spatial_order(as_matrix(queries["vector"])))
        return queries.select(columns).append_column(
            "nearest", _nearest(as_matrix(queries["vector"]), targets, count)
        )

    schema = f"{assignments.select(columns).schema.toDDL()}, {_NEAREST}"
    return (
        assignments.repartition(num_partitions, "cell", "group")
        .groupBy("cell", "group")
        .applyInArrow(search_group, schema)
    )


def _excess_duplicate_neighbors(
    points: DataFrame, search_points: DataFrame, kept: int
) -> DataFrame:
    capped_vectors = materialize(
        search_points.filter(col("copy_no") == kept).select("vector"), "crowded"
    )
    capped_points = search_points.join(capped_vectors, "vector", "semi")
    duplicates = sort_array(collect_list(struct(lit(0.0).alias("distance"), "id")))
    neighbor_lookup = materialize(
        capped_points.groupBy("vector").agg(duplicates.alias("nearest")), "copies"
    )
    excess = lookup_join(points, neighbor_lookup, "vector", "inner").filter(
        ~array_contains("nearest.id", col("id"))
    )
    return excess.select("id", "nearest")


def _nearest(vectors: np.ndarray, targets: pa.Table, count: int) -> pa.Array:
    """Return each vector's nearest targets as a sorted list of (distance, id). ``targets`` must be sorted by id."""
    indices, distances = knn_kd_tree(vectors, as_matrix(targets["vector"]), count)
    ids = targets["id"].combine_chunks().take(indices.ravel())
    offsets = pa.array(np.arange(len(vectors) + 1) * indices.shape[1], pa.int32())
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays([distances.ravel(), ids], ["distance", "id"]),
    )
