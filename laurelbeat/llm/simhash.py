"""Near-duplicate detection using SimHash (Charikar, 2002), with BK-trees for Hamming distance search.

Only distinct fingerprints are searched, so any number of exact duplicates costs one probe. Fingerprints that differ in
at most ``d`` bits match on at least one of any ``d + 1`` disjoint bit blocks (Manku, Jain and Das Sarma, 2007). This is
used to partition them into shards of bounded size, so each fingerprint only probes the trees of its own shards.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from laurelbeat.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from laurelbeat.llm.bk_tree import BITS, BKTree
from laurelbeat.llm.documents import doc_key, restore_documents, set_aside, store
from laurelbeat.llm.tasks import Columns, map_chunks
from laurelbeat.llm.texts import SPACE, Words, ascii_lower, is_space, text_bytes
from laurelbeat.operators.graph import (
    component_representatives,
    local_connected_components,
)
from laurelbeat.operators.joins import fits_broadcast, lookup_join
from laurelbeat.session import shuffle_partitions
from laurelbeat.sources.scratch import release

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Buckets with more fingerprints than this are recursively split on additional bit blocks.
BUCKET_SIZE = 1024

# Target number of fingerprints in each shard's tree, and the number of probe blocks that query it.
TREE_SIZE = 4096
PROBE_BLOCKS = 4


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, signed 64-bit ``fingerprint``, ``component_id`` and ``component_size``.

    Text is ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in the XXH64 of more
    than half of the shingles, so a tie gives 0. A text with fewer than ``shingle_words`` words is a single shingle.
    A null text, or one without words, has fingerprint 0 and is matched like any other. Fingerprints within
    ``max_distance`` bits are linked, and each connected component is identified by its smallest ``doc_id``, or null if
    it has none. Duplicate rows count as separate members.
    """
    return _find_components(docs, shingle_words, max_distance, bucket_size).select(
        "doc_key.doc_id",
        "fingerprint",
        col("first_key.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component of :func:`near_duplicate_groups`.

    Ties are broken by a hash of the text, and rows with the same id and text are deduplicated.
    """
    components = _find_components(docs, shingle_words, max_distance, BUCKET_SIZE)
    canonical_keys = components.filter(col("doc_key") == col("first_key")).select(
        "doc_key"
    )
    return restore_documents(
        set_aside(docs)
        .dropDuplicates(["doc_key"])
        .join(canonical_keys, "doc_key", "semi"),
        docs,
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Map each ``fingerprint`` that has a near match to ``leader``, the representative of its connected component."""
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError(
            "max_distance must lie between 0 and the binary logarithm of bucket_size."
        )
    levels = _bucket_levels(
        fingerprints.select("fingerprint").distinct(), max_distance, bucket_size
    )
    candidates = reduce(DataFrame.union, levels).filter(col("count") <= bucket_size)
    num_shards = max(
        candidates.count() // TREE_SIZE + 1,
        shuffle_partitions(fingerprints.sparkSession),
    )
    candidates = candidates.withColumn(
        "shard", pmod(xxhash64("mask", "bits"), num_shards)
    )

    fingerprint_set = collect_set("fingerprint").alias("fingerprints")
    trees = store(
        map_chunks(
            candidates.groupBy("shard").agg(fingerprint_set),
            _build_trees,
            "tree binary",
            ["shard"],
        ),
        "trees",
    )
    probes = candidates.groupBy(
        "shard", pmod(xxhash64("fingerprint"), PROBE_BLOCKS)
    ).agg(fingerprint_set)
    # Broadcast the trees if they pass the size check; otherwise shuffle each tree to its probe blocks.
    queries = probes.join(broadcast(trees) if fits_broadcast(trees) else trees, "shard")
    edges = map_chunks(
        queries.select("tree", "fingerprints"),
        partial(_search_trees, max_distance),
        "a bigint, b bigint",
    )
    representatives = component_representatives(edges)
    release(trees, *levels)
    return representatives.toDF("fingerprint", "leader")


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    texts = docs.select(doc_key(), "text")
    fingerprints = map_chunks(
        texts,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint bigint",
        ["doc_key"],
    )
    fingerprints = store(fingerprints, "fingerprints")
    labeled_docs = lookup_join(
        fingerprints,
        link_fingerprints(fingerprints, max_distance, bucket_size),
        "fingerprint",
    )
    labeled_docs = labeled_docs.withColumn("leader", coalesce("leader", "fingerprint"))
    min_key = F.min(struct(col("doc_key.doc_id").isNull(), "doc_key"))["doc_key"]
    components = labeled_docs.groupBy("leader").agg(
        min_key.alias("first_key"), count("*").alias("component_size")
    )
    return lookup_join(labeled_docs, components, "leader")


def _bucket_levels(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> list[DataFrame]:
    """Return one DataFrame per split level, with each fingerprint's bucket ``mask``, masked ``bits`` and ``count``.

    Two near-duplicate fingerprints in an oversized bucket share at least one sub-bucket, so they eventually share one
    within the size limit. Singleton buckets are dropped because they contain no candidate pairs.
    """
    levels: list[DataFrame] = []
    to_split, masks = fingerprints.withColumn("mask", lit(0).cast("bigint")), [0]
    while masks:
        expanded_masks = create_map(
            *chain(
                *((lit(mask), lit(_expand_mask(mask, max_distance))) for mask in masks)
            )
        )
        bucketed = to_split.select(
            "fingerprint", explode(expanded_masks[col("mask")]).alias("mask")
        )
        bucketed = (bucketed.distinct() if levels else bucketed).withColumn(
            "bits", expr("fingerprint & mask")
        )
        bucket_counts = bucketed.groupBy("mask", "bits").count().filter("count > 1")
        levels.append(
            store(
                lookup_join(bucketed, bucket_counts, ["mask", "bits"], "inner"),
                "buckets",
            )
        )
        to_split = levels[-1].filter(col("count") > bucket_size)
        masks = to_split.agg(collect_set("mask")).first()[0]
    return levels


def _expand_mask(mask: int, max_distance: int) -> list[int]:
    """Return ``max_distance + 1`` signed masks, each extending ``mask`` with a disjoint block of its unset bits."""
    unset_bits = [
        bit
        for bit in np.left_shift(1, np.arange(BITS, dtype=np.int64)).tolist()
        if not mask & bit
    ]
    return [
        mask + sum(unset_bits[block :: max_distance + 1])
        for block in range(max_distance + 1)
    ]


def _compute_fingerprints(shingle_words: int, chunk: pa.RecordBatch) -> Columns:
    texts = ascii_lower(text_bytes(chunk["text"]))
    words = Words.of(texts, ~is_space(texts.values))
    delimited = words.spellings.framed(after=[SPACE])

    word_counts = np.diff(words.offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = delimited.offsets[first_words]
    ends = delimited.offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    data = delimited.values.tobytes()
    digests = (
        xxh64_intdigest(data[start:end], HASH_SEED)
        for start, end in zip(starts.data, ends.data)
    )
    hashes = np.fromiter(digests, np.uint64, len(starts)).view(np.int64)

    fingerprints = np.zeros(len(chunk), np.int64)
    offsets = lengths_to_offsets(shingle_counts)
    for bit in range(BITS):
        fingerprints |= (
            2 * row_sums(hashes >> bit & 1, offsets) > shingle_counts
        ).astype(np.int64) << bit
    return {"fingerprint": fingerprints}


def _build_trees(chunk: pa.RecordBatch) -> Columns:
    return {
        "tree": [
            BKTree.build(fingerprints).to_bytes()
            for fingerprints in _to_uint64_arrays(chunk["fingerprints"])
        ]
    }


def _search_trees(max_distance: int, chunk: pa.RecordBatch) -> Columns:
    """Query each tree with its probe block. Each query emits at most one edge per fingerprint, not one per pair."""
    edges = []
    for tree, probes in zip(
        chunk["tree"].to_pylist(), _to_uint64_arrays(chunk["fingerprints"])
    ):
        pairs = BKTree.from_bytes(tree).search(probes, max_distance)
        nodes, endpoints = np.unique(np.concatenate(pairs), return_inverse=True)
        representatives = nodes[
            local_connected_components(*np.split(endpoints, 2), len(nodes))
        ]
        edges.append(np.stack([nodes, representatives])[:, nodes != representatives])
    return dict(zip("ab", np.concatenate(edges, axis=1).astype(np.int64)))


def _to_uint64_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    rows = RaggedArray.of_lists(lists)
    return np.split(rows.values.view(np.uint64), rows.offsets[1:-1])
