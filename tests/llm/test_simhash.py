"""Tests checking SimHash groups against a brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import collect_list

from laurelbeat.llm import queries
from laurelbeat.llm.bk_tree import BKTree
from laurelbeat.llm.simhash import drop_near_duplicates, link_fingerprints
from tests.llm.brute_force import connected_components, fingerprint
from tests.llm.corpora import row_multiset


def expected_groups(texts):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in texts]
    for component in connected_components(value for _, value in fingerprints):
        yield [(doc_id, value) for doc_id, value in fingerprints if value in component]


def smallest_id(group):
    return min((doc_id for doc_id, _ in group if doc_id is not None), default=None)


def generate_clustered_fingerprints(seed, num_random_clusters, cluster_size):
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(num_random_clusters))]
    bit_flips = (
        (centre, rng.sample(range(64), rng.randint(0, 5)))
        for centre in centres
        for _ in range(cluster_size)
    )
    return sorted(
        {centre ^ sum(1 << bit for bit in bits) for centre, bits in bit_flips}
    )


@pytest.mark.query(job=queries.simhash_near_dedup)
def test_groups_match_brute_force(rows, corpus):
    assert row_multiset(
        rows, "doc_id", "fingerprint", "component_id", "component_size"
    ) == Counter(
        (doc_id, f"{value:016x}", smallest_id(group), len(group))
        for group in expected_groups(corpus.texts)
        for doc_id, value in group
    )


def test_deduplication_keeps_one_original_row_per_group(spark, odd):
    deduplicated_rows = (
        drop_near_duplicates(queries.read_documents(spark, odd.folder))
        .toArrow()
        .to_pylist()
    )
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(
        map(smallest_id, expected_groups(odd.texts))
    )
    assert all(row in odd.docs for row in deduplicated_rows)


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = generate_clustered_fingerprints(1, 8, 25)
    probes = generate_clustered_fingerprints(1, 10, 12)
    tree = BKTree.from_bytes(BKTree.build(np.array(values, np.uint64)).to_bytes())
    pairs = zip(
        *(side.tolist() for side in tree.search(np.array(probes, np.uint64), radius))
    )
    assert sorted(pairs) == [
        (a, b) for a in probes for b in values if (a ^ b).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_components(spark):
    chain = [(1 << bits) - 1 for bits in range(10, 50, 2)]
    signed_fingerprints = (
        np.array(generate_clustered_fingerprints(2, 3, 150) + chain, np.uint64)
        .view(np.int64)
        .tolist()
    )
    components_df = link_fingerprints(
        spark.createDataFrame(zip(signed_fingerprints), "fingerprint long"),
        2,
        bucket_size=24,
    )
    groups = components_df.groupBy("leader").agg(collect_list("fingerprint")).collect()
    assert {frozenset(members) for _, members in groups} == {
        group for group in connected_components(signed_fingerprints) if len(group) > 1
    }
