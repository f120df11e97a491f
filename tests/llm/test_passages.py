"""Test passage deduplication against brute-force window counts, and the suffix array against a naive sort."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laurelbeat.llm import queries
from laurelbeat.llm.passages import remove_repeated_passages
from laurelbeat.llm.suffix_sort import common_prefix_lengths, suffix_array
from tests.llm.brute_force import mark_duplicate_bytes, find_true_runs
from tests.llm.corpora import row_multiset, documents, generate_text


def assert_spans_match_expected(spark, texts, min_bytes, **options):
    result = (
        remove_repeated_passages(documents(spark, texts), min_bytes, **options)
        .sort("doc_id")
        .collect()
    )
    expected_masks = mark_duplicate_bytes([text.encode() for text in texts], min_bytes)
    assert [row.spans for row in result] == [
        find_true_runs(mask) for mask in expected_masks
    ]


@pytest.mark.query(job=queries.suffix_array_dedup)
def test_passage_dedup_matches_brute_force(rows, corpus):
    texts = [text.encode() for _, text in corpus.texts]
    expected = Counter()
    for doc, text, mask in zip(corpus.docs, texts, mark_duplicate_bytes(texts, 200)):
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        expected[
            doc["doc_id"],
            len(text),
            sum(mask),
            len(find_true_runs(mask)),
            sha256(retained_bytes).hexdigest(),
        ] += 1
    assert row_multiset(rows) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=120).map(bytes),
    st.integers(1, 30),
)
def test_suffix_and_lcp_arrays_match_naive_sort(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [text[start:][:depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert common_prefix_lengths(data, order, depth).tolist() == expected_lcp


def test_short_periodic_and_overlapping_repeats(spark):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices("ab", k=rng.randint(0, 400))) for _ in range(40)
    ]
    periodic_texts = [
        (generate_text(rng, 9)[:period] * 30)[: 15 + period + extra]
        for period in range(1, 20)
        for extra in (0, 1)
    ]
    boundary_texts = ["0123456789", "ABCDEFGHIJ", "0123456789ABCDEFGHIJ"]
    assert_spans_match_expected(
        spark, random_texts + periodic_texts + boundary_texts, 16
    )


def test_splitting_skewed_anchors_preserves_all_windows(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 60)[:215]
    texts = [
        generate_text(rng, 40) + passage[rng.randint(0, 20) :] + generate_text(rng, 40)
        for _ in range(80)
    ]
    assert_spans_match_expected(spark, [*texts, "z" * 40_000], 200, shard_bytes=2000)
