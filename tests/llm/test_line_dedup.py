"""Test line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, lit, md5, sequence

from laurelbeat.llm import line_dedup, line_prefixes, queries
from tests.llm.brute_force import WORD, deduplicate_lines
from tests.llm.corpora import row_multiset, documents
from tests.support import settings


@pytest.mark.query(job=queries.line_dedup)
def test_line_dedup_matches_brute_force(rows, corpus):
    retained_lines = deduplicate_lines(corpus.texts)
    expected = Counter(
        (doc["doc_id"], 0, 0, None) for doc in corpus.docs if doc["text"] is None
    )
    for doc in corpus.docs:
        if doc["text"] is not None:
            lines = retained_lines[doc["doc_id"], doc["text"]]
            n_lines = doc["text"].count("\n") + 1
            expected[
                doc["doc_id"], n_lines, n_lines - len(lines), "\n".join(lines)
            ] += 1
    assert row_multiset(rows) == expected


def generate_lines_near_threshold(threshold):
    rng, lines = random.Random(3), []
    for size in [*range(1, 30), 63, 64, 65, 79, 80, 81, 100, 128, 200, 400]:
        base_tokens = rng.sample(range(600), size)
        for _ in range(8):
            n_shared = rng.randint(int(size * threshold), size)
            n_added = max(round(n_shared / threshold) - size + rng.randint(-1, 1), 0)
            lines.append(
                " ".join(
                    map(
                        str,
                        rng.sample(base_tokens, n_shared)
                        + rng.sample(range(600, 1500), n_added),
                    )
                )
            )
    rng.shuffle(lines)
    return lines


def expected_removal_counts(lines, threshold):
    retained_lines = deduplicate_lines(enumerate(lines), threshold)
    return Counter(
        (doc_id, 1 - len(doc_lines))
        for (doc_id, _), doc_lines in retained_lines.items()
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5, 1])
def test_filters_have_no_false_negatives_near_threshold(spark, monkeypatch, threshold):
    lines = generate_lines_near_threshold(threshold)
    plans = []
    original_store = line_dedup.store

    def capture_plan(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, purpose)

    monkeypatch.setattr(line_dedup, "store", capture_plan)
    monkeypatch.setattr(line_prefixes, "store", capture_plan)
    result = line_dedup.deduplicate_lines(documents(spark, lines), threshold)
    assert row_multiset(result, "doc_id", "n_removed") == expected_removal_counts(
        lines, threshold
    )
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(7, 10), Fraction(2, 3), Fraction(24, 25)]
)
def test_bitmap_filter_matches_hamming_distance_bound(spark, threshold):
    cases = spark.range(1, 3000).select(
        "id", explode(sequence(lit(1), lit(64))).alias("unshared")
    )
    zero = lit(0).cast("bigint")
    unlimited = lit(1 << 20)
    diff_bits = expr("shiftleft(-1L, 64 - unshared)")
    left = line_prefixes.Posting(zero, lit(1), expr("id div 2"), unlimited, zero, zero)
    right = line_prefixes.Posting(
        zero, lit(2), expr("id - id div 2"), unlimited, diff_bits, zero
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    within_bound = (
        col("unshared") * max_diff_ratio.denominator
        <= col("id") * max_diff_ratio.numerator
    )
    assert cases.where(
        ~left.may_match(right, threshold).eqNullSafe(within_bound)
    ).isEmpty()


def test_posting_join_reuses_shuffle_exchange(spark):
    lines = documents(spark, generate_lines_near_threshold(0.8)).select(
        col("text").alias("content")
    )
    postings = line_prefixes.find_candidates(lines, Fraction(4, 5)).postings
    postings.collect()
    assert "ReusedExchange" in postings._jdf.queryExecution().executedPlan().toString()


def test_finds_all_duplicates_with_skewed_tokens_and_long_lines(spark):
    base_line, long_line = (
        " ".join(f"word{i}" for i in range(size)) for size in (20, 40_000)
    )
    skewed_lines = [
        base_line,
        *(f"{base_line} page{i}" for i in range(600)),
        f"{base_line} a b c d e",
    ]
    extended_lines = [
        long_line + "".join(f" {n_added}-{i}" for i in range(n_added))
        for n_added in (10_000, 10_001)
    ]
    lines = [
        *generate_lines_near_threshold(0.8),
        *skewed_lines,
        long_line,
        *extended_lines,
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        assert row_multiset(
            line_dedup.deduplicate_lines(documents(spark, lines)), "doc_id", "n_removed"
        ) == expected_removal_counts(lines, 0.8)


def test_hash_collisions_do_not_affect_matches(spark):
    words = spark.range(500_000).select(md5(col("id").cast("string")).alias("word"))
    collisions = (
        words.groupBy(F.hash("word"))
        .agg(collect_list("word").alias("twins"))
        .where("size(twins) = 2")
    )
    word_a, word_b = collisions.first().twins
    lines = [
        f"{word_a} {word_b} a b",
        f"{word_a} {word_b} a b c",
        f"{word_a} x y",
        f"{word_b} x y",
    ]
    result = line_dedup.deduplicate_lines(documents(spark, lines))
    assert sorted(row_multiset(result, "doc_id", "n_removed")) == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_deduplicates_large_cluster_with_linear_candidate_count(spark, monkeypatch):
    # The last near-duplicate adds the maximum number of rare words, so only its final prefix token is shared.
    base_words = [f"word{i}" for i in range(20)]
    lines = [
        " ".join(base_words),
        *(" ".join([*base_words, f"page{i}"]) for i in range(400)),
    ]
    lines += [" ".join([*base_words, *"abcde"]), " ".join([*base_words, *"uvwxyz"])]
    original_verified = line_dedup._verified
    pair_counts = []

    def count_pairs(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", count_pairs)
    deduped_df = line_dedup.drop_duplicate_lines(documents(spark, lines))
    assert sorted(row_multiset(deduped_df, "doc_id")) == [(0,), (len(lines) - 1,)]
    assert sum(pair_counts) <= 3 * len(lines)


def test_drops_emptied_documents_and_preserves_other_columns(spark, odd):
    retained_lines = deduplicate_lines(odd.texts)
    expected = []
    for doc in odd.docs:
        deduped_text = doc["text"] and "\n".join(
            retained_lines[doc["doc_id"], doc["text"]]
        )
        if deduped_text == doc["text"]:
            expected.append(doc)
        elif WORD.search(deduped_text):
            expected.append({**doc, "text": deduped_text, "n_chars": len(deduped_text)})
    deduped_df = line_dedup.drop_duplicate_lines(
        queries.read_documents(spark, odd.folder)
    )
    assert len(expected) < len(odd.docs)
    assert row_multiset(deduped_df) == Counter(tuple(doc.values()) for doc in expected)
