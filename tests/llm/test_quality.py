"""Test quality metrics against SQL, and quality filtering on clean and low-quality text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from laurelbeat.llm import duckdb_sql, queries
from laurelbeat.llm.quality import (
    assess_quality,
    drop_low_quality,
    fit_references,
    jensen_shannon,
)
from tests.llm.corpora import LANGUAGES, row_multiset, documents, generate_text
from tests.support import assert_same_rows, get_sample_folder


@pytest.fixture(scope="module")
def references(spark, odd):
    return fit_references(queries.read_documents(spark, odd.folder))


@pytest.mark.query(job=queries.quality_rules)
def test_quality_metrics_match_sql(rows, corpus):
    expected = corpus.sql(duckdb_sql.QUALITY_METRICS)
    assert_same_rows(rows.select(expected.column_names), expected)
    assert (True, True) not in row_multiset(rows, "base_failed", "kept")


def test_jensen_shannon_matches_known_values():
    distances = jensen_shannon(np.array([[4, 0], [0, 9], [1, 1], [0, 0]]), [1, 0])
    assert distances[:3] == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])
    assert np.isnan(distances[3])


def test_accepts_clean_text_and_rejects_low_quality_text(spark, references):
    rng = random.Random(5)
    clean_texts = [
        generate_text(rng, n_words, lang)
        for lang in LANGUAGES
        for n_words in (20, 30, 50, 100, 3000)
    ]
    words = generate_text(rng, 400).split()
    # Synthetic low-quality text: all caps, symbols, numbers, a navigation menu and a keyword list.
    low_quality_texts = [
        " ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(str(rng.getrandbits(20)) for _ in words),
        " | ".join(words),
        " ".join(word for word in words if len(word) > 4),
    ]
    report = (
        assess_quality(documents(spark, clean_texts + low_quality_texts), references)
        .sort("doc_id")
        .collect()
    )
    assert not any(row.base_failed for row in report)
    assert [row.kept for row in report] == [True] * len(clean_texts) + [False] * len(
        low_quality_texts
    )
    assert [row.nearest_lang for row in report[4 : len(clean_texts) : 5]] == list(
        LANGUAGES
    )


def test_references_are_robust_to_many_low_quality_documents(spark):
    rng = random.Random(6)
    docs = documents(
        spark,
        [generate_text(rng, 200) for _ in range(40)]
        + [generate_text(rng, 200).upper()] * 20,
        "aa",
    )
    assert sorted(
        row.doc_id for row in drop_low_quality(docs, fit_references(docs)).collect()
    ) == list(range(40))


def test_filter_leaves_retained_rows_unchanged(spark, odd, references):
    docs = queries.read_documents(spark, odd.folder)
    retained = drop_low_quality(docs, references).toArrow()
    assert row_multiset(retained, "doc_id") == row_multiset(
        assess_quality(docs, references).filter("kept"), "doc_id"
    )
    assert all(row in odd.docs for row in retained.to_pylist())


def test_applies_only_base_rules_without_references(spark):
    docs = documents(
        spark, [generate_text(random.Random(1), 60).upper(), "short", None]
    )
    report = assess_quality(docs, fit_references(docs))
    assert sorted(row_multiset(report, "doc_id", "kept", "nearest_lang")) == [
        (0, True, None),
        (1, False, None),
        (2, False, None),
    ]


def test_accuracy_on_held_out_labels(spark):
    folder = get_sample_folder("sf0.01")
    predictions = queries.quality_rules(spark, folder).filter("NOT base_failed")
    counts = row_multiset(
        predictions.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"),
        "quality",
        "kept",
    )
    assert counts[1, True] + counts[0, False] >= 0.93 * counts.total()
