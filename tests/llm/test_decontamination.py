"""Test decontamination against SQL and brute-force references, and the FM-index against a linear scan."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laurelbeat.llm import duckdb_sql, queries
from laurelbeat.llm.decontamination import find_contamination, remove_contamination
from laurelbeat.llm.fm_index import FMIndex
from tests.llm.brute_force import (
    ALPHANUMERIC_WORD,
    find_contaminated_words,
    find_true_runs,
    sliding_windows,
    without_leaks,
)
from tests.llm.corpora import row_multiset
from tests.support import assert_same_rows, get_final_plan

SYMBOLS = st.lists(st.integers(1, 5), min_size=1, max_size=300)


def tables(spark, corpus):
    return queries.read_documents(spark, corpus.folder), queries.read_benchmark(
        spark, corpus.folder
    )


@pytest.mark.query(job=queries.benchmark_decontamination)
def test_decontamination_matches_sql(rows, corpus):
    assert_same_rows(rows, corpus.sql(duckdb_sql.BENCHMARK_DECONTAMINATION))


@settings(deadline=None, database=None)
@given(SYMBOLS, SYMBOLS, st.integers(1, 9))
def test_fm_index_locates_all_occurrences(text, pattern, sample_step):
    text, pattern = [*text, 5], pattern[:3]
    index = FMIndex(np.array(text), sample_step)
    [first], [count] = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start, window in enumerate(sliding_windows(text, len(pattern)))
        if window == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_merges_spans_across_blocks(spark, odd):
    actual = find_contamination(*tables(spark, odd), block_bytes=700).collect()
    doc_matches = [
        (doc_id, find_contaminated_words(text, odd.items)) for doc_id, text in odd.texts
    ]
    assert Counter(
        (row.doc_id, *(span[:2] for span in row.spans), *row.item_ids) for row in actual
    ) == Counter(
        (
            doc_id,
            *find_true_runs(matches),
            *sorted(map(str, set().union(*matches) - {None})),
        )
        for doc_id, matches in doc_matches
    )


def test_removes_contamination_without_shuffle(spark, odd):
    expected = []
    for doc in odd.docs:
        cleaned_text = doc["text"] and without_leaks(doc["text"], odd.items)
        if cleaned_text == doc["text"]:
            expected.append(doc)
        elif ALPHANUMERIC_WORD.search(cleaned_text.lower()):
            expected.append({**doc, "text": cleaned_text, "n_chars": len(cleaned_text)})
    cleaned_df = remove_contamination(*tables(spark, odd))
    assert len(expected) < len(odd.docs)
    assert row_multiset(cleaned_df) == Counter(tuple(doc.values()) for doc in expected)
    assert "Exchange" not in get_final_plan(cleaned_df)


def test_empty_benchmark_leaves_documents_unchanged(spark, odd):
    docs, benchmark = tables(spark, odd)
    assert row_multiset(remove_contamination(docs, benchmark.limit(0))) == row_multiset(
        docs
    )
