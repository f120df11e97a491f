"""Test the row numbering, statistics, pair and period operators against NumPy, pandas or plain Python."""

from __future__ import annotations

import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from laurelbeat.operators.distributions import box_summary, describe, histogram
from laurelbeat.operators.numbering import number_rows
from laurelbeat.operators.pairs import pair_totals
from laurelbeat.operators.periods import constant_periods
from laurelbeat.operators.statistics import correlations, compute_moments
from tests.support import LARGE_DATA_CONF, settings, to_sorted_tuples


@pytest.fixture
def table(spark):
    """Yield a factory that builds a multi-partition DataFrame from column values."""
    with settings(spark, LARGE_DATA_CONF):
        yield lambda **columns: spark.createDataFrame(pa.table(columns)).repartition(5)


def test_row_numbers_are_consecutive_in_code_point_order(table):
    names = [f"{prefix}{i}" for prefix in ("a", "B", "￮", "𝒜", " ") for i in range(400)]
    numbered_df = number_rows(table(name=names), ["name"], "id", start=2**40)
    assert to_sorted_tuples(numbered_df) == list(enumerate(sorted(names), 2**40))


def test_describe_matches_numpy(table):
    rng = np.random.default_rng(0)
    normal_values = rng.normal(size=5001) + 1e6
    columns = {
        "spread": normal_values,
        "spiked": np.where(rng.random(5001) < 0.4, 0, rng.random(5001)),
    }
    for name, count, *stats in to_sorted_tuples(
        describe(table(**columns), list(columns))
    ):
        values = columns[name]
        assert count == len(values)
        percentiles = np.percentile(values, [0, 25, 50, 75, 100])
        assert stats == pytest.approx([values.mean(), values.std(ddof=1), *percentiles])


def test_describe_keeps_columns_with_few_or_no_values(table):
    df = table(one=[7.0, None], none=[np.nan, np.inf])
    assert to_sorted_tuples(describe(df, ["one", "none"])) == [
        ("none", 0, *[None] * 7),
        ("one", 1, 7.0, None, *[7.0] * 5),
    ]


def test_box_whiskers_exclude_outliers(table):
    df = table(
        group=["a"] * 6, value=pa.array([-200_000, 1, 2, 3, 4, 200_000], pa.int32())
    )
    assert to_sorted_tuples(box_summary(df, "group", "value")) == [
        ("a", 6, 1.25, 2.5, 3.75, 1, 4, 2)
    ]


@pytest.mark.parametrize("values", [list(range(101)), [7, 7, 7], [-3, 4]])
def test_histogram_matches_numpy(table, values):
    expected_counts, edges = np.histogram(values, 50)
    bins, lower, upper, actual_counts = zip(
        *to_sorted_tuples(histogram(table(value=values), "value", 50))
    )
    assert (bins, actual_counts) == (tuple(range(1, 51)), tuple(expected_counts))
    assert [*lower, upper[-1]] == pytest.approx(edges)


def test_correlations_exclude_missing_values_pairwise(table):
    rng = np.random.default_rng(1)
    base = rng.normal(size=999)
    columns = {
        "a": base,
        "b": 1e9 - base + rng.normal(size=999),
        "constant": np.full(999, 0.1),
    }
    columns = {
        name: np.where(rng.random(999) < 0.2, np.nan, values)
        for name, values in columns.items()
    }
    pairs = [("a", "a"), ("a", "b"), ("a", "constant"), ("constant", "constant")]
    actual = to_sorted_tuples(correlations(table(**columns), pairs))
    expected = pd.Series(columns["a"]).corr(pd.Series(columns["b"]))
    assert [row[2] for row in actual] == [1.0, pytest.approx(expected), None, None]


def test_moments_match_numpy(table):
    values = np.random.default_rng(2).normal(size=(3, 500)) * [[1], [1e-6], [0]] + [
        [1e9],
        [0],
        [0.1],
    ]
    moments = compute_moments(
        table(a=values[0], b=values[1], c=values[2]), ["a", "b", "c"]
    )
    assert moments.mean == pytest.approx(values.mean(axis=1))
    assert moments.covariance[:2, :2] == pytest.approx(
        np.cov(values[:2]), rel=1e-6, abs=0
    )
    assert not moments.covariance[2].any() and moments.scale[2] == 0


def test_statistics_do_not_overflow_on_large_values(table):
    columns = {
        "a": [1e200, 0.0, 1.0, 3.0],
        "b": [4.0, 0.0, 0.0, 0.0],
        "c": [None, 0.0, 2.0, 6.0],
    }
    actual = to_sorted_tuples(correlations(table(**columns), [("a", "b"), ("a", "c")]))
    assert [row[2] for row in actual] == pytest.approx([1, 1])
    assert describe(table(**columns), ["a"]).first()["std"] == pytest.approx(5e199)
    assert compute_moments(
        table(**columns), ["a", "b"]
    ).standardised_covariance == pytest.approx(np.ones((2, 2)))


def test_pair_totals_counts_all_pairs_in_large_and_duplicate_sets(table):
    sets = [list(range(100)), *[[3, 1]] * 50, [1, 2, 3], [5], [], None]
    expected = Counter(
        pair for members in sets for pair in combinations(sorted(members or []), 2)
    )
    actual_df = pair_totals(table(members=sets), "members", {"rows": F.count("*")})
    assert to_sorted_tuples(actual_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_periods_span_day_boundaries(table):
    rng = random.Random(3)
    start = datetime(2024, 1, 1, tzinfo=UTC)
    timestamps = [
        start + timedelta(hours=hour) for hour in sorted(rng.sample(range(2000), 500))
    ]
    values = [rng.choice([1, 1, 1, 1, 1, 2, None]) for _ in timestamps]
    runs = [
        list(run)
        for _, run in groupby(zip(timestamps, values), key=lambda reading: reading[1])
    ]
    run_starts = [run[0][0] for run in runs]
    expected = pa.table(
        {
            "key": ["k"] * len(runs),
            "valid_from": run_starts,
            "valid_to": [*run_starts[1:], None],
            "value": [run[0][1] for run in runs],
            "readings": [len(run) for run in runs],
        }
    )
    actual_df = constant_periods(
        table(key=["k"] * 500, time=timestamps, value=values), "key", "time", "value"
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected)
