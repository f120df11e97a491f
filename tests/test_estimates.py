"""Tests that sketches and samples stay within their documented error bounds of the exact results."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from laurelbeat.plans.etl.duckdb_sql import fill_track_defaults_sql
from laurelbeat.plans.profiling.estimates import (
    NUMERIC_COLUMNS,
    estimate_feature_quartiles,
    estimate_frequent_artists,
)
from laurelbeat.plans.reports.popularity import sample_by_status
from laurelbeat.sources.tables import read_table
from tests.support import run_duckdb, to_sorted_tuples


def assert_frequent_items_within_tolerance(
    actual: list[tuple], exact_counts: Counter
) -> None:
    total = exact_counts.total()
    assert {key for key, count in exact_counts.items() if count >= 0.001 * total} <= {
        key for key, _, _ in actual
    }
    for key, estimate, total_rows in actual:
        assert total_rows == total
        assert exact_counts[key] >= 0.0005 * total
        assert abs(estimate - exact_counts[key]) <= 0.0005 * total


@pytest.mark.job("approx_frequent_artists")
def test_approx_frequent_artists(result, folder):
    exact_counts = Counter(
        run_duckdb(fill_track_defaults_sql("FROM tracks_raw"), folder)[
            "artist_key"
        ].to_pylist()
    )
    assert_frequent_items_within_tolerance(to_sorted_tuples(result), exact_counts)


def test_frequent_artists_when_cardinality_exceeds_sketch_capacity(spark):
    artist_expr = "if(id % 3 = 0, 'hot', if(id % 601 = 0, 'above', if(id % 1499 = 0, 'below', hex(id))))"
    tracks_df = spark.range(900_000, numPartitions=9).selectExpr(
        f"lower({artist_expr}) AS artists"
    )
    assert_frequent_items_within_tolerance(
        to_sorted_tuples(estimate_frequent_artists(tracks_df)),
        Counter(tracks_df.toArrow()["artists"].to_pylist()),
    )


@pytest.mark.job("approx_kpis_by_genre")
def test_approx_kpis_by_genre(result, folder):
    exact_sql = """
    SELECT grouping(g) = 1, coalesce(g, 'all'), count(*), count(DISTINCT track_id), count(DISTINCT artist_id),
           count(DISTINCT artist_id) FILTER (is_winner)
    FROM (SELECT *, coalesce(genre, 'unknown') AS g FROM wh_fact JOIN wh_track USING (track_id))
    GROUP BY ROLLUP (g) HAVING count(*) > 0
    """
    actual = to_sorted_tuples(result)
    for row, expected in zip(
        actual, to_sorted_tuples(run_duckdb(exact_sql, folder)), strict=True
    ):
        assert row[:3] == expected[:3]
        for estimate, count in zip(row[3:], expected[3:]):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


@pytest.mark.job("approx_feature_quartiles")
def test_approx_feature_quartiles(result, folder):
    unpivot_sql = f"UNPIVOT (SELECT track_genre, COLUMNS({list(NUMERIC_COLUMNS)})::DOUBLE FROM tracks_raw) ON {', '.join(NUMERIC_COLUMNS)}"
    exact_sql = f"""
    SELECT track_genre, name, list(value ORDER BY value) FROM ({unpivot_sql})
    WHERE track_genre IS NOT NULL AND isfinite(value) GROUP BY ALL
    """
    actual = to_sorted_tuples(result)
    for row, (genre, feature, values) in zip(
        actual, to_sorted_tuples(run_duckdb(exact_sql, folder)), strict=True
    ):
        count = len(values)
        assert (*row[:4], row[-1]) == (genre, feature, count, values[0], values[-1])
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[4:7]):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_quartiles_when_genre_size_exceeds_sketch_capacity(spark):
    num_rows = 400_000
    tracks_df = spark.range(num_rows, numPartitions=9).selectExpr(
        "'pop' track_genre", *(f"id {name}" for name in NUMERIC_COLUMNS)
    )
    actual = to_sorted_tuples(
        estimate_feature_quartiles(tracks_df).select("q1", "median", "q3")
    )
    assert actual == [
        pytest.approx(
            (num_rows / 4, num_rows / 2, 3 * num_rows / 4), abs=0.01 * num_rows
        )
    ] * len(NUMERIC_COLUMNS)


@pytest.mark.job("popularity_plot_sample")
def test_popularity_plot_sample(result, folder):
    population_sql = """
    SELECT if(is_winner, 'Award Winner', 'No Award') AS status, fact_id, popularity FROM wh_fact WHERE popularity > 0
    """
    facts = run_duckdb(population_sql, folder).to_pandas()
    sample = result.to_pandas()
    assert len(sample.merge(facts)) == len(sample) == sample.fact_id.nunique()
    for status, stratum in facts.groupby("status"):
        stratum_sample = sample[sample.status == status]
        assert sorted(stratum_sample.draw_no) == list(
            range(1, min(len(stratum), 1000) + 1)
        )
        assert set(stratum_sample.weight) == {len(stratum) / len(stratum_sample)}
        for threshold in set(stratum.popularity):
            assert (
                abs(
                    np.mean(stratum_sample.popularity <= threshold)
                    - np.mean(stratum.popularity <= threshold)
                )
                <= 0.08
            )


def test_sample_does_not_depend_on_row_order(spark, folders):
    facts_df = read_table(spark, folders["sample"], "wh_fact")
    assert to_sorted_tuples(sample_by_status(facts_df, size=50)) == to_sorted_tuples(
        sample_by_status(facts_df.repartition(7), size=50)
    )
