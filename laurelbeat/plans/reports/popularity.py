"""Popularity distributions for winners and non-winners.

A popularity of 0 means the track has no plays. Those fact rows are excluded because they would dominate the comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from laurelbeat.operators.distributions import box_summary, kernel_density
from laurelbeat.operators.sampling import sample_per_group

POPULARITY_SCALE = range(101)


def winner_status() -> Column:
    """Build the ``status`` column: 'Award Winner' for winners, otherwise 'No Award' (including losing nominees)."""
    return when(col("is_winner"), "Award Winner").otherwise("No Award").alias("status")


def filter_positive_popularity(facts: DataFrame) -> DataFrame:
    """Return the status, id and popularity of fact rows with popularity above 0."""
    return facts.filter(col("popularity") > 0).select(
        winner_status(), "fact_id", "popularity"
    )


def box_plot_stats_by_status(facts: DataFrame) -> DataFrame:
    """Return box plot statistics for popularity per status."""
    return box_summary(filter_positive_popularity(facts), "status", "popularity")


def density_by_status(facts: DataFrame, bandwidth: float = 3.0) -> DataFrame:
    """Compute a kernel density estimate per status at each integer popularity from 0 to 100, for violin plots."""
    return kernel_density(
        filter_positive_popularity(facts),
        "status",
        "popularity",
        POPULARITY_SCALE,
        bandwidth,
    )


def sample_by_status(facts: DataFrame, size: int = 1000) -> DataFrame:
    """Return an unbiased, deterministic sample per status for charts that plot individual points."""
    sample = sample_per_group(
        filter_positive_popularity(facts), "status", "fact_id", size
    )
    return sample.select("status", "draw_no", "fact_id", "popularity", "weight")
