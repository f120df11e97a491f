"""Approximate profiles computed in a single pass over the raw tracks, with each task emitting bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

from laurelbeat.functions.numbers import finite
from laurelbeat.operators.distributions import QUARTILES
from laurelbeat.plans.etl.cleaning import lead_artist_key
from laurelbeat.schemas import FEATURES

NUMERIC_COLUMNS = ("popularity", "duration_ms", *FEATURES)

# Pre-aggregate the per-partition sketches into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256

# KLL sketches of this size have a rank error of about 0.1% and are exact for groups with fewer values than this.
QUANTILE_SKETCH_SIZE = 1000


def estimate_feature_quartiles(tracks_raw: DataFrame) -> DataFrame:
    """Return the exact count, min and max, plus approximate quartiles, for each genre and numeric column."""

    def build_summary_sql(name: str) -> str:
        return f"""struct(
            '{name}' AS column_name, count({name}) AS value_count, min({name}) AS min_value, max({name}) AS max_value,
            kll_sketch_agg_double({name}, {QUANTILE_SKETCH_SIZE}) AS sketch)"""

    values = (finite(col(name).cast("double")).alias(name) for name in NUMERIC_COLUMNS)
    quartiles = (
        kll_sketch_get_quantile_double("sketch", lit(p)).alias(name)
        for name, p in QUARTILES.items()
    )
    return (
        tracks_raw.filter(col("track_genre").isNotNull())
        .select("track_genre", _merge_group(), *values)
        .groupBy("track_genre", "group")
        .agg(
            expr(f"array({', '.join(map(build_summary_sql, NUMERIC_COLUMNS))})").alias(
                "summaries"
            )
        )
        .select("track_genre", inline("summaries"))
        .filter(col("value_count") > 0)
        .groupBy("track_genre", "column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "track_genre",
            "column_name",
            "value_count",
            "min_value",
            *quartiles,
            "max_value",
        )
    )


def estimate_frequent_artists(
    tracks_raw: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Return every lead artist whose fraction of rows is at least ``min_support``, and none below half of that.

    A frequent-items sketch with ``16 / min_support`` counters has a frequency error below ``min_support / 4``, so a
    threshold of ``0.75 * min_support`` satisfies both guarantees.
    """
    num_counters = math.ceil(16 / min_support)
    sketches = (
        tracks_raw.select(lead_artist_key().alias("artist_key"), _merge_group())
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(artist_key, {num_counters})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    # Spark cannot merge zero sketches. Group by a constant so that empty input returns no rows instead of failing.
    return (
        sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_support)}))",
            "total_rows",
        )
        .filter(col("count") >= 0.75 * min_support * col("total_rows"))
        .select(
            col("item").alias("artist_key"),
            col("count").alias("approx_rows"),
            "total_rows",
        )
    )


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("group")
