"""Profiles of the raw track listings."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from laurelbeat.functions.numbers import round_measure, total
from laurelbeat.functions.text import CREDIT_SEPARATOR
from laurelbeat.operators.distributions import box_summary, describe, histogram
from laurelbeat.operators.joins import lookup_join
from laurelbeat.operators.ranking import value_counts
from laurelbeat.operators.statistics import correlations
from laurelbeat.schemas import FEATURES

CORRELATION_COLUMNS = ("popularity", *FEATURES)
_LISTING_COLUMNS = ("src_row", "track_id", "track_name", "artists", "track_genre")


def summarise_duplicates(tracks_raw: DataFrame) -> DataFrame:
    """Return a one-row summary of duplicate listings, with the first duplicated track id as ``first_repeated_id``."""
    counts_by_id = tracks_raw.groupBy("track_id").agg(
        count("*").alias("listings"), F.min("src_row").alias("first_row")
    )
    is_duplicate = col("track_id").isNotNull() & (col("listings") > 1)
    return counts_by_id.agg(
        total("listings").alias("track_rows"),
        count("track_id").alias("distinct_track_ids"),
        (total("listings") - count("track_id")).alias("duplicate_rows"),
        min_by("track_id", when(is_duplicate, col("first_row"))).alias(
            "first_repeated_id"
        ),
    )


def select_listing_attributes(tracks_raw: DataFrame) -> DataFrame:
    """Select the columns used by the genre and popularity profiles, with a ``listings`` weight of 1 per row."""
    is_collaboration = _is_collaboration().alias("is_collaboration")
    return tracks_raw.select(
        "track_genre", "popularity", is_collaboration, lit(1).alias("listings")
    )


def aggregate_listing_attributes(tracks_raw: DataFrame) -> DataFrame:
    """Pre-aggregate :func:`select_listing_attributes` into a small frequency table usable by the same profiles."""
    attributes = select_listing_attributes(tracks_raw)
    return attributes.groupBy(*attributes.columns[:-1]).agg(
        F.sum("listings").alias("listings")
    )


def summarise_listings(attributes: DataFrame) -> DataFrame:
    """Return one row with the genre count and the counts and shares of zero-popularity and collaboration listings."""
    zero_popularity_count = _count_listings_if(col("popularity") == 0)
    collaboration_count = _count_listings_if(col("is_collaboration"))
    return attributes.agg(
        count_distinct("track_genre").alias("distinct_genres"),
        zero_popularity_count.alias("zero_popularity_rows"),
        try_divide(zero_popularity_count, total("listings")).alias(
            "zero_popularity_share"
        ),
        collaboration_count.alias("collaboration_rows"),
        try_divide(collaboration_count, total("listings")).alias("collaboration_share"),
    )


def numeric_summary(tracks_raw: DataFrame) -> DataFrame:
    """Return count, mean, stddev, range and quartiles of each numeric column except ``src_row``, to three decimals."""
    df = tracks_raw.drop("src_row")
    summary = describe(
        df,
        [field.name for field in df.schema if isinstance(field.dataType, NumericType)],
    )
    return summary.withColumns(
        {name: round_measure(col(name), 3) for name in summary.columns[2:]}
    )


def find_duplicate_listings(tracks_raw: DataFrame) -> DataFrame:
    """Return all listings with a duplicated track id. Null ids are treated as equal, as they are during cleaning."""
    duplicate_ids = value_counts(tracks_raw, "track_id", keep_null=True).filter(
        col("row_count") > 1
    )
    return lookup_join(
        tracks_raw.select(*_LISTING_COLUMNS),
        duplicate_ids,
        "track_id",
        "semi",
        match_null=True,
    )


def get_first_duplicate_track(
    tracks_raw: DataFrame, duplicate_summary: DataFrame
) -> DataFrame:
    """Return all listings of the first duplicated track, given the output of :func:`summarise_duplicates`."""
    first_duplicate_id = duplicate_summary.select("first_repeated_id").scalar()
    return tracks_raw.filter(col("track_id") == first_duplicate_id).select(
        *_LISTING_COLUMNS
    )


def get_first_collaborations(tracks_raw: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` listings that credit multiple artists, in source order."""
    collaborations = tracks_raw.filter(_is_collaboration()).select(
        "src_row", "track_name", "artists"
    )
    return collaborations.orderBy("src_row").limit(limit)


def popularity_histogram(attributes: DataFrame, bins: int = 50) -> DataFrame:
    """Count listings per equal-width popularity bin."""
    return histogram(attributes, "popularity", bins, times="listings")


def popularity_box(attributes: DataFrame) -> DataFrame:
    """Return one row of box plot statistics for popularity, even when there are no values."""
    values = attributes.unpivot("listings", "popularity", "column_name", "value")
    box_stats = box_summary(values, "column_name", "value", times="listings").drop(
        "column_name"
    )
    return box_stats.agg(
        *(F.max(name).alias(name) for name in box_stats.columns)
    ).fillna({"value_count": 0, "outliers": 0})


def top_genres(attributes: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top genres by listing count, with the total number of distinct genres."""
    genre_counts = (
        attributes.dropna(subset="track_genre")
        .groupBy("track_genre")
        .agg(F.sum("listings").alias("row_count"))
    )
    top_genres_df = genre_counts.orderBy(desc("row_count"), "track_genre").limit(limit)
    return top_genres_df.withColumn(
        "distinct_genres", genre_counts.agg(count("*")).scalar()
    )


def genre_popularity(attributes: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top genres by mean popularity."""
    popularity = col("popularity").cast("double")
    weighted_mean = try_divide(
        F.sum(popularity * col("listings")), _count_listings_if(popularity.isNotNull())
    )
    return (
        attributes.filter(col("track_genre").isNotNull())
        .groupBy("track_genre")
        .agg(weighted_mean.alias("avg_popularity"))
        .orderBy(desc_nulls_last("avg_popularity"), "track_genre")
        .limit(limit)
    )


def correlation_matrix(tracks_raw: DataFrame) -> DataFrame:
    """Return the correlation matrix of popularity and the audio features. One triangle is computed, then mirrored."""
    triangle = correlations(
        tracks_raw, list(combinations_with_replacement(CORRELATION_COLUMNS, 2))
    )
    mirrored = struct(col("col_b").alias("col_a"), col("col_a").alias("col_b"))
    return triangle.select(
        inline(array_distinct(array(struct("col_a", "col_b"), mirrored))), "correlation"
    )


def popularity_correlations(tracks_raw: DataFrame) -> DataFrame:
    """Correlate popularity with each audio feature, at a sixth of the cost of the full matrix."""
    return correlations(tracks_raw, [("popularity", feature) for feature in FEATURES])


def correlation_ranking(matrix: DataFrame) -> DataFrame:
    """Rank the audio features by signed correlation with popularity, given the full matrix or its popularity row."""
    pairs = matrix.filter("col_a = 'popularity' AND col_b != 'popularity'")
    correlation = col("correlation")
    sort_key = struct(
        correlation.isNull(), -correlation, col("col_b").alias("feature"), correlation
    )
    ranked = pairs.agg(array_sort(collect_list(sort_key)).alias("features")).select(
        posexplode("features")
    )
    return ranked.select(
        "col.feature", "col.correlation", (col("pos") + 1).alias("position")
    )


def _count_listings_if(condition: Column) -> Column:
    return total(when(condition, col("listings")))


def _is_collaboration() -> Column:
    return col("artists").contains(CREDIT_SEPARATOR)
