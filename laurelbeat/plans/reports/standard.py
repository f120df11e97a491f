"""Counts, means and rankings over the star schema.

Metrics are computed over fact rows: a track counts once per award entry of its artist. Where possible, facts are
pre-aggregated by foreign key before joining a dimension, so the join gets one row per key regardless of skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    lit,
    when,
)

from laurelbeat.functions.numbers import (
    finite,
    round_measure,
    rounded_mean,
    rounded_ratio,
)
from laurelbeat.operators.joins import lookup_join
from laurelbeat.operators.reshape import union_all
from laurelbeat.plans.reports.popularity import winner_status
from laurelbeat.schemas import UNKNOWN_GENRE
from laurelbeat.sources.scratch import materialize
from laurelbeat.sources.warehouse import Star

# The features that share the range 0 to 1 and are charted together.
PROFILE_FEATURES = (
    "danceability",
    "energy",
    "acousticness",
    "valence",
    "speechiness",
    "liveness",
)


def count_warehouse_rows(star: Star) -> DataFrame:
    """Return one row with the row counts of the five tables and a ``ready`` flag set if the fact table has rows."""
    labels = ("artists", "tracks", "years", "awards", "facts")
    tagged_rows = union_all(
        table.select(lit(index).alias("table_no")) for index, table in enumerate(star)
    )
    counts = tagged_rows.agg(
        *(
            count_if(col("table_no") == index).alias(label)
            for index, label in enumerate(labels)
        )
    )
    return counts.withColumn("ready", col("facts") > 0)


def headline_kpis(star: Star) -> DataFrame:
    """Return one KPI row: distinct tracks, artists, winning artists, winning years and mean popularity by outcome."""
    is_winner = col("is_winner")
    aggregated_facts = lookup_join(
        _aggregate_popularity(star.fact_music, "artist_id", "time_id", "is_winner"),
        star.dim_time,
        "time_id",
    )

    def mean_popularity_if(condition: Column) -> Column:
        return rounded_ratio(
            F.sum(when(condition, col("points"))),
            F.sum(when(condition, col("rated"))),
            1,
        )

    kpis = aggregated_facts.agg(
        count_distinct("artist_id").alias("total_artists"),
        count_distinct(when(is_winner, col("artist_id"))).alias("winning_artists"),
        mean_popularity_if(is_winner).alias("avg_pop_winner"),
        mean_popularity_if(~is_winner).alias("avg_pop_non_winner"),
        count_distinct(when(is_winner, col("year"))).alias("winning_years"),
    )
    return kpis.select(
        star.fact_music.agg(count_distinct("track_id")).scalar().alias("total_tracks"),
        "*",
    )


def winner_nominee_counts(star: Star) -> DataFrame:
    """Return one row with the counts of winning and nominated fact rows; both are null if the fact table is empty."""
    return star.fact_music.agg(
        F.sum(when(col("is_winner"), 1).otherwise(0)).alias("winner_rows"),
        F.sum(when(col("is_nominated"), 1).otherwise(0)).alias("nominated_rows"),
    )


def popularity_by_status(star: Star) -> DataFrame:
    """Return mean popularity by award status: winner, nominated or no award."""
    status = (
        when(col("is_winner"), "Winner")
        .when(col("is_nominated"), "Nominated")
        .otherwise("No Award")
    )
    return (
        star.fact_music.groupBy(status.alias("award_status"))
        .agg(
            rounded_mean("popularity", 2).alias("avg_popularity"),
            count("*").alias("rows_count"),
        )
        .orderBy(desc_nulls_first("avg_popularity"), "award_status")
    )


def top_artists(star: Star, limit: int = 10) -> DataFrame:
    """Return the top artists by mean popularity over all their fact rows."""
    return (
        _aggregate_by_artist(
            star.fact_music,
            star,
            _mean_popularity(2),
            F.sum("facts").alias("tracks_considered"),
        )
        .orderBy(
            desc_nulls_first("avg_popularity"), desc("tracks_considered"), "artist_name"
        )
        .limit(limit)
    )


def top_active_artists(star: Star, limit: int = 10) -> DataFrame:
    """Return the top artists by mean popularity, using only fact rows with popularity above 0."""
    active_facts = star.fact_music.filter(col("popularity") > 0)
    order_by = [desc("avg_popularity"), "artist_name"]
    top_artists_df = (
        _aggregate_by_artist(active_facts, star, _mean_popularity(1))
        .orderBy(*order_by)
        .limit(limit)
    )
    return (
        _with_track_counts(top_artists_df, active_facts, star)
        .orderBy(*order_by)
        .limit(limit)
    )


def wins_vs_popularity(star: Star, limit: int = 50, min_wins: int = 2) -> DataFrame:
    """Return the top artists by winning fact rows, with the mean popularity and distinct track count of those rows."""
    winning_facts = star.fact_music.filter("is_winner")
    order_by = [desc("award_wins"), "artist_name"]
    artist_stats = _aggregate_by_artist(
        winning_facts, star, F.sum("facts").alias("award_wins"), _mean_popularity(1)
    )
    top_artists_df = (
        artist_stats.filter(col("award_wins") >= min_wins)
        .orderBy(*order_by)
        .limit(limit)
    )
    return (
        _with_track_counts(top_artists_df, winning_facts, star)
        .orderBy(*order_by)
        .limit(limit)
    )


def yearly_trend(star: Star) -> DataFrame:
    """Count nominated and winning fact rows per award year."""
    count_exprs = count_if("is_nominated").alias("nominations"), count_if(
        "is_winner"
    ).alias("winners")
    return _aggregate_by_year(star.fact_music, star, *count_exprs)


def wins_by_year(star: Star) -> DataFrame:
    """Count winning fact rows per award year, omitting years with no wins."""
    return _aggregate_by_year(
        star.fact_music.filter("is_winner"), star, count("*").alias("total_wins")
    )


def top_winning_categories(star: Star, limit: int = 15) -> DataFrame:
    """Return the top award categories by number of winning fact rows."""
    return (
        _aggregate_popularity(star.fact_music.filter("is_winner"), "award_id")
        .join(star.dim_award, "award_id")
        .groupBy("category")
        .agg(F.sum("facts").alias("winner_count"))
        .orderBy(desc("winner_count"), "category")
        .limit(limit)
    )


def nominated_genres(star: Star, limit: int = 20, min_rows: int = 30) -> DataFrame:
    """Return the top genres by mean popularity of nominated fact rows, requiring ``min_rows`` for a reliable mean."""
    return (
        _aggregate_popularity(star.fact_music.filter("is_nominated"), "track_id")
        .join(star.dim_track, "track_id")
        .groupBy("genre")
        .agg(_mean_popularity(2), F.sum("facts").alias("track_rows"))
        .filter(col("track_rows") >= min_rows)
        .orderBy(desc_nulls_first("avg_popularity"), asc_nulls_last("genre"))
        .limit(limit)
    )


def audio_profile(star: Star) -> DataFrame:
    """Return the means of six audio features for winning and non-winning fact rows."""

    def weighted_mean(feature: str) -> Column:
        value = finite(col(feature))
        fact_count = col("count")
        return round_measure(
            F.sum(value * fact_count) / F.sum(when(value.isNotNull(), fact_count)), 3
        ).alias(feature)

    per_track = star.fact_music.groupBy("track_id", winner_status()).count()
    return (
        per_track.join(star.dim_track, "track_id")
        .groupBy("status")
        .agg(*map(weighted_mean, PROFILE_FEATURES))
    )


def genre_decade_totals(star: Star) -> DataFrame:
    """Count fact rows, wins, tracks and awards by genre and decade. A null genre or decade marks a subtotal.

    Facts are pre-aggregated to one row per track and one row per award within each genre and decade, so only those
    rows are expanded into the subtotal grouping sets.
    """
    dated_facts = lookup_join(
        star.fact_music, star.dim_time.filter(col("year") > 0), "time_id", "inner"
    )
    group_keys = ["genre", "decade"]
    id_columns = ["track_id", "award_id"]
    # Every fact here has a track, so a non-null track id identifies the per-track rows, which count each fact once.
    totals = [
        F.sum(when(col("track_id").isNotNull(), col(name))).alias(name)
        for name in ("facts", "wins")
    ]
    return (
        with_genre(dated_facts, star)
        .withColumn("decade", col("year") - col("year") % 10)
        .groupingSets(
            [[*group_keys, column] for column in id_columns], *group_keys, *id_columns
        )
        .agg(count("*").alias("facts"), count_if("is_winner").alias("wins"))
        .groupingSets(
            [
                [*keys, *id_columns]
                for keys in (group_keys, group_keys[:1], group_keys[1:], [])
            ],
            *group_keys,
            *id_columns,
        )
        .agg(F.sum("facts").alias("facts"), F.sum("wins").alias("wins"))
        .groupBy(*group_keys)
        .agg(*totals, *map(count, id_columns))
        .toDF(*group_keys, "fact_rows", "winning_rows", "tracks", "awards")
    )


def find_fact_grain_duplicates(star: Star) -> DataFrame:
    """Find groups that violate the fact table grain of one row per artist, track, year and category."""
    grain = ["artist_id", "track_id", "time_id", "category"]
    return (
        lookup_join(
            star.fact_music, star.dim_award.select("award_id", "category"), "award_id"
        )
        .groupBy(*grain)
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("award_id").alias("distinct_awards"),
            F.min("fact_id").alias("first_fact_id"),
        )
        .filter(col("fact_rows") > 1)
    )


def with_genre(facts: DataFrame, star: Star) -> DataFrame:
    """Inner join facts to the track dimension to add ``genre``, filling null genres with ``UNKNOWN_GENRE``."""
    genres = star.dim_track.select("track_id", "genre").fillna({"genre": UNKNOWN_GENRE})
    return lookup_join(facts, genres, "track_id", "inner")


def _aggregate_popularity(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(
        count("*").alias("facts"),
        F.sum("popularity").alias("points"),
        count("popularity").alias("rated"),
    )


def _mean_popularity(places: int) -> Column:
    return rounded_ratio(F.sum("points"), F.sum("rated"), places).alias(
        "avg_popularity"
    )


def _aggregate_by_artist(facts: DataFrame, star: Star, *agg_exprs: Column) -> DataFrame:
    return (
        _aggregate_popularity(facts, "artist_id")
        .join(star.dim_artist, "artist_id")
        .groupBy("artist_name")
        .agg(*agg_exprs)
    )


def _aggregate_by_year(facts: DataFrame, star: Star, *count_exprs: Column) -> DataFrame:
    per_time_id = facts.groupBy("time_id").agg(*count_exprs)
    dated_counts = per_time_id.join(star.dim_time.filter(col("year") > 0), "time_id")
    return (
        dated_counts.groupBy("year")
        .agg(*(F.sum(name).alias(name) for name in per_time_id.columns[1:]))
        .orderBy("year")
    )


def _with_track_counts(
    top_artists_df: DataFrame, facts: DataFrame, star: Star
) -> DataFrame:
    """Count distinct tracks for the top artists only; doing so for all artists would shuffle every track id.

    Materializing their ids gives Spark an accurate size estimate, so it filters the facts in the scan stage.
    """
    top_artist_ids = materialize(
        star.dim_artist.join(top_artists_df, "artist_name"), "leaders"
    )
    top_artist_facts = lookup_join(facts, top_artist_ids, "artist_id", "inner")
    return top_artist_facts.groupBy(*top_artists_df.columns).agg(
        count_distinct("track_id").alias("total_tracks")
    )
