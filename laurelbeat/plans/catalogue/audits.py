"""Audits of the load's two simplifications: deduplicating tracks to their first listing, and joining awards by artist.

The merge fans out each track to one row per award. These audits derive its metrics from counts on each side of the
join, without running the merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from laurelbeat.functions.numbers import rounded_ratio
from laurelbeat.functions.text import normalize_key
from laurelbeat.operators.joins import fan_out_join
from laurelbeat.plans.etl.merging import select_award_join_columns
from laurelbeat.plans.warehouse.star import has_valid_track_id
from laurelbeat.schemas import PLACEHOLDER_KEYS


def duplicate_conflicts(tracks_raw: DataFrame) -> DataFrame:
    """Report the genre and popularity kept for each duplicated track, and how much they vary across its listings."""
    first_listing = F.min(struct("src_row", "track_genre", "popularity"))
    has_conflict = (col("genres") > 1) | (col("min_popularity") < col("max_popularity"))
    return (
        tracks_raw.filter(col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            count("*").alias("listings"),
            count_distinct("track_genre").alias("genres"),
            F.min("popularity").alias("min_popularity"),
            F.max("popularity").alias("max_popularity"),
            first_listing["track_genre"].alias("kept_genre"),
            first_listing["popularity"].alias("kept_popularity"),
        )
        .filter(col("listings") > 1)
        .withColumn("has_conflict", coalesce(has_conflict, lit(False)))
    )


def join_fanout(tracks: DataFrame, awards: DataFrame) -> DataFrame:
    """Compute the merged row count and share of all merged rows for each artist key with clean tracks and awards."""
    track_counts = tracks.groupBy("artist_key").agg(count("*").alias("tracks"))
    award_counts = awards.groupBy("artist_key").agg(count("*").alias("award_entries"))
    merged_rows = col("tracks") * coalesce("award_entries", lit(1))
    key_counts = track_counts.join(award_counts, "artist_key", "left")
    return key_counts.filter(col("award_entries").isNotNull()).withColumns(
        {
            "merged_rows": merged_rows,
            "extra_rows": merged_rows - col("tracks"),
            "merged_share": merged_rows / key_counts.agg(F.sum(merged_rows)).scalar(),
            "is_placeholder": col("artist_key").isin(*PLACEHOLDER_KEYS),
        }
    )


def status_report(tracks: DataFrame, awards: DataFrame) -> DataFrame:
    """Average popularity by award status, over merged rows and with each track counted once under its best status."""
    artist_stats = (
        tracks.filter(has_valid_track_id())
        .groupBy("artist_key")
        .agg(
            count("*").alias("tracks"),
            F.sum("popularity").alias("points"),
            count("popularity").alias("rated"),
        )
    )
    award_counts = awards.groupBy("artist_key").agg(
        count_if("winner").alias("wins"), count_if(~col("winner")).alias("losses")
    )
    wins, losses = col("wins"), col("losses")

    def build_status_struct(
        name: str, rows_per_track: Column, is_best: Column
    ) -> Column:
        weights = rows_per_track.alias("rows"), is_best.cast("int").alias("best")
        return struct(lit(name).alias("award_status"), *weights)

    def weighted_mean(weight_col: str) -> Column:
        return rounded_ratio(
            F.sum(col("points") * col(weight_col)),
            F.sum(col("rated") * col(weight_col)),
            2,
        )

    statuses = array(
        build_status_struct("Winner", wins, lit(True)),
        build_status_struct("Nominated", losses, wins == 0),
        build_status_struct("No Award", (wins + losses == 0).cast("bigint"), lit(True)),
    )
    return (
        artist_stats.join(award_counts, "artist_key", "left")
        .fillna({"wins": 0, "losses": 0})
        .select("tracks", "points", "rated", inline(statuses))
        .filter(col("rows") > 0)
        .groupBy("award_status")
        .agg(
            weighted_mean("rows").alias("avg_popularity"),
            F.sum(col("tracks") * col("rows")).alias("rows_count"),
            weighted_mean("best").alias("avg_track_popularity"),
            F.sum(col("tracks") * col("best")).alias("tracks"),
        )
    )


def awarded_works(tracks: DataFrame, awards: DataFrame) -> DataFrame:
    """Join each clean award to its artist's clean tracks whose title or album name matches the nominee."""
    track_works = tracks.select(
        col("src_row").alias("track_src_row"),
        "track_id",
        "artist_key",
        posexplode(
            array_distinct(
                array(normalize_key("track_name"), normalize_key("album_name"))
            )
        ),
    ).withColumnRenamed("col", "work")
    award_works = (
        select_award_join_columns(awards)
        .withColumn("work", normalize_key("nominee_name"))
        .filter(col("work") != "")
    )
    matched_on = when(col("pos") == 0, "track").otherwise("album").alias("matched_on")
    matches = fan_out_join(
        track_works,
        award_works,
        ["artist_key", "work"],
        "track_src_row",
        "award_src_row",
    )
    return matches.select(
        "award_src_row", "track_src_row", "track_id", matched_on, "award_year", "winner"
    )
