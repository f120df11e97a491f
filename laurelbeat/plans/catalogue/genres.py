"""Genre rankings and overlap. Both use all listings, since a track is listed once under each of its genres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, desc, explode

from laurelbeat.operators.joins import lookup_join
from laurelbeat.operators.pairs import pair_totals
from laurelbeat.operators.ranking import first_per_key, top_per_key
from laurelbeat.plans.etl.cleaning import fill_listings


def rank_tracks_by_genre(
    tracks_raw: DataFrame, awards: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the most popular tracks per genre, flagging those whose lead artist has a win in the clean ``awards``."""
    listings = first_per_key(
        _filter_valid_listings(tracks_raw), ["track_genre", "track_id"], ["src_row"]
    )
    with_popularity = listings.filter(col("popularity").isNotNull())
    top_tracks = fill_listings(
        top_per_key(
            with_popularity, ["track_genre"], [desc("popularity"), "track_id"], limit
        )
    )
    winners = awards.filter("winner").select("artist_key", "winner").distinct()
    has_won = col("winner").isNotNull().alias("artist_has_won")
    return lookup_join(top_tracks, winners, "artist_key").select(
        "track_genre",
        "position",
        "track_id",
        "track_name",
        "artist_key",
        "popularity",
        has_won,
    )


def compute_genre_overlap(tracks_raw: DataFrame) -> DataFrame:
    """Compute shared and per-genre track counts and the Jaccard index for each pair of genres that share a track."""
    tracks = (
        _filter_valid_listings(tracks_raw)
        .groupBy("track_id")
        .agg(collect_set("track_genre").alias("genres"))
    )
    genre_counts = (
        tracks.select(explode("genres").alias("genre")).groupBy("genre").count()
    )
    pairs = pair_totals(tracks, "genres", {"shared_tracks": count("*")}).toDF(
        "genre_a", "genre_b", "shared_tracks"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            genre_counts.toDF(f"genre_{side}", f"tracks_{side}"),
            f"genre_{side}",
            "inner",
        )
    shared_count = col("shared_tracks")
    return pairs.withColumn(
        "jaccard", shared_count / (col("tracks_a") + col("tracks_b") - shared_count)
    )


def _filter_valid_listings(tracks_raw: DataFrame) -> DataFrame:
    return tracks_raw.filter(
        col("track_id").isNotNull() & col("track_genre").isNotNull()
    )
