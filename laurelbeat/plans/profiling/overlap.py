"""Profile the overlap of artist join keys between awards and tracks.

These profiles ignore punctuation and don't fall back to the nominee, so they measure the potential coverage of name
matching rather than the load's actual match rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit, try_divide

from laurelbeat.functions.text import first_credit, loose_key


def compare_artist_keys(tracks_raw: DataFrame, awards_raw: DataFrame) -> DataFrame:
    """Return each distinct punctuation-insensitive ``artist_key`` with ``in_tracks`` and ``in_awards`` flags."""
    lead_artist = first_credit("artists")
    track_keys = tracks_raw.select(
        loose_key(lead_artist).alias("artist_key"), lit(True).alias("is_track")
    )
    award_keys = awards_raw.select(
        loose_key("artist").alias("artist_key"), lit(False).alias("is_track")
    )
    return (
        track_keys.unionByName(award_keys)
        .groupBy("artist_key")
        .agg(
            bool_or("is_track").alias("in_tracks"),
            bool_or(~col("is_track")).alias("in_awards"),
        )
    )


def key_overlap(key_flags: DataFrame) -> DataFrame:
    """Return one row with the track, award, shared and award-only key counts, and the match rate of award keys."""
    in_tracks = col("in_tracks")
    in_awards = col("in_awards")
    return key_flags.agg(
        count_if(in_tracks).alias("track_keys"),
        count_if(in_awards).alias("award_keys"),
        count_if(in_awards & in_tracks).alias("shared_keys"),
        count_if(in_awards & ~in_tracks).alias("award_only_keys"),
    ).withColumn("match_rate", try_divide("shared_keys", "award_keys"))


def shared_keys(key_flags: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` keys, in sort order, that appear in both tables."""
    return (
        key_flags.filter("in_tracks AND in_awards")
        .select("artist_key")
        .orderBy("artist_key")
        .limit(limit)
    )


def unmatched_award_keys(key_flags: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` award keys with no matching track, in sort order, and the total unmatched count."""
    unmatched = key_flags.filter("in_awards AND NOT in_tracks").select("artist_key")
    unmatched_total = unmatched.agg(count("*")).scalar()
    return (
        unmatched.orderBy("artist_key")
        .limit(limit)
        .withColumn("unmatched_total", unmatched_total)
    )
