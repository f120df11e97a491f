"""Artist credits per track, and a scorecard per artist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    count,
    count_if,
    element_at,
    explode_outer,
    lit,
    split,
    struct,
    transform,
    when,
)

from laurelbeat.functions.numbers import rounded_mean
from laurelbeat.functions.text import CREDIT_SEPARATOR, normalize_key, strip
from laurelbeat.plans.etl.cleaning import deduplicate_tracks
from laurelbeat.schemas import PLACEHOLDER_KEYS


def line_ups(tracks_raw: DataFrame) -> DataFrame:
    """Return each track's popularity, credited ``names`` and ``keys``, and distinct non-placeholder ``artist_keys``."""
    return (
        deduplicate_tracks(tracks_raw.filter(col("track_id").isNotNull()))
        .select(
            "track_id", "popularity", split("artists", CREDIT_SEPARATOR).alias("names")
        )
        .withColumn("keys", transform("names", lambda name: normalize_key(name)))
        .withColumn("artist_keys", array_except("keys", lit(list(PLACEHOLDER_KEYS))))
    )


def track_credits(tracks: DataFrame) -> DataFrame:
    """Explode :func:`line_ups` to one row per track and artist, using the artist's first position in the credit."""
    credit_order = col("credit_order")
    return (
        tracks.withColumn("artist_key", explode_outer("artist_keys"))
        .filter(col("artist_key").isNotNull())
        .withColumn(
            "credit_order", array_position("keys", col("artist_key")).cast("int")
        )
        .select(
            "track_id",
            "artist_key",
            strip(element_at("names", credit_order)).alias("artist_name"),
            credit_order,
            (credit_order == 1).alias("is_lead"),
            "popularity",
        )
    )


def catalogue_artists(tracks: DataFrame) -> DataFrame:
    """Return each ``artist_key`` in :func:`line_ups` with its number of ``tracks``."""
    return track_credits(tracks).groupBy("artist_key").agg(count("*").alias("tracks"))


def scorecard(tracks: DataFrame, awards: DataFrame) -> DataFrame:
    """Summarise :func:`line_ups` and cleaned awards per artist, aggregating before the join to avoid fan-out."""
    popularity = col("popularity").cast("bigint")
    track_stats = (
        track_credits(tracks)
        .groupBy("artist_key")
        .agg(
            count_if("is_lead").alias("lead_tracks"),
            count_if(~col("is_lead")).alias("guest_tracks"),
            rounded_mean("popularity", 2).alias("avg_popularity"),
            F.min(struct(popularity.isNull(), -popularity, "track_id"))[
                "track_id"
            ].alias("top_track_id"),
        )
    )
    award_stats = awards.groupBy("artist_key").agg(
        count("*").alias("award_entries"),
        count_if("winner").alias("wins"),
        F.max(when(col("winner") & (col("year") > 0), col("year"))).alias(
            "last_win_year"
        ),
    )
    return track_stats.join(award_stats, "artist_key", "left").fillna(
        {"award_entries": 0, "wins": 0}
    )
