"""Source-to-target reconciliation of a full load: how many facts each raw row produces, or why it is excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when, zeroifnull

from laurelbeat.operators.joins import lookup_join
from laurelbeat.plans.etl.cleaning import (
    award_entries,
    award_entry_hash,
    fill_award_defaults,
    deduplicate_tracks,
    lead_artist_key,
)
from laurelbeat.plans.warehouse.star import has_valid_track_id
from laurelbeat.sources.scratch import materialize_concurrently


def reconcile(tracks_raw: DataFrame, awards_raw: DataFrame) -> DataFrame:
    """Return the load outcome of each raw track and award row, keyed by ``source`` and ``src_row``.

    ``kept_src_row`` is the row that survives deduplication. ``merged_rows`` counts the joined rows produced by the
    source row itself, and ``fact_rows`` counts those with a valid track ID. ``outcome`` is 'duplicate', 'unmatched',
    'quarantined' or 'loaded'. Counts come from per-artist aggregates to avoid a fan-out join of tracks and awards.
    """
    listings = tracks_raw.select("src_row", "track_id", "artists")
    entries = fill_award_defaults(
        award_entries(awards_raw).withColumn("digest", award_entry_hash())
    )
    tracks, entries = materialize_concurrently(
        tracks=deduplicate_tracks(listings).select(
            "track_id", "src_row", lead_artist_key().alias("artist_key")
        ),
        entries=entries.select("src_row", "digest", "artist_key"),
    )
    tracks = tracks.withColumnRenamed("src_row", "kept_src_row")
    awards = entries.groupBy("digest", "artist_key").agg(
        F.min("src_row").alias("kept_src_row")
    )

    award_counts = awards.groupBy("artist_key").agg(F.count("*").alias("awards"))
    track_counts = tracks.groupBy("artist_key").agg(
        F.count("*").alias("tracks"), count_if(has_valid_track_id()).alias("storable")
    )
    track_rows = lookup_join(
        listings,
        lookup_join(tracks, award_counts, "artist_key"),
        "track_id",
        match_null=True,
    )
    award_rows = lookup_join(
        entries.drop("artist_key"),
        lookup_join(awards, track_counts, "artist_key"),
        "digest",
    )
    merged_count = coalesce("awards", lit(1))
    return _select_row_outcomes(
        track_rows, "tracks", merged_count, when(has_valid_track_id(), merged_count)
    ).union(_select_row_outcomes(award_rows, "awards", col("tracks"), col("storable")))


def _select_row_outcomes(
    df: DataFrame, source: str, merged_if_kept: Column, facts_if_kept: Column
) -> DataFrame:
    is_kept = col("src_row") == col("kept_src_row")
    merged_count, fact_count = (
        zeroifnull(when(is_kept, count)) for count in (merged_if_kept, facts_if_kept)
    )
    outcome = (
        when(~is_kept, "duplicate")
        .when(merged_count == 0, "unmatched")
        .when(fact_count == 0, "quarantined")
    )
    return df.select(
        lit(source).alias("source"),
        "src_row",
        "kept_src_row",
        outcome.otherwise("loaded").alias("outcome"),
        merged_count.alias("merged_rows"),
        fact_count.alias("fact_rows"),
    )
