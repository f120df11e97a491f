"""Profile both raw inputs and publish the results in a single run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from laurelbeat.operators.reshape import concat_columns, union_all
from laurelbeat.operators.statistics import column_overview
from laurelbeat.plans.profiling import awards, overlap, tracks
from laurelbeat.session import run_concurrently
from laurelbeat.sources.published import PublishedTables
from laurelbeat.sources.scratch import materialize

log = logging.getLogger(__name__)


def profile_raw_tables(tracks_raw: DataFrame, awards_raw: DataFrame) -> DataFrame:
    """Return the shape, data types and null counts of both tables, excluding the row ID column ``src_row``."""
    return union_all(
        column_overview(df.drop("src_row")).select(lit(name).alias("table_name"), "*")
        for name, df in {"tracks_raw": tracks_raw, "awards_raw": awards_raw}.items()
    )


def publish_profile(
    tracks_raw: DataFrame, awards_raw: DataFrame, out_dir: str
) -> DataFrame:
    """Atomically replace all profile tables in ``out_dir`` and return the ``findings`` summary table."""
    # Compute the expensive intermediate results up front so that the profile tables can reuse them.
    numeric_summary, key_flags, correlations, duplicate_stats, listing_counts = (
        run_concurrently(
            tracks_raw.sparkSession,
            lambda: tracks.numeric_summary(tracks_raw),
            lambda: materialize(
                overlap.compare_artist_keys(tracks_raw, awards_raw), "artist-keys"
            ),
            lambda: materialize(tracks.correlation_matrix(tracks_raw), "correlations"),
            lambda: materialize(tracks.summarise_duplicates(tracks_raw), "repeats"),
            lambda: materialize(
                tracks.aggregate_listing_attributes(tracks_raw), "kinds"
            ),
        )
    )
    profiles = {
        "numeric_summary": lambda: numeric_summary,
        "popularity_box": lambda: tracks.popularity_box(listing_counts),
        "popularity_histogram": lambda: tracks.popularity_histogram(listing_counts),
        "findings": lambda: concat_columns(
            duplicate_stats.drop("first_repeated_id"),
            tracks.summarise_listings(listing_counts),
            awards.summarise_awards(awards_raw),
        ),
        "column_overview": lambda: profile_raw_tables(tracks_raw, awards_raw),
        "top_genres": lambda: tracks.top_genres(listing_counts),
        "genre_popularity": lambda: tracks.genre_popularity(listing_counts),
        "correlation_matrix": lambda: correlations,
        "correlation_ranking": lambda: tracks.correlation_ranking(correlations),
        "duplicate_example": lambda: tracks.get_first_duplicate_track(
            tracks_raw, duplicate_stats
        ),
        "collaboration_examples": lambda: tracks.get_first_collaborations(tracks_raw),
        "winner_distribution": lambda: awards.winner_distribution(awards_raw),
        "awards_per_year": lambda: awards.awards_per_year(awards_raw),
        "top_raw_categories": lambda: awards.top_categories(awards_raw),
        "top_awarded_artists": lambda: awards.top_artist_credits(awards_raw),
        "key_overlap": lambda: overlap.key_overlap(key_flags),
        "shared_artist_keys": lambda: overlap.shared_keys(key_flags),
        "unmatched_award_keys": lambda: overlap.unmatched_award_keys(key_flags),
    }
    published = PublishedTables(tracks_raw.sparkSession, out_dir)
    published.rebuild(profiles, lambda name: profiles[name]())
    log.info("Published %d profile tables in %s", len(profiles), out_dir)
    return published.read("findings")
