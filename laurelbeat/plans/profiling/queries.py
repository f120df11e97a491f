"""Profiling queries over the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurelbeat.plans.profiling import awards, estimates, overlap, publishing, tracks
from laurelbeat.sources.scratch import scratch_folder
from laurelbeat.sources.tables import read_table, read_tables


def profile_raw_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all profile tables to ``out_dir`` (a scratch directory by default) and return the summary metrics."""
    return publishing.publish_profile(
        *_read_raw_tables(spark, data_dir), out_dir or scratch_folder(spark, "profile")
    )


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and null count of every column in both raw tables."""
    return publishing.profile_raw_tables(*_read_raw_tables(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for the raw columns that contain nulls and therefore need a cleaning rule."""
    return (
        column_overview(spark, data_dir)
        .filter("has_nulls")
        .select("table_name", "column_name", "null_count")
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every numeric column of the listings, with exact quartiles."""
    return tracks.numeric_summary(_read_raw_tracks(spark, data_dir))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total listings, distinct track ids and duplicate rows."""
    return tracks.summarise_duplicates(_read_raw_tracks(spark, data_dir)).drop(
        "first_repeated_id"
    )


def zero_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of listings with zero popularity."""
    return tracks.summarise_listings(_read_listing_attributes(spark, data_dir)).select(
        "zero_popularity_rows", "zero_popularity_share"
    )


def collaboration_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of listings that credit multiple artists."""
    return tracks.summarise_listings(_read_listing_attributes(spark, data_dir)).select(
        "collaboration_rows", "collaboration_share"
    )


def duplicate_track_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listings with a duplicated track id."""
    return tracks.find_duplicate_listings(_read_raw_tracks(spark, data_dir))


def duplicate_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings of the first duplicated track in source order."""
    listings = _read_raw_tracks(spark, data_dir)
    return tracks.get_first_duplicate_track(
        listings, tracks.summarise_duplicates(listings)
    )


def collaboration_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five listings that credit multiple artists."""
    return tracks.get_first_collaborations(_read_raw_tracks(spark, data_dir))


def popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings in each of 50 popularity bins."""
    return tracks.popularity_histogram(_read_listing_attributes(spark, data_dir))


def popularity_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for listing popularity."""
    return tracks.popularity_box(_read_listing_attributes(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 genres by listing count."""
    return tracks.top_genres(_read_listing_attributes(spark, data_dir))


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 genres by mean popularity."""
    return tracks.genre_popularity(_read_listing_attributes(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among popularity and the audio features."""
    return tracks.correlation_matrix(_read_raw_tracks(spark, data_dir))


def correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the audio features by their correlation with popularity."""
    return tracks.correlation_ranking(
        tracks.popularity_correlations(_read_raw_tracks(spark, data_dir))
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of popularity, duration and the audio features per genre."""
    return estimates.estimate_feature_quartiles(_read_raw_tracks(spark, data_dir))


def approx_frequent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lead artists with at least 0.1% of the listings, whose keys will skew joins."""
    return estimates.estimate_frequent_artists(_read_raw_tracks(spark, data_dir))


def awards_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, year range, and artist and category counts of the raw awards table."""
    return awards.summarise_awards(_read_raw_awards(spark, data_dir))


def award_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three raw award entries."""
    return awards.get_first_entries(_read_raw_awards(spark, data_dir))


def winner_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries per raw winner value."""
    return awards.winner_distribution(_read_raw_awards(spark, data_dir))


def awards_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries per year."""
    return awards.awards_per_year(_read_raw_awards(spark, data_dir))


def top_raw_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 categories by entry count."""
    return awards.top_categories(_read_raw_awards(spark, data_dir))


def top_awarded_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 artist credits by entry count."""
    return awards.top_artist_credits(_read_raw_awards(spark, data_dir))


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many award artists appear in the track catalogue, ignoring punctuation."""
    return overlap.key_overlap(
        overlap.compare_artist_keys(*_read_raw_tables(spark, data_dir))
    )


def shared_artist_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 artist keys present in both inputs."""
    return overlap.shared_keys(
        overlap.compare_artist_keys(*_read_raw_tables(spark, data_dir))
    )


def unmatched_award_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 award artists missing from the track catalogue, with the total unmatched count."""
    return overlap.unmatched_award_keys(
        overlap.compare_artist_keys(*_read_raw_tables(spark, data_dir))
    )


def _read_raw_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracks_raw")


def _read_listing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.select_listing_attributes(_read_raw_tracks(spark, data_dir))


def _read_raw_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "awards_raw")


def _read_raw_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "tracks_raw", "awards_raw")
