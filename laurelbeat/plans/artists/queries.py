"""Entry points that run the artist jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurelbeat.plans.artists import credits, network, resolution, spellings
from laurelbeat.plans.etl.views import read_clean_awards, read_clean_tracks
from laurelbeat.sources.tables import read_table


def track_artist_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every credited artist of every track, including guests."""
    return credits.track_credits(_read_line_ups(spark, data_dir)).drop("popularity")


def artist_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each credited artist's tracks, popularity and awards without double counting."""
    return credits.scorecard(
        _read_line_ups(spark, data_dir), read_clean_awards(spark, data_dir)
    )


def collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of artists who share tracks."""
    return network.collaboration_pairs(_read_line_ups(spark, data_dir))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into the connected components of the collaboration graph."""
    return network.collaboration_components(_read_line_ups(spark, data_dir))


def artist_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank in the collaboration graph."""
    return network.influence_rank(_read_line_ups(spark, data_dir))


def fuzzy_artist_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalogue artist for each award artist that the load leaves unmatched."""
    return spellings.closest_catalogue_artists(
        read_clean_tracks(spark, data_dir), read_clean_awards(spark, data_dir)
    )


def artist_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-identical artist spellings as candidates for deduplication."""
    return spellings.alias_groups(
        _read_line_ups(spark, data_dir), read_table(spark, data_dir, "awards_raw")
    )


def resolve_award_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve award credits, including joint and misspelt ones, to catalogue artists."""
    catalogue = credits.catalogue_artists(_read_line_ups(spark, data_dir))
    return resolution.resolve_credits(read_clean_awards(spark, data_dir), catalogue)


def _read_line_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    return credits.line_ups(read_table(spark, data_dir, "tracks_raw"))
