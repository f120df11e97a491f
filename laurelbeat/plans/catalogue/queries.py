"""Entry points that run the catalogue audits and rankings on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurelbeat.plans.catalogue import audits, genres, history
from laurelbeat.plans.etl.views import read_clean_awards, read_clean_tracks
from laurelbeat.sources.tables import read_table


def status_report_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average popularity by award status from the raw tables, per fact row and per track."""
    return audits.status_report(
        read_clean_tracks(spark, data_dir), read_clean_awards(spark, data_dir)
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join fan-out per artist, which inflates the merged table and every downstream report."""
    return audits.join_fanout(
        read_clean_tracks(spark, data_dir), read_clean_awards(spark, data_dir)
    )


def awarded_work_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each award to the tracks that it was given for."""
    return audits.awarded_works(
        read_clean_tracks(spark, data_dir), read_clean_awards(spark, data_dir)
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the genre and popularity conflicts that track deduplication discards."""
    return audits.duplicate_conflicts(read_table(spark, data_dir, "tracks_raw"))


def top_tracks_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each genre's ten most popular tracks, flagging those by award winners."""
    return genres.rank_tracks_by_genre(
        read_table(spark, data_dir, "tracks_raw"), read_clean_awards(spark, data_dir)
    )


def genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the track overlap between pairs of genres."""
    return genres.compute_genre_overlap(read_table(spark, data_dir, "tracks_raw"))


def track_popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each track's SCD Type 2 popularity history from the update feed."""
    return history.build_popularity_history(
        read_table(spark, data_dir, "track_updates")
    )
