"""Model jobs that run on a data directory. Each logs its fit metrics and returns one row per track or artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurelbeat.plans.etl.views import read_clean_awards, read_clean_tracks
from laurelbeat.plans.models import genres, popularity, sound, winners
from laurelbeat.sources.tables import read_table


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's five nearest neighbours by audio features."""
    return sound.similar_tracks(_read_track_features(spark, data_dir))


def audio_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tracks into eight k-means clusters by audio features."""
    return sound.audio_clusters(_read_track_features(spark, data_dir)).rows


def audio_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each track's audio features onto the first two principal components."""
    return sound.fit_pca(_read_track_features(spark, data_dir)).rows


def popularity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's popularity from its audio features."""
    return popularity.popularity_regression(_read_track_features(spark, data_dir)).rows


def genre_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for each track, including unlabelled tracks."""
    return genres.genre_prediction(_read_track_features(spark, data_dir)).rows


def winner_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's out-of-fold probability of being an award winner."""
    return winners.winner_likelihood(
        read_clean_tracks(spark, data_dir), read_clean_awards(spark, data_dir)
    ).rows


def _read_track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sound.prepare_track_features(read_table(spark, data_dir, "tracks_raw"))
