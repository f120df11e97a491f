"""Cleaned and merged views over the raw tables. Nothing is materialized, so queries scan only the data they need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurelbeat.plans.etl.cleaning import clean_awards, clean_tracks
from laurelbeat.plans.etl.merging import merge_tracks_awards
from laurelbeat.sources.tables import read_table


def read_clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw tracks in ``data_dir``."""
    return clean_tracks(read_table(spark, data_dir, "tracks_raw"))


def read_clean_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw awards in ``data_dir``."""
    return clean_awards(read_table(spark, data_dir, "awards_raw"))


def read_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned tracks in ``data_dir``, left joined to their lead artists' awards."""
    return merge_tracks_awards(
        read_clean_tracks(spark, data_dir), read_clean_awards(spark, data_dir)
    )
