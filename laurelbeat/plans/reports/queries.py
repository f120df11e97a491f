"""Report queries over the warehouse tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurelbeat.operators.reshape import to_long_form
from laurelbeat.plans.reports import estimates, popularity, standard
from laurelbeat.sources.scratch import scratch_folder
from laurelbeat.sources.tables import read_star, read_table


def warehouse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the five warehouse tables to verify a load."""
    return standard.count_warehouse_rows(read_star(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six KPIs at the top of the dashboard."""
    return standard.headline_kpis(read_star(spark, data_dir))


def winner_nominee_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count winning and nominated fact rows."""
    return standard.winner_nominee_counts(read_star(spark, data_dir))


def popularity_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean popularity by award status: winner, nominated or no award."""
    return standard.popularity_by_status(read_star(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 artists by mean popularity."""
    return standard.top_artists(read_star(spark, data_dir))


def top_active_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 artists by mean popularity, using only fact rows with popularity above 0."""
    return standard.top_active_artists(read_star(spark, data_dir))


def wins_vs_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win count and mean popularity of the top 50 artists by wins."""
    return standard.wins_vs_popularity(read_star(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nominated and winning fact rows per year."""
    return standard.yearly_trend(read_star(spark, data_dir))


def wins_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count winning fact rows per year."""
    return standard.wins_by_year(read_star(spark, data_dir))


def top_winning_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 categories by number of winning fact rows."""
    return standard.top_winning_categories(read_star(spark, data_dir))


def nominated_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 genres by mean popularity of nominated fact rows."""
    return standard.nominated_genres(read_star(spark, data_dir))


def audio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean audio features of winners and non-winners."""
    return standard.audio_profile(read_star(spark, data_dir))


def audio_profile_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the audio profile to one row per status and feature, for radar charts."""
    return to_long_form(audio_profile(spark, data_dir), ["status"], "feature")


def genre_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count award-linked fact rows, tracks and awards by genre and decade, with subtotals."""
    return standard.genre_decade_totals(read_star(spark, data_dir))


def fact_grain_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates at the fact table grain: artist, track, year and category."""
    return standard.find_fact_grain_duplicates(read_star(spark, data_dir))


def approx_kpis_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tracks, artists and winning artists per genre and overall."""
    return estimates.approx_kpis_by_genre(read_star(spark, data_dir))


def popularity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and popularity of fact rows with popularity above 0."""
    return popularity.filter_positive_popularity(
        read_table(spark, data_dir, "wh_fact")
    ).drop("fact_id")


def popularity_box_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for the popularity of winners and non-winners."""
    return popularity.box_plot_stats_by_status(read_table(spark, data_dir, "wh_fact"))


def popularity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates of popularity for winners and non-winners."""
    return popularity.density_by_status(read_table(spark, data_dir, "wh_fact"))


def popularity_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 1,000 fact rows each from winners and non-winners with popularity above 0."""
    return popularity.sample_by_status(read_table(spark, data_dir, "wh_fact"))
