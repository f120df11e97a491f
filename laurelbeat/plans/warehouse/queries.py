"""Entry points for running the warehouse jobs against a data directory.

Jobs that modify a warehouse write to ``out_dir``, or to scratch space if none is given. Maintenance jobs first copy
any required tables missing from the warehouse out of the data directory, which is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurelbeat.operators.reshape import count_rows, create_small_table
from laurelbeat.plans.etl.views import read_clean_awards, read_clean_tracks
from laurelbeat.plans.warehouse import loading, star, upkeep
from laurelbeat.sources.tables import WAREHOUSE_SNAPSHOT_TABLES, read_star, read_table
from laurelbeat.sources.warehouse import Warehouse


def build_dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension with one row per distinct lead artist spelling, assigning IDs in name order."""
    return star.dim_artist(read_clean_tracks(spark, data_dir))


def build_dim_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the track dimension with the names, genre, explicit flag and audio features of each valid track."""
    return star.dim_track(read_clean_tracks(spark, data_dir))


def build_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from the years of awards that match a track."""
    return star.dim_time(_read_matched_awards(spark, data_dir))


def build_dim_award(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the award dimension from the distinct (category, ceremony, nominee) keys of awards that match a track."""
    return star.dim_award(_read_matched_awards(spark, data_dir))


def build_fact_music(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact per merged track and award row, with its foreign keys and winner and nominee flags."""
    return star.build_full_load_facts(
        read_clean_tracks(spark, data_dir), read_clean_awards(spark, data_dir)
    )


def load_star_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create, validate and fully reload the warehouse, and return the row counts of its tables and quarantine."""
    tracks = read_clean_tracks(spark, data_dir)
    awards = read_clean_awards(spark, data_dir)
    counts = loading.load_star(Warehouse.at(spark, out_dir), tracks, awards)
    return create_small_table(
        spark, counts.items(), "table_name string, row_count bigint"
    )


def strict_star_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload the warehouse only if no track would be quarantined, and report its row counts before and after."""
    warehouse = _create_working_copy(
        spark, data_dir, out_dir, *WAREHOUSE_SNAPSHOT_TABLES
    )
    return loading.strict_reload(
        warehouse,
        read_clean_tracks(spark, data_dir),
        read_clean_awards(spark, data_dir),
    )


def reload_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracks that a full reload would add, remove or change."""
    return upkeep.diff_track_dimensions(
        read_table(spark, data_dir, "wh_track"), build_dim_track(spark, data_dir)
    )


def upsert_dim_track(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest update for each track in the feed into the track dimension."""
    warehouse = _create_working_copy(spark, data_dir, out_dir, "dim_track")
    return upkeep.upsert_tracks(warehouse, read_table(spark, data_dir, "track_updates"))


def extend_dim_artist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the catalogue's new lead artists to the artist dimension, preserving existing IDs."""
    warehouse = _create_working_copy(spark, data_dir, out_dir, "dim_artist")
    return upkeep.extend_dimension(
        warehouse,
        "dim_artist",
        star.get_distinct_artist_names(read_clean_tracks(spark, data_dir)),
    )


def append_dim_award(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the newly matched awards to the award dimension, preserving existing IDs."""
    warehouse = _create_working_copy(spark, data_dir, out_dir, "dim_award")
    return upkeep.extend_dimension(
        warehouse, "dim_award", star.award_keys(_read_matched_awards(spark, data_dir))
    )


def backfill_award_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill newly published awards for the tracks already in the warehouse, and return all resulting facts."""
    warehouse = _create_working_copy(
        spark, data_dir, out_dir, "dim_artist", "dim_time", "dim_award", "fact_music"
    )
    return upkeep.backfill_awards(warehouse, read_clean_awards(spark, data_dir))


def incremental_star_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load the track update feed into all warehouse tables, and return all resulting facts."""
    warehouse = _create_working_copy(
        spark, data_dir, out_dir, *WAREHOUSE_SNAPSHOT_TABLES
    )
    updates = read_table(spark, data_dir, "track_updates")
    return upkeep.apply_incremental_updates(
        warehouse, updates, read_clean_awards(spark, data_dir)
    )


def _read_matched_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.get_matched_awards(
        read_clean_tracks(spark, data_dir), read_clean_awards(spark, data_dir)
    )


def _create_working_copy(
    spark: SparkSession, data_dir: str, out_dir: str | None, *table_names: str
) -> Warehouse:
    warehouse = Warehouse.at(spark, out_dir)
    missing_tables = [name for name in table_names if name not in warehouse.names]
    if missing_tables:
        warehouse.replace(
            {
                name: read_table(spark, data_dir, WAREHOUSE_SNAPSHOT_TABLES[name])
                for name in missing_tables
            }
        )
    return warehouse
