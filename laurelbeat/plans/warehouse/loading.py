"""Full warehouse reloads using write-audit-publish: stage the dimensions and facts, validate them, then publish."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from laurelbeat.operators.joins import lookup_join
from laurelbeat.operators.reshape import count_rows, create_small_table
from laurelbeat.plans.etl.merging import MERGED_AWARD_COLUMNS, merge_tracks_awards
from laurelbeat.plans.warehouse import star
from laurelbeat.plans.warehouse.constraints import require_constraints
from laurelbeat.schemas import MAX_TRACK_ID_LENGTH, STAR_SCHEMAS
from laurelbeat.session import map_concurrently, run_concurrently
from laurelbeat.sources.scratch import materialize, materialize_concurrently, release
from laurelbeat.sources.warehouse import Star, Warehouse

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
DRAFTED_FIRST = (QUARANTINE, "dim_artist", "dim_track", "dim_time", "dim_award")


def stage_dimensions(
    warehouse: Warehouse, tracks: DataFrame, awards: DataFrame
) -> None:
    """Stage the four dimensions and a quarantine table of merged rows with an invalid track ID.

    The cleaned tracks and awards are read several times, so callers should materialize them first.
    """
    # Materialize both results: each is used twice and requires a full scan of the tracks.
    matched_awards, invalid_tracks = materialize_concurrently(
        matched=star.get_matched_awards(tracks, awards).drop(
            "artist_key", "award_src_row", "winner"
        ),
        refused=tracks.filter(~star.has_valid_track_id()),
    )
    builders = {
        QUARANTINE: lambda: merge_tracks_awards(
            invalid_tracks, _materialize_matched_awards(invalid_tracks, awards)
        ),
        "dim_artist": lambda: star.dim_artist(tracks),
        "dim_track": lambda: star.dim_track(tracks),
        "dim_time": lambda: star.dim_time(matched_awards),
        "dim_award": lambda: star.dim_award(matched_awards),
    }
    map_concurrently(
        warehouse.spark,
        lambda name: warehouse.write_draft(name, builders[name]()),
        DRAFTED_FIRST,
    )
    release(matched_awards, invalid_tracks)


def draft_facts(warehouse: Warehouse, tracks: DataFrame, awards: DataFrame) -> None:
    """Stage the fact table using the surrogate keys of the staged dimensions."""
    dimensions = map(warehouse.draft, ("dim_artist", "dim_time", "dim_award"))
    warehouse.write_draft("fact_music", star.fact_music(tracks, awards, *dimensions))


def publish_star(warehouse: Warehouse) -> dict[str, int]:
    """Validate the staged tables, atomically replace the published ones, and return the new row counts."""
    spark = warehouse.spark
    staged = Star(*map(warehouse.draft, STAR_SCHEMAS))
    quarantine = {QUARANTINE: spark.read.parquet(warehouse.draft_path(QUARANTINE))}
    quarantine_counts, star_counts = run_concurrently(
        spark, lambda: count_rows(quarantine), lambda: require_constraints(staged)
    )
    warehouse.publish(
        {name: table.schema for name, table in (quarantine | staged.tables).items()}
    )
    counts = quarantine_counts | star_counts
    log.info("Loaded the warehouse in %s: %s", warehouse.folder, counts)
    return counts


def load_star(
    warehouse: Warehouse, tracks: DataFrame, awards: DataFrame
) -> dict[str, int]:
    """Fully reload the warehouse from the cleaned tracks and awards, and return the row count of each table."""
    warehouse.create_tables()
    tracks, awards = materialize_concurrently(tracks=tracks, awards=awards)
    stage_dimensions(warehouse, tracks, awards)
    draft_facts(warehouse, tracks, awards)
    return publish_star(warehouse)


def strict_reload(
    warehouse: Warehouse, tracks: DataFrame, awards: DataFrame
) -> DataFrame:
    """Reload only if every cleaned track has a valid ID; otherwise leave all five tables unchanged.

    Returns each table's row count before and after the attempt. A rejected reload is reported in the result instead
    of raising an exception.
    """
    counts_before = count_rows(warehouse.star().tables)
    invalid_count, too_long_count = (
        tracks.filter(~star.has_valid_track_id())
        .agg(count("*"), count("track_id"))
        .first()
    )
    if invalid_count:
        reason = f"{too_long_count} track ids are over {MAX_TRACK_ID_LENGTH} characters, {invalid_count - too_long_count} is null"
        log.warning("Refused to reload %s: %s", warehouse.folder, reason)
    else:
        load_star(warehouse, tracks, awards)
    counts_after = count_rows(warehouse.star().tables)
    return create_small_table(
        warehouse.spark,
        (
            (
                name,
                counts_before[name],
                counts_after[name],
                invalid_count,
                invalid_count == 0,
            )
            for name in STAR_SCHEMAS
        ),
        "table_name string, rows_before bigint, rows_after bigint, bad_track_ids bigint, loaded boolean",
    )


def _materialize_matched_awards(tracks: DataFrame, awards: DataFrame) -> DataFrame:
    """Materialize the awards of the tracks' artists, so a join knows their size and can skip the shuffle if small."""
    matched_awards = lookup_join(
        awards, tracks.select("artist_key").distinct(), "artist_key", "semi"
    )
    return materialize(
        matched_awards.select("artist_key", *MERGED_AWARD_COLUMNS), "their-awards"
    )
