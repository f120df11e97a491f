"""Incremental warehouse maintenance. Existing IDs never change, and every job is safe to rerun."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    desc_nulls_last,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from laurelbeat.functions.numbers import nan_to_null
from laurelbeat.functions.text import normalize_key
from laurelbeat.operators.joins import fan_out_join, lookup_join
from laurelbeat.operators.numbering import number_rows
from laurelbeat.operators.ranking import first_per_key
from laurelbeat.operators.reshape import union_all
from laurelbeat.plans.etl.cleaning import fill_listings
from laurelbeat.plans.etl.merging import select_award_join_columns
from laurelbeat.plans.warehouse import star
from laurelbeat.schemas import (
    AWARD_KEY,
    DIM_TRACK,
    FACT_MUSIC,
    FEATURES,
    STAR_DEFAULTS,
    STAR_SCHEMAS,
)
from laurelbeat.session import run_concurrently
from laurelbeat.sources.scratch import materialize, materialize_concurrently
from laurelbeat.sources.warehouse import Warehouse

QUARANTINED_UPDATES = "quarantined_updates"


def diff_track_dimensions(old_dim: DataFrame, new_dim: DataFrame) -> DataFrame:
    """Return the tracks that were 'added', 'removed' or 'changed' between two versions of the track dimension.

    ``changed_columns`` lists the columns that differ for a changed track. Null and NaN are treated as equal.
    """
    old_id = col("old.track_id")
    new_id = col("new.track_id")
    change_type = (
        when(old_id.isNull(), "added")
        .when(new_id.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old_dim.alias("old")
        .join(new_dim.alias("new"), old_id == new_id, "full")
        .select(
            coalesce(old_id, new_id).alias("track_id"),
            change_type.alias("change"),
            when(old_id == new_id, _changed_columns()).alias("changed_columns"),
        )
        .filter(~col("changed_columns").eqNullSafe(""))
    )


def upsert_tracks(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert each track's latest update into the track dimension, quarantining updates with an invalid ID.

    Returns the published dimension with an ``action`` for each row: 'inserted', 'updated' or 'unchanged'.
    """
    transaction = _WarehouseTransaction(warehouse)
    actions = _merge_track_updates(transaction, _get_latest_updates(updates), updates)
    transaction.publish()
    return (
        warehouse.read("dim_track")
        .join(actions, "track_id", "left")
        .fillna({"action": "unchanged"})
    )


def apply_incremental_updates(
    warehouse: Warehouse, updates: DataFrame, awards: DataFrame
) -> DataFrame:
    """Apply a feed of track updates to all five tables and publish them atomically.

    Each track's latest update is upserted as in :func:`upsert_tracks`, and the track's facts are rebuilt from that
    update and the cleaned ``awards``. Missing artists, years and awards are appended. Returns all published facts
    with their dimension attributes; ``old_fact_id`` is null for new facts.
    """
    transaction = _WarehouseTransaction(warehouse)
    spark = warehouse.spark
    tracks, awards = materialize_concurrently(
        tracks=_get_latest_updates(updates), awards=awards
    )
    artist_names = star.get_distinct_artist_names(tracks)
    matched_awards = star.get_matched_awards(tracks, awards)
    _, artist_dim, time_dim, award_dim, max_fact_id = run_concurrently(
        spark,
        lambda: _merge_track_updates(transaction, tracks, updates),
        lambda: _append_missing_members(transaction, "dim_artist", artist_names),
        lambda: _append_missing_members(
            transaction, "dim_time", star.get_distinct_award_years(matched_awards)
        ),
        lambda: _append_missing_members(
            transaction, "dim_award", star.award_keys(matched_awards)
        ),
        lambda: _get_max_id(warehouse, "fact_id"),
    )
    source_tracks = tracks.withColumnRenamed("update_id", "src_row")
    new_facts = star.fact_music(
        source_tracks,
        awards,
        artist_dim.join(artist_names, "artist_name"),
        time_dim,
        award_dim,
        max_fact_id + 1,
    )
    existing_facts = lookup_join(
        warehouse.read("fact_music"), tracks.select("track_id", "update_id"), "track_id"
    )
    transaction.change(
        "fact_music", new_facts, existing_facts, col("update_id").isNotNull()
    )
    transaction.publish()
    denormalized = star.denormalise_facts(warehouse.star())
    return denormalized.select(_old_fact_id(max_fact_id), *denormalized.columns[1:])


def extend_dimension(
    warehouse: Warehouse, table_name: str, members: DataFrame
) -> DataFrame:
    """Append the distinct ``members`` missing from a dimension, assigning IDs in sort order after its maximum ID.

    Returns the published dimension, with ``is_new`` true for the appended rows.
    """
    id_column = STAR_SCHEMAS[table_name].names[0]
    max_id = _get_max_id(warehouse, id_column, [table_name])
    warehouse.append(
        table_name, _build_new_members(warehouse, table_name, members, max_id)
    )
    return warehouse.read(table_name).withColumn("is_new", col(id_column) > max_id)


def backfill_awards(warehouse: Warehouse, awards: DataFrame) -> DataFrame:
    """Backfill one fact per loaded track and cleaned award of its artist that is not yet in the warehouse.

    When a track gets an award, its facts with a null ``award_id`` are deleted. Years, awards and facts are published
    atomically, because an award in the dimension is treated as already applied. Returns all published facts with
    their award attributes; ``old_fact_id`` is null for new facts.
    """
    existing_keys = (
        warehouse.read("dim_award")
        .select(*AWARD_KEY)
        .distinct()
        .withColumnRenamed("category", "award_category")
    )
    new_awards = materialize(
        lookup_join(
            select_award_join_columns(awards),
            existing_keys,
            existing_keys.columns,
            "anti",
        ),
        "new-awards",
    )
    affected_tracks = materialize(
        _get_loaded_tracks(warehouse, new_awards.select("artist_key").distinct()),
        "gaining-tracks",
    )
    max_fact_id = _get_max_id(warehouse, "fact_id")
    if not affected_tracks.isEmpty():
        _add_award_facts(warehouse, new_awards, affected_tracks, max_fact_id + 1)
    return star.with_award_attributes(
        *map(warehouse.read, ("fact_music", "dim_time", "dim_award"))
    ).select(
        _old_fact_id(max_fact_id),
        "artist_id",
        "track_id",
        "popularity",
        "year",
        *AWARD_KEY,
        *STAR_DEFAULTS,
    )


class _WarehouseTransaction:
    """Stage changes to several tables, appending instead of overwriting where possible, and publish them atomically."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._drafts: dict[str, StructType] = {}
        self._appended: list[str] = []

    def replace(self, table_name: str, df: DataFrame) -> None:
        """Stage a full overwrite of a table."""
        self._drafts[table_name] = self.warehouse.write_draft(table_name, df).schema

    def append(self, table_name: str, df: DataFrame) -> None:
        """Stage an append to a table, unless ``df`` is empty."""
        if not df.isEmpty():
            self.warehouse.write_addition(table_name, df)
            self._appended.append(table_name)

    def change(
        self,
        table_name: str,
        new_rows: DataFrame,
        existing_rows: DataFrame,
        is_superseded: Column,
    ) -> None:
        """Insert new rows and delete superseded ones. The table is rewritten only if there are rows to delete."""
        if existing_rows.filter(is_superseded).isEmpty():
            self.append(table_name, new_rows)
        else:
            self.replace(
                table_name,
                existing_rows.filter(~is_superseded)
                .select(*new_rows.columns)
                .union(new_rows),
            )

    def publish(self) -> None:
        """Commit any staged changes, making them visible to readers."""
        if self._drafts or self._appended:
            self.warehouse.publish(self._drafts, self._appended)


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    order = [desc_nulls_last("observed_at"), desc("update_id")]
    return fill_listings(
        first_per_key(updates.filter(star.has_valid_track_id()), ["track_id"], order)
    )


def _merge_track_updates(
    transaction: _WarehouseTransaction, tracks: DataFrame, updates: DataFrame
) -> DataFrame:
    """Stage the track dimension and the quarantine table, and return the ``action`` for each new or changed track.

    A single join compares the updates with the dimension. Later steps use only the delta, which is usually small.
    """
    existing_tracks = transaction.warehouse.read("dim_track")
    old_row, new_row = (
        struct(*(f"{alias}.{name}" for name in DIM_TRACK.names))
        for alias in ("old", "new")
    )
    old_id = col("old.track_id")
    new_id = col("new.track_id")
    joined = (
        star.dim_track(tracks)
        .alias("new")
        .join(existing_tracks.alias("old"), old_id == new_id, "left")
    )
    action = when(old_id.isNull(), "inserted").when(_changed_columns() != "", "updated")
    changes, _ = run_concurrently(
        tracks.sparkSession,
        lambda: materialize(
            joined.filter(old_row != new_row).select("new.*", action.alias("action")),
            "differences",
        ),
        lambda: transaction.replace(
            QUARANTINED_UPDATES, updates.filter(~star.has_valid_track_id())
        ),
    )
    upserts = changes.drop("action")
    if changes.filter(~col("action").eqNullSafe("inserted")).isEmpty():
        transaction.append("dim_track", upserts)
    else:
        transaction.replace(
            "dim_track",
            existing_tracks.join(upserts, "track_id", "anti").unionByName(upserts),
        )
    return changes.select("track_id", "action")


def _changed_columns() -> Column:
    """Return the comma-separated names of columns that differ between ``old`` and ``new``, treating NaN as null."""

    def get_comparable_value(alias: str, column: str) -> Column:
        return (
            nan_to_null(f"{alias}.{column}")
            if column in FEATURES
            else col(f"{alias}.{column}")
        )

    attributes = sorted(DIM_TRACK.names[1:])
    return concat_ws(
        ",",
        *(
            when(
                ~get_comparable_value("old", name).eqNullSafe(
                    get_comparable_value("new", name)
                ),
                name,
            )
            for name in attributes
        ),
    )


def _add_award_facts(
    warehouse: Warehouse,
    new_awards: DataFrame,
    affected_tracks: DataFrame,
    first_id: int,
) -> None:
    transaction = _WarehouseTransaction(warehouse)
    matched_awards = lookup_join(
        new_awards,
        affected_tracks.select("artist_key").distinct(),
        "artist_key",
        "semi",
    )
    time_dim, award_dim = run_concurrently(
        warehouse.spark,
        lambda: _append_missing_members(
            transaction, "dim_time", star.get_distinct_award_years(matched_awards)
        ),
        lambda: _append_missing_members(
            transaction, "dim_award", star.award_keys(matched_awards)
        ),
    )
    awards_with_ids = materialize(
        star.with_award_ids(matched_awards, time_dim, award_dim).drop(*AWARD_KEY),
        "award-ids",
    )
    new_facts = fan_out_join(
        affected_tracks, awards_with_ids, ["artist_key"], "track_id", "award_src_row"
    )
    new_facts = new_facts.select("award_src_row", *FACT_MUSIC.names[1:])
    numbered_facts = number_rows(
        new_facts, ["artist_id", "track_id", "award_src_row"], "fact_id", first_id
    )

    affected_artists = affected_tracks.select(
        "artist_id", lit(True).alias("gains")
    ).distinct()
    existing_facts = lookup_join(
        warehouse.read("fact_music"), affected_artists, "artist_id"
    )
    is_superseded = (
        col("gains").isNotNull()
        & col("track_id").isNotNull()
        & col("award_id").isNull()
    )
    transaction.change(
        "fact_music",
        numbered_facts.drop("award_src_row"),
        existing_facts,
        is_superseded,
    )
    transaction.publish()


def _old_fact_id(max_fact_id: int) -> Column:
    return when(col("fact_id") <= max_fact_id, col("fact_id")).alias("old_fact_id")


def _get_max_id(
    warehouse: Warehouse, id_column: str, table_names: Sequence[str] = ("fact_music",)
) -> int:
    ids = union_all(warehouse.read(name).select(id_column) for name in table_names)
    return ids.agg(coalesce(F.max(id_column), lit(0))).first()[0]


def _build_new_members(
    warehouse: Warehouse, table_name: str, members: DataFrame, max_id: int
) -> DataFrame:
    id_column, *natural_key = STAR_SCHEMAS[table_name].names
    missing_members = members.join(
        warehouse.read(table_name).select(*natural_key).distinct(), natural_key, "anti"
    )
    return number_rows(missing_members, natural_key, id_column, max_id + 1)


def _append_missing_members(
    transaction: _WarehouseTransaction, table_name: str, members: DataFrame
) -> DataFrame:
    """Append the members missing from a dimension, and return every existing and new member with its lowest ID.

    New IDs also exceed those referenced by the fact table, so a new row never matches an orphaned foreign key.
    """
    warehouse = transaction.warehouse
    id_column = STAR_SCHEMAS[table_name].names[0]
    new_members = _build_new_members(
        warehouse,
        table_name,
        members,
        _get_max_id(warehouse, id_column, [table_name, "fact_music"]),
    )
    transaction.append(table_name, new_members)
    return _deduplicate_dimension(warehouse.read(table_name).unionByName(new_members))


def _deduplicate_dimension(dimension: DataFrame) -> DataFrame:
    id_column, *natural_key = dimension.columns
    return dimension.groupBy(*natural_key).agg(F.min(id_column).alias(id_column))


def _get_loaded_tracks(warehouse: Warehouse, artist_keys: DataFrame) -> DataFrame:
    """Return the distinct (artist, track) pairs in the given artists' facts, each with its first fact's popularity."""
    artists = warehouse.read("dim_artist").select(
        "artist_id", normalize_key("artist_name").alias("artist_key")
    )
    facts = warehouse.read("fact_music").filter(col("track_id").isNotNull())
    return (
        lookup_join(
            facts,
            lookup_join(artists, artist_keys, "artist_key", "semi"),
            "artist_id",
            "inner",
        )
        .groupBy("artist_key", "artist_id", "track_id")
        .agg(min_by("popularity", "fact_id").alias("popularity"))
    )
