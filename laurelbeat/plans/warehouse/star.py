"""Build the four dimensions and the fact table from cleaned tracks and awards.

The tables model the joined rows but are built from the two join inputs, so dimensions and their surrogate keys are
computed before the track-to-award fan-out. Surrogate keys are consecutive and follow the sort order of the natural
keys, which makes the output deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    length,
    lit,
    nullif,
    when,
    zeroifnull,
)

from laurelbeat import schemas
from laurelbeat.functions.parsing import parse_flag
from laurelbeat.functions.text import normalize_key
from laurelbeat.operators.joins import fan_out_join, lookup_join
from laurelbeat.operators.numbering import number_rows, running_total
from laurelbeat.plans.etl.merging import (
    MERGED_AWARD_COLUMNS,
    select_award_join_columns,
    merge_tracks_awards,
)
from laurelbeat.schemas import AWARD_KEY
from laurelbeat.session import run_concurrently
from laurelbeat.sources.scratch import materialize, materialize_concurrently
from laurelbeat.sources.warehouse import Star

# Fact table inputs that come from the track, and those that come from the artist and award.
_FACT_TRACK_COLUMNS = ("src_row", "track_id", "artist_primary", "popularity")
_FACT_REFERENCE_COLUMNS = (
    "artist_id",
    "time_id",
    "award_id",
    "is_winner",
    "is_nominated",
)


def has_valid_track_id() -> Column:
    """Return a predicate that checks whether ``track_id`` is a valid warehouse key. Never evaluates to null."""
    return col("track_id").isNotNull() & (
        length("track_id") <= schemas.MAX_TRACK_ID_LENGTH
    )


def artist_name() -> Column:
    """Return the lead artist's name, or a placeholder if missing. Different spellings count as different artists."""
    return coalesce(
        nullif("artist_primary", lit("")), lit(schemas.UNKNOWN_ARTIST)
    ).alias("artist_name")


def get_distinct_artist_names(tracks: DataFrame) -> DataFrame:
    """Return the distinct lead artist names of the cleaned tracks with a valid ID."""
    return tracks.filter(has_valid_track_id()).select(artist_name()).distinct()


def get_matched_awards(tracks: DataFrame, awards: DataFrame) -> DataFrame:
    """Return the cleaned awards that match a valid track, with merged column names. A semi join avoids fan-out."""
    artist_keys = tracks.filter(has_valid_track_id()).select("artist_key").distinct()
    return lookup_join(
        select_award_join_columns(awards), artist_keys, "artist_key", "semi"
    )


def get_distinct_award_years(award_rows: DataFrame) -> DataFrame:
    """Return the distinct award years, excluding unknown ones."""
    return (
        award_rows.select(col("award_year").alias("year"))
        .filter(col("year") > 0)
        .distinct()
    )


def award_keys(award_rows: DataFrame) -> DataFrame:
    """Return the distinct non-null (category, ceremony, nominee) natural keys."""
    return (
        award_rows.withColumnRenamed("award_category", "category")
        .select(*AWARD_KEY)
        .dropna()
        .distinct()
    )


def dim_artist(tracks: DataFrame) -> DataFrame:
    """Build the artist dimension from the cleaned tracks."""
    return number_rows(get_distinct_artist_names(tracks), ["artist_name"], "artist_id")


def dim_track(tracks: DataFrame) -> DataFrame:
    """Build the track dimension from the cleaned tracks."""
    explicit = coalesce(
        parse_flag(col("explicit"), tracks.schema["explicit"].dataType), lit(False)
    )
    valid_tracks = tracks.filter(has_valid_track_id()).withColumns(
        {"genre": col("track_genre"), "explicit": explicit}
    )
    return valid_tracks.select(*schemas.DIM_TRACK.names)


def dim_time(award_rows: DataFrame) -> DataFrame:
    """Build the time dimension, with one row per year."""
    return number_rows(get_distinct_award_years(award_rows), ["year"], "time_id")


def dim_award(award_rows: DataFrame) -> DataFrame:
    """Build the award dimension."""
    return number_rows(award_keys(award_rows), AWARD_KEY, "award_id")


def with_award_ids(
    award_rows: DataFrame, time_dim: DataFrame, award_dim: DataFrame
) -> DataFrame:
    """Add the ``time_id`` and ``award_id`` foreign keys and the ``is_winner`` and ``is_nominated`` flags."""
    renamed = award_rows.withColumnsRenamed(
        {"award_year": "year", "award_category": "category"}
    )
    with_time_id = lookup_join(renamed, time_dim.filter(col("year") > 0), "year")
    return lookup_join(with_time_id, award_dim, AWARD_KEY).withColumns(
        {"is_winner": col("winner"), "is_nominated": col("award_id").isNotNull()}
    )


def fact_music(
    tracks: DataFrame,
    awards: DataFrame,
    artist_dim: DataFrame,
    time_dim: DataFrame,
    award_dim: DataFrame,
    first_id: int = 1,
) -> DataFrame:
    """Build one fact per valid track and award of its artist, numbered in file order, with keys from the dimensions.

    All keys are resolved before the track-to-award fan-out, so the facts need no shuffle or sort. Each ``fact_id`` is
    the track's first fact ID plus the award's rank within the artist. The dimension keys depend only on the artist
    and the award, so they are looked up once per (artist, award) pair.
    """

    def assign_first_fact_ids() -> DataFrame:
        valid_tracks = tracks.filter(has_valid_track_id()).select(
            "artist_key", *_FACT_TRACK_COLUMNS
        )
        with_counts = lookup_join(
            valid_tracks, awards.groupBy("artist_key").count(), "artist_key"
        ).fillna({"count": 1})
        # Source row indexes may be null or duplicated, so break ties on track_id for a deterministic order.
        order = [asc_nulls_last("src_row"), "track_id"]
        return number_rows(
            with_counts.drop("artist_key"),
            order,
            "first_fact_id",
            first_id,
            takes="count",
        )

    def resolve_foreign_keys() -> DataFrame:
        artist_awards = merge_tracks_awards(
            _restore_lead_artist_names(artist_dim),
            _rank_awards_per_artist(awards),
            track_row="artist_id",
        )
        rank = zeroifnull("award_src_row").alias("rank")
        with_ids = with_award_ids(artist_awards, time_dim, award_dim)
        return materialize(
            with_ids.select("artist_primary", rank, *_FACT_REFERENCE_COLUMNS), "ids"
        )

    join_inputs = run_concurrently(
        tracks.sparkSession, assign_first_fact_ids, resolve_foreign_keys
    )
    facts = fan_out_join(*join_inputs, ["artist_primary"], "track_id", "rank")
    return facts.withColumn("fact_id", col("first_fact_id") + col("rank")).select(
        *schemas.FACT_MUSIC.names
    )


def build_full_load_facts(tracks: DataFrame, awards: DataFrame) -> DataFrame:
    """Build the fact table for a full load without writing the dimensions to the warehouse."""
    tracks, awards = materialize_concurrently(
        tracks=tracks.select("artist_key", *_FACT_TRACK_COLUMNS), awards=awards
    )
    matched_awards = get_matched_awards(tracks, awards)
    dimensions = run_concurrently(
        tracks.sparkSession,
        lambda: dim_artist(tracks),
        lambda: dim_time(matched_awards),
        lambda: dim_award(matched_awards),
    )
    return fact_music(tracks, awards, *dimensions)


def with_award_attributes(
    facts: DataFrame, time_dim: DataFrame, award_dim: DataFrame
) -> DataFrame:
    """Add the year, category, ceremony and nominee to each fact, with nulls where a foreign key has no match."""
    return lookup_join(lookup_join(facts, time_dim, "time_id"), award_dim, "award_id")


def denormalise_facts(star: Star) -> DataFrame:
    """Join every fact to its dimension attributes."""
    with_artist = lookup_join(star.fact_music, star.dim_artist, "artist_id")
    with_genre = lookup_join(
        with_artist, star.dim_track.select("track_id", "genre"), "track_id"
    )
    return with_award_attributes(with_genre, star.dim_time, star.dim_award).select(
        "fact_id",
        "track_id",
        "artist_name",
        "genre",
        "year",
        *AWARD_KEY,
        "popularity",
        "is_winner",
        "is_nominated",
    )


def _rank_awards_per_artist(awards: DataFrame) -> DataFrame:
    """Replace ``src_row`` with each award's zero-based rank within its artist, even for heavily skewed artists.

    Keeps only the columns needed by the merge and materializes the result, because the merge reads it twice.
    """
    awards = awards.select("artist_key", *MERGED_AWARD_COLUMNS)
    ranked = running_total(
        awards.withColumn("entries", lit(1)), "artist_key", "src_row", "entries"
    )
    return materialize(
        ranked.withColumn("src_row", col("before")).select(*awards.columns), "ranked"
    )


def _restore_lead_artist_names(artist_dim: DataFrame) -> DataFrame:
    """Invert :func:`artist_name`. The placeholder also maps back to the empty string, which has its own join key."""
    name = col("artist_name")
    source_names = when(name == schemas.UNKNOWN_ARTIST, array(name, lit(""))).otherwise(
        array(name)
    )
    exploded = artist_dim.select(
        "artist_id", explode(source_names).alias("artist_primary")
    )
    return exploded.withColumn("artist_key", normalize_key("artist_primary"))
