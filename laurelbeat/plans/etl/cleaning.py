"""The cleaning rules for track listings and award entries, shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from laurelbeat import schemas
from laurelbeat.functions.numbers import nan_to_null
from laurelbeat.functions.parsing import parse_flag, parse_integer
from laurelbeat.functions.text import first_credit, normalize_key, primary_name
from laurelbeat.operators.ranking import first_per_key

TRACK_PLACEHOLDERS = {
    "artists": schemas.UNKNOWN_ARTIST,
    "album_name": schemas.UNKNOWN_ALBUM,
    "track_name": schemas.UNKNOWN_TRACK,
    "track_genre": schemas.UNKNOWN_GENRE,
}
AWARD_PLACEHOLDERS = {
    "category": schemas.UNKNOWN_CATEGORY,
    "title": schemas.UNKNOWN_CEREMONY,
    "nominee": schemas.UNKNOWN_NOMINEE,
    "winner": False,
}


def lead_artist_key() -> Column:
    """Build the join key for a listing's lead artist from ``artists``, before or after nulls are filled."""
    return normalize_key(first_credit(coalesce("artists", lit(schemas.UNKNOWN_ARTIST))))


def parse_award_year() -> Column:
    """Parse a raw award entry's year as an integer, returning null if it is invalid."""
    return parse_integer(col("year").cast("string"))


def award_entry_hash() -> Column:
    """Compute the SHA-256 of an award entry before nulls are filled, for use as a fixed-size key."""
    return unhex(sha2(to_json(struct(*schemas.AWARD_ENTRY_COLUMNS)), 256))


def deduplicate_tracks(tracks_raw: DataFrame) -> DataFrame:
    """Return each track's first listing in file order, unchanged. All null ids count as one track."""
    return first_per_key(tracks_raw, ["track_id"], [asc_nulls_last("src_row")])


def fill_listings(listings: DataFrame) -> DataFrame:
    """Fill missing names, convert NaN to null, and add the lead artist's name and key. Other columns pass through."""
    double_cols = [name for name, data_type in listings.dtypes if data_type == "double"]
    return (
        listings.fillna(TRACK_PLACEHOLDERS)
        .withColumns({name: nan_to_null(name) for name in double_cols})
        .withColumns(
            {"artist_primary": primary_name("artists"), "artist_key": lead_artist_key()}
        )
    )


def clean_tracks(tracks_raw: DataFrame) -> DataFrame:
    """Deduplicate tracks and fill defaults. A track is listed once per genre; all values come from its first listing."""
    return fill_listings(deduplicate_tracks(tracks_raw))


def award_entries(awards_raw: DataFrame) -> DataFrame:
    """Select the eight award entry columns, plus ``src_row`` if present, and parse ``winner`` as a boolean."""
    missing_cols = [
        name for name in schemas.AWARD_ENTRY_COLUMNS if name not in awards_raw.columns
    ]
    if missing_cols:
        raise ValueError(f"The award list lacks the columns {missing_cols}")
    order_cols = ["src_row"] if "src_row" in awards_raw.columns else []
    winner = parse_flag(col("winner"), awards_raw.schema["winner"].dataType)
    return awards_raw.select(*order_cols, *schemas.AWARD_ENTRY_COLUMNS).withColumn(
        "winner", winner
    )


def fill_award_defaults(entries: DataFrame) -> DataFrame:
    """Fill missing values, parse the year (0 if invalid) and add the artist join key.

    Awards for a person name them only as the nominee, so a missing artist falls back to the raw nominee.
    """
    artist = coalesce("artist", "nominee", lit(schemas.UNKNOWN_ARTIST))
    return (
        entries.withColumns(
            {"artist": artist, "year": coalesce(parse_award_year(), lit(0))}
        )
        .fillna(AWARD_PLACEHOLDERS)
        .withColumn("artist_key", normalize_key("artist"))
    )


def clean_awards(awards_raw: DataFrame) -> DataFrame:
    """Deduplicate award entries, then fill defaults, so that filling never collapses two distinct entries."""
    deduped = (
        award_entries(awards_raw)
        .groupBy(*schemas.AWARD_ENTRY_COLUMNS)
        .agg(F.min("src_row").alias("src_row"))
    )
    return fill_award_defaults(deduped.select("src_row", *schemas.AWARD_ENTRY_COLUMNS))
