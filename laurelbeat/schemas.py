"""Column names, types and placeholder values shared by all jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Placeholders used to fill missing names during cleaning.
UNKNOWN_ARTIST = "Unknown Artist"
UNKNOWN_ALBUM = "Unknown Album"
UNKNOWN_TRACK = "Unknown Track"
UNKNOWN_GENRE = "unknown"
UNKNOWN_CATEGORY = "Unknown Category"
UNKNOWN_CEREMONY = "Unknown Ceremony"
UNKNOWN_NOMINEE = "Unknown Nominee"

# Join keys that do not identify a real artist.
PLACEHOLDER_KEYS = ("", UNKNOWN_ARTIST.lower())

MAX_TRACK_ID_LENGTH = 100

# Audio feature columns, in source file order.
FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_FLAG = BooleanType()
_TIME = TimestampType()
_FEATURE_TYPES = dict.fromkeys(FEATURES, DoubleType())
_LISTING_TYPES = dict(
    track_id=_TEXT,
    artists=_TEXT,
    album_name=_TEXT,
    track_name=_TEXT,
    popularity=_INT,
    duration_ms=_INT,
    explicit=_TEXT,
    **_FEATURE_TYPES,
    time_signature=_INT,
    track_genre=_TEXT,
)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRACKS_RAW = _table(src_row=_LONG, **_LISTING_TYPES)
TRACK_UPDATES = _table(
    update_id=_LONG, received_at=_TIME, observed_at=_TIME, **_LISTING_TYPES
)
AWARDS_RAW = _table(
    src_row=_LONG,
    year=_TEXT,
    title=_TEXT,
    published_at=_TIME,
    category=_TEXT,
    nominee=_TEXT,
    artist=_TEXT,
    workers=_TEXT,
    img=_TEXT,
    winner=_TEXT,
)
CSV_RECORDS = _table(line_id=_LONG, file_name=_TEXT, line=_TEXT)

# Source file fields. The first field of a track file is its unnamed index column.
TRACK_FILE_FIELDS = tuple(TRACKS_RAW.names)
AWARD_FILE_FIELDS = tuple(AWARDS_RAW.names[1:])

# Track fields required to build the warehouse; any others are passed through.
REQUIRED_TRACK_FIELDS = tuple(
    name for name in _LISTING_TYPES if name != "time_signature"
)

# The columns that make up an award entry; the load ignores any others.
AWARD_ENTRY_COLUMNS = (
    "year",
    "title",
    "category",
    "nominee",
    "artist",
    "workers",
    "img",
    "winner",
)

DIM_ARTIST = _table(artist_id=_LONG, artist_name=_TEXT)
DIM_TRACK = _table(
    track_id=_TEXT,
    track_name=_TEXT,
    album_name=_TEXT,
    genre=_TEXT,
    explicit=_FLAG,
    duration_ms=_INT,
    **_FEATURE_TYPES,
)
DIM_TIME = _table(time_id=_LONG, year=_INT)
DIM_AWARD = _table(
    award_id=_LONG, category=_TEXT, ceremony_title=_TEXT, nominee_name=_TEXT
)
FACT_MUSIC = _table(
    fact_id=_LONG,
    artist_id=_LONG,
    track_id=_TEXT,
    time_id=_LONG,
    award_id=_LONG,
    popularity=_INT,
    is_winner=_FLAG,
    is_nominated=_FLAG,
)

STAR_SCHEMAS = {
    "dim_artist": DIM_ARTIST,
    "dim_track": DIM_TRACK,
    "dim_time": DIM_TIME,
    "dim_award": DIM_AWARD,
    "fact_music": FACT_MUSIC,
}
STAR_DEFAULTS = {"is_winner": False, "is_nominated": False}

# Natural key of the award dimension.
AWARD_KEY = ("category", "ceremony_title", "nominee_name")
