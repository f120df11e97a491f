"""Join award entries to tracks and export the result as CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from laurelbeat.operators.joins import fan_out_join
from laurelbeat.schemas import PLACEHOLDER_KEYS, TRACK_FILE_FIELDS
from laurelbeat.sources.csv_files import write_csv

log = logging.getLogger(__name__)

# Award columns to include in the merged output, mapped to their output names.
MERGED_AWARD_COLUMNS = {
    "src_row": "award_src_row",
    "year": "award_year",
    "category": "award_category",
    "title": "ceremony_title",
    "nominee": "nominee_name",
    "winner": "winner",
}
MERGED_COLUMNS = (
    *TRACK_FILE_FIELDS,
    "artist_primary",
    "artist_key",
    *MERGED_AWARD_COLUMNS.values(),
)
ROW_ID_COLUMNS = ("src_row", "award_src_row")


def select_award_join_columns(awards: DataFrame) -> DataFrame:
    """Select the join key and the renamed output columns from the cleaned awards."""
    return awards.select("artist_key", *MERGED_AWARD_COLUMNS).withColumnsRenamed(
        MERGED_AWARD_COLUMNS
    )


def merge_tracks_awards(
    tracks: DataFrame,
    awards: DataFrame,
    track_row: str = "track_id",
    match_placeholders: bool = True,
) -> DataFrame:
    """Left join cleaned tracks to the award entries of their lead artist.

    The join ignores which work an award was for, so an artist's ``t`` tracks and ``a`` awards fan out to ``t * a``
    rows. ``track_row`` names a column that uniquely identifies each track row. If ``match_placeholders`` is false,
    tracks with an unknown artist are not matched to awards with an unknown artist.
    """
    if not match_placeholders:
        awards = awards.filter(~col("artist_key").isin(*PLACEHOLDER_KEYS))
    merged = fan_out_join(
        tracks,
        select_award_join_columns(awards),
        ["artist_key"],
        track_row,
        "award_src_row",
        "left",
    )
    return merged.select(*tracks.columns, *MERGED_AWARD_COLUMNS.values()).fillna(
        {"award_year": 0, "winner": False}
    )


def export_path(out_dir: str) -> str:
    """Return the subdirectory of ``out_dir`` that each export overwrites."""
    return f"{out_dir}/merged_csv"


def export_merged(merged: DataFrame, out_dir: str) -> int:
    """Overwrite the CSV export in ``out_dir`` and return its row count. Internal row ID columns are dropped."""
    row_count = write_csv(merged.drop(*ROW_ID_COLUMNS), export_path(out_dir))
    log.info("Exported %d rows to %s", row_count, export_path(out_dir))
    return row_count
