"""Synthetic test data small enough to verify by hand: nine track listings and eight award records."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from pathlib import Path

from laurelbeat.schemas import AWARD_FILE_FIELDS, TRACK_FILE_FIELDS


def _rows(column_names: str, *rows: tuple) -> list[dict]:
    return [
        {"src_row": row_index, **dict(zip(column_names.split(), row))}
        for row_index, row in enumerate(rows)
    ]


TRACKS = _rows(
    "track_id artists track_genre popularity explicit",
    ("t1", "Ada Lane", "pop", 80, "True"),
    ("t1", "Ada Lane", "dance", 10, "True"),
    ("t2", "Ada Lane ;Bo Reed", "pop", 60, "False"),
    ("t3", "ADA  LANE", "jazz", 40, "False"),
    ("t4", "Bo Reed", "rock", 0, "maybe"),
    ("t5", None, None, 20, None),
    ("t6", ";Cy Moss", "folk", 30, "False"),
    ("t7", "Dee-Jay", "rap", 70, "True"),
    ("t8", "Eve Park", "soul", 50, "False"),
)

AWARDS = _rows(
    "year title category nominee artist workers winner",
    ("2018", "C60", "Record", "Song A", "Ada Lane", "w1", "True"),
    ("2018", "C60", "Record", "Song A", "Ada Lane", "w1", "True"),
    ("2018", "C60", "Record", "Song A", "Ada Lane", "w2", "True"),
    ("2019", "C61", "Album", "Disc B", " ada lane ", None, "False"),
    ("2019", "C61", "New Artist", "Bo Reed", None, None, "True"),
    ("tbd", None, None, None, None, None, None),
    ("1999", "C41", "Rap", "Song C", "DeeJay", None, "True"),
    ("1960", "C2", "Jazz", "Song D", "Old Band", None, "True"),
)

STAR_COUNTS = {
    "quarantine": 0,
    "dim_artist": 6,
    "dim_track": 8,
    "dim_time": 2,
    "dim_award": 4,
    "fact_music": 14,
}


def write_csv_file(path: Path, fields: Sequence[str], rows: list[dict]) -> str:
    """Write the given fields of each row to a CSV file with a header and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        writer = csv.DictWriter(csv_file, fields, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def write_csv_inputs(
    root: Path, tracks: list[dict] = TRACKS, awards: list[dict] = AWARDS
) -> tuple[str, str]:
    """Write the track and award CSV files to separate directories and return both directory paths."""
    write_csv_file(root / "tracks" / "tracks.csv", TRACK_FILE_FIELDS, tracks)
    write_csv_file(root / "awards" / "awards.csv", AWARD_FILE_FIELDS, awards)
    return str(root / "tracks"), str(root / "awards")
