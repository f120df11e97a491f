"""Small input tables dominated by edge cases. All content, including the malformed text, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

from laurelbeat.functions.parsing import MISSING_TOKENS
from laurelbeat.schemas import AWARD_FILE_FIELDS, FEATURES, TRACK_FILE_FIELDS

LONG_NAME = "The Grand Municipal Orchestra and Chorus of the Upper Vessen Valley"
NAMES = [
    *["Ada Lane"] * 8,
    *(
        "ADA  LANE",
        " ada\tlane ",
        " Ada\x1fLane\n",
        "Ada Lane ",
        "Ada Lame",
        "Ada Lan",
        "Adda Lanes",
    ),
    *(
        "Bo Reed",
        "Bo Reed Trio",
        "Dee-Jay",
        "DeeJay",
        "Dee Jay",
        'O\'Neil "Ray"',
        "- a",
        "-",
        "'",
    ),
    *(
        "İpek Işık",
        "ΟΔΥΣΣΕΑΣ",
        "οδυσσεας",
        "Зоя Ветрова",
        "ハル アオイ",
        "𝒜da 𝔏ane",
        "𝒜da Lane",
        "￮da Lane",
    ),
    *(
        "",
        " ",
        "Unknown Artist",
        "unknown  artist",
        "N/A",
        "null",
        "Ada Lane & Bo Reed",
        "back\\slash",
    ),
    *(LONG_NAME, LONG_NAME.replace("Grand", "Gland"), LONG_NAME[1:] + "s"),
]
TITLES = [
    *("Song A", "song  a", "Disc B", "", " ", " padded ", "N/A"),
    *('a "b", c', "two\nlines", "cr\rlf\r\n", "\\", "é" * 2500),
]
GENRES = ["pop", "pop", "pop", "Pop", "rock", "jazz", "", "unknown", "all", "𝒿azz"]
CATEGORIES = ["Record", "Album", "album", "", "Unknown Category"]
CEREMONIES = ["C60", "C61", "", "Unknown Ceremony"]
YEARS = [
    *("2018", "2019", "1999", "2019.7", " 1960 ", "2.018e3", "+1970"),
    *("0", "-1", "-0.5", "tbd", "1978/II", "3e9", "", "1d"),
]
FLAGS = ["True", "True", "True", "False", "False", "TRUE", "yes", "1", " True", ""]
POPULARITIES = [
    0,
    0,
    1,
    20,
    20,
    50,
    51,
    67,
    99,
    100,
    101,
    -5,
    70_000,
    2**31 - 1,
    -(2**31),
]
NUMBER_TEXTS = [
    *("1", "41.5", "-7.9", " 12 ", "4e-06", "1E3", ".5", "5."),
    *("high", "3:41", "1e999", "Infinity", "0x10", "1f"),
]
TRACK_IDS = [
    *(f"t{number}" for number in range(120)),
    *["t0"] * 40,
    "",
    " t1",
    "T1",
    "x" * 100,
    "x" * 101,
    "😀" * 100,
]
UNKNOWN_FIELDS = [
    "",
    "",
    "key",
    "key",
    "Release Date",
    "cat.no",
    "a, b",
    "`%2E`",
    "text",
    "values",
    "_0",
    "*",
    "count",
]
START_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. Only the tables' key constraints are guaranteed to hold."""
    rng = random.Random(seed)

    def choice_or_null(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def sample_ids(count):
        return rng.sample(range(-20, 3 * count), count)

    def make_features():
        edge_values = [None, math.nan, math.inf, -math.inf, 0.0, -0.0]
        if rng.random() < 0.2:
            return dict.fromkeys(FEATURES, 0.5)
        return {
            name: (
                rng.choice(edge_values)
                if rng.random() < 0.03
                else round(rng.random(), 3)
            )
            for name in FEATURES
        }

    def make_track():
        return {
            "track_id": choice_or_null(TRACK_IDS),
            "artists": choice_or_null(
                [";".join(rng.choices(NAMES, k=rng.choice([1, 1, 1, 1, 2, 3])))]
            ),
            "album_name": choice_or_null(TITLES),
            "track_name": choice_or_null(TITLES),
            "popularity": choice_or_null(POPULARITIES),
            "duration_ms": choice_or_null([0, 180_000, 200_001]),
            "explicit": choice_or_null(FLAGS),
            **make_features(),
            "time_signature": choice_or_null([4]),
            "track_genre": choice_or_null(GENRES),
        }

    def make_award():
        return {
            "year": choice_or_null(YEARS),
            "title": choice_or_null(CEREMONIES),
            "published_at": choice_or_null([START_TIMESTAMP]),
            "category": choice_or_null(CATEGORIES),
            "nominee": choice_or_null(TITLES + NAMES[8:12]),
            "artist": choice_or_null(
                NAMES
                + [
                    "Ada Lanx",
                    "Bo Red Trios",
                    "Old Band",
                    LONG_NAME.replace("e V", "V"),
                ]
            ),
            "workers": choice_or_null(["crew", ""]),
            "img": choice_or_null(["img"]),
            "winner": choice_or_null(FLAGS),
        }

    def make_update(update_id):
        base_time = rng.choice([START_TIMESTAMP, datetime(1969, 12, 30, tzinfo=UTC)])
        observed_at = base_time + timedelta(hours=rng.randrange(0, 96, 3))
        delay = timedelta(
            days=rng.choice([0, 0, 1, 1, 9]), microseconds=rng.choice([0, 1])
        )
        timestamps = {
            "received_at": observed_at + delay,
            "observed_at": choice_or_null([observed_at]),
        }
        return {
            "update_id": update_id,
            **timestamps,
            **make_track(),
            "popularity": choice_or_null([1, 1, 2, 0]),
        }

    def quote_field(text):
        needs_quotes = (
            any(character in text for character in ',"\r\n') or rng.random() < 0.1
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def make_csv_field(name, value):
        if rng.random() < 0.1 and name != "src_row":
            value = rng.choice(NUMBER_TEXTS + list(MISSING_TOKENS))
        return quote_field("" if value is None else str(value))

    def make_csv_record(fields, row):
        values = [
            make_csv_field(name, row.pop(name) if name in row else rng.choice(TITLES))
            for name in fields
        ]
        return ",".join(
            rng.choice(
                [values] * 12
                + [values[:-2], values + [""], values + ["", "x"], [], [" \t"]]
            )
        )

    def assign_line_ids(lines):
        return [
            {"line_id": 3 * index - 9, "file_name": name, "line": line}
            for index, (name, line) in enumerate(lines)
        ]

    def make_csv_batch(fields, make_row):
        file_names = ["a.csv", "B 2+2%20.csv", "_hidden.csv", "sub/ü=?.csv", ""]
        lines = [(name, ",".join(fields)) for name in [*file_names, "only header.csv"]]
        lines += [
            (
                rng.choice(file_names),
                make_csv_record(fields, {"src_row": row_id, **make_row()}),
            )
            for row_id in sample_ids(150)
        ]
        return assign_line_ids(lines)

    def make_mixed_schema_batch(known_fields, make_row):
        lines = [("blank.csv", " ")]
        for file_index in range(9):
            fields = [
                name
                for name in known_fields
                if name != {1: "time_signature", 2: known_fields[-1]}.get(file_index)
            ]
            fields += rng.sample([*UNKNOWN_FIELDS, known_fields[2], known_fields[2]], 7)
            rng.shuffle(fields)
            file_lines = [
                *["", " \t"][: file_index % 3],
                ",".join(map(quote_field, fields)),
            ]
            file_lines[0] = "\ufeff" * (file_index % 2) + file_lines[0]
            file_lines += [
                make_csv_record(fields, dict(make_row())) for _ in range(4 * file_index)
            ]
            lines += [(f"{9 - file_index} ü.csv", line) for line in file_lines]
        return assign_line_ids(lines)

    artist_ids = sample_ids(40)
    time_ids = sample_ids(8)
    award_ids = sample_ids(25)
    warehouse_track_ids = rng.sample(sorted(set(TRACK_IDS)), 90)
    awards = [make_award() for _ in range(90)]
    updates = [make_update(update_id) for update_id in sample_ids(250)]
    tables = {
        "tracks_raw": [
            {"src_row": row_id, **make_track()} for row_id in sample_ids(300)
        ],
        "awards_raw": [
            {"src_row": row_id, **rng.choice(awards)} for row_id in sample_ids(120)
        ],
        "track_csv": make_csv_batch(TRACK_FILE_FIELDS, make_track),
        "award_csv": make_csv_batch(AWARD_FILE_FIELDS, lambda: rng.choice(awards)),
        "track_updates": updates + rng.choices(updates, k=60),
        "wh_artist": [
            {"artist_id": key, "artist_name": rng.choice(NAMES)} for key in artist_ids
        ],
        "wh_track": [
            {
                **make_track(),
                "track_id": key,
                "genre": choice_or_null(GENRES),
                "explicit": choice_or_null([True, False]),
            }
            for key in warehouse_track_ids
        ],
        "wh_time": [
            {"time_id": key, "year": rng.choice([2018, 2018, 1999, 2005, 0, -3])}
            for key in time_ids
        ],
        "wh_award": [
            {
                "award_id": key,
                "category": rng.choice(CATEGORIES),
                "ceremony_title": choice_or_null(CEREMONIES),
                "nominee_name": choice_or_null(TITLES),
            }
            for key in award_ids
        ],
        "wh_fact": [
            {
                "fact_id": key,
                "artist_id": choice_or_null([*artist_ids, 999]),
                "track_id": choice_or_null(TRACK_IDS),
                "time_id": choice_or_null([*time_ids, max(time_ids) + 1, None]),
                "award_id": choice_or_null(
                    [*award_ids, max(award_ids) + 1, *[None] * 10]
                ),
                "popularity": choice_or_null(POPULARITIES),
                "is_winner": choice_or_null([True, False]),
                "is_nominated": choice_or_null([True, True, False]),
            }
            for key in sample_ids(900)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    tables["track_csv_mixed"] = make_mixed_schema_batch(
        TRACK_FILE_FIELDS[1:], make_track
    )[::-1]
    tables["award_csv_mixed"] = make_mixed_schema_batch(
        AWARD_FILE_FIELDS, lambda: rng.choice(awards)
    )[::-1]
    return tables
