"""Tests for reading and writing CSV, using synthetic and deliberately malformed records."""

from __future__ import annotations

import csv
import random
from functools import partial

import pyarrow as pa
import pytest
from laurelbeat.sources.csv_files import (
    read_csv,
    read_records,
    records_of_lines,
    write_csv,
)
from laurelbeat.sources.csv_lines import read_lines
from laurelbeat.sources.tables import read_table
from laurelbeat.streaming.sinks import append_batches
from tests.support import assert_same_rows, settings

FIELDS = ("a", "b", "c")
CHARACTERS = [
    "a",
    " ",
    "\t",
    ",",
    '"',
    "\n",
    "\r",
    "\r\n",
    "\\",
    "#",
    "é",
    "😀",
    "'",
    "\x00",
    "﻿",
]


def generate_edge_case_text(rng: random.Random) -> str:
    return "".join(
        rng.choices(
            CHARACTERS,
            k=3000 if rng.random() < 0.002 else rng.choice([0, 0, 1, 2, 3, 8]),
        )
    )


@pytest.fixture(params=["whole", "split", "streamed"])
def read(request, spark, tmp_path):
    """Return a helper that reads CSV content as one split, multiple splits, or a stream with multiple splits."""

    def load_records(folder: str):
        if request.param != "streamed":
            return read_records(spark, folder, FIELDS)
        lines_df = read_lines(spark.readStream, folder)
        parse = partial(records_of_lines, fields=FIELDS)
        return append_batches(
            lines_df, parse, str(tmp_path / "out"), None, has_state=False
        ).result()

    def write_and_read(*file_contents: str) -> list[tuple]:
        (tmp_path / "in").mkdir()
        for index, content in enumerate(file_contents):
            (tmp_path / "in" / f"{index}.csv").write_bytes(content.encode())
        split_bytes = max(len(file_contents[0]) // 20, 7)
        split_conf = {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 1,
        }
        with settings(spark, {} if request.param == "whole" else split_conf):
            ordered_df = load_records(str(tmp_path / "in")).orderBy("file_order")
            return [
                tuple(row)
                for row in ordered_df.select(*FIELDS, "refused_record").collect()
            ]

    return write_and_read


def test_parses_edge_case_records_exactly(read):
    rng = random.Random(0)

    def maybe_quote(value: str) -> str:
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set(',"\r\n') or rng.random() < 0.2
            else value
        )

    records = [
        [generate_edge_case_text(rng) for _ in range(rng.choice([1, 2, 3, 3, 3, 4, 5]))]
        for _ in range(3000)
    ]
    lines = [",".join(map(maybe_quote, record)) for record in records]
    expected = [
        (
            *[value or None for value in [*record, "", ""][:3]],
            line if len(record) > 3 else None,
        )
        for record, line in zip(records, lines)
        if line.strip(" \t")
    ]
    assert read("".join(f"{line}\n" for line in ['a,"b\nb",c', *lines])) == expected


def test_handles_crlf_and_missing_trailing_newline(read):
    assert read('﻿a,b,c\r\n1,2,3\r\n\r\n4,5,"6"\r\n7,8,9') == [
        (*digits, None) for digits in ("123", "456", "789")
    ]


def test_handles_mixed_line_endings_and_blank_header(read):
    files = [
        'a,b,c\r1,2,3\r"4",5,6\r',
        "a,b,c\r\n1,2,3\n4,5,6\n",
        "a,b,c\n1,2,3\r\n4,5,6\n",
        "\n1,2,3\n4,5,6\n",
    ]
    assert read(*files) == [(*digits, None) for digits in ("123", "456")] * len(files)


def test_repeated_header_and_unescaped_quote_are_parsed_as_data(read):
    expected = [
        ("a", "b", "c", None),
        ("1", '12" mix', "3", None),
        ("4", "5", "6", None),
    ]
    assert read('a,b,c\na,b,c\n1,12" mix,3\n4,5,6\n') == expected


def test_unclosed_quote_only_corrupts_lines_up_to_next_quote(read):
    valid_rows = [
        (str(i), "two\nlines" if i % 7 == 0 else "x, y", "z", None) for i in range(1000)
    ]
    lines = [
        "a,b,c",
        '1,"cut off',
        "2,plain,z",
        '3,"quoted",z',
        *(f'{a},"{b}",{c}' for a, b, c, _ in valid_rows),
    ]
    assert read("\n".join(lines))[1:] == valid_rows


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        [
            generate_edge_case_text(rng),
            rng.choice(["N/A", "None", generate_edge_case_text(rng)]),
            generate_edge_case_text(rng),
        ]
        for _ in range(2000)
    ]
    df = spark.createDataFrame(pa.table(list(zip(*rows)), names=FIELDS))
    folder = tmp_path / "new" / "export"
    for _ in range(2):
        assert write_csv(df.repartition(3), str(folder)) == len(rows)

    parsed_rows = []
    for path in folder.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert tuple(header) == FIELDS
        parsed_rows += records
    assert sorted(parsed_rows) == sorted(rows)
    assert_same_rows(read_csv(spark, str(folder), df.schema), df.replace("", None))
