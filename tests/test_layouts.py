"""Tests for inferring CSV schemas from headers and values, using synthetic records."""

from __future__ import annotations

import csv

import pandas as pd
import pytest

from laurelbeat.functions.duckdb_sql import parse_double
from laurelbeat.plans.etl import duckdb_sql, layouts, queries
from laurelbeat.plans.etl.batch import BatchLoad
from laurelbeat.schemas import (
    AWARD_ENTRY_COLUMNS,
    AWARD_FILE_FIELDS,
    REQUIRED_TRACK_FIELDS,
    TRACK_FILE_FIELDS,
)
from tests.support import assert_same_rows, run_duckdb, to_sorted_tuples
from tests.worked_example import AWARDS, STAR_COUNTS, TRACKS, write_csv_file


def test_inferred_types_and_values_match_pandas(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ',count,share,flag,note,mixed\n0,1,1.5,True,"a, ""b""",1\n1,N/A,2,false,null,x\n'
    )
    df = layouts.read_csv_with_inferred_schema(spark, str(tmp_path))
    assert df.columns[0] == "src_row"
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    expected = pd.read_csv(tmp_path / "a.csv").astype(object)
    assert to_sorted_tuples(df) == list(
        expected.where(expected.notna(), None).itertuples(index=False)
    )
    assert df.count() == 2


def test_empty_folder_yields_empty_schema(spark, tmp_path):
    df = layouts.read_csv_with_inferred_schema(spark, str(tmp_path))
    assert (df.columns, df.count()) == ([], 0)


@pytest.mark.parametrize("name", ["sample", "odd"])
@pytest.mark.parametrize(
    "job, source, fields",
    [
        (queries.csv_scan, "awards", AWARD_FILE_FIELDS),
        (queries.csv_scan_indexed, "tracks", TRACK_FILE_FIELDS),
    ],
)
def test_schema_inference_preserves_all_values(
    spark, folders, name, job, source, fields
):
    column_stats_sql = f"""
    SELECT position, inferred_type, missing_values, integer_values + decimal_values + boolean_values + text_values
    FROM ({duckdb_sql.INFER_CSV_COLUMN_TYPES}) WHERE source = '{source}'
    """
    df = job(spark, folders[name])
    assert tuple(df.columns) == fields
    actual_stats = [
        (position, data_type, values.null_count, len(values) - values.null_count)
        for position, ((_, data_type), values) in enumerate(
            zip(df.dtypes, df.toArrow().columns), 1
        )
    ]
    assert actual_stats == to_sorted_tuples(run_duckdb(column_stats_sql, folders[name]))

    cast_exprs = (
        f"{parse_double(f'f[{position}]') if data_type == 'double' else f'f[{position}]::{data_type}'} AS {field}"
        for position, (field, data_type) in enumerate(df.dtypes, 1)
    )
    records_sql = duckdb_sql.valid_records_sql(f"{source[:-1]}_csv", len(fields))
    assert_same_rows(
        df,
        run_duckdb(
            f"SELECT {', '.join(cast_exprs)} FROM ({records_sql})", folders[name]
        ),
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("year,artist,category\n2001,Ada,Pop\n")
    (tmp_path / "b.csv").write_text(
        "\nyear,category,note,artist,note\n2002,Jazz,x,Bo,y\n2003,a,b,c,d,surplus\n"
    )
    df = layouts.read_csv_with_inferred_schema(spark, str(tmp_path)).select(
        "year", "artist", "category", "note", "note%2E1"
    )
    assert to_sorted_tuples(df) == [
        (2001, "Ada", "Pop", None, None),
        (2002, "Bo", "Jazz", "x", "y"),
    ]


def test_load_by_header_accepts_reordered_columns_extra_columns_and_missing_index(
    spark, tmp_path
):
    tracks = [
        {**track, "key": track["src_row"], "label.name": "Moss, Inc."}
        for track in TRACKS
    ]
    track_file = write_csv_file(
        tmp_path / "tracks.csv",
        ["key", *REQUIRED_TRACK_FIELDS[::-1], "label.name"],
        tracks,
    )
    award_file = write_csv_file(
        tmp_path / "awards.csv", ["updated_at", *AWARD_ENTRY_COLUMNS[::-1]], AWARDS
    )
    pipeline = BatchLoad(spark, str(tmp_path / "out"))
    assert (
        STAR_COUNTS.items()
        <= pipeline.run_from_files(track_file, award_file, by_header=True).items()
    )
    assert dict(pipeline.staging.read("merged").dtypes)["key"] == "string"

    part_files = (tmp_path / "out" / "merged_csv").glob("*.csv")
    exported_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    first_occurrence = {
        (row["track_genre"], row["key"], row["label.name"])
        for row in exported_rows
        if row["track_id"] == "t1"
    }
    assert first_occurrence == {("pop", "0", "Moss, Inc.")}
    assert not {"file_name", "src_row"} & set(exported_rows[0])
