"""End-to-end CLI tests, from input files to reports."""

from __future__ import annotations

from laurelbeat.cli import discover_jobs, main
from laurelbeat.sources.published import PublishedTables
from tests.support import to_sorted_tuples
from tests.worked_example import write_csv_inputs

CUSTOM_REPORTS_SQL = """
SELECT concat(count(*), ' tracks') FROM dim_track;

-- The facts' mean popularity.
SELECT concat_ws(' ', '::numeric', round(avg(popularity)::NUMERIC, 3), avg(popularity)::numeric(4, 1))
FROM fact_music;
"""


def test_profile_reports_key_overlap_of_input_files(spark, tmp_path):
    tracks_path, awards_path = write_csv_inputs(tmp_path)
    main(
        [
            "profile",
            "--tracks",
            tracks_path,
            "--awards",
            awards_path,
            "--out",
            str(tmp_path / "profile"),
        ]
    )
    assert to_sorted_tuples(
        PublishedTables(spark, str(tmp_path / "profile")).read("key_overlap")
    ) == [(5, 4, 3, 1, 0.75)]


def test_watch_ingests_available_files(spark, tmp_path):
    main(
        [
            "watch",
            "--tracks",
            write_csv_inputs(tmp_path)[0],
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out" / "track_records")).count() == 9


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)
