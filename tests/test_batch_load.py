"""End-to-end tests for the batch pipeline: hand-computed results and recovery from interrupted or failed runs."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from laurelbeat.plans.etl import cleaning, merging
from laurelbeat.plans.etl.batch import BatchLoad
from laurelbeat.plans.reports import standard
from laurelbeat.plans.warehouse import loading
from laurelbeat.plans.warehouse.star import denormalise_facts
from laurelbeat.sources.tables import table_path
from tests.support import (
    LARGE_DATA_CONF,
    create_dataframe,
    count_input_rows,
    settings,
    to_sorted_tuples,
    write_data_folder,
)
from tests.worked_example import AWARDS, STAR_COUNTS, TRACKS, write_csv_inputs

STAGE_COUNTS = {
    "tracks_extracted": 9,
    "awards_extracted": 8,
    "tracks_clean": 8,
    "awards_clean": 7,
    "merged": 14,
}
COUNTS = {**STAGE_COUNTS, "export": 14, **STAR_COUNTS}


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("example")
    pipeline = BatchLoad(spark, str(root / "out"))
    assert pipeline.run_from_files(*write_csv_inputs(root)) == COUNTS
    return pipeline.warehouse().star()


@pytest.fixture
def load(spark, tmp_path):
    return BatchLoad(spark, str(tmp_path / "out"))


def collect_fact_rows(pipeline: BatchLoad) -> list[tuple]:
    return to_sorted_tuples(denormalise_facts(pipeline.warehouse().star()))


def raw_table_paths(folder: str) -> list[str]:
    return [table_path(folder, name) for name in ("tracks_raw", "awards_raw")]


def test_dimensions_contain_artist_name_variants_and_only_matched_awards(star):
    artist_names = [
        "ADA  LANE",
        "Ada Lane",
        "Bo Reed",
        "Dee-Jay",
        "Eve Park",
        "Unknown Artist",
    ]
    assert to_sorted_tuples(star.dim_artist) == list(enumerate(artist_names, 1))
    assert to_sorted_tuples(star.dim_time) == [(1, 2018), (2, 2019)]
    assert [row[1] for row in to_sorted_tuples(star.dim_award)] == [
        "Album",
        "New Artist",
        "Record",
        "Unknown Category",
    ]


def test_null_artist_matches_placeholder_but_empty_artist_does_not(star):
    unknown_artist_df = denormalise_facts(star).filter("artist_name = 'Unknown Artist'")
    assert to_sorted_tuples(
        unknown_artist_df.select("track_id", "is_nominated", "is_winner", "year")
    ) == [
        ("t5", True, False, None),
        ("t6", False, False, None),
    ]


def test_placeholder_matching_can_be_disabled(spark):
    tracks_df = cleaning.clean_tracks(create_dataframe(spark, "tracks_raw", TRACKS))
    awards_df = cleaning.clean_awards(create_dataframe(spark, "awards_raw", AWARDS))
    merged_df = merging.merge_tracks_awards(
        tracks_df, awards_df, match_placeholders=False
    )
    assert to_sorted_tuples(
        merged_df.filter("award_src_row IS NULL").select("track_id")
    ) == [("t5",), ("t6",), ("t7",), ("t8",)]


def test_reports_aggregate_fact_rows(star):
    assert to_sorted_tuples(standard.winner_nominee_counts(star)) == [(7, 11)]
    expected_by_status = [
        ("Winner", 51.43, 7),
        ("No Award", 50, 3),
        ("Nominated", 50, 4),
    ]
    assert standard.popularity_by_status(star).collect() == expected_by_status
    assert to_sorted_tuples(standard.headline_kpis(star)) == [(8, 6, 3, 51.4, 50.0, 2)]
    assert standard.wins_vs_popularity(star).collect() == [
        ("Ada Lane", 4, 70.0, 2),
        ("ADA  LANE", 2, 40.0, 1),
    ]


def test_clean_tracks_is_idempotent(spark):
    cleaned_df = cleaning.clean_tracks(create_dataframe(spark, "tracks_raw", TRACKS))
    assert to_sorted_tuples(cleaning.clean_tracks(cleaned_df)) == to_sorted_tuples(
        cleaned_df
    )


def test_pipeline_is_idempotent(load, star, tmp_path):
    inputs = write_csv_inputs(tmp_path)
    assert [load.run_from_files(*inputs) for _ in range(2)] == [COUNTS, COUNTS]
    assert collect_fact_rows(load) == to_sorted_tuples(denormalise_facts(star))


@pytest.mark.parametrize(
    "stop_after", ["tracks_extracted", "merged", "dimensions", "facts"]
)
def test_resumed_run_skips_completed_stages(load, star, tmp_path, stop_after):
    inputs = write_csv_inputs(tmp_path)
    load.run_from_files(*inputs, stop_after=stop_after)
    assert collect_fact_rows(load) == []
    mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "out").rglob("part-*")
    }

    assert load.run_from_files(*inputs) == COUNTS
    assert collect_fact_rows(load) == to_sorted_tuples(denormalise_facts(star))
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}


def test_partial_fact_write_is_not_visible_and_is_discarded_on_rerun(
    load, star, tmp_path
):
    load.run_from_files(*write_csv_inputs(tmp_path / "earlier", TRACKS[4:]))
    previous_facts = collect_fact_rows(load)

    def write_partial_facts_and_fail(warehouse, tracks, awards):
        original_draft_facts(warehouse, tracks.filter("track_id = 't1'"), awards)
        raise OSError("made-up disk failure")

    inputs = write_csv_inputs(tmp_path)
    original_draft_facts = loading.draft_facts
    failure_patch = patch.object(
        loading, "draft_facts", side_effect=write_partial_facts_and_fail
    )
    with failure_patch as mock_draft_facts, pytest.raises(OSError):
        load.run_from_files(*inputs)
    assert mock_draft_facts.call_count == 2
    assert collect_fact_rows(load) == previous_facts

    load.run_from_files(*inputs)
    assert collect_fact_rows(load) == to_sorted_tuples(denormalise_facts(star))


def test_changed_input_starts_a_new_run(load, tmp_path):
    load.run_from_files(*write_csv_inputs(tmp_path, TRACKS[:2]), stop_after="merged")
    assert load.run_from_files(*write_csv_inputs(tmp_path)) == COUNTS


def test_fact_ids_are_contiguous_with_null_and_duplicate_source_indexes(load, tmp_path):
    tracks = [
        {**track, "src_row": None if track["src_row"] % 2 else 5} for track in TRACKS
    ]
    assert load.run_from_files(*write_csv_inputs(tmp_path, tracks)) == COUNTS
    assert [fact[0] for fact in collect_fact_rows(load)] == list(range(1, 15))


def test_stage_counts_rows_without_rereading_output(spark, load, tmp_path):
    inputs = raw_table_paths(
        write_data_folder(tmp_path, tracks_raw=TRACKS, awards_raw=AWARDS)
    )
    rows_read = count_input_rows(
        spark, lambda: load.run_from_tables(*inputs, stop_after="tracks_clean")
    )
    # Fingerprinting the inputs reads one row per file.
    assert rows_read == len(TRACKS) + len(AWARDS) + len(inputs)


@pytest.mark.parametrize("name", ["odd", "empty"])
def test_reported_row_counts_match_stored_tables(spark, load, folders, name):
    with settings(spark, LARGE_DATA_CONF):
        reported_counts = load.run_from_tables(*raw_table_paths(folders[name]))
    warehouse = load.warehouse()
    stored_counts = {
        table: load.staging.read(table).count()
        for table in ("tracks_clean", "awards_clean", "merged")
    }
    stored_counts |= {table: warehouse.read(table).count() for table in warehouse.names}
    assert reported_counts == {**stored_counts, "export": stored_counts["merged"]}
