"""Test warehouse loading, validation and maintenance."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit
from laurelbeat.plans.etl.cleaning import clean_awards, clean_tracks, fill_listings
from laurelbeat.plans.profiling import duckdb_sql as profiling_sql
from laurelbeat.plans.profiling.queries import profile_raw_inputs
from laurelbeat.plans.reports.queries import popularity_density
from laurelbeat.plans.warehouse import duckdb_sql, loading, queries, upkeep
from laurelbeat.schemas import STAR_SCHEMAS
from laurelbeat.sources.files import Journal
from laurelbeat.sources.published import PublishedTables
from laurelbeat.sources.scratch import materialize_concurrently
from laurelbeat.sources.warehouse import Warehouse
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_dataframe,
    count_input_rows,
    run_duckdb,
    settings,
    to_sorted_tuples,
    write_data_folder,
)
from tests.worked_example import AWARDS, STAR_COUNTS, TRACKS


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def load(
    warehouse: Warehouse, tracks=TRACKS, awards=AWARDS, clean=clean_tracks
) -> dict[str, int]:
    spark = warehouse.spark
    raw_tracks_df = create_dataframe(spark, "tracks_raw", tracks)
    raw_awards_df = create_dataframe(spark, "awards_raw", awards)
    return loading.load_star(
        warehouse, clean(raw_tracks_df), clean_awards(raw_awards_df)
    )


def content(spark, folder) -> dict[str, str]:
    tables = PublishedTables(spark, str(folder))
    return {name: repr(to_sorted_tuples(tables.read(name))) for name in tables.names}


def test_reload_replaces_all_tables_and_retains_at_most_two_versions(
    warehouse, tmp_path
):
    assert load(warehouse) == STAR_COUNTS
    initial_snapshot = content(warehouse.spark, warehouse.folder)
    assert load(warehouse, awards=[]) == {
        **STAR_COUNTS,
        "dim_time": 0,
        "dim_award": 0,
        "fact_music": 8,
    }
    load(warehouse, TRACKS[::-1], AWARDS[::-1])
    assert content(warehouse.spark, warehouse.folder) == initial_snapshot
    assert len(list((tmp_path / "warehouse" / "fact_music").iterdir())) == 2


def test_invalid_track_ids_are_quarantined(warehouse):
    invalid_tracks = [
        {"src_row": 20, "artists": "Bo Reed"},
        {"src_row": 21, "track_id": "x" * 101, "artists": "New Name"},
    ]
    assert load(warehouse, TRACKS + invalid_tracks) == {**STAR_COUNTS, "quarantine": 2}


@pytest.mark.parametrize("values", [{}, LARGE_DATA_CONF])
def test_dimensions_exclude_duplicates_and_awards_of_quarantined_tracks(
    spark, warehouse, values
):
    long_id = "x" * 101
    duplicate_tracks = [{"src_row": 20, "artists": "Old Band"}] * 2
    invalid_tracks = [
        *duplicate_tracks,
        {"src_row": 21, "track_id": long_id},
        {"src_row": 22, "artists": ""},
    ]
    with settings(spark, values):
        counts = load(warehouse, TRACKS[1:] + invalid_tracks, clean=fill_listings)
    assert counts == {**STAR_COUNTS, "quarantine": 4}
    quarantine_df = warehouse.read("quarantine").select(
        "src_row", "track_id", "award_src_row", "award_year"
    )
    assert to_sorted_tuples(quarantine_df) == [
        (20, None, 7, 1960),
        (20, None, 7, 1960),
        (21, long_id, 5, 0),
        (22, None, None, 0),
    ]


def test_staging_dimensions_and_quarantine_scans_tracks_four_times(spark, warehouse):
    listings = [
        {"src_row": i, "track_id": f"t{i}", "artists": "Ada Lane"} for i in range(1000)
    ]
    tracks_df, awards_df = materialize_concurrently(
        tracks=clean_tracks(
            create_dataframe(
                spark,
                "tracks_raw",
                [*listings, {"src_row": 1000, "artists": "Bo Reed"}],
            )
        ),
        awards=clean_awards(create_dataframe(spark, "awards_raw", AWARDS)),
    )
    with settings(spark, LARGE_DATA_CONF):
        rows_read = count_input_rows(
            spark, lambda: loading.stage_dimensions(warehouse, tracks_df, awards_df)
        )
    assert rows_read // len(listings) == 4


def test_publish_scans_each_staged_table_once(spark, warehouse):
    with patch.object(loading, "publish_star"):
        load(warehouse)
    assert count_input_rows(spark, lambda: loading.publish_star(warehouse)) == sum(
        STAR_COUNTS.values()
    )


def test_strict_reload_replaces_tables_when_all_ids_are_valid(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        tracks_raw=TRACKS,
        awards_raw=AWARDS,
        wh_time=[{"time_id": 7, "year": 1999}],
    )
    actual_df = queries.strict_star_reload(spark, data_dir)
    assert ("dim_time", 1, 2, 0, True) in to_sorted_tuples(actual_df)
    assert_same_rows(actual_df, run_duckdb(duckdb_sql.STRICT_STAR_RELOAD, data_dir))


@pytest.mark.parametrize(
    "job",
    [
        queries.upsert_dim_track,
        queries.extend_dim_artist,
        queries.append_dim_award,
        queries.backfill_award_facts,
    ],
)
def test_maintenance_job_rerun_is_noop(spark, folders, tmp_path, job):
    def take_snapshot() -> tuple:
        return content(spark, tmp_path), {
            file for name in STAR_SCHEMAS for file in (tmp_path / name).rglob("part-*")
        }

    job(spark, folders["odd"], str(tmp_path))
    initial_snapshot = take_snapshot()
    job(spark, folders["odd"], str(tmp_path))
    assert take_snapshot() == initial_snapshot


def test_surrogate_keys_continue_from_dimension_max_ignoring_fact_keys(
    spark, warehouse
):
    artists = [{"artist_id": 1, "artist_name": "A"}]
    facts = [{"fact_id": 1, "artist_id": 99}]
    warehouse.replace(
        {
            "dim_artist": create_dataframe(spark, "wh_artist", artists),
            "fact_music": create_dataframe(spark, "wh_fact", facts),
        }
    )
    extended_df = upkeep.extend_dimension(
        warehouse, "dim_artist", spark.sql("SELECT 'B' AS artist_name")
    )
    assert to_sorted_tuples(extended_df) == [(1, "A", False), (2, "B", True)]


def test_failed_append_publishes_no_rows(spark, warehouse):
    warehouse.create_tables()
    years_df = spark.range(3).selectExpr("id AS time_id", "int(2000 + id) AS year")
    with patch.object(
        Journal, "add", side_effect=OSError("made-up failure")
    ), pytest.raises(OSError):
        warehouse.append("dim_time", years_df)
    assert content(spark, warehouse.folder)["dim_time"] == "[]"
    warehouse.append("dim_time", years_df)
    warehouse.register("appended")
    assert_same_rows(spark.table("appended.dim_time"), years_df)


def test_upsert_quarantines_invalid_updates(spark, folders, tmp_path):
    queries.upsert_dim_track(spark, folders["odd"], str(tmp_path))
    expected = run_duckdb(
        "FROM track_updates WHERE track_id IS NULL OR length(track_id) > 100",
        folders["odd"],
    )
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).read(upkeep.QUARANTINED_UPDATES), expected
    )


def test_append_matches_columns_by_name_and_fills_default_flags(spark, warehouse):
    warehouse.create_tables()
    fact_df = spark.sql(
        "SELECT 5 popularity, 4L award_id, 3L time_id, 't' track_id, 2L artist_id, 1L fact_id"
    )
    warehouse.append("fact_music", fact_df)
    assert to_sorted_tuples(warehouse.read("fact_music")) == [
        (1, 2, "t", 3, 4, 5, False, False)
    ]
    for mismatched_df in (
        fact_df.drop("track_id"),
        fact_df.withColumn("extra", lit(1)),
    ):
        with pytest.raises(ValueError):
            warehouse.append("fact_music", mismatched_df)


def test_catalog_tables_reflect_published_data(spark, warehouse):
    for awards, expected_count in ((AWARDS, 14), ([], 8)):
        load(warehouse, awards=awards)
        warehouse.register("music")
        assert spark.table("music.fact_music").count() == expected_count
    spark.sql("INSERT INTO music.fact_music (fact_id) VALUES (99)")
    assert to_sorted_tuples(warehouse.read("fact_music").filter("fact_id = 99")) == [
        (99, *[None] * 5, False, False)
    ]


def test_publish_rejects_conflicting_concurrent_write(spark, tmp_path):
    first_writer, second_writer = (
        PublishedTables(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.replace({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.replace({"a": spark.range(2)})
    assert content(spark, tmp_path) == {"a": "[(0,)]"}


def test_published_profiles_match_individual_queries(spark, folders, tmp_path):
    profile_raw_inputs(spark, folders["odd"], str(tmp_path))
    profiles = PublishedTables(spark, str(tmp_path))
    assert len(profiles.names) == 18
    for name in set(profiles.names) - {"findings"}:
        assert_same_rows(
            profiles.read(name),
            run_duckdb(getattr(profiling_sql, name.upper()), folders["odd"]),
        )
