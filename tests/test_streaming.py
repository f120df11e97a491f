"""Streams that are cut into batches, stopped and replayed must end with the tables that SQL gives for all input."""

from __future__ import annotations

import shutil
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from laurelbeat.schemas import TRACK_UPDATES
from laurelbeat.sources.tables import read_table, table_path
from laurelbeat.streaming import duckdb_sql, jobs, queries
from laurelbeat.streaming.repeats import deduplicate_stream
from laurelbeat.streaming.running import stream_parquet
from laurelbeat.streaming.sinks import UpsertTable, append_stream
from tests.support import assert_same_rows, run_duckdb, to_sorted_tuples

STREAMING_JOBS = [
    queries.stream_clean_tracks,
    queries.stream_merge_awards,
    queries.stream_latest_popularity,
    queries.stream_daily_genre_popularity,
    queries.stream_award_tally,
]


def write_micro_batch(
    source: str, target: Path, table: str, part: int, parts: int = 3
) -> None:
    """Let one part of a shuffled table arrive, so that repeats and late rows fall into different batches."""
    rows = pq.read_table(table_path(source, table))
    (target / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(rows[part::parts], target / f"{table}.parquet" / f"{part}.parquet")


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_a_feed_in_three_deliveries_with_restarts(spark, folders, tmp_path, job):
    source = folders["odd"]
    feed = "awards_raw" if job is queries.stream_award_tally else "track_updates"
    if feed == "track_updates":
        write_micro_batch(source, tmp_path / "in", "awards_raw", 0, parts=1)
    for part in range(3):
        write_micro_batch(source, tmp_path / "in", feed, part)
        table = job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_same_rows(
        table, run_duckdb(getattr(duckdb_sql, job.__name__.upper()), source)
    )

    if job is queries.stream_daily_genre_popularity:
        late = "observed_at IS NULL OR epoch_us(received_at) - epoch_us(observed_at) > 86400000000"
        expected = run_duckdb(
            f"SELECT DISTINCT * FROM track_updates WHERE {late}", source
        )
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "out" / "set_aside")), expected
        )


@pytest.mark.parametrize(
    "job", [queries.stream_merge_awards, queries.stream_award_tally]
)
def test_a_batch_that_fails_after_writing_counts_once(spark, folders, tmp_path, job):
    def fail_after(sink):
        def write_and_fail(batch, batch_id):
            sink(batch, batch_id)
            raise OSError("made-up failure before the batch is recorded")

        return write_and_fail

    writer = type(spark.readStream.format("rate").load().writeStream)
    real = writer.foreachBatch
    with patch.object(
        writer, "foreachBatch", lambda self, sink: real(self, fail_after(sink))
    ):
        with pytest.raises(StreamingQueryException):
            job(spark, folders["odd"], str(tmp_path))
    expected = run_duckdb(getattr(duckdb_sql, job.__name__.upper()), folders["odd"])
    assert_same_rows(job(spark, folders["odd"], str(tmp_path)), expected)


def test_a_job_with_an_interval_keeps_running(spark, folders, tmp_path):
    write_micro_batch(folders["odd"], tmp_path, "track_updates", 0, parts=2)
    feed = stream_parquet(
        spark, table_path(str(tmp_path), "track_updates"), TRACK_UPDATES
    )
    job = jobs.latest_popularity(
        feed, str(tmp_path / "out"), interval="100 milliseconds"
    )
    try:
        job.queries[0].processAllAvailable()
        write_micro_batch(
            folders["odd"], tmp_path / "next", "track_updates", 1, parts=2
        )
        (tmp_path / "track_updates.parquet/1.parquet").hardlink_to(
            tmp_path / "next/track_updates.parquet/1.parquet"
        )
        for _ in range(2):
            job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert_same_rows(
        job.table(), run_duckdb(duckdb_sql.STREAM_LATEST_POPULARITY, folders["odd"])
    )


def test_a_flood_of_copies_is_thinned_before_it_reaches_the_state(spark, tmp_path):
    rows = spark.range(30_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, id, if(id % 3 = 1, -1, NULL)) AS key"
    )
    rows.write.parquet(str(tmp_path / "in"))
    feed = stream_parquet(spark, str(tmp_path / "in"), rows.schema)
    job = append_stream(
        deduplicate_stream(feed, "key"), str(tmp_path / "out"), interval=None
    )
    assert_same_rows(job.result(), rows.distinct())
    assert (
        job.queries[0]
        .lastProgress.stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_upserts_survive_folding(spark, tmp_path):
    def rows(batch: int):
        return spark.sql(
            f"VALUES ({batch % 4}, {batch}), (NULL, {batch}) AS t(key, value)"
        )

    table = UpsertTable(spark, str(tmp_path), rows(0).schema, ["key"], max_pending=2)
    expected = {}
    assert to_sorted_tuples(table.read()) == []
    for batch in range(6):
        table.upsert(rows(batch))
        expected |= {batch % 4: batch, None: batch}
        assert sorted(to_sorted_tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert {path.name for path in tmp_path.iterdir()} == {
        "_published",
        "base",
        "changes_1",
        "changes_2",
    }


def test_tiny_batches_leave_a_large_base_untouched(spark, tmp_path):
    base = spark.range(1000).selectExpr("id AS key", "0L AS value")
    table = UpsertTable(spark, str(tmp_path), base.schema, ["key"], max_pending=6)
    table.upsert(base)
    written = set((tmp_path / "base").rglob("part-*"))
    for batch in range(20):
        table.upsert(spark.sql(f"SELECT {batch % 9}L AS key, {batch}L AS value"))
    assert set((tmp_path / "base").rglob("part-*")) == written
    assert dict(to_sorted_tuples(table.read())) == dict.fromkeys(range(1000), 0) | {
        batch % 9: batch for batch in range(20)
    }
