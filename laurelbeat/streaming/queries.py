"""Run the streaming jobs on a data directory until all available input has been processed.

Tables and checkpoints are stored in ``out_dir``, or in scratch space if none is given. Subsequent calls with the same
``out_dir`` process only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurelbeat.sources import files
from laurelbeat.sources.deliveries import restore_source_files
from laurelbeat.sources.scratch import scratch_folder
from laurelbeat.sources.tables import TABLE_SCHEMAS, read_table, table_path
from laurelbeat.streaming import jobs
from laurelbeat.streaming.running import stream_parquet


def stream_ingest_track_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream track files from ``out_dir/inbox`` into the staging table; the first call restores the source files there."""
    out_dir = _resolve_output_dir(spark, out_dir)
    input_dir = f"{out_dir}/inbox"
    if not files.exists(spark, f"{input_dir}/_SUCCESS"):
        restore_source_files(read_table(spark, data_dir, "track_csv"), input_dir)
    return jobs.ingest_track_files(spark, input_dir, out_dir).result()


def stream_clean_tracks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the cleaned track table from the feed, keeping the lowest ``update_id`` per track."""
    return jobs.clean_tracks(
        _read_table_stream(spark, data_dir, "track_updates"),
        _resolve_output_dir(spark, out_dir),
    ).result()


def stream_merge_awards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each update in the feed to its lead artist's awards and append the result exactly once."""
    raw_awards_df = read_table(spark, data_dir, "awards_raw")
    return jobs.merge_awards(
        _read_table_stream(spark, data_dir, "track_updates"),
        raw_awards_df,
        _resolve_output_dir(spark, out_dir),
    ).result()


def stream_latest_popularity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each track's current and peak popularity from the feed."""
    return jobs.latest_popularity(
        _read_table_stream(spark, data_dir, "track_updates"),
        _resolve_output_dir(spark, out_dir),
    ).result()


def stream_daily_genre_popularity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the mean popularity per day and genre from the feed, routing late updates to a separate table."""
    return jobs.daily_genre_popularity(
        _read_table_stream(spark, data_dir, "track_updates"),
        _resolve_output_dir(spark, out_dir),
    ).result()


def stream_award_tally(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each artist's count of award entries and wins as new entries arrive."""
    return jobs.award_tally(
        _read_table_stream(spark, data_dir, "awards_raw"),
        _resolve_output_dir(spark, out_dir),
    ).result()


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def _resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or scratch_folder(spark, "stream")
