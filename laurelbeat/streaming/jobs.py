"""Streaming jobs that reuse the batch job's parsing and cleaning rules.

Each job writes its table to ``out_dir``. With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped;
otherwise it processes all available data and exits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from laurelbeat.functions.numbers import MICROS_PER_DAY, rounded_mean, utc_day_number
from laurelbeat.plans.etl import cleaning, ingest
from laurelbeat.plans.etl.merging import merge_tracks_awards
from laurelbeat.schemas import TRACK_FILE_FIELDS, UNKNOWN_GENRE
from laurelbeat.sources.csv_files import records_of_lines
from laurelbeat.sources.csv_lines import read_lines
from laurelbeat.sources.scratch import materialize
from laurelbeat.streaming.repeats import deduplicate_stream
from laurelbeat.streaming.running import (
    MAX_BATCH_BYTES,
    StreamingJob,
    build_file_stream_reader,
)
from laurelbeat.streaming.sinks import append_batches, append_stream, upsert_stream


def ingest_track_files(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    interval: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingJob:
    """Ingest each track file that arrives in ``input_dir`` exactly once, quarantining records with extra fields."""

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return ingest.typed_track_records(
            records_of_lines(batch_df, TRACK_FILE_FIELDS)
        ).drop("file_order")

    lines_df = read_lines(build_file_stream_reader(spark, max_batch_bytes), input_dir)
    landing_job = append_batches(
        lines_df,
        parse_batch,
        f"{out_dir}/{ingest.TRACK_LANDING}",
        interval,
        has_state=False,
    )
    return StreamingJob(
        landing_job.queries, lambda: ingest.accepted(landing_job.table())
    )


def clean_tracks(
    updates_df: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingJob:
    """Upsert one cleaned row per track, keeping the lowest ``update_id`` even if it arrives out of order."""
    columns = updates_df.drop("received_at", "observed_at").columns
    first_updates_df = updates_df.groupBy("track_id").agg(
        min_by(struct(*columns), "update_id").alias("first")
    )
    tracks_df = cleaning.fill_listings(first_updates_df.select("first.*"))
    return upsert_stream(tracks_df, f"{out_dir}/tracks_clean", ["track_id"], interval)


def merge_awards(
    updates_df: DataFrame,
    raw_awards_df: DataFrame,
    out_dir: str,
    interval: str | None = None,
) -> StreamingJob:
    """Join deduplicated updates to their lead artist's awards, snapshotted at job start, and append the result."""
    awards_df = materialize(cleaning.clean_awards(raw_awards_df), "awards")
    keyed_df = updates_df.select(
        "update_id",
        "track_id",
        cleaning.lead_artist_key().alias("artist_key"),
        "popularity",
    )
    return append_batches(
        deduplicate_stream(keyed_df, "update_id"),
        lambda batch_df: merge_tracks_awards(
            batch_df, awards_df, track_row="update_id"
        ),
        f"{out_dir}/merged_updates",
        interval,
    )


def latest_popularity(
    updates_df: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingJob:
    """Upsert each track's latest popularity by event time, and its peak. Out-of-order events can only raise the peak."""
    latest_df = (
        updates_df.filter("track_id IS NOT NULL AND popularity IS NOT NULL")
        .groupBy("track_id")
        .agg(
            F.max(struct("observed_at", "update_id", "popularity")).alias("latest"),
            F.max("popularity").alias("peak_popularity"),
        )
        .select(
            "track_id",
            "latest.popularity",
            "latest.observed_at",
            "latest.update_id",
            "peak_popularity",
        )
    )
    return upsert_stream(
        latest_df, f"{out_dir}/latest_popularity", ["track_id"], interval
    )


def daily_genre_popularity(
    updates_df: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingJob:
    """Upsert the mean popularity per UTC day and genre, routing updates over a day late to the ``set_aside`` table.

    Lateness is ``received_at`` minus ``observed_at``. A watermark would make it depend on arrival order.
    """
    delay_micros = unix_micros("received_at") - unix_micros("observed_at")
    is_on_time = coalesce(delay_micros <= MICROS_PER_DAY, lit(False))
    observed_day = date_from_unix_date(utc_day_number("observed_at")).alias(
        "observed_day"
    )
    group_keys = ["observed_day", "track_genre"]
    on_time_df = updates_df.filter(is_on_time).select(
        "update_id", observed_day, "track_genre", "popularity"
    )
    daily_df = (
        deduplicate_stream(on_time_df, "update_id")
        .fillna({"track_genre": UNKNOWN_GENRE})
        .groupBy(*group_keys)
        .agg(
            count("*").alias("updates"),
            rounded_mean("popularity", 2).alias("avg_popularity"),
        )
    )
    aggregation_job = upsert_stream(
        daily_df, f"{out_dir}/daily_genre_popularity", group_keys, interval
    )
    late_updates_job = append_stream(
        deduplicate_stream(updates_df.filter(~is_on_time), "update_id"),
        f"{out_dir}/set_aside",
        interval,
    )
    return StreamingJob(
        [*aggregation_job.queries, *late_updates_job.queries], aggregation_job.table
    )


def award_tally(
    raw_awards_df: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingJob:
    """Upsert each artist's distinct award entry count, win count, and first and last award years.

    Entries can be large, so the deduplication state stores only their SHA-256 digests.
    """
    entries_df = cleaning.fill_award_defaults(
        cleaning.award_entries(raw_awards_df).withColumn(
            "digest", cleaning.award_entry_hash()
        )
    )
    known_year = when(col("year") > 0, col("year"))
    artist_stats_df = (
        deduplicate_stream(
            entries_df.select("digest", "artist_key", "year", "winner"), "digest"
        )
        .groupBy("artist_key")
        .agg(
            count("*").alias("award_entries"),
            count_if("winner").alias("wins"),
            F.min(known_year).alias("first_year"),
            F.max(known_year).alias("last_year"),
        )
    )
    return upsert_stream(
        artist_stats_df, f"{out_dir}/award_tally", ["artist_key"], interval
    )
