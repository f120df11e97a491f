"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

# Maximum input size per micro-batch. This also bounds how many duplicates of a row a task can see in one batch.
MAX_BATCH_BYTES = 16 << 30

# State store defaults, applied only when not already set on the session.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_file_stream_reader(
    spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Build a reader that loads whole files in size-limited micro-batches, regardless of file age."""
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files at ``path`` as a streaming DataFrame."""
    # Spark can only stream a single file through a glob, so wrap the last path component in braces.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = build_file_stream_reader(spark, max_batch_bytes).schema(schema)
    return reader.parquet(f"{parent}{separator}{{{name}}}", recursiveFileLookup=True)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    table_folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``. Without an interval, process the available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    missing_conf = {
        key: value
        for key, value in STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in missing_conf.items():
            spark.conf.set(key, value)
        return (
            writer.option("checkpointLocation", f"{table_folder}_progress")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in missing_conf:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamingJob:
    """A group of streaming queries and a ``table`` callable that reads their output."""

    queries: Sequence[StreamingQuery]
    table: Callable[[], DataFrame]

    def stop(self) -> None:
        """Stop all queries, preserving their checkpoints."""
        for query in self.queries:
            query.stop()

    def result(self) -> DataFrame:
        """Wait for all queries to terminate and return the output table. If one fails, stop the others."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.table()
