"""Idempotent Parquet streaming sinks. Replaying a micro-batch after a failure has the same effect as running it once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from laurelbeat.operators.joins import lookup_join
from laurelbeat.operators.ranking import first_per_key
from laurelbeat.operators.reshape import count_rows, create_small_table, union_all
from laurelbeat.sources import files
from laurelbeat.sources.published import PublishedTables
from laurelbeat.streaming.running import StreamingJob, start

_BASE = "base"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the latest row for each key.

    Each batch is written as a delta, which readers merge with the base table. After ``max_pending`` batches the deltas
    are compacted into one, so read cost does not grow with the number of batches. The base is rewritten only when the
    compacted delta exceeds ``fold_share`` of the base row count.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    max_pending: int = 16
    fold_share: float = 0.2

    def upsert(self, df: DataFrame) -> None:
        """Upsert the rows of ``df``, which must have unique keys."""
        tables = PublishedTables(self.spark, self.folder)
        name = f"changes_{len(tables.names)}" if tables.names else _BASE
        tables.publish({name: tables.write_draft(name, df).schema})
        if len(tables.names) <= self.max_pending:
            return
        _, oldest, *newer = tables.names
        tables.publish(
            {oldest: tables.write_draft(oldest, self._changes(tables)).schema},
            withdrawn=newer,
        )
        row_counts = count_rows({name: tables.read(name) for name in tables.names})
        if row_counts[oldest] > self.fold_share * row_counts[_BASE]:
            tables.publish(
                {_BASE: tables.write_draft(_BASE, self.read()).schema},
                withdrawn=[oldest],
            )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        tables = PublishedTables(self.spark, self.folder)
        if not tables.names:
            return create_small_table(self.spark, [], self.schema.toDDL())
        if len(tables.names) == 1:
            return tables.read(_BASE)
        changes = self._changes(tables)
        unchanged = lookup_join(
            tables.read(_BASE),
            changes.select(*self.keys),
            self.keys,
            "anti",
            match_null=True,
        )
        return unchanged.unionByName(changes)

    def _changes(self, tables: PublishedTables) -> DataFrame:
        """Return the latest row for each key upserted since the base was written."""
        deltas = enumerate(map(tables.read, tables.names[1:]))
        versioned_df = union_all(
            df.withColumn("_change_no", lit(version)) for version, df in deltas
        )
        return first_per_key(versioned_df, self.keys, [desc("_change_no")]).drop(
            "_change_no"
        )


def upsert_stream(
    df: DataFrame, folder: str, keys: Sequence[str], interval: str | None
) -> StreamingJob:
    """Upsert the updates of a streaming aggregation grouped by ``keys`` into a table."""
    table = UpsertTable(df.sparkSession, folder, df.schema, keys)
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return StreamingJob([start(df.sparkSession, writer, folder, interval)], table.read)


def append_stream(df: DataFrame, folder: str, interval: str | None) -> StreamingJob:
    """Append a stream to a table. Readers see only the files committed to the file sink's metadata log."""
    spark = df.sparkSession
    query = start(
        spark, df.writeStream.format("parquet").option("path", folder), folder, interval
    )
    return StreamingJob([query], lambda: spark.read.schema(df.schema).parquet(folder))


def append_batches(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    folder: str,
    interval: str | None,
    has_state: bool = True,
) -> StreamingJob:
    """Apply ``transform`` to each micro-batch and write the result to its own subfolder, overwriting it on replay."""
    spark = df.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # Materialize the batch so the state store is updated even if the optimizer prunes it from the plan.
            if has_state:
                batch_df.persist().count()
            transform(batch_df).write.mode("overwrite").parquet(
                f"{folder}/batch={batch_id}"
            )
        finally:
            batch_df.unpersist()

    def read_table() -> DataFrame:
        schema = transform(create_small_table(spark, [], df.schema.toDDL())).schema
        return spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)

    files.make_folder(spark, folder)
    return StreamingJob(
        [start(spark, df.writeStream.foreachBatch(write_batch), folder, interval)],
        read_table,
    )
