"""Deduplication for streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, however late duplicates arrive. Rows with the same key must be identical.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the single task that holds the key's state. Each Arrow
    batch is therefore deduplicated first, so a hot key does not overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])
