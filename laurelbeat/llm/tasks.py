"""Utilities for running NumPy code inside Spark tasks on chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Built = TypeVar("Built")
Columns = Mapping[str, np.ndarray | pa.Array | list]

# Maximum input bytes a task processes at once. A single row over the limit becomes its own chunk.
CHUNK_BYTES = 3 << 20


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    passthrough_cols: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk and return ``passthrough_cols`` followed by the computed columns in ``schema``.

    If there are no passthrough columns, ``func`` may return any number of rows.
    """
    passthrough_fields = [df.schema[name] for name in passthrough_cols]
    result_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            columns = [
                *(chunk[name] for name in passthrough_cols),
                *to_record_batch(func(chunk), result_schema).columns,
            ]
            yield pa.record_batch(
                columns, names=[*passthrough_cols, *result_schema.names]
            )

    return df.mapInArrow(
        process_batches, StructType([*passthrough_fields, *StructType.fromDDL(schema)])
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of the batches in order. Only a single-row slice may exceed ``chunk_bytes``."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > chunk_bytes:
            yield from iter_chunks(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], chunk_bytes
            )
        elif len(batch):
            yield batch


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Requires the session, so call on the driver and pass the result to tasks."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns named in ``schema``, cast to its types."""
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


class WorkerSingleton(Generic[Built]):
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: Any
    ):
        self._build = factory
        self._state = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        """Return this worker's instance, building it on first use."""
        state = self._state.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]
