"""Split documents into shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

Documents are sorted by a 32-digit hexadecimal key. Each round computes an exact histogram of bytes between candidate
boundaries across all partitions, then refines only the buckets where a splitter is still too far from its target.
The rounds scan a narrow table of keys and sizes; the full documents are shuffled only once, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    col,
    concat,
    floor,
    get,
    left,
    length,
    lit,
    lpad,
    octet_length,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from laurelbeat.llm.arrays import lengths_to_offsets, row_indices_at
from laurelbeat.llm.documents import let, store
from laurelbeat.session import shuffle_partitions
from laurelbeat.sources.scratch import release

# Per-document overhead in bytes, added to the UTF-8 size of the text.
RECORD_OVERHEAD = 16

TOLERANCE = 0.01

# Approximate number of candidate boundaries per round. Each unresolved splitter gets at least 16.
PROBES_PER_ROUND = 1 << 14

# Number of key ranges per shuffle task, and each range's allowed deviation as a fraction of its target size.
_RANGES_PER_TASK = 4
_RANGE_TOLERANCE = 0.5

_KEY_DIGITS = 32
_MAX_KEY_SENTINEL = "G"


class _PrefixBucket(NamedTuple):
    """Histogram bucket with the byte size and row count of the documents whose keys start with ``prefix``."""

    prefix: str
    size: int
    rows: int


def record_size() -> Column:
    """Return a document's size in bytes, including overhead. Null text counts as zero bytes."""
    return zeroifnull(octet_length("text")).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = TOLERANCE,
    group_by: str = "text",
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous ``slot`` within it, replacing any existing columns with those names.

    Every shard is within ``tolerance`` of the mean size unless individual documents are too large. In that case each
    splitter falls on the nearest document boundary (the earlier one on a tie) and shards may be empty. Rows are sorted
    by the hash of ``group_by``, then by the hash of id and text, so the order is pseudorandom and independent of input
    partitioning. A group is split across shards only when needed to meet the tolerance. Rows with the same id, text
    and group, including nulls, get consecutive slots in the same shard.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    hashes = [
        xxhash64(group_by).alias("major"),
        xxhash64("doc_id", "text").alias("minor"),
    ]
    keys = store(docs.select(*hashes, record_size().alias("size")), "keys")

    # A shard may be far too large for one task, so split it into ranges, which can use a looser tolerance.
    ranges_per_shard = -(
        -_RANGES_PER_TASK * shuffle_partitions(docs.sparkSession) // num_shards
    )
    tolerances = [tolerance / num_shards / 2] + [
        _RANGE_TOLERANCE / (num_shards * ranges_per_shard) / 2
    ] * (ranges_per_shard - 1)
    splitters, row_offsets = _find_splitters(keys, np.tile(tolerances, num_shards))
    release(keys)

    first_slots = row_offsets - np.repeat(
        row_offsets[::ranges_per_shard], ranges_per_shard
    )
    keyed_docs = docs.select(
        struct("*").alias("document"), _to_hex(*hashes).alias("key")
    )
    docs_with_range = keyed_docs.withColumn(
        "range", _bisect_right(splitters, col("key")) - 1
    )
    row_number = F.row_number().over(Window.partitionBy("range").orderBy("key"))
    return docs_with_range.select(
        *(
            col("document")[name].alias(name)
            for name in docs.columns
            if name.lower() not in ("shard", "slot")
        ),
        floor(col("range") / ranges_per_shard).cast("int").alias("shard"),
        (
            _string_array_literal(first_slots).cast("array<bigint>")[col("range")]
            + row_number
            - 1
        ).alias("slot"),
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    tolerance: float = TOLERANCE,
    group_by: str = "text",
) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new Parquet directory, partitioned by shard, and read it back.

    Rows within each file are sorted by slot.
    """
    sharded_docs = assign_shards(docs, num_shards, tolerance, group_by)
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def _find_splitters(
    keys: DataFrame, tolerances: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Return the lower bounds and row offsets of ``len(tolerances)`` key ranges of roughly equal byte size.

    ``tolerances`` gives each bound's allowed deviation from its target, as a fraction of the total bytes.
    """
    buckets, pending_prefixes = [], [""]
    while pending_prefixes:
        buckets = sorted(buckets + _prefix_histogram(keys, pending_prefixes))
        if not buckets:
            return [""] * len(tolerances), np.zeros(len(tolerances), np.int64)
        offsets = lengths_to_offsets([bucket.size for bucket in buckets])
        targets = offsets[-1] * (np.arange(len(tolerances)) / len(tolerances))
        bucket_indices = row_indices_at(offsets, targets)
        nearest = bucket_indices + (
            offsets[bucket_indices + 1] - targets < targets - offsets[bucket_indices]
        )
        out_of_tolerance = bucket_indices[
            np.abs(offsets[nearest] - targets) > tolerances * offsets[-1]
        ]
        to_split = {
            i for i in out_of_tolerance.tolist() if len(buckets[i].prefix) < _KEY_DIGITS
        }
        pending_prefixes = [buckets[i].prefix for i in sorted(to_split)]
        buckets = [bucket for i, bucket in enumerate(buckets) if i not in to_split]

    bounds = [*(bucket.prefix for bucket in buckets), _MAX_KEY_SENTINEL]
    return [bounds[i] for i in nearest], lengths_to_offsets(
        [bucket.rows for bucket in buckets]
    )[nearest]


def _prefix_histogram(keys: DataFrame, prefixes: Sequence[str]) -> list[_PrefixBucket]:
    """Split the buckets with the given sorted prefixes on the next digits of their keys.

    Each new bucket uses the longest common prefix of its keys, so skipping a large group's prefix takes one round.
    """
    num_digits = max(((PROBES_PER_ROUND // len(prefixes)).bit_length() - 1) // 4, 1)
    key, prefix = col("key"), col("prefix")
    hex_keys = keys.withColumn("key", _to_hex(col("major"), col("minor")))
    hex_keys = hex_keys.withColumn(
        "prefix", get(_string_array_literal(prefixes), _bisect_right(prefixes, key) - 1)
    )
    histogram = (
        hex_keys.filter(key.startswith(prefix))
        .groupBy(left(key, length(prefix) + num_digits))
        .agg(
            _to_hex(bit_and("major"), bit_and("minor")),
            _to_hex(bit_or("major"), bit_or("minor")),
            F.sum("size"),
            F.count("*"),
        )
    )
    return [
        _PrefixBucket(commonprefix([and_hex, or_hex]), size, rows)
        for _, and_hex, or_hex, size, rows in histogram.collect()
    ]


def _to_hex(*columns: Column) -> Column:
    return concat(*(lpad(F.hex(column), 16, "0") for column in columns))


def _string_array_literal(values: Sequence) -> Column:
    """Build a constant string array that, unlike one literal per value, stays cheap for many thousands of values."""
    return split(lit(" ".join(map(str, values))), " ")


def _bisect_right(bounds: Sequence[str], key: Column) -> Column:
    """Count the sorted bounds that are less than or equal to ``key`` using binary search."""
    bounds_array = _string_array_literal(bounds)
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return when(
                get(bounds_array, count + step - 1) <= target, count + step
            ).otherwise(count)

        return aggregate(steps, lit(0), advance)

    return let(key, binary_search)
