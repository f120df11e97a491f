"""Tests that shards store each row exactly once, use contiguous slots and are balanced within tolerance."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, when

from laurelbeat.llm import queries
from laurelbeat.llm.sharding import TOLERANCE, assign_shards, record_size, write_shards
from tests.llm.corpora import row_multiset
from tests.support import get_final_plan, settings


def shard_sizes(table):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in table.to_pylist():
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.query(job=queries.balanced_shards)
def test_all_rows_are_stored_in_balanced_shards(rows, corpus):
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in corpus.texts
    ]
    assert row_multiset(rows, "doc_id", "size", "text_crc32") == Counter(expected)
    sizes = shard_sizes(rows)
    max_record_size = max((size for _, size, _ in expected), default=0)
    mean = sizes.total() / queries.NUM_SHARDS
    assert set(sizes) <= set(range(queries.NUM_SHARDS))
    assert all(
        abs(sizes[shard] - mean) <= max(TOLERANCE * mean, max_record_size)
        for shard in range(queries.NUM_SHARDS)
    )


def test_skewed_groups_are_balanced_within_tolerance_in_one_shuffle(spark):
    text = when(col("id") % 3 == 0, "the same").otherwise(
        floor(col("id") / 3).cast("string")
    )
    docs_df = spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))
    sharded_df = assign_shards(docs_df, 7, tolerance=0.002)
    sizes = shard_sizes(sharded_df.withColumn("size", record_size()).toArrow())
    assert all(
        sizes[shard] == pytest.approx(sizes.total() / 7, rel=0.002)
        for shard in range(7)
    )
    shard_count_by_text = Counter(
        text for text, _ in row_multiset(sharded_df, "text", "shard")
    )
    assert [text for text, count in shard_count_by_text.items() if count > 1] == [
        "the same"
    ]
    assert get_final_plan(sharded_df).count("Exchange") == 1
    with settings(spark, {"spark.sql.shuffle.partitions": 30}):
        assert row_multiset(
            assign_shards(docs_df.repartition(3), 7, tolerance=0.002)
        ) == row_multiset(sharded_df)


def test_write_shards_preserves_other_columns(spark, odd, tmp_path):
    docs_df = queries.read_documents(spark, odd.folder)
    stored_df = write_shards(docs_df, str(tmp_path / "shards"), 3, group_by="source")
    passthrough_columns = [
        name for name in docs_df.columns if name not in ("shard", "slot")
    ]
    assert row_multiset(stored_df, *passthrough_columns) == row_multiset(
        docs_df, *passthrough_columns
    )
