"""Tests for joins and ranking on skewed data, where one hot key accounts for a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from laurelbeat.operators.joins import fan_out_join, lookup_join
from laurelbeat.operators.ranking import first_per_key
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_final_plan,
    settings,
    to_sorted_tuples,
)

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


def create_skewed_df(
    spark, num_rows: int, value_col: str, hot_key: int | None = 0, keys: int = 500
):
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % keys)
    return spark.range(num_rows, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias(value_col)
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, how):
    skewed_df = create_skewed_df(spark, 300, "row", hot_key=None)
    lookup_df = spark.sql(
        "VALUES (1L, 'a'), (2L, 'b'), (2L, 'c'), (NULL, 'd') AS t(key, value)"
    )
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_splits_skewed_partition_when_joining_an_aggregate(spark, hot_key):
    skewed_df = create_skewed_df(spark, 60_000, "row", hot_key, keys=5000)
    counts_df = skewed_df.groupBy("key").count()
    with settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" not in get_final_plan(
            skewed_df.join(counts_df, "key", "left")
        )
        assert "skew=true" in get_final_plan(lookup_join(skewed_df, counts_df, "key"))


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "left_hot, right_hot", [(0, 0), (0, 777), (777, 0), (None, None), (777, 4)]
)
def test_fan_out_join_matches_standard_join(spark, how, left_hot, right_hot):
    left_df = create_skewed_df(spark, 600, "left_row", left_hot)
    right_df = create_skewed_df(spark, 150, "right_row", right_hot)
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            fan_out_join(left_df, right_df, ["key"], "left_row", "right_row", how),
            left_df.join(right_df, "key", how),
        )


def test_fan_out_join_distributes_hot_key_output_across_partitions(spark):
    left_df = create_skewed_df(spark, 3000, "left_row")
    right_df = create_skewed_df(spark, 900, "right_row")
    with settings(spark, LARGE_DATA_CONF):
        joined_df = fan_out_join(
            left_df, right_df, ["key"], "left_row", "right_row", "left"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_first_per_key_applies_partial_group_limit_before_shuffle(spark):
    skewed_df = create_skewed_df(spark, 3000, "row", hot_key=None)
    deduplicated_df = first_per_key(skewed_df, ["key"], ["row"])
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        skewed_df.groupBy("key").min("row")
    )
    assert "Partial" in get_final_plan(deduplicated_df).split("Exchange")[1]
