"""Joins that are robust to key skew.

Neither join forces a broadcast of its input. Spark broadcasts a side when its size is under
``spark.sql.autoBroadcastJoinThreshold``; otherwise, hot keys are split across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from laurelbeat.functions.numbers import deterministic_uniform
from laurelbeat.session import shuffle_partitions

# Fraction of left rows sampled to detect hot keys. The estimate affects load balancing only, never the result.
_SKEW_SAMPLE_FRACTION = 1 / 16


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_null: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key. ``how`` is left, inner, semi or anti.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from their own shuffle.
    It silently skips this when the lookup table is aggregated on the join key or the result is grouped by it. Null-safe
    equality partitions differently from any ``groupBy``, so using it always allows the split.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not match_null:
        keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        lookup = lookup.filter(keys_not_null)
        df = df.filter(keys_not_null) if how in ("inner", "semi") else df
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: str,
    right_id: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a many-to-many join, salting hot keys. ``how`` is inner or left.

    A key's cost is the product of its two row counts, which AQE cannot infer from the input sizes. Every key that costs
    more than an average task is therefore salted on both sides: left rows are bucketed by ``left_id``, right rows by
    ``right_id``, and each pair of buckets is joined separately. Both ids should vary across the rows of a key. Salts
    are hashes of the ids, so partitioning is deterministic across task retries.
    """
    keys = list(on)
    if fits_broadcast(right):
        return left.join(right, keys, how)

    salt_counts = broadcast(_hot_key_salt_counts(left, right, keys, left_id))
    salted_left = left.join(salt_counts, keys, "left").withColumns(
        {
            "_left_strip": _hash_salt(left_id, "_left_strips"),
            "_right_strip": _explode_salts("_right_strips"),
        }
    )
    salted_right = right.join(salt_counts, keys, "left").select(
        *right.columns,
        _explode_salts("_left_strips").alias("_left_strip"),
        _hash_salt(right_id, "_right_strips").alias("_right_strip"),
        lit(True).alias("_paired"),
    )
    joined = salted_left.join(salted_right, [*keys, "_left_strip", "_right_strip"], how)
    # A key with multiple right salts always has a match, so drop the null-padded rows produced by empty buckets.
    filtered = joined.filter(
        col("_paired").isNotNull() | (_salt_count("_right_strips") == 1)
    )
    return filtered.drop(
        "_left_strip", "_right_strip", "_left_strips", "_right_strips", "_paired"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's size is known to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _hot_key_salt_counts(
    left: DataFrame, right: DataFrame, keys: list[str], left_id: str
) -> DataFrame:
    """Return the left and right salt counts for keys that may cost more than an average task.

    Each key's sample count is increased by one, since a few unsampled rows can match many right rows. This inflates
    its cost by at most a factor of 33, so there are fewer than 33 hot keys per task, regardless of input size.
    """
    left_sample = left.filter(
        deterministic_uniform(left_id, "hot keys") < _SKEW_SAMPLE_FRACTION
    )
    tagged_keys = left_sample.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    counts = tagged_keys.groupBy(*keys).agg(
        (count_if("_is_left") / _SKEW_SAMPLE_FRACTION).alias("_left"),
        count_if(~col("_is_left")).cast("double").alias("_right"),
    )
    left_count = col("_left") + 1 / _SKEW_SAMPLE_FRACTION
    right_count = col("_right")
    cost_per_task = counts.agg(
        F.sum(_join_cost(col("_left"), right_count))
        / shuffle_partitions(left.sparkSession)
    ).scalar()

    # Size each salt pair at a fraction of a task's cost, since hash partitioning distributes the pairs unevenly.
    # Equal left and right bucket sizes minimize row replication.
    num_salt_pairs = col("_cells")
    num_left_salts = least(
        num_salt_pairs,
        ceil(sqrt(num_salt_pairs * (left_count + 1) / (right_count + 1))),
    )
    num_right_salts = greatest(
        least(ceil(num_salt_pairs / num_left_salts), right_count), lit(1)
    )
    salt_counts = (
        counts.withColumn(
            "_cells", ceil(4 * _join_cost(left_count, right_count) / cost_per_task)
        )
        .filter(num_salt_pairs > 4)
        .select(
            *keys,
            num_left_salts.cast("int").alias("_left_strips"),
            num_right_salts.cast("int").alias("_right_strips"),
        )
    )
    return left.sparkSession.createDataFrame(salt_counts.toArrow())


def _join_cost(left_count: Column, right_count: Column) -> Column:
    return left_count * right_count + left_count + right_count


def _salt_count(count_col: str) -> Column:
    return coalesce(col(count_col), lit(1))


def _hash_salt(id_col: str, count_col: str) -> Column:
    return pmod(xxhash64(id_col), _salt_count(count_col)).cast("int")


def _explode_salts(count_col: str) -> Column:
    return explode(sequence(lit(0), _salt_count(count_col) - 1))
