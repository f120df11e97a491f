"""Aggregates over pairs of co-occurring values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode, sequence, sort_array

from laurelbeat.session import shuffle_partitions

# Maximum number of a set's members that one task pairs with the rest of the set.
_BLOCK = 32


def pair_totals(
    df: DataFrame, array_col: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return one row per pair ``a`` < ``b`` that co-occurs in ``array_col``, an array of distinct values.

    ``aggregates`` maps output names to additive aggregates over the rows that contain the pair. Rows with the same set
    are pre-aggregated, so even a set that makes up a third of the table is expanded only once. Large sets are not
    truncated; their pairs are generated in blocks across tasks.
    """
    size = F.size("members")
    blocks = (
        df.withColumn("members", sort_array(array_col))
        .filter(size > 1)
        .groupBy("members")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumn("start", explode(sequence(lit(1), size - 1, lit(_BLOCK))))
        .repartition(shuffle_partitions(df.sparkSession), "members", "start")
    )
    exploded_df = blocks.select(
        "*", posexplode(F.slice("members", col("start"), _BLOCK)).alias("offset", "a")
    )
    pairs = exploded_df.withColumn(
        "b", explode(F.slice("members", col("start") + col("offset") + 1, size))
    )
    return pairs.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in aggregates)
    )
