"""Top-N rows per key, deduplication and value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in ``rank_col``. Null keys form one group.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the limit before the
    shuffle. Each task then shuffles at most ``limit`` rows per key, regardless of skew.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the first row per key. Unlike ``dropDuplicates``, this doesn't depend on physical row order."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def value_counts(df: DataFrame, column: str, keep_null: bool = False) -> DataFrame:
    """Return each distinct value of a column with its ``row_count``."""
    filtered_df = df if keep_null else df.filter(col(column).isNotNull())
    return filtered_df.groupBy(column).agg(count("*").alias("row_count"))


def most_frequent(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent non-null values of a column, breaking ties by value."""
    return value_counts(df, column).orderBy(desc("row_count"), column).limit(limit)
