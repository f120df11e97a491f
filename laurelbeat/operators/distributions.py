"""Exact quantiles, box plots, histograms and densities.

All are computed from value counts, which are partially aggregated before the shuffle. Spark's exact ``percentile``
would collect every distinct value of a group in one task. For pre-aggregated input, ``times`` names the column
holding each row's frequency.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from laurelbeat.functions.numbers import finite, overflow_safe_mean, total
from laurelbeat.operators.joins import lookup_join
from laurelbeat.operators.numbering import running_total
from laurelbeat.operators.reshape import create_small_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Box plot whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_FACTOR = 1.5


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and interpolated quartiles of each column's finite values."""
    value, count = col("value"), col("count")
    unpivoted = posexplode(
        array(*(col(name).cast("double") for name in columns))
    ).alias("column_no", "value")
    ranked = _ranked_values(
        df.select(unpivoted).withColumn("value", finite(value)), "column_no", "value"
    )
    # Scale deviations by a power of two near the column's largest magnitude so that squaring cannot overflow.
    scale = F.pow(2.0, zeroifnull(floor(log2(F.max(F.abs(value))))) - 1).alias("unit")
    means = ranked.groupBy("column_no").agg(
        overflow_safe_mean(value, count).alias("mean"), scale
    )
    with_means = lookup_join(ranked, means, "column_no", "inner")
    sum_squares = F.sum(count * (value / col("unit") - col("mean") / col("unit")) ** 2)
    stats = with_means.groupBy("column_no").agg(
        F.sum(count).alias("value_count"),
        F.max("mean").alias("mean"),
        (sqrt(try_divide(sum_squares, F.sum(count) - 1)) * F.max("unit")).alias("std"),
        F.min(value).alias("min_value"),
        *_quartiles(),
        F.max(value).alias("max_value"),
    )
    column_names = create_small_table(
        df.sparkSession, enumerate(columns), "column_no int, column_name string"
    )
    return (
        column_names.join(stats, "column_no", "left")
        .drop("column_no")
        .fillna({"value_count": 0})
    )


def box_summary(
    df: DataFrame, group_col: str, value_col: str, times: str | None = None
) -> DataFrame:
    """Return the quartiles, whisker endpoints and outlier count for each group."""
    ranked = _ranked_values(df, group_col, value_col, times)
    quartiles = ranked.groupBy(group_col).agg(
        F.max("whole").alias("value_count"), *_quartiles()
    )
    max_whisker_length = WHISKER_IQR_FACTOR * (col("q3") - col("q1"))
    value = col("value")
    is_inlier = value.between(
        col("q1") - max_whisker_length, col("q3") + max_whisker_length
    )
    return (
        lookup_join(
            _value_counts(df, group_col, value_col, times),
            quartiles,
            group_col,
            "inner",
            match_null=True,
        )
        .groupBy(*quartiles.columns)
        .agg(
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            total(when(~is_inlier, col("count"))).alias("outliers"),
        )
    )


def histogram(
    df: DataFrame, value_col: str, bins: int, times: str | None = None
) -> DataFrame:
    """Count an integer column in equal-width bins over its range. The last bin is closed; empty bins are kept.

    Bins are assigned with integer arithmetic, so a value on an edge always falls in the bin that starts there. A
    constant column gets a range of width 1 around its value.
    """
    non_null = df.filter(col(value_col).isNotNull())
    counts = non_null.groupBy(col(value_col).cast("bigint").alias("value")).agg(
        _count(times)
    )
    extent = counts.agg(
        struct(F.min("value").alias("low"), F.max("value").alias("high"))
    ).scalar()
    low = col("extent.low")
    high = col("extent.high")
    scaled = call_function("div", (col("value") - low) * bins, high - low)
    assigned_bin = (
        when(low == high, bins // 2).otherwise(least(scaled, lit(bins - 1))) + 1
    )
    bin_counts = (
        counts.withColumn("extent", extent)
        .groupBy("extent", assigned_bin.alias("bin"))
        .agg(F.sum("count").alias("n"))
    )

    start = when(low == high, low - 0.5).otherwise(low)
    width = greatest(high - low, lit(1))
    bin_no = col("bin")
    return (
        bin_counts.groupBy("extent")
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("counts"))
        .select("*", explode(sequence(lit(1), lit(bins))).alias("bin"))
        .select(
            bin_no,
            (start + (bin_no - 1) * width / bins).alias("lower_edge"),
            (start + bin_no * width / bins).alias("upper_edge"),
            coalesce(try_element_at("counts", bin_no.cast("bigint")), lit(0)).alias(
                "row_count"
            ),
        )
    )


def kernel_density(
    df: DataFrame, group_col: str, value_col: str, grid: range, bandwidth: float
) -> DataFrame:
    """Estimate a column's ``density`` per group at every point of ``grid``, using a Gaussian kernel."""
    points = explode(sequence(lit(grid[0]), lit(grid[-1]), lit(grid.step))).alias(
        value_col
    )
    offset = (col(value_col) - col("value").cast("double")) / bandwidth
    kernel = exp(-offset * offset / 2) / (bandwidth * math.sqrt(2 * math.pi))
    return (
        _value_counts(df, group_col, value_col)
        .select("*", points)
        .groupBy(group_col, value_col)
        .agg((F.sum(kernel * col("count")) / F.sum("count")).alias("density"))
    )


def _count(times: str | None) -> Column:
    return (F.sum(times) if times else F.count("*")).alias("count")


def _value_counts(
    df: DataFrame, group_col: str, value_col: str, times: str | None = None
) -> DataFrame:
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(group_col, col(value_col).alias("value"))
        .agg(_count(times))
    )


def _ranked_values(
    df: DataFrame, group_col: str, value_col: str, times: str | None = None
) -> DataFrame:
    return running_total(
        _value_counts(df, group_col, value_col, times), group_col, "value", "count"
    )


def _quartiles() -> list[Column]:
    """Build quartile aggregates over ranked values, interpolating linearly at position ``p * (n - 1)``."""

    def value_at(rank: str) -> str:
        return (
            f"max(double(value)) FILTER (WHERE {rank} - before BETWEEN 0 AND count - 1)"
        )

    def quantile(p: float) -> Column:
        position = f"double(whole - 1) * {p}"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        return expr(f"{lower} + max({position} % 1) * ({upper} - {lower})")

    return [quantile(p).alias(name) for name, p in QUARTILES.items()]
