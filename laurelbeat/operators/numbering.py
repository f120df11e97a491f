"""Consecutive row numbers and running totals in a global order, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
)
from pyspark.sql.types import IntegerType

from laurelbeat.operators.joins import lookup_join
from laurelbeat.sources.scratch import materialize

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    takes: str | None = None,
) -> DataFrame:
    """Prepend ``output_col``, which numbers the rows consecutively from ``start`` in ``order_by`` order.

    Rows are range-partitioned and sorted; a row's number is its index in its partition plus the sizes of all earlier
    partitions. Spark resamples the range bounds on every action, so the sorted rows are materialized before they are
    counted. The numbering is deterministic if ``order_by`` has no ties.

    If ``takes`` names a column, each row reserves that many consecutive numbers (at least one) and gets the first.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The extra exploded rows only advance the id counter within the task; they are never shuffled or materialized.
    exploded_df = sorted_df.withColumn(
        "_taken", explode(sequence(lit(1), takes)) if takes else lit(1)
    )
    indexed_df = exploded_df.withColumn("_place", monotonically_increasing_id()).filter(
        col("_taken") == 1
    )
    indexed_df = materialize(indexed_df.drop("_taken"), "sorted")
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    partition_sizes = dict(
        indexed_df.groupBy(partition_id).agg(F.sum(takes or lit(1))).collect()
    )

    offsets = [start]
    for i in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(i, 0))
    partition_offset = from_json(lit(str(offsets)), "array<bigint>")[partition_id]
    row_number = partition_offset + col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed_df.select(row_number.alias(output_col), *df.columns)


def running_total(
    df: DataFrame, group_col: str, order_col: str, amount_col: str
) -> DataFrame:
    """Add ``before``, the sum of ``amount_col`` over the group's preceding rows, and ``whole``, the group total.

    ``order_col`` must be unique within a group. A large group spans many ranges; windows run within each range, and
    over one subtotal per group and range. For a 32-bit integer, the upper 16 bits define the range, which avoids
    sampling and limits both windows to 65,536 rows.
    """
    if isinstance(df.schema[order_col].dataType, IntegerType):
        ranged_df = df.withColumn("_range", shiftright(order_col, 16))
    else:
        partitioned_df = df.repartitionByRange(group_col, order_col)
        ranged_df = materialize(
            partitioned_df.withColumn("_range", spark_partition_id()), "sorted"
        )

    def sum_preceding(keys: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(amount_col).over(window) - col(amount_col)

    offsets = (
        ranged_df.groupBy(group_col, "_range")
        .agg(F.sum(amount_col).alias(amount_col))
        .select(
            group_col,
            "_range",
            sum_preceding([group_col], "_range").alias("_offset"),
            F.sum(amount_col).over(Window.partitionBy(group_col)).alias("whole"),
        )
    )
    local_sums = ranged_df.withColumn(
        "_within", sum_preceding([group_col, "_range"], order_col)
    )
    return lookup_join(
        local_sums, offsets, [group_col, "_range"], "inner", match_null=True
    ).select(*df.columns, (col("_offset") + col("_within")).alias("before"), "whole")
