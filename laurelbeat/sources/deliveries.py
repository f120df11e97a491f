"""Restore source CSV files from a delivery that was archived as a table of records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    call_function,
    col,
    count,
    greatest,
    lit,
    lpad,
    struct,
    when,
)

from laurelbeat.operators.joins import lookup_join
from laurelbeat.session import shuffle_partitions
from laurelbeat.sources.csv_files import RECORDS_PER_FILE, is_non_blank
from laurelbeat.sources.scratch import materialize, scratch_folder

# Part files smaller than this would cost more to open than to read.
MIN_PART_RECORDS = 10_000


def restore_source_files(
    records_df: DataFrame,
    folder: str | None = None,
    records_per_part: int | None = None,
    by_header: bool = False,
) -> str:
    """Write (``line_id``, ``file_name``, ``line``) rows as CSV files to a new directory and return its path.

    Output is partitioned as ``file_name=<name>``, from which the CSV readers recover the file name. Files with more
    than ``records_per_part`` records (by default, based on the records per shuffle partition) are split into parts
    that repeat the header, so they can be written and read in parallel. The header is the first record, or the first
    non-blank record if ``by_header`` is set.
    """
    spark = records_df.sparkSession
    folder = folder or scratch_folder(spark, "delivery")
    counts_df = records_df.groupBy("file_name").count()
    total_count, max_count = (
        counts_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    records_per_part = records_per_part or min(
        max(total_count // shuffle_partitions(spark), MIN_PART_RECORDS),
        RECORDS_PER_FILE,
    )
    needs_split = max_count > records_per_part
    parts_df = (
        _split_into_parts(records_df, records_per_part, by_header)
        if needs_split
        else records_df.withColumn("part", lit(0))
    )
    (
        parts_df.withColumn("part", lpad(col("part").cast("string"), 19, "0"))
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_id")
        .drop("line_id")
        .write.partitionBy("file_name", "part")
        .option("maxRecordsPerFile", 0)
        .text(folder, lineSep="\n")
    )
    return folder


def _split_into_parts(
    records_df: DataFrame, records_per_part: int, by_header: bool
) -> DataFrame:
    """Assign a ``part`` to each range of ``records_per_part`` line IDs and repeat the header in subsequent parts."""
    is_header_candidate = (
        is_non_blank(btrim("line", lit("\ufeff\r"))) if by_header else lit(True)
    )
    large_files_df = (
        records_df.groupBy("file_name")
        .agg(
            F.min(when(is_header_candidate, struct("line_id", "line"))).alias("header"),
            count("*").alias("records"),
        )
        .filter(col("records") > records_per_part)
    )

    def get_bucket(line_id_col: str) -> Column:
        return call_function("div", col(line_id_col), lit(records_per_part))

    part_index = greatest(get_bucket("line_id") - get_bucket("header.line_id"), lit(0))
    parts_df = lookup_join(
        records_df, materialize(large_files_df, "large-files"), "file_name"
    ).withColumn("part", part_index)
    part_headers_df = (
        parts_df.filter(part_index > 0)
        .select("file_name", "part", "header.*")
        .distinct()
    )
    return parts_df.select(*part_headers_df.columns).unionByName(part_headers_df)
