"""Schema inference for source CSV files: column names from their headers, and types from all their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, posexplode, when
from pyspark.sql.types import DataType, StructType

from laurelbeat.functions.parsing import parse_field, value_kind
from laurelbeat.sources.csv_files import HeaderCsvReader, column_names

VALUE_TYPES = ("missing", "integer", "decimal", "boolean", "text")


def infer_column_types(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """For each field position, count the valid records' values by type and infer the narrowest type that fits all."""
    values = records.filter(col("refused_record").isNull()).select(
        posexplode(array(*fields))
    )
    all_positions = records.sparkSession.range(len(fields), numPartitions=1).select(
        col("id").alias("pos")
    )
    value_types = values.select("pos", value_kind(col("col")).alias("kind"))
    counts = (
        value_types.unionByName(all_positions, allowMissingColumns=True)
        .groupBy((col("pos") + 1).cast("int").alias("position"))
        .agg(
            *(
                count_if(col("kind") == value_type).alias(f"{value_type}_values")
                for value_type in VALUE_TYPES
            )
        )
    )
    has_int, has_decimal, has_bool, has_text = (
        col(f"{value_type}_values") > 0 for value_type in VALUE_TYPES[1:]
    )
    inferred_type = (
        when(has_text | (has_bool & (has_int | has_decimal)), "string")
        .when(has_decimal, "double")
        .when(has_int, "bigint")
        .when(has_bool, "boolean")
        .otherwise("string")
    )
    return counts.select(
        "position", inferred_type.alias("inferred_type"), *counts.columns[1:]
    )


def read_csv_with_inferred_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of CSV files with headers into a typed DataFrame, dropping records with too many fields.

    Each file is parsed using its own header. The result has the union of all columns, null where a file lacks one.
    """
    reader = HeaderCsvReader(spark, input_dir)
    if not reader.fields:
        return spark.createDataFrame([], StructType())
    column_mapping = column_names(reader.fields)
    records = reader.records(column_mapping).filter(col("refused_record").isNull())
    names = list(column_mapping.values())
    types = (
        DataType.fromDDL(row.inferred_type)
        for row in sorted(infer_column_types(records, names).collect())
    )
    return records.select(
        *(
            parse_field(col(name), data_type).alias(name)
            for name, data_type in zip(names, types)
        )
    )
