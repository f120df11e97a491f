"""Helpers to create, combine, count and unpivot DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def concat_columns(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    subqueries = {
        f"_row_{i}": df.select(struct("*")).scalar() for i, df in enumerate(other_dfs)
    }
    return first_df.withColumns(subqueries).select(
        *first_df.columns, *(f"{name}.*" for name in subqueries)
    )


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single job."""
    names_df = union_all(
        df.select(lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(names_df.groupBy("name").count().collect())


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver. Uses Arrow, so no Python workers are needed."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def to_long_form(
    df: DataFrame, keys: Sequence[str], variable_col: str = "metric"
) -> DataFrame:
    """Unpivot all columns except ``keys`` into rows holding the column name and its ``value`` as a double."""
    measures = [column for column in df.columns if column not in keys]
    cast_df = df.select(*keys, *(col(column).cast("double") for column in measures))
    return cast_df.unpivot(list(keys), measures, variable_col, "value")
