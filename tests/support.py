"""Helpers for comparing tables and for building small data folders."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from laurelbeat.sources.tables import TABLE_SCHEMAS

# Disable automatic broadcast joins and shuffle partition coalescing so small tables are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_sample_folder(scale_factor: str) -> str:
    """Return the sample data folder for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the named input table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def create_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the named input table's schema."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``folder`` and return the result."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_arrow_table(table: DataFrame | pa.Table) -> pa.Table:
    """Collect a DataFrame as an Arrow table. Arrow tables are returned unchanged."""
    return table.toArrow() if isinstance(table, DataFrame) else table


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as sorted tuples, with timestamps as epoch microseconds."""
    table = to_arrow_table(table)
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns)),
        key=lambda row: tuple(map(_sort_key, row)),
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order. Floats are compared with a small tolerance."""
    assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from storage."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records its Spark jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    # Long-running sessions evict skipped stages from the status store. They read no rows, so can be ignored.
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def _sort_key(value: object) -> tuple:
    if value is None or value != value:
        return (0, value is None)
    return (1, float(f"{value:.9g}") if isinstance(value, float) else value)


def _values_equal(value: object, expected: object) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return (
            math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-13)
            or math.isnan(value)
            and math.isnan(expected)
        )
    return type(value) is type(expected) and value == expected
