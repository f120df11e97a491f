"""Scratch space on shared storage, for intermediate tables that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from laurelbeat.session import map_concurrently
from laurelbeat.sources import files

_application_folders: dict[str, files.TemporaryFolder] = {}
_table_names: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def _application_folder(spark: SparkSession) -> files.TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders.setdefault(
            app_id, files.TemporaryFolder(spark, _shared_folder(spark), "laurelbeat")
        )
    return _application_folders[app_id]


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``. What is written there lasts until the application ends."""
    return f"{_application_folder(spark).path}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(
    df: DataFrame, prefix: str = "table", compact: bool = False
) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage like a checkpoint. Parquet also enables column pruning downstream and gives the
    optimizer accurate size statistics. Dictionary encoding is disabled because it costs more than it saves over so
    few reads. ``compact`` uses zstd compression, trading slower writes for smaller files.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, prefix)
    df.write.option("parquet.enable.dictionary", False).parquet(
        path, compression="zstd" if compact else None
    )
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _table_names[materialized_df] = path.rpartition("/")[2]
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`; they must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if name := _table_names.pop(df, None):
            _application_folder(df.sparkSession).discard(name)


def materialize_concurrently(**tables: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent tables concurrently and return them in argument order."""
    spark = next(iter(tables.values())).sparkSession
    return list(
        map_concurrently(
            spark, lambda name: materialize(tables[name], name), tables
        ).values()
    )
