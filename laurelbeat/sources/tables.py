"""Read input tables from a data directory, each stored as ``<name>.parquet`` (a single file or a directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurelbeat import schemas
from laurelbeat.sources.warehouse import Star

TABLE_SCHEMAS = {
    "tracks_raw": schemas.TRACKS_RAW,
    "awards_raw": schemas.AWARDS_RAW,
    "track_csv": schemas.CSV_RECORDS,
    "award_csv": schemas.CSV_RECORDS,
    "track_csv_mixed": schemas.CSV_RECORDS,
    "award_csv_mixed": schemas.CSV_RECORDS,
    "track_updates": schemas.TRACK_UPDATES,
    "wh_artist": schemas.DIM_ARTIST,
    "wh_track": schemas.DIM_TRACK,
    "wh_time": schemas.DIM_TIME,
    "wh_award": schemas.DIM_AWARD,
    "wh_fact": schemas.FACT_MUSIC,
}

# Maps each warehouse table to the name of its snapshot in the data directory.
WAREHOUSE_SNAPSHOT_TABLES = {
    "dim_artist": "wh_artist",
    "dim_track": "wh_track",
    "dim_time": "wh_time",
    "dim_award": "wh_award",
    "fact_music": "wh_fact",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in argument order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the warehouse snapshot from the data directory."""
    return Star(*read_tables(spark, data_dir, *WAREHOUSE_SNAPSHOT_TABLES.values()))
