"""Storage layer for the star schema warehouse."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from laurelbeat.schemas import STAR_DEFAULTS, STAR_SCHEMAS
from laurelbeat.sources import files
from laurelbeat.sources.published import PublishedTables
from laurelbeat.sources.scratch import scratch_folder


class Star(NamedTuple):
    """A point-in-time snapshot of the star schema tables."""

    dim_artist: DataFrame
    dim_track: DataFrame
    dim_time: DataFrame
    dim_award: DataFrame
    fact_music: DataFrame

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The tables, keyed by name."""
        return self._asdict()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to a warehouse schema by column name. A column may be omitted only if it has a default."""
    unknown_cols = set(df.columns) - set(schema.names)
    missing_cols = set(schema.names) - set(df.columns) - set(STAR_DEFAULTS)
    if unknown_cols or missing_cols:
        raise ValueError(
            f"Rows don't fit the table: unknown columns {sorted(unknown_cols)}, absent {sorted(missing_cols)}"
        )
    defaults = {
        name: lit(STAR_DEFAULTS[name])
        for name in schema.names
        if name not in df.columns
    }
    return df.withColumns(defaults).to(schema)


class Warehouse(PublishedTables):
    """The star schema stored in a directory, along with any auxiliary tables such as a quarantine table."""

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Warehouse:
        """Open the warehouse in ``folder``, or a new one in scratch space if no directory is given."""
        return cls(spark, folder or scratch_folder(spark, "warehouse"))

    def create_tables(self) -> None:
        """Create any missing star schema tables as empty tables."""
        missing_tables = {
            name: schema
            for name, schema in STAR_SCHEMAS.items()
            if name not in self.names
        }
        for name, schema in missing_tables.items():
            if files.exists(self.spark, self.draft_path(name)):
                self.write_draft(name, self.spark.createDataFrame([], schema))
            files.make_folder(self.spark, self.draft_path(name))
        if missing_tables:
            self.publish(missing_tables)

    def star(self) -> Star:
        """Return a snapshot of the published star schema tables."""
        if not set(STAR_SCHEMAS) <= set(self.names):
            raise FileNotFoundError(
                f"There is no warehouse in {self.folder}; run the batch load first."
            )
        return Star(*map(self.read, STAR_SCHEMAS))

    def draft(self, name: str) -> DataFrame:
        """Read the staged, unpublished version of a star schema table."""
        return self.spark.read.schema(STAR_SCHEMAS[name]).parquet(self.draft_path(name))

    def write_draft(self, name: str, df: DataFrame) -> DataFrame:
        """Stage the table's next version, enforcing the declared schema for star schema tables."""
        return super().write_draft(
            name,
            conform_to_schema(df, STAR_SCHEMAS[name]) if name in STAR_SCHEMAS else df,
        )

    def write_addition(self, name: str, df: DataFrame) -> None:
        """Stage an append to a star schema table, matching columns by name."""
        super().write_addition(name, conform_to_schema(df, STAR_SCHEMAS[name]))

    def append(self, name: str, df: DataFrame) -> None:
        """Atomically append rows to a published table. Does nothing if ``df`` is empty."""
        if not df.isEmpty():
            self.write_addition(name, df)
            self.publish({}, appended=[name])

    def register(self, database: str) -> None:
        """Register the star schema tables in the session catalog for SQL clients, or update their locations.

        The catalog supports one location per table, so tables with appends are compacted first.
        """
        if tables_to_compact := [name for name in STAR_SCHEMAS if self.additions(name)]:
            self.rebuild(tables_to_compact, self.read)
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )
        for name, schema in STAR_SCHEMAS.items():
            columns_ddl = ", ".join(map(_column_definition, schema))
            sql_params = {
                "name": f"{database}.{name}",
                "path": files.qualify_path(self.spark, self.path(name)),
            }
            create_sql = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) USING parquet LOCATION :path"
            self.spark.sql(create_sql, sql_params)
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path", sql_params
            )


def _column_definition(field: StructField) -> str:
    default_clause = (
        f" DEFAULT {STAR_DEFAULTS[field.name]}" if field.name in STAR_DEFAULTS else ""
    )
    return f"{field.name} {field.dataType.simpleString()}{default_clause}"
