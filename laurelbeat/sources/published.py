"""Atomic multi-table commits for Parquet tables, using blue/green directories.

Overwriting tables one by one could pair new dimensions with old facts during a read or after a crash. Each table
therefore has two directories. Writers stage data in the inactive one, then commit a single journal entry that lists
the active directories. A reader's snapshot stays consistent through the next commit; storage never exceeds two copies.
Appends are staged in a hidden subdirectory of the active directory and committed the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from laurelbeat.session import map_concurrently
from laurelbeat.sources.files import Journal


class PublishedTables:
    """A snapshot of the tables in ``folder``, as of this instance's creation or its most recent commit.

    Only one job may write to a directory at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._journal = Journal(spark, f"{folder}/_published")
        self.version, self._tables = self._journal.latest()

    @property
    def names(self) -> list[str]:
        """The names of the published tables."""
        return list(self._tables)

    def path(self, name: str) -> str:
        """Return the table's active directory."""
        return f"{self.folder}/{name}/{self._tables[name]['side']}"

    def draft_path(self, name: str) -> str:
        """Return the staging directory for the table's next version."""
        return f"{self.folder}/{name}/{self._spare_side(name)}"

    def read(self, name: str) -> DataFrame:
        """Read a published table, including its committed appends."""
        reader = self.spark.read.schema(
            StructType.fromJson(self._tables[name]["schema"])
        )
        return reader.parquet(
            self.path(name),
            *(
                self._addition_path(name, index)
                for index in range(self.additions(name))
            ),
        )

    def additions(self, name: str) -> int:
        """Return the number of appends since the table was last replaced."""
        return self._tables[name].get("additions", 0)

    def write_draft(self, name: str, df: DataFrame) -> DataFrame:
        """Stage the table's next version without publishing it, and return a DataFrame over the staged files."""
        self._require_current()
        df.write.mode("overwrite").parquet(self.draft_path(name))
        return self.spark.read.schema(df.schema).parquet(self.draft_path(name))

    def write_addition(self, name: str, df: DataFrame) -> None:
        """Stage an append to a published table without making it visible to readers."""
        self._require_current()
        df.write.mode("overwrite").parquet(
            self._addition_path(name, self.additions(name))
        )

    def publish(
        self,
        staged_schemas: Mapping[str, StructType],
        appended: Iterable[str] = (),
        withdrawn: Collection[str] = (),
    ) -> None:
        """Atomically commit staged tables and appends, and unpublish the ``withdrawn`` tables."""
        manifest = {
            name: entry for name, entry in self._tables.items() if name not in withdrawn
        }
        manifest |= {
            name: {**manifest[name], "additions": self.additions(name) + 1}
            for name in appended
        }
        for name, schema in staged_schemas.items():
            manifest[name] = {
                "side": self._spare_side(name),
                "schema": schema.jsonValue(),
            }
        self._journal.add(self.version + 1, manifest)
        self.version, self._tables = self.version + 1, manifest

    def rebuild(
        self, names: Iterable[str], build_table: Callable[[str], DataFrame]
    ) -> None:
        """Build and stage the named tables concurrently, then publish them atomically."""
        self.publish(
            map_concurrently(
                self.spark,
                lambda name: self.write_draft(name, build_table(name)).schema,
                names,
            )
        )

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the given tables atomically."""
        self.rebuild(tables, tables.__getitem__)

    def _require_current(self) -> None:
        """Fail if this snapshot is stale: another job's commit may have made the staging directory active."""
        if self._journal.is_taken(self.version + 1):
            raise FileExistsError(
                f"Another job has published to {self.folder} since this one opened it."
            )

    def _addition_path(self, name: str, index: int) -> str:
        return f"{self.path(name)}/_added-{index}"

    def _spare_side(self, name: str) -> str:
        return "green" if self._tables.get(name, {}).get("side") == "blue" else "blue"
