"""The end-to-end batch job: extract, clean, merge, export, and reload the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from laurelbeat.plans.etl import cleaning, ingest, merging, source_database
from laurelbeat.plans.etl.progress import RunCheckpoint, RowCounts, Stage
from laurelbeat.plans.warehouse import loading
from laurelbeat.session import run_concurrently
from laurelbeat.sources.files import fingerprint
from laurelbeat.sources.jdbc import Database
from laurelbeat.sources.staging import Staging
from laurelbeat.sources.warehouse import Warehouse

SourceReader = Callable[[], DataFrame]

# Independent stages that run concurrently.
StageGroup = list[Stage]


@dataclass(frozen=True)
class BatchLoad:
    """Runs the batch job, writing ``staging``, ``warehouse`` and the ``merged_csv`` export under ``out_dir``.

    Every stage persists its output. A rerun after a stop or failure skips completed stages, unless the input files
    have changed. Warehouse readers see the previous load until the final stage publishes the new one.

    Both run methods return the stages' row counts, and stop early after the stage named by ``stop_after``.
    """

    spark: SparkSession
    out_dir: str
    export: bool = True

    @property
    def staging(self) -> Staging:
        """The staging area for the raw, clean and merged tables."""
        return Staging(self.spark, f"{self.out_dir}/staging")

    def warehouse(self) -> Warehouse:
        """Return the currently published warehouse."""
        return Warehouse(self.spark, f"{self.out_dir}/warehouse")

    def run_from_files(
        self,
        track_dir: str,
        award_dir: str,
        stop_after: str | None = None,
        by_header: bool = False,
        award_database: Database | None = None,
        skip_refused_files: bool = False,
    ) -> RowCounts:
        """Run the pipeline on directories of track and award CSV files.

        With ``by_header``, each file's own header replaces the declared schema, and unknown track fields pass through
        to the export. A file missing a required field then fails the run, unless ``skip_refused_files`` is set.
        With an ``award_database``, the awards are loaded into that database and then extracted from it.
        """
        spark, staging = self.spark, self.staging

        def raise_on_rejected_files(table: str) -> None:
            if (
                by_header
                and not skip_refused_files
                and (message := ingest.refusals(staging, table))
            ):
                raise ValueError(message)

        def extract_tracks() -> DataFrame:
            tracks_raw = ingest.ingest_tracks(track_dir, staging, by_header)
            raise_on_rejected_files(ingest.REFUSED_TRACK_FILES)
            return tracks_raw

        def extract_awards() -> DataFrame:
            awards_raw = ingest.ingest_awards(award_dir, staging, by_header)
            raise_on_rejected_files(ingest.REFUSED_AWARD_FILES)
            if award_database is None:
                return awards_raw
            source_database.load_award_table(awards_raw, award_database)
            return source_database.extract_award_table(award_database, staging)

        extract_group = [
            self._stage(
                "tracks_extracted",
                ingest.TRACK_LANDING,
                lambda: extract_tracks().count(),
            ),
            self._stage(
                "awards_extracted", ingest.AWARDS_RAW, lambda: extract_awards().count()
            ),
        ]
        downstream_groups = self._steps(
            lambda: ingest.staged_tracks(staging),
            lambda: staging.read(ingest.AWARDS_RAW),
        )
        options = by_header, award_database is not None, skip_refused_files
        input_fingerprint = f"{fingerprint(spark, track_dir, award_dir)}:{options}"
        return self._run(
            [extract_group, *downstream_groups], input_fingerprint, stop_after
        )

    def run_from_tables(
        self, tracks_path: str, awards_path: str, stop_after: str | None = None
    ) -> RowCounts:
        """Run the pipeline on raw Parquet tables extracted elsewhere, for example from the source database."""
        groups = self._steps(
            lambda: self.spark.read.parquet(tracks_path),
            lambda: self.spark.read.parquet(awards_path),
        )
        return self._run(
            groups, fingerprint(self.spark, tracks_path, awards_path), stop_after
        )

    def _steps(
        self, read_raw_tracks: SourceReader, read_raw_awards: SourceReader
    ) -> list[StageGroup]:
        """Build the stage groups that run after extraction."""
        warehouse = self.warehouse()
        warehouse.create_tables()

        def read_clean_tables() -> list[DataFrame]:
            return [
                self.staging.read(name) for name in ("tracks_clean", "awards_clean")
            ]

        def write_export() -> RowCounts:
            return {
                "export": merging.export_merged(
                    self.staging.read("merged"), self.out_dir
                )
            }

        tracks = self._table(
            "tracks_clean", lambda: cleaning.clean_tracks(read_raw_tracks())
        )
        awards = self._table(
            "awards_clean", lambda: cleaning.clean_awards(read_raw_awards())
        )
        merged = self._table(
            "merged", lambda: merging.merge_tracks_awards(*read_clean_tables())
        )
        export = Stage("export", [merging.export_path(self.out_dir)], write_export)
        dimension_paths = [warehouse.draft_path(name) for name in loading.DRAFTED_FIRST]
        dimensions = Stage(
            "dimensions",
            dimension_paths,
            lambda: loading.stage_dimensions(warehouse, *read_clean_tables()),
        )
        facts = Stage(
            "facts",
            [warehouse.draft_path("fact_music")],
            lambda: loading.draft_facts(warehouse, *read_clean_tables()),
        )
        publish = Stage("publish", [], lambda: loading.publish_star(warehouse))
        return [
            [tracks, awards],
            [merged, dimensions],
            [export, facts] if self.export else [facts],
            [publish],
        ]

    def _stage(self, name: str, table: str, write_table: Callable[[], int]) -> Stage:
        return Stage(name, [self.staging.path(table)], lambda: {name: write_table()})

    def _table(self, name: str, rows: SourceReader) -> Stage:
        """Build a stage that writes a staging table and counts its rows during the write."""

        def write_table() -> int:
            observation = Observation()
            self.staging.write(
                name, rows().observe(observation, count("*").alias("rows"))
            )
            return observation.get["rows"]

        return self._stage(name, name, write_table)

    def _run(
        self, groups: list[StageGroup], input_fingerprint: str, stop_after: str | None
    ) -> RowCounts:
        stage_names = [stage.name for group in groups for stage in group]
        if stop_after not in (None, *stage_names):
            raise ValueError(
                f"There is no stage {stop_after!r}; the stages are {stage_names}"
            )
        checkpoint = RunCheckpoint(self.spark, self.out_dir, input_fingerprint)
        counts: RowCounts = {}
        for group in groups:
            for stage_counts in run_concurrently(
                self.spark, *(partial(checkpoint.complete, stage) for stage in group)
            ):
                counts |= stage_counts
            if group is not groups[-1] and any(
                stage.name == stop_after for stage in group
            ):
                return counts
        checkpoint.finish()
        return counts
