"""Ingestion, cleaning and merge jobs that run on a data directory.

Each job writes its output to ``out_dir``, or to a scratch directory by default, and returns the data it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from laurelbeat.operators.reshape import create_small_table, union_all
from laurelbeat.plans.etl import cleaning, layouts, merging, reconciliation
from laurelbeat.plans.etl.batch import BatchLoad
from laurelbeat.plans.etl.views import read_clean_awards, read_clean_tracks, read_merged
from laurelbeat.plans.warehouse import loading, star
from laurelbeat.schemas import AWARD_FILE_FIELDS, TRACK_FILE_FIELDS
from laurelbeat.session import map_concurrently, run_concurrently
from laurelbeat.sources.csv_files import field_name, read_csv, read_records
from laurelbeat.sources.deliveries import restore_source_files
from laurelbeat.sources.scratch import scratch_folder
from laurelbeat.sources.tables import read_table, read_tables, table_path


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each source CSV column and count the values that require that type."""
    track_dir, award_dir = _restore_source_files(spark, data_dir)
    sources = {
        "tracks": (track_dir, TRACK_FILE_FIELDS),
        "awards": (award_dir, AWARD_FILE_FIELDS),
    }
    return union_all(
        layouts.infer_column_types(read_records(spark, path, fields), fields).select(
            lit(name).alias("source"), "*"
        )
        for name, (path, fields) in sources.items()
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source award files, taking column names from the header and inferring types from the values."""
    return layouts.read_csv_with_inferred_schema(
        spark, restore_source_files(read_table(spark, data_dir, "award_csv"))
    )


def csv_scan_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source track files with an inferred schema, using the unnamed first column as the row ID."""
    return layouts.read_csv_with_inferred_schema(
        spark, restore_source_files(read_table(spark, data_dir, "track_csv"))
    )


def export_merged_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the merged rows as CSV and return the contents of the exported files."""
    return _export_and_read_back(
        read_merged(spark, data_dir), out_dir or scratch_folder(spark, "export")
    )


def reconcile_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many fact rows each raw track and award row produces in a full load, or why it is excluded."""
    return reconciliation.reconcile(
        *read_tables(spark, data_dir, "tracks_raw", "awards_raw")
    )


def etl_full_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the batch pipeline from the source files to the warehouse and return the row count for each stage."""
    pipeline = BatchLoad(spark, out_dir or scratch_folder(spark, "batch"))
    counts = pipeline.run_from_files(*_restore_source_files(spark, data_dir))
    stage_counts = (
        ("quarantined" if name == loading.QUARANTINE else name, count)
        for name, count in counts.items()
    )
    return create_small_table(spark, stage_counts, "stage string, row_count bigint")


def etl_resume_after_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a recovery: stop a run after the dimension load, resume it, and return the loaded facts."""
    out_dir = out_dir or scratch_folder(spark, "batch")
    inputs = table_path(data_dir, "tracks_raw"), table_path(data_dir, "awards_raw")
    BatchLoad(spark, out_dir, export=False).run_from_tables(
        *inputs, stop_after="dimensions"
    )
    resumed_pipeline = BatchLoad(spark, out_dir, export=False)
    resumed_pipeline.run_from_tables(*inputs)
    return star.denormalise_facts(resumed_pipeline.warehouse().star())


def _export_and_read_back(merged: DataFrame, out_dir: str) -> DataFrame:
    merging.export_merged(merged, out_dir)
    return read_csv(
        merged.sparkSession,
        merging.export_path(out_dir),
        merged.drop(*merging.ROW_ID_COLUMNS).schema,
    )


def _restore_source_files(spark: SparkSession, data_dir: str) -> list[str]:
    def restore(table: str) -> str:
        return restore_source_files(read_table(spark, data_dir, table))

    return list(map_concurrently(spark, restore, ["track_csv", "award_csv"]).values())
