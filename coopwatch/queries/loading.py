"""Validation and upsert queries for incoming readings."""

from pyspark.sql import DataFrame, SparkSession

from coopwatch.operators.ingest import (
    profile_cells,
    validate_headers,
    find_rejected_lines,
)
from coopwatch.plans.load import merge_export
from coopwatch.runtime import new_scratch_path
from coopwatch.sources.catalog import read_table
from coopwatch.sources.tables import DatePartitionedTable, FolderTable


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's header, reporting missing or duplicate columns and whether it is accepted."""
    return validate_headers(read_table(spark, data_dir, "csv_uploads")).drop("places")


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the export rows that a load would reject, and report the invalid field in each."""
    rejected = find_rejected_lines(read_table(spark, data_dir, "readings_csv"))
    quarantine = FolderTable(new_scratch_path(spark, "quarantine"))
    quarantine.append(rejected)
    return quarantine.read_as(spark, dict(rejected.dtypes)).select(
        "line_no", "failed_column", "raw_cell", "n_failed"
    )


def ingest_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed, explicitly missing and unparseable values in each export column."""
    return profile_cells(read_table(spark, data_dir, "readings_csv"))


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export by id into a copy of the readings table, applying its corrections."""
    table = DatePartitionedTable(new_scratch_path(spark, "readings"))
    table.append(read_table(spark, data_dir, "readings"))
    return merge_export(read_table(spark, data_dir, "readings_csv"), table)
