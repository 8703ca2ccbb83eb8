"""Queries for the anomaly log, the alert log, and the polling monitor that appends alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coopwatch.operators import logs
from coopwatch.operators.cycles import CYCLE_METRICS_SCHEMA
from coopwatch.plans.log_upkeep import merge_into_anomaly_log, deduplicate_alert_log
from coopwatch.plans.training import score_history
from coopwatch.queries.reports import archived_results
from coopwatch.runtime import new_scratch_path
from coopwatch.schema import ALERT_LOG_SCHEMA, ANOMALY_LOG_SCHEMA
from coopwatch.sources.catalog import read_table, table_path
from coopwatch.sources.log_tables import log_anomalies
from coopwatch.sources.models import ModelStore
from coopwatch.sources.tables import FolderTable
from coopwatch.streaming.feed import BatchPartitionedTable
from coopwatch.streaming.polling import work_off_backlog


def append_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archive's flagged rows to a copy of the anomaly log, assigning new ids."""
    table = _copy_to_scratch_table(spark, data_dir, "anomaly_log")
    log_anomalies(archived_results(spark, data_dir), table)
    return table.read_as(spark, ANOMALY_LOG_SCHEMA)


def upsert_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive into a copy of the anomaly log, keeping one row per reading with its latest score."""
    return merge_into_anomaly_log(
        archived_results(spark, data_dir),
        _copy_to_scratch_table(spark, data_dir, "anomaly_log"),
    )


def dedupe_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by retried polling cycles from a copy of the alert log."""
    return deduplicate_alert_log(
        spark, _copy_to_scratch_table(spark, data_dir, "alert_log")
    )


def reconcile_anomaly_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the logs per module: readings flagged by training runs, by the monitor, or by both."""
    return logs.reconcile_logs(
        read_table(spark, data_dir, "anomaly_log"),
        read_table(spark, data_dir, "alert_log"),
    )


def alert_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily latency between measurements and their alerts."""
    return logs.compute_daily_alert_latency(read_table(spark, data_dir, "alert_log"))


def alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the history and report which alerts the deployed model would confirm, withdraw or add."""
    scored = score_history(
        read_table(spark, data_dir, "readings"), ModelStore(data_dir).load(spark)
    )
    return logs.audit_alerts(read_table(spark, data_dir, "alert_log"), scored)


def monitor_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume polling from the last alert, on a copy of the alert log, and return the new alerts."""
    alert_table = _copy_to_scratch_table(spark, data_dir, "alert_log")
    _poll(spark, data_dir, alert_table)
    max_existing_id = (
        read_table(spark, data_dir, "alert_log")
        .agg(F.coalesce(F.max("id"), F.lit(0)))
        .scalar()
    )
    return (
        alert_table.read_as(spark, ALERT_LOG_SCHEMA)
        .filter(F.col("id") > max_existing_id)
        .drop("id")
    )


def poll_cycle_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll all readings, starting with an empty alert table; return read, scored and flagged counts per cycle."""
    metrics_table = BatchPartitionedTable(new_scratch_path(spark, "metrics"))
    _poll(
        spark,
        data_dir,
        FolderTable(new_scratch_path(spark, "alert_log")),
        metrics_table,
    )
    return metrics_table.read_as(spark, CYCLE_METRICS_SCHEMA)


def _poll(
    spark: SparkSession,
    data_dir: str,
    alert_table: FolderTable,
    metrics_table: BatchPartitionedTable | None = None,
) -> None:
    readings_table = FolderTable(table_path(data_dir, "readings"))
    model = ModelStore(data_dir).load(spark)
    work_off_backlog(
        spark,
        readings_table,
        model,
        alert_table,
        new_scratch_path(spark, "polling"),
        metrics_table,
    )


def _copy_to_scratch_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> FolderTable:
    table = FolderTable(new_scratch_path(spark, table_name))
    table.append(read_table(spark, data_dir, table_name))
    return table
