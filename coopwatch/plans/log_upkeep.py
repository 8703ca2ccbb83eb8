"""Maintenance of the anomaly and alert tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coopwatch.operators.logs import deduplicate_alerts, get_max_id, merge_anomalies
from coopwatch.operators.ordering import with_row_number
from coopwatch.runtime import materialize
from coopwatch.schema import ALERT_LOG_SCHEMA, ANOMALIES_SCHEMA, ANOMALY_LOG_SCHEMA
from coopwatch.sources.tables import FolderTable


def merge_into_anomaly_log(results: DataFrame, table: FolderTable) -> DataFrame:
    """Upsert results into the anomaly log, keeping one row per reading with its latest prediction.

    Existing readings keep their lowest id and inserted ones get new ids. Returns the merged rows with
    ``logged_id``, which is null for inserts. Safe to retry after a failure.
    """
    spark = results.sparkSession
    table.recover(spark)
    anomaly_log = table.read_as(spark, ANOMALY_LOG_SCHEMA)
    merged = materialize(merge_anomalies(anomaly_log, results))
    existing = merged.filter("logged_id IS NOT NULL").withColumn(
        "id", F.col("logged_id")
    )
    inserts = with_row_number(
        merged.filter("logged_id IS NULL"),
        list(ANOMALIES_SCHEMA),
        "id",
        get_max_id(anomaly_log, "id") + 1,
    )
    table.rewrite(existing.unionByName(inserts).select(*ANOMALY_LOG_SCHEMA))
    return merged


def deduplicate_alert_log(spark: SparkSession, table: FolderTable) -> DataFrame:
    """Deduplicate the table, keeping the first alert per reading; return those alerts with ``n_copies``."""
    table.recover(spark)
    deduplicated = materialize(deduplicate_alerts(table.read(spark)))
    table.rewrite(deduplicated.drop("n_copies"))
    return deduplicated.select(*ALERT_LOG_SCHEMA, "n_copies")
