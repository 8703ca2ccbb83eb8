"""Transformations for the anomaly log (written by training runs) and the alert log (written by the monitor)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopwatch.functions.parsing import parse_time
from coopwatch.functions.values import day_of, seconds_between
from coopwatch.operators.columns import cast_to_schema
from coopwatch.operators.quantiles import describe
from coopwatch.operators.reports import filter_anomalies
from coopwatch.runtime import materialize
from coopwatch.schema import ANOMALIES_SCHEMA, SENSORS

# The anomaly log has no reading id, so these columns serve as a reading's natural key.
_READING_COLUMNS = ("hora", "modulo", *SENSORS)


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum value of an id column, or 0 if there is none."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]


def to_anomaly_records(results: DataFrame, *keep: str) -> DataFrame:
    """Cast flagged results to the anomaly log's narrower types, with the ``keep`` columns first."""
    anomalies = filter_anomalies(results)
    if dict(anomalies.dtypes)["hora"] == "string":
        anomalies = anomalies.withColumn("hora", parse_time("hora"))
    return cast_to_schema(anomalies, ANOMALIES_SCHEMA, keep)


def merge_anomalies(anomaly_log: DataFrame, results: DataFrame) -> DataFrame:
    """Merge logged and newly flagged anomalies, keeping the latest prediction for each reading.

    Results take precedence over the log; within each source, the highest ``row_no`` or ``id`` is the
    latest. ``logged_id`` is the reading's lowest id in the log, or null for a new reading.
    """
    existing_df = cast_to_schema(anomaly_log, ANOMALIES_SCHEMA, ["id"]).withColumn(
        "recency", F.expr("struct(0 AS source, id AS no)")
    )
    new_df = to_anomaly_records(results, "row_no").withColumn(
        "recency", F.expr("struct(1 AS source, row_no AS no)")
    )
    latest_prediction = F.max_by(F.struct("anomalia", "anomaly_score"), "recency")
    return (
        existing_df.unionByName(new_df.drop("row_no"), allowMissingColumns=True)
        .groupBy(*_READING_COLUMNS)
        .agg(F.min("id").alias("logged_id"), latest_prediction.alias("latest"))
        .select("logged_id", *_READING_COLUMNS, "latest.*")
    )


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the alert with the lowest ``id`` for each reading, and add the alert count as ``n_copies``.

    Alerts with a null reading id cannot be matched, so all of them are retained.
    """
    fallback_key = F.expr("if(id_lectura IS NULL, id, NULL)")
    first_alert = F.min_by(F.struct(*alerts.columns), "id").alias("first")
    grouped_df = alerts.groupBy("id_lectura", fallback_key).agg(
        first_alert, F.count("*").alias("n_copies")
    )
    return grouped_df.select("first.*", "n_copies")


def compute_daily_alert_latency(alerts: DataFrame) -> DataFrame:
    """Summarize the latency in seconds from measurement to first alert, by detection date."""
    first_alerts = deduplicate_alerts(
        alerts.select("id", "id_lectura", "hora", "detectado_en").dropna()
    )
    latency = seconds_between(F.col("hora"), F.col("detectado_en")).cast("double")
    latency_df = materialize(
        first_alerts.select(day_of("detectado_en"), latency.alias("delay"))
    )
    return describe(latency_df, ["dia"], "delay", {"median_seconds": 0.5}).selectExpr(
        "dia",
        "n_values AS n_alerts",
        "min_value AS min_seconds",
        "median_seconds",
        "max_value AS max_seconds",
    )


def reconcile_logs(anomalies: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count each module's readings found in both logs, only in the anomaly log, or only in the alert log."""
    key_schema = {name: ANOMALIES_SCHEMA[name] for name in _READING_COLUMNS}
    batch_df = cast_to_schema(anomalies, key_schema).withColumn("is_live", F.lit(False))
    live_df = cast_to_schema(alerts, key_schema).withColumn("is_live", F.lit(True))
    return (
        batch_df.unionByName(live_df)
        .dropna(subset=["hora", "modulo"])
        .groupBy(*_READING_COLUMNS)
        .agg(
            F.expr("bool_or(NOT is_live) AS in_batch"),
            F.expr("bool_or(is_live) AS in_live"),
        )
        .groupBy("modulo")
        .agg(
            F.expr("count_if(in_batch AND in_live) AS n_both"),
            F.expr("count_if(NOT in_live) AS n_batch_only"),
            F.expr("count_if(NOT in_batch) AS n_live_only"),
        )
    )


def audit_alerts(alerts: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Compare the alerts with recomputed scores for all ids up to the highest alerted id.

    ``status`` is ``confirmed`` for an id that is alerted and flagged, ``missed`` for one that is
    only flagged, and ``withdrawn`` for one that is only alerted.
    """
    in_range_df = scored_df.filter(
        F.col("id_lectura") <= get_max_id(alerts, "id_lectura")
    ).select("id_lectura", "anomaly_score")
    logged_df = alerts.filter("id_lectura IS NOT NULL").selectExpr(
        "id_lectura", "1 AS logged"
    )
    status_expr = "CASE WHEN n_logged = 0 THEN 'missed' WHEN anomaly_score < 0 THEN 'confirmed' ELSE 'withdrawn' END"
    return (
        in_range_df.unionByName(logged_df, allowMissingColumns=True)
        .groupBy("id_lectura")
        .agg(
            F.count("logged").alias("n_logged"),
            F.min("anomaly_score").alias("anomaly_score"),
        )
        .filter("n_logged > 0 OR anomaly_score < 0")
        .selectExpr(
            "id_lectura", f"{status_expr} AS status", "n_logged", "anomaly_score"
        )
    )
