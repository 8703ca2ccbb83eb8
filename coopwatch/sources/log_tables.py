"""Append to the anomaly and alert tables, assigning each row an increasing ``id``."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coopwatch.operators.columns import cast_to_schema, create_local_df
from coopwatch.operators.logs import to_anomaly_records, get_max_id
from coopwatch.operators.ordering import with_row_number
from coopwatch.operators.reports import filter_anomalies
from coopwatch.runtime import cached
from coopwatch.schema import (
    ALERT_LOG_SCHEMA,
    ALERTS_SCHEMA,
    ANOMALY_LOG_SCHEMA,
    TableSchema,
)
from coopwatch.sources.tables import Table

logger = logging.getLogger(__name__)


def log_anomalies(
    results_df: DataFrame, table: Table, order: Sequence[str] = ("row_no",)
) -> int:
    """Append the flagged results with new ids assigned by ``order``, and return the number of rows appended.

    The table logs every run and is not deduplicated: a reading it already contains is appended again.
    """
    max_id = get_max_id(
        table.read_as(results_df.sparkSession, ANOMALY_LOG_SCHEMA), "id"
    )
    with cached(
        to_anomaly_records(
            results_df, *(name for name in order if name not in ANOMALY_LOG_SCHEMA)
        )
    ) as anomalies_df:
        n_appended = table.append(
            with_row_number(anomalies_df, order, "id", max_id + 1).select(
                *ANOMALY_LOG_SCHEMA
            )
        )
    logger.info("Appended %d anomalies", n_appended)
    return n_appended


@dataclass
class AlertLog:
    """A single-writer alert table that caches its high-water marks to avoid rescanning on every append.

    With ``record_model``, the table has an additional ``model_id`` column.
    """

    table: Table
    record_model: bool = False
    _ends: tuple[int, int | None] | None = None

    @property
    def layout(self) -> TableSchema:
        return (
            {**ALERT_LOG_SCHEMA, "model_id": "bigint"}
            if self.record_model
            else ALERT_LOG_SCHEMA
        )

    def ends(self, spark: SparkSession) -> tuple[int, int | None]:
        """Return the maximum ``id`` (or 0) and ``id_lectura`` (or None). Creates the table if it does not exist."""
        if self._ends is None:
            existing_df = self.table.read_as(spark, self.layout)
            self._ends = tuple(
                existing_df.selectExpr(
                    "coalesce(max(id), 0)", "max(id_lectura)"
                ).first()
            )
            if self._ends == (0, None):
                self.table.append(create_local_df(spark, [], self.layout))
        return self._ends

    def append(self, alerts_df: DataFrame, max_reading_id: int) -> int:
        """Append alerts whose ids continue from the current maximum, and return the number appended."""
        max_id, prev_max_reading_id = self.ends(alerts_df.sparkSession)
        # Invalidate the cached high-water marks first, since a failure may leave a partial write.
        self._ends = None
        n_appended = self.table.append(alerts_df.select(*self.layout))
        self._ends = max_id + n_appended, (
            max_reading_id
            if prev_max_reading_id is None
            else max(prev_max_reading_id, max_reading_id)
        )
        return n_appended


def log_alerts(
    scored_df: DataFrame,
    alert_log: AlertLog,
    model_id: int | None = None,
    detected_at: datetime | None = None,
) -> int:
    """Append an alert for each flagged row that is not already logged, and return the number appended.

    Idempotent: retrying with the same rows after a partial write appends only the missing alerts. Existing
    alerts are read only if reading ids overlap, and only in that range. ``detected_at`` defaults to the current time.
    """
    spark = scored_df.sparkSession
    max_id, max_logged_reading_id = alert_log.ends(spark)
    alerts_df = cast_to_schema(filter_anomalies(scored_df), ALERTS_SCHEMA)
    n_alerts, min_reading_id, max_reading_id = alerts_df.selectExpr(
        "count(*)", "min(id_lectura)", "max(id_lectura)"
    ).first()
    if n_alerts == 0:
        return 0
    if max_logged_reading_id is not None and min_reading_id <= max_logged_reading_id:
        existing_df = alert_log.table.read_as(spark, alert_log.layout).filter(
            F.col("id_lectura").between(min_reading_id, max_reading_id)
        )
        alerts_df = alerts_df.exceptAll(existing_df.select(*ALERTS_SCHEMA))

    detected_at_col = (
        F.localtimestamp()
        if detected_at is None
        else F.lit(detected_at.isoformat()).cast("timestamp_ntz")
    )
    audit_cols = {
        "detectado_en": detected_at_col,
        "model_id": F.lit(model_id).cast("bigint"),
    }
    return alert_log.append(
        with_row_number(
            alerts_df, list(ALERTS_SCHEMA), "id", max_id + 1, n_alerts
        ).withColumns(audit_cols),
        max_reading_id,
    )
