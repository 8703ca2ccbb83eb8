"""Build a date-partitioned feature table and update it incrementally."""

from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopwatch.functions.values import day_of
from coopwatch.operators.cleaning import is_valid
from coopwatch.operators.features import LOOKBACK, history_features
from coopwatch.runtime import cached, run_concurrently
from coopwatch.schema import FEATURES_SCHEMA, READINGS_SCHEMA
from coopwatch.sources.tables import DatePartitionedTable


def build_feature_table(
    readings: DataFrame, feature_table: DatePartitionedTable
) -> None:
    """Compute features for all readings and overwrite the feature table."""
    feature_table.overwrite(history_features(readings).select(*FEATURES_SCHEMA))


def apply_incremental_load(
    batch: DataFrame,
    readings_table: DatePartitionedTable,
    feature_table: DatePartitionedTable,
) -> set[date]:
    """Append typed readings to ``readings_table``, refresh ``feature_table``, and return the rewritten days.

    A new reading affects the features of its own day and of the next few readings, regardless of the time
    gap. Only those partitions are rewritten, and only the ones just before them are read for lookback.
    The feature update is idempotent, so a batch can be reapplied, for example after a failure.
    """
    spark = batch.sparkSession
    feature_table.recover(spark)
    with cached(batch.select(*READINGS_SCHEMA)) as batch:
        batch_days = {
            row.dia
            for row in batch.filter(is_valid())
            .select(day_of("hora"))
            .distinct()
            .collect()
        }
        _, rows_per_day = run_concurrently(
            spark,
            lambda: readings_table.append(batch),
            lambda: dict(
                feature_table.read_as(spark, {"dia": "date"})
                .groupBy("dia")
                .count()
                .collect()
            ),
        )
    partition_days = readings_table.days(spark)
    affected_days = _find_affected_days(partition_days, batch_days, rows_per_day)
    days_to_read = _find_affected_days(
        reversed(partition_days), affected_days, rows_per_day
    )
    if affected_days:
        recomputed = history_features(
            readings_table.read_days(spark, READINGS_SCHEMA, days_to_read)
        ).select(*FEATURES_SCHEMA)
        feature_table.rewrite_days(
            recomputed.filter(F.col("hora").cast("date").isin(*affected_days)),
            affected_days,
        )
    return affected_days


def _find_affected_days(
    days: Iterable[date], start_days: Collection[date], rows_per_day: Mapping[date, int]
) -> set[date]:
    """Return ``start_days`` plus enough days after each, in iteration order, to cover ``LOOKBACK`` rows.

    A day has at least as many valid readings as feature rows, so using feature row counts is conservative.
    """
    affected_days, remaining_rows = set(), 0
    for day in days:
        if day in start_days or remaining_rows > 0:
            affected_days.add(day)
        remaining_rows = (
            LOOKBACK if day in start_days else remaining_rows - rows_per_day.get(day, 0)
        )
    return affected_days
