"""Compute features on a stream of readings, with rolling averages and differences that span micro-batches.

Spark does not support row-based windows on streams, and keyed state would put an entire series in one task.
Instead, each micro-batch goes through the batch operator together with a persisted *context*: the
rows for the most recent ids. Files are expected in id order, with all rows for an id together;
out-of-order rows are still processed, using the remaining context, and a warning is logged.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coopwatch.operators.live_features import get_latest_context, derive_live_features
from coopwatch.runtime import cached, materialize, run_concurrently
from coopwatch.schema import READINGS_SCHEMA
from coopwatch.streaming.feed import BatchPartitionedTable, StateTable, FileFeed

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureBatch:
    """A micro-batch's input row count and features. ``name`` is unique across jobs and stable across replays."""

    batch_id: int
    name: str
    n_read: int
    features: DataFrame


def foreach_feature_batch(
    spark: SparkSession,
    feed: FileFeed,
    handler: Callable[[FeatureBatch], None],
    per_module: bool = False,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Call ``handler`` with the features of each micro-batch. ``history`` seeds the initial context."""
    context_table = StateTable(f"{feed.state_dir}/context", READINGS_SCHEMA)
    job_id = feed.identity(spark)

    def process_batch(readings_df: DataFrame, batch_id: int) -> None:
        context_df = context_table.before(readings_df.sparkSession, batch_id)
        if context_df is None and history is not None:
            context_df = materialize(
                get_latest_context(history.select(*READINGS_SCHEMA), per_module)
            )
        combined_df = readings_df.withColumn("is_new", F.lit(True))
        if context_df is not None:
            combined_df = combined_df.unionByName(context_df, allowMissingColumns=True)

        def emit_features() -> None:
            out_of_order_expr = (
                "min(if(is_new, id_lectura, NULL)) <= max(if(is_new, NULL, id_lectura))"
            )
            n_total, n_read, is_out_of_order = combined_df.selectExpr(
                "count(*)", "count(is_new)", out_of_order_expr
            ).first()
            if is_out_of_order:
                logger.warning(
                    "Batch %d has ids that are not above the earlier ones", batch_id
                )
            features_df = derive_live_features(
                readings_df, context_df, per_module, n_total
            )
            handler(FeatureBatch(batch_id, f"{job_id}_{batch_id}", n_read, features_df))

        with cached(readings_df):
            run_concurrently(
                spark,
                emit_features,
                lambda: context_table.save(
                    batch_id, get_latest_context(combined_df, per_module)
                ),
            )

    return feed.start(feed.readings(spark), process_batch)


def start_feature_stream(
    spark: SparkSession,
    feed: FileFeed,
    target: BatchPartitionedTable,
    per_module: bool = False,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Start a stream that appends the features of incoming readings to ``target``."""
    return foreach_feature_batch(
        spark,
        feed,
        lambda batch: target.put(batch.name, batch.features),
        per_module,
        history,
    )
