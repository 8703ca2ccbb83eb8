"""Monitoring job that scores incoming readings with a saved model and raises alerts."""

import logging
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coopwatch.operators.columns import create_local_df
from coopwatch.operators.forest import Model
from coopwatch.runtime import cached, run_concurrently
from coopwatch.schema import (
    FEATURES_SCHEMA,
    SCORED_READINGS_SCHEMA,
    PREDICTION_SCHEMA,
    to_ddl,
)
from coopwatch.sources import files
from coopwatch.sources.log_tables import AlertLog, log_alerts
from coopwatch.sources.models import ModelStore, ModuleModelStore
from coopwatch.sources.tables import Table
from coopwatch.streaming.features import FeatureBatch, foreach_feature_batch
from coopwatch.streaming.feed import BatchPartitionedTable, FileFeed

logger = logging.getLogger(__name__)

LIVE_SCORES_SCHEMA = {**FEATURES_SCHEMA, **PREDICTION_SCHEMA, "model_id": "bigint"}
CYCLE_METRICS_SCHEMA = dict.fromkeys(
    ("cycle_no", "model_id", "n_read", "n_scored", "n_flagged"), "bigint"
)


def start_monitor(
    spark: SparkSession,
    feed: FileFeed,
    model_store: ModelStore,
    alerts: Table,
    *,
    model_id: int | None = None,
    follow_deployed: bool = False,
    record_model: bool = False,
    history: DataFrame | None = None,
    scores: BatchPartitionedTable | None = None,
) -> StreamingQuery:
    """Start a stream that appends an alert for each reading flagged by a saved model.

    Uses ``model_id`` or the model deployed at startup; with ``follow_deployed``, each cycle uses the
    latest version. ``record_model`` adds ``model_id`` to the alerts. ``history`` seeds the initial
    context, and ``scores`` receives every scored row, flagged or not.
    """
    initial_model = model_store.load(spark, model_id)
    alert_log = AlertLog(alerts, record_model)

    @lru_cache(maxsize=2)
    def load_model(version: int) -> Model:
        model = (
            initial_model
            if version == initial_model.model_id
            else model_store.load(spark, version)
        )
        if model.per_module != initial_model.per_module:
            raise ValueError(
                f"Models {initial_model.model_id} and {version} derive their features differently"
            )
        return model

    def resolve_model_id() -> int:
        return (
            model_store.latest_ids(spark)[0]
            if follow_deployed
            else initial_model.model_id
        )

    def score_batch(batch: FeatureBatch) -> None:
        model = load_model(
            _pin_batch_model_id(spark, feed, batch.batch_id, resolve_model_id)
        )
        _finish_cycle(
            feed, batch, model.score(batch.features), alert_log, scores, model.model_id
        )

    return foreach_feature_batch(
        spark, feed, score_batch, initial_model.per_module, history
    )


def start_module_monitor(
    spark: SparkSession,
    feed: FileFeed,
    model_store: ModuleModelStore,
    alerts: Table,
    *,
    history: DataFrame | None = None,
    scores: BatchPartitionedTable | None = None,
) -> StreamingQuery:
    """Like :func:`start_monitor`, but score each module with its own model.

    Readings from modules without a model are written to ``scores`` with a null prediction.
    """
    family = model_store.load(spark)
    alert_log = AlertLog(alerts)

    def score_batch(batch: FeatureBatch) -> None:
        _finish_cycle(feed, batch, family.score(batch.features), alert_log, scores)

    return foreach_feature_batch(spark, feed, score_batch, family.per_module, history)


def read_cycle_metrics(spark: SparkSession, feed: FileFeed) -> DataFrame:
    """Return the number of rows read, scored and flagged in each monitor cycle."""
    metrics_dir = f"{feed.state_dir}/cycles"
    if not files.has_data(spark, metrics_dir):
        return create_local_df(spark, [], CYCLE_METRICS_SCHEMA)
    return spark.read.json(metrics_dir, to_ddl(CYCLE_METRICS_SCHEMA))


def _pin_batch_model_id(
    spark: SparkSession,
    feed: FileFeed,
    batch_id: int,
    resolve_model_id: Callable[[], int],
) -> int:
    """Pin and return a batch's model id, since replaying with a different model would duplicate its alerts."""
    path = f"{feed.state_dir}/model.json"
    pinned = files.read_json(spark, path)
    if pinned is None or pinned["batch_id"] != batch_id:
        pinned = {"batch_id": batch_id, "model_id": resolve_model_id()}
        files.write_json(spark, path, pinned)
    return pinned["model_id"]


def _finish_cycle(
    feed: FileFeed,
    batch: FeatureBatch,
    scored_df: DataFrame,
    alert_log: AlertLog,
    scores: BatchPartitionedTable | None,
    model_id: int | None = None,
) -> None:
    spark = scored_df.sparkSession
    scored_df = scored_df.withColumn("model_id", F.lit(model_id).cast("bigint"))
    with cached(
        scored_df.select(*(LIVE_SCORES_SCHEMA if scores else SCORED_READINGS_SCHEMA))
    ) as scored_df:
        n_scored, n_flagged = scored_df.selectExpr(
            "count(anomalia)", "count_if(anomalia = 1)"
        ).first()
        run_concurrently(
            spark,
            lambda: log_alerts(scored_df, alert_log, model_id),
            *([lambda: scores.put(batch.name, scored_df)] if scores else []),
        )
    metrics = dict(
        zip(
            CYCLE_METRICS_SCHEMA,
            (batch.batch_id + 1, model_id, batch.n_read, n_scored, n_flagged),
        )
    )
    files.write_json(
        spark, f"{feed.state_dir}/cycles/{batch.batch_id + 1}.json", metrics
    )
    logger.info(
        "Cycle %(cycle_no)d: %(n_read)d read, %(n_scored)d scored, %(n_flagged)d flagged",
        metrics,
    )
