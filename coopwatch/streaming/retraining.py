"""Model retraining alongside a running monitor.

The monitor and trainer are separate streaming queries over the same source directory. They share
only the model store, so a long training run never delays an alert.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coopwatch.operators.forest import ForestSettings
from coopwatch.plans.training import train_on_readings
from coopwatch.schema import READINGS_SCHEMA, to_ddl
from coopwatch.sources import files
from coopwatch.sources.models import ModelStore
from coopwatch.sources.tables import Table
from coopwatch.streaming.feed import BatchPartitionedTable, FileFeed
from coopwatch.streaming.monitor import start_monitor

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetrainingMonitor:
    """Handles to the running monitor and trainer streaming queries."""

    monitor: StreamingQuery
    trainer: StreamingQuery

    def catch_up(self) -> None:
        """Block until both queries have processed all available files."""
        self.monitor.processAllAvailable()
        self.trainer.processAllAvailable()

    def stop(self) -> None:
        self.monitor.stop()
        self.trainer.stop()


def start_retraining_monitor(
    spark: SparkSession,
    feed: FileFeed,
    history: DataFrame,
    models: ModelStore,
    alerts: Table,
    *,
    scores: BatchPartitionedTable | None = None,
    settings: ForestSettings = ForestSettings(),
    min_growth: float = 0.25,
) -> RetrainingMonitor:
    """Monitor the feed and retrain whenever the row count grows by at least the fraction ``min_growth``.

    Training uses ``history`` and all files received so far. If the model store is empty, an initial model
    is trained on ``history`` before the monitor starts. Each alert records the model that raised it.
    """
    history = history.select(*READINGS_SCHEMA)
    state_path = f"{feed.state_dir}/training.json"
    if not models.latest_ids(spark):
        train_on_readings(history, models, settings)
    if files.read_json(spark, state_path) is None:
        n_rows = history.count()
        files.write_json(
            spark, state_path, {"batch_id": -1, "n_rows": n_rows, "trained_on": n_rows}
        )
    per_module = models.load(spark).per_module

    def retrain_if_needed(batch_df: DataFrame, batch_id: int) -> None:
        state = files.read_json(spark, state_path)
        if state["batch_id"] == batch_id:
            return
        n_rows = state["n_rows"] + batch_df.count()
        n_training_rows = state["trained_on"]
        if n_rows > n_training_rows and n_rows >= (1 + min_growth) * n_training_rows:
            source_df = spark.read.schema(to_ddl(READINGS_SCHEMA)).parquet(
                feed.source_dir, recursiveFileLookup=True
            )
            readings = history.unionByName(source_df)
            model, _ = train_on_readings(
                readings, models, settings, per_module=per_module
            )
            n_training_rows = readings.count()
            logger.info(
                "Deployed model %d, trained on %d readings",
                model.model_id,
                n_training_rows,
            )
        files.write_json(
            spark,
            state_path,
            {"batch_id": batch_id, "n_rows": n_rows, "trained_on": n_training_rows},
        )

    monitor = start_monitor(
        spark,
        feed,
        models,
        alerts,
        follow_deployed=True,
        record_model=True,
        history=history,
        scores=scores,
    )
    trainer_feed = replace(feed, state_dir=f"{feed.state_dir}/trainer")
    return RetrainingMonitor(
        monitor, trainer_feed.start(trainer_feed.readings(spark), retrain_if_needed)
    )
