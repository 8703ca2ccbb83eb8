"""Spark session utilities: size limits, shared storage and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coopwatch.sources.files import get_fs_and_path

ROWS_PER_TASK = "spark.coopwatch.rowsPerTask"
BROADCAST_ROWS = "spark.coopwatch.broadcastRows"

_temporary_results: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary_results", default=None
)


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or hold; larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS, "200000"))


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="coopwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (checkpoints := _temporary_results.get()) is not None:
        checkpoints.append(checkpointed_df)
    return checkpointed_df


@contextmanager
def temporary_results() -> Iterator[None]:
    """Delete the checkpoints materialized in this block on exit, so they do not accumulate in long-running jobs."""
    checkpoints = []
    token = _temporary_results.set(checkpoints)
    try:
        yield
    finally:
        _temporary_results.reset(token)
        for checkpointed_df in checkpoints:
            path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
            fs, hadoop_path = get_fs_and_path(checkpointed_df.sparkSession, path)
            fs.delete(hadoop_path, True)


def materialize_columns(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so downstream jobs benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, prefix)
    renamed_df = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))
    renamed_df.write.parquet(path)
    return (
        rows.sparkSession.read.schema(renamed_df.schema)
        .parquet(path)
        .toDF(*rows.columns)
    )


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """Run :func:`materialize` and also return the values of ``aggregates``, observed in the same pass."""
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(aggregates))]
    rows = materialize(
        rows.observe(
            observation,
            *(column.alias(name) for column, name in zip(aggregates, names)),
        )
    )
    metrics = observation.get
    return rows, [metrics[name] for name in names]


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    rows, (n_rows,) = materialize_with_metrics(rows, F.expr("count(*)"))
    return rows, n_rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Submit independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
