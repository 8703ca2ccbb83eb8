"""Shared streaming components: the file source, its trigger, and replay-safe state.

After a failure, Spark replays the last micro-batch with the same id. Everything here is idempotent,
so a replay gives the same result as a single run.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from coopwatch.runtime import temporary_results
from coopwatch.schema import READINGS_SCHEMA, TableSchema, to_ddl
from coopwatch.sources import files
from coopwatch.sources.tables import FolderTable

DEFAULT_INTERVAL = "10 seconds"

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class FileFeed:
    """A streaming file source and the directory holding one job's checkpoint and state.

    The job polls for files every ``interval``. If that is None, it processes the available files and stops.
    """

    source_dir: str
    state_dir: str
    interval: str | None = DEFAULT_INTERVAL
    max_files_per_batch: int = 1_000

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark would skip a file that lands with a modification time over a week old.
        limits = {
            "maxFilesPerTrigger": self.max_files_per_batch,
            "maxFileAge": "36500d",
        }
        return spark.readStream.options(**limits, recursiveFileLookup=True)

    def readings(self, spark: SparkSession) -> DataFrame:
        """Stream readings from the Parquet files in the source directory, oldest file first."""
        return (
            self.reader(spark).schema(to_ddl(READINGS_SCHEMA)).parquet(self.source_dir)
        )

    def start(self, stream_df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Call ``handler`` with each micro-batch of ``stream_df`` and its id, resuming from the checkpoint."""
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        writer = stream_df.writeStream.foreachBatch(
            temporary_results()(handler)
        ).trigger(**trigger)
        return writer.option(
            "checkpointLocation", f"{self.state_dir}/checkpoint"
        ).start()

    def identity(self, spark: SparkSession) -> str:
        """Return a job id that is stable across restarts and distinguishes this job's batches from others."""
        path = f"{self.state_dir}/identity.json"
        if files.read_json(spark, path) is None:
            files.write_json(spark, path, uuid.uuid4().hex[:12])
        return files.read_json(spark, path)


@dataclass(frozen=True)
class StateTable:
    """State that each micro-batch derives from the previous batch's state.

    Writes alternate between two directories so that a replayed batch can still read its input state.
    """

    folder: str
    layout: TableSchema

    def after(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the state written by the given batch."""
        return spark.read.schema(to_ddl(self.layout)).parquet(self._path(batch_id))

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Read the state written by the previous batch, or return None for the first batch."""
        return self.after(spark, batch_id - 1) if batch_id else None

    def save(self, batch_id: int, df: DataFrame) -> None:
        df.select(*self.layout).write.parquet(self._path(batch_id), mode="overwrite")

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{'odd' if batch_id % 2 else 'even'}"


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A Parquet table with one partition per batch. A replayed batch overwrites its own partition."""

    path: str

    def put(self, batch_name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.path}/batch={batch_name}", mode="overwrite")

    def read_as(self, spark: SparkSession, schema: TableSchema) -> DataFrame:
        return FolderTable(self.path).read_as(spark, schema)
