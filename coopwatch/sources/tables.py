"""The table interface that jobs read from and append to, and its Parquet implementations."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from coopwatch.functions.values import day_of
from coopwatch.operators.columns import create_local_df
from coopwatch.schema import TableSchema, to_ddl
from coopwatch.sources import files


class Table(ABC):
    """A table backed by a directory or a database."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows with the stored schema. Fails if the table does not exist."""

    @abstractmethod
    def read_as(self, spark: SparkSession, schema: TableSchema) -> DataFrame:
        """Read all rows with the given schema. Returns an empty DataFrame if the table does not exist."""

    @abstractmethod
    def append(self, df: DataFrame) -> int:
        """Append rows, creating the table if needed, and return the number of rows written."""

    def from_id(self, spark: SparkSession, min_id: int) -> DataFrame:
        """Read the rows whose ``id_lectura`` is at least ``min_id``."""
        return self.read(spark).filter(F.col("id_lectura") >= min_id)

    def hold_still(self, df: DataFrame) -> DataFrame:
        """Return a snapshot of rows read from this table that supports cheap, repeatable reads."""
        return df


@dataclass(frozen=True)
class FolderTable(Table):
    """A directory of Parquet files. Concurrent writers are not supported."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def read_as(self, spark: SparkSession, schema: TableSchema) -> DataFrame:
        if not files.has_data(spark, self.path):
            return create_local_df(spark, [], schema)
        return spark.read.schema(to_ddl(schema)).parquet(self.path).select(*schema)

    def append(self, df: DataFrame) -> int:
        """Append rows using the existing partitioning, since Spark ignores files next to partition directories."""
        table = self._as_found(df.sparkSession)
        observation = Observation()
        table._writer(
            table._arrange(df).observe(observation, F.count("*").alias("n"))
        ).parquet(self.path, mode="append")
        return observation.get["n"]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not be derived from this table."""
        writer = self._writer(self._arrange(df)).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            files.validate_overwrite_path(df.sparkSession, self.path), mode="overwrite"
        )

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with rows derived from its current contents.

        The rows are first staged in a journal next to the table. If the job fails partway through
        the overwrite, :meth:`recover` completes it from the journal.
        """
        self._through_journal(df, {})

    def recover(self, spark: SparkSession) -> None:
        """Complete any interrupted rewrite. Call this before deriving the rows for the next one."""
        pending = files.read_json(spark, self._pending_note)
        if pending is not None:
            self._apply(
                spark.read.schema(pending["schema"]).parquet(self._journal), pending
            )
            files.write_json(spark, self._pending_note, None)

    def _as_found(self, spark: SparkSession) -> "FolderTable":
        has_partitions, has_root_files = (
            files.has_glob_match(spark, self.path, pattern)
            for pattern in ("dia=*", "*.parquet")
        )
        if has_partitions and has_root_files:
            raise ValueError(
                f"{self.path} has files beside its daily folders; Spark would ignore them"
            )
        if has_partitions and not isinstance(self, DatePartitionedTable):
            return DatePartitionedTable(self.path)
        return FolderTable(self.path) if has_root_files else self

    @property
    def _journal(self) -> str:
        return f"{self.path.rstrip('/')}.journal/rows"

    @property
    def _pending_note(self) -> str:
        return f"{self.path.rstrip('/')}.journal/pending.json"

    def _through_journal(self, df: DataFrame, metadata: dict) -> None:
        spark = df.sparkSession
        if files.read_json(spark, self._pending_note) is not None:
            raise RuntimeError(
                f"An earlier rewrite of {self.path} is unfinished; call recover() first"
            )
        df.write.parquet(self._journal, mode="overwrite")
        files.write_json(
            spark, self._pending_note, {**metadata, "schema": to_ddl(dict(df.dtypes))}
        )
        FolderTable.recover(self, spark)

    def _apply(self, df: DataFrame, metadata: dict) -> None:
        self.overwrite(df)

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write


@dataclass(frozen=True)
class DatePartitionedTable(FolderTable):
    """A table partitioned by ``dia``, the date of the ``time`` column. Partitions can be rewritten individually."""

    time: str = "hora"

    def recover(self, spark: SparkSession) -> None:
        """Complete any interrupted rewrite, then partition the table by date if needed to allow per-day rewrites."""
        super().recover(spark)
        if self._as_found(spark) is not self:
            self.rewrite(spark.read.parquet(self.path, mergeSchema=True))

    def days(self, spark: SparkSession) -> list[date]:
        """Return the partition dates in ascending order."""
        partition_values = (
            name.removeprefix("dia=") for name in files.names(spark, self.path)
        )
        return sorted(
            date.fromisoformat(value)
            for value in partition_values
            if value[0].isdigit()
        )

    def read_days(
        self, spark: SparkSession, schema: TableSchema, days: Collection[date]
    ) -> DataFrame:
        """Read the rows for the given days, pruning all other partitions."""
        partition_filter = F.col("dia").isin(*days) | (
            F.col("dia").isNull() & F.lit(None in days)
        )
        return (
            self.read_as(spark, {**schema, "dia": "date"})
            .filter(partition_filter)
            .select(*schema)
        )

    def rewrite_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Like :meth:`rewrite`, but overwrite only the partitions for ``days``. All rows must fall on those days."""
        self._through_journal(
            df, {"days": sorted(day.isoformat() for day in days if day)}
        )

    def _apply(self, df: DataFrame, metadata: dict) -> None:
        if "days" not in metadata:
            return self.overwrite(df)
        observation = Observation()
        output_df = self._arrange(df).observe(
            observation, F.expr("collect_set(string(dia)) AS days")
        )
        self._writer(output_df).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        for empty_day in set(metadata["days"]) - set(observation.get["days"]):
            df.limit(0).write.parquet(f"{self.path}/dia={empty_day}", mode="overwrite")

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Rebalance so that small partitions produce one file and skewed ones are split across tasks.
        return df.withColumn("dia", day_of(self.time)).hint("rebalance", "dia")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.partitionBy("dia")
