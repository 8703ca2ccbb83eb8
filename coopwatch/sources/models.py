"""Persist models as plain Parquet tables that any tool can read."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coopwatch.functions import trees
from coopwatch.operators.columns import cast_to_schema
from coopwatch.operators.forest import MAX_SAMPLED_ROWS, Forest, Model
from coopwatch.operators.logs import get_max_id
from coopwatch.operators.model_family import ModelFamily
from coopwatch.operators.ordering import with_row_number
from coopwatch.operators.scaling import Scaler, explode_scalers
from coopwatch.runtime import materialize, run_concurrently
from coopwatch.schema import (
    MODEL_VERSIONS_SCHEMA,
    NODES_SCHEMA,
    SCALER_SCHEMA,
    TABLE_SCHEMAS,
)
from coopwatch.sources import files
from coopwatch.sources.catalog import table_path
from coopwatch.sources.tables import FolderTable

_MAX_NODES = 2 * MAX_SAMPLED_ROWS


def save_scaler(spark: SparkSession, scaler: Scaler, path: str) -> None:
    """Write a scaler's parameter table, overwriting any existing one."""
    FolderTable(path).overwrite(scaler.to_table(spark).coalesce(1))


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    return Scaler.from_table(FolderTable(path).read_as(spark, SCALER_SCHEMA))


@dataclass(frozen=True)
class ModelStore:
    """A model registry backed by the ``model_versions``, ``model_scalers`` and ``model_nodes`` tables.

    The version with the highest id is the deployed one. The version row is written last, so a
    partially saved model is never visible.
    """

    folder: str

    def latest_ids(self, spark: SparkSession, limit: int = 1) -> list[int]:
        """Return the ids of the latest versions in descending order."""
        return [version.model_id for version in self._latest(spark, limit)]

    def load(self, spark: SparkSession, model_id: int | None = None) -> Model:
        """Load the given model, or the deployed one by default. Raises ``LookupError`` if it does not exist."""
        versions = self._latest(spark, 1, model_id)
        if not versions:
            raise LookupError(
                f"No model {'' if model_id is None else f'{model_id} '}is saved in {self.folder}"
            )
        return self._assemble(spark, versions[0])

    def load_last_two(self, spark: SparkSession) -> tuple[Model, Model]:
        """Load the deployed and previous models. If only one version exists, it is returned for both."""
        versions = self._latest(spark, 2)
        if not versions:
            raise LookupError(f"No model is saved in {self.folder}")
        return self._assemble(spark, versions[0]), self._assemble(spark, versions[-1])

    def load_scaler(self, spark: SparkSession) -> Scaler:
        """Load the scaler with the highest model id, without loading its forest."""
        scalers_df = self._read(spark, "model_scalers")
        return Scaler.from_table(
            scalers_df.filter(F.col("model_id") == get_max_id(scalers_df, "model_id"))
        )

    def save(self, spark: SparkSession, model: Model) -> Model:
        """Save a model as the latest version and return it with its assigned id."""
        model = replace(model, model_id=self._next_id(spark))
        fields = ("model_id", "contamination", "score_offset", "seed", "per_module")
        columns = {
            **{name: [getattr(model, name)] for name in fields},
            **{
                name: [getattr(model.scaler, name)]
                for name in ("n_rows", "mean", "std")
            },
            "max_samples": [model.forest.max_samples],
            "nodes": trees.pack_nodes(model.forest.nodes),
        }
        self._append(spark.createDataFrame(pa.table(columns)), [])
        return model

    def save_family(self, family: ModelFamily) -> None:
        """Save each model in a family as a new version, in key order, along with its key columns."""
        first_id = self._next_id(family.models.sparkSession)
        self._append(
            materialize(
                with_row_number(family.models, family.keys, "model_id", first_id)
            ),
            family.keys,
        )

    def _read(self, spark: SparkSession, name: str) -> DataFrame:
        return self._table(name).read_as(spark, TABLE_SCHEMAS[name])

    def _table(self, name: str) -> FolderTable:
        return FolderTable(table_path(self.folder, name))

    def _latest(
        self, spark: SparkSession, limit: int, model_id: int | None = None
    ) -> list[Row]:
        versions_df = self._read(spark, "model_versions").drop("trained_at")
        if model_id is not None:
            versions_df = versions_df.filter(F.col("model_id") == model_id)
        return versions_df.orderBy(F.desc("model_id")).take(limit)

    def _assemble(self, spark: SparkSession, version: Row) -> Model:
        model_filter = f"model_id = {version.model_id}"
        scaler, nodes = run_concurrently(
            spark,
            lambda: Scaler.from_table(
                self._read(spark, "model_scalers").filter(model_filter)
            ),
            lambda: self._read(spark, "model_nodes")
            .filter(model_filter)
            .select(*NODES_SCHEMA)
            .limit(_MAX_NODES + 1)
            .toArrow(),
        )
        if not 0 < len(nodes) <= _MAX_NODES:
            raise ValueError(
                f"Model {version.model_id} must have between 1 and {_MAX_NODES} nodes"
            )
        forest = Forest(
            {name: nodes[name].to_numpy() for name in NODES_SCHEMA}, version.max_samples
        )
        return Model(
            scaler,
            forest,
            version.score_offset,
            version.contamination,
            version.seed,
            bool(version.per_module),
            version.model_id,
        )

    def _next_id(self, spark: SparkSession) -> int:
        # Nodes are written first, so that table also contains the ids of incomplete saves.
        return get_max_id(self._read(spark, "model_nodes"), "model_id") + 1

    def _append(self, models_df: DataFrame, keys: Sequence[str]) -> None:
        nodes_df = models_df.select("model_id", "nodes.*").select(
            "model_id", F.inline(F.arrays_zip(*NODES_SCHEMA))
        )
        scalers_df = explode_scalers(models_df, ["model_id"])
        versions_df = cast_to_schema(
            models_df.withColumn("trained_at", F.localtimestamp()),
            MODEL_VERSIONS_SCHEMA,
            keys,
        )
        self._table("model_nodes").append(
            cast_to_schema(nodes_df, TABLE_SCHEMAS["model_nodes"])
        )
        self._table("model_scalers").append(
            cast_to_schema(scalers_df, TABLE_SCHEMAS["model_scalers"])
        )
        self._table("model_versions").append(
            versions_df.select(*MODEL_VERSIONS_SCHEMA, *keys)
        )


@dataclass(frozen=True)
class ModuleModelStore:
    """A table with one row per module, holding that module's scaler, forest and offset."""

    path: str

    def save(self, family: ModelFamily) -> None:
        """Write the model family, overwriting any existing one."""
        # Each row holds an entire forest, so keep row groups small enough to read in one batch.
        # Sorting by module lets a batch prune the row groups of other modules.
        sorted_df = family.models.sortWithinPartitions("modulo")
        writer = sorted_df.write.options(
            **{"parquet.block.size": 16 << 20, "parquet.enable.dictionary": False}
        )
        writer.parquet(
            files.validate_overwrite_path(family.models.sparkSession, self.path),
            mode="overwrite",
        )

    def load(self, spark: SparkSession) -> ModelFamily:
        models_df = spark.read.parquet(self.path)
        first_row = models_df.select("per_module").first()
        return ModelFamily(
            models_df, ["modulo"], first_row is None or first_row.per_module
        )
