"""Per-group models: a separate scaler, forest and score offset for each group, such as a module or a week.

The number of models grows with the data, so they stay in a table and are never collected or
broadcast. Scoring cogroups rows with their model; large groups are split into shards, with the
model replicated to each shard.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopwatch.functions import trees
from coopwatch.operators.forest import (
    ForestSettings,
    grow_forests,
    path_length_to_score,
    with_anomaly_flag,
)
from coopwatch.operators.joins import Lookup
from coopwatch.operators.quantiles import exact_quantiles
from coopwatch.operators.scaling import fit_scalers
from coopwatch.runtime import materialize, materialize_with_metrics, rows_per_task
from coopwatch.schema import FEATURES, READING_HASH, PREDICTION_SCHEMA, to_ddl

# A model replica is about a tenth the size of a shard with this many rows.
_SHARD_ROWS = 20_000


@dataclass(frozen=True)
class ModelFamily:
    """A set of per-group models, stored in ``models`` as one row per group.

    The columns are the ``keys``, the scaler (``n_rows``, ``mean``, ``std``), the forest (``seed``,
    ``max_samples``, ``nodes``), ``contamination``, ``score_offset`` and ``per_module``.
    """

    models: DataFrame
    keys: Sequence[str]
    per_module: bool

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``anomalia`` and ``anomaly_score``; both are null for a group that has no model."""
        return self.score_materialized(materialize(features), features.columns)

    def score_materialized(self, features: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score already materialized ``features``, returning the ``keep`` columns and the predictions."""
        group_sizes = features.groupBy(*self.keys).agg(F.count("*").alias("n_rows"))
        scored_df = _walk(features, group_sizes, self.models, self.keys, keep)
        return with_anomaly_flag(scored_df, F.expr("_raw - _offset")).drop(
            "_raw", "_offset"
        )


def train_family(
    features: DataFrame,
    keys: Sequence[str],
    settings: ForestSettings = ForestSettings(),
    *,
    per_module: bool = False,
    keep: Sequence[str] | None = None,
) -> tuple[ModelFamily, DataFrame]:
    """Fit one model per group; return the family and the predictions with the ``keep`` columns (default: all).

    ``features`` is read several times and must be materialized.
    """
    keys = list(keys)
    keep = features.columns if keep is None else keep
    scalers = Lookup.of(fit_scalers(features, keys), keys)
    zscore_exprs = [
        f"({name} - mean[{i}]) / std[{i}] AS {name}" for i, name in enumerate(FEATURES)
    ]
    zscores = scalers.join(features).selectExpr(
        *keys, READING_HASH, "n_rows", f"bigint({settings.seed}) AS seed", *zscore_exprs
    )
    forests = materialize(
        grow_forests(zscores, keys, READING_HASH, settings, scalers.size)
    )
    models = scalers.join(forests)

    uncalibrated_models = models.withColumn("score_offset", F.lit(0.0))
    scored_df = _walk(
        features,
        scalers.table,
        uncalibrated_models,
        keys,
        list(dict.fromkeys([*keep, *keys])),
    )
    scored_df = materialize(scored_df.drop("_offset"))
    offsets = Lookup.of(
        exact_quantiles(
            scored_df, keys, "_raw", {"score_offset": settings.contamination}
        ),
        keys,
    )
    metadata_cols = {
        "contamination": F.lit(settings.contamination),
        "per_module": F.lit(per_module),
    }
    family = ModelFamily(
        offsets.join(models).withColumns(metadata_cols), keys, per_module
    )
    return family, with_anomaly_flag(
        offsets.join(scored_df), F.expr("_raw - score_offset")
    ).select(*keep, *PREDICTION_SCHEMA)


def _walk(
    features: DataFrame,
    group_sizes: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Score each row with its group's model, returning the ``keep`` columns, ``_raw`` score and model ``_offset``.

    ``group_sizes`` holds ``n_rows`` for each group.
    """
    keys, keep = list(keys), list(keep)
    shard_rows = min(_SHARD_ROWS, rows_per_task(features.sparkSession))
    group_sizes = group_sizes.selectExpr(
        *keys, f"ceil(n_rows / {shard_rows}) AS _shards"
    )
    group_sizes, (n_groups, min_key, max_key) = materialize_with_metrics(
        group_sizes, F.count("*"), F.min(keys[0]), F.max(keys[0])
    )
    shard_counts = Lookup(group_sizes, keys, n_groups)
    # Unlike the join alone, this filter is pushed down to the scan of a stored model family.
    models = models.filter(F.col(keys[0]).between(min_key, max_key))
    # The input is materialized, so the generated ids are stable across task retries.
    sharded_df = shard_counts.join(
        features.withColumn("_shard", F.xxhash64(F.monotonically_increasing_id()))
    )
    sharded_df = sharded_df.selectExpr(
        *dict.fromkeys([*keys, *keep, *FEATURES]), "pmod(_shard, _shards) AS _shard"
    )
    model_replicas = shard_counts.join(models).selectExpr(
        *keys,
        "explode(sequence(0, _shards - 1)) AS _shard",
        "mean",
        "std",
        "max_samples",
        "nodes",
        "score_offset",
    )
    feature_names = list(FEATURES)

    def score_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
        normalized_lengths = offset = pa.nulls(len(shard), pa.float64())
        if len(shard) and len(model):
            mean, std = (model[name][0].values.to_numpy() for name in ("mean", "std"))
            zscores = (
                trees.as_matrix(shard.select(feature_names).columns) - mean
            ) / std
            path_lengths = trees.PathLengthEvaluator(
                trees.unpack_nodes(model["nodes"][0])
            )(zscores)
            normalized_lengths = pa.array(
                trees.normalize_path_length(
                    path_lengths, model["max_samples"][0].as_py()
                )
            )
            offset = pa.repeat(model["score_offset"][0], len(shard))
        return (
            shard.select(keep)
            .append_column("_raw", normalized_lengths)
            .append_column("_offset", offset)
        )

    output_schema = {
        **dict(features.select(*keep).dtypes),
        "_raw": "double",
        "_offset": "double",
    }
    cogrouped = sharded_df.groupBy(*keys, "_shard").cogroup(
        model_replicas.groupBy(*keys, "_shard")
    )
    return cogrouped.applyInArrow(score_shard, to_ddl(output_schema)).withColumn(
        "_raw", path_length_to_score(F.col("_raw"))
    )
