"""Isolation forests on Spark: sampling, training, scoring and threshold calibration.

Training needs only a sample whose size is fixed by the settings, so after one filtered scan its
cost is independent of the data size. Scoring is map-only, with the forest sent to every task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopwatch.functions import trees
from coopwatch.operators.quantiles import exact_quantiles
from coopwatch.operators.scaling import Scaler, fit_scaler
from coopwatch.runtime import materialize, rows_per_task
from coopwatch.schema import FEATURES, NODES_SCHEMA, READING_HASH, to_ddl

PACKED_NODES_DDL = f"struct<{', '.join(f'{name}: array<{dtype}>' for name, dtype in NODES_SCHEMA.items())}>"

# Upper limit on n_trees * max_samples. It bounds the training sample held by a single task, and
# therefore the size of the forest sent to every scoring task.
MAX_SAMPLED_ROWS = 1_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. ``contamination`` is the fraction of training rows to flag."""

    n_trees: int = 100
    max_samples: int = 256
    contamination: float = 0.005
    seed: int = 42

    def __post_init__(self):
        if (
            self.n_trees < 1
            or not 1 <= self.max_samples <= MAX_SAMPLED_ROWS / self.n_trees
        ):
            raise ValueError(
                f"n_trees times max_samples must be between 1 and {MAX_SAMPLED_ROWS}"
            )
        if not 0 < self.contamination <= 0.5:
            raise ValueError("contamination must be above 0 and at most 0.5")


@dataclass(frozen=True, eq=False)
class Forest:
    """Fitted isolation trees and the sample size per tree."""

    nodes: trees.Nodes
    max_samples: int

    def mean_path(self, zscores: Sequence[Column | str]) -> Column:
        """Return the mean path length across all trees, given eleven finite z-scores."""
        return self._walk(*zscores)

    @cached_property
    def _walk(self):
        evaluator = trees.PathLengthEvaluator(self.nodes)

        @F.arrow_udf("double")
        def mean_path(*zscores: pa.Array) -> pa.Array:
            return pa.array(evaluator(trees.as_matrix(zscores)))

        # Prevent filters on the score from being pushed below its projection, which would run the UDF twice.
        return mean_path.asNondeterministic()


@dataclass(frozen=True)
class Model:
    """The scaler, forest and offset used for scoring. ``per_module`` records how features are derived."""

    scaler: Scaler
    forest: Forest
    score_offset: float
    contamination: float
    seed: int | None = None
    per_module: bool = False
    model_id: int | None = None

    def raw_score(self) -> Column:
        """Return the raw score for unscaled features, from -1 (most anomalous) to 0."""
        return raw_score(
            self.forest.mean_path(self.scaler.zscores()), self.forest.max_samples
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``anomalia`` and ``anomaly_score`` to unscaled feature rows. Supports streaming DataFrames."""
        return with_anomaly_flag(features, self.raw_score() - self.score_offset)


def raw_score(mean_path: Column, max_samples: int) -> Column:
    """Convert a mean path length to a raw score for trees fitted on ``max_samples`` rows."""
    return path_length_to_score(trees.normalize_path_length(mean_path, max_samples))


def path_length_to_score(normalized_path_length: Column) -> Column:
    """Compute ``-2 ** -x``: -1 for a row isolated at the root, -0.5 for a row at average depth."""
    return -F.pow(F.lit(2.0), -normalized_path_length)


def with_anomaly_flag(df: DataFrame, anomaly_score: Column) -> DataFrame:
    """Add ``anomaly_score`` and the ``anomalia`` flag, which is 1 if and only if the score is negative."""
    scored_df = df.withColumn("anomaly_score", anomaly_score)
    return scored_df.selectExpr(
        "* EXCEPT (anomaly_score)",
        "int(anomaly_score < 0) AS anomalia",
        "anomaly_score",
    )


def explain_scores(zscores: DataFrame, model: Model) -> DataFrame:
    """Score already standardized rows, keeping the intermediate ``mean_path`` and ``raw_score`` columns."""
    path_lengths_df = zscores.withColumn("mean_path", model.forest.mean_path(FEATURES))
    scored_df = path_lengths_df.withColumn(
        "raw_score", raw_score(F.col("mean_path"), model.forest.max_samples)
    )
    return with_anomaly_flag(scored_df, F.col("raw_score") - model.score_offset)


def grow_forests(
    zscores: DataFrame,
    keys: Sequence[str],
    identity: str,
    settings: ForestSettings,
    n_groups: int = 1,
) -> DataFrame:
    """Fit one forest per group and seed; return the keys, ``seed``, ``max_samples`` and packed ``nodes``.

    Each row of ``zscores`` must include its ``seed`` and its group size ``n_rows``. Rows are ordered
    pseudo-randomly by a hash of the seed and their ``identity`` column, so the forest does not
    depend on partitioning. Only a prefix of that order passes the filter before the shuffle.
    """
    n_trees = settings.n_trees
    max_samples = settings.max_samples
    features = list(FEATURES)
    group_cols = [*keys, "seed"]
    # Oversample by ten standard deviations so that the sample pool always has enough rows.
    pool_size = n_trees * max_samples + 10 * (n_trees * max_samples) ** 0.5 + 100

    def fit_group(pool: pa.Table) -> pa.Table:
        n_rows = pool["n_rows"][0].as_py()
        seed = pool["seed"][0].as_py()
        size = min(max_samples, n_rows)
        shuffled = pool.sort_by([(name, "ascending") for name in ["_draw", *features]])
        nodes = trees.grow_trees_from_pool(
            trees.as_matrix(shuffled.select(features).columns),
            n_rows,
            n_trees,
            size,
            seed,
        )
        key_row = pool.select(group_cols).slice(0, 1)
        return key_row.append_column(
            "max_samples", pa.array([size], pa.int32())
        ).append_column("nodes", trees.pack_nodes(nodes))

    output_schema = {
        **dict(zscores.select(*group_cols).dtypes),
        "max_samples": "int",
        "nodes": PACKED_NODES_DDL,
    }
    hashed_df = zscores.selectExpr(
        *group_cols, "n_rows", *FEATURES, f"xxhash64(bigint(seed), {identity}) AS _draw"
    )
    sampled_df = hashed_df.filter(
        f"shiftrightunsigned(_draw, 11) / {2.0**53}D < {pool_size}D / n_rows"
    )
    if keys:
        # Small groups cost as much to fit as large ones, so partitions must not be coalesced by size.
        spark = zscores.sparkSession
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            int(n_groups * min(pool_size / rows_per_task(spark), 1)),
        )
        sampled_df = sampled_df.repartition(n_tasks, *group_cols)
    return sampled_df.groupBy(*group_cols).applyInArrow(
        fit_group, to_ddl(output_schema)
    )


def fit_forests(
    zscores: DataFrame,
    n_rows: int,
    identity: str,
    settings: ForestSettings,
    seeds: Sequence[int],
) -> list[Forest]:
    """Fit one forest per seed on the same ``n_rows`` rows in a single pass."""
    seeded_df = zscores.withColumn("n_rows", F.lit(n_rows)).withColumn(
        "seed", F.explode(F.lit(sorted(set(seeds))))
    )
    forests_table = grow_forests(seeded_df, [], identity, settings).toArrow()
    forests_by_seed = {
        seed.as_py(): Forest(trees.unpack_nodes(nodes), max_samples.as_py())
        for seed, max_samples, nodes in zip(*forests_table.columns)
    }
    return [forests_by_seed[seed] for seed in seeds]


def train(
    features: DataFrame,
    settings: ForestSettings = ForestSettings(),
    *,
    scaler: Scaler | None = None,
    identity: str = READING_HASH,
    per_module: bool = False,
    keep: Sequence[str] = ("*",),
) -> tuple[Model, DataFrame]:
    """Fit the scaler, forest and offset; return the model and the scored rows with their ``keep`` columns.

    ``features`` is read three times and should be materialized. Each row is scored by the
    forest once. Pass ``Scaler.identity()`` if the features are already standardized.
    """
    if scaler is None:
        scaler = fit_scaler(features)
        n_rows = scaler.n_rows
    elif (n_rows := features.count()) == 0:
        raise ValueError("There is no complete feature row to grow a forest on")
    (forest,) = fit_forests(
        scaler.transform(features), n_rows, identity, settings, [settings.seed]
    )
    raw_score_col = raw_score(forest.mean_path(scaler.zscores()), forest.max_samples)
    scored_df = materialize(features.select(*keep, raw_score_col.alias("_raw")))
    (offset,) = exact_quantiles(
        scored_df, [], "_raw", {"offset": settings.contamination}
    ).first()
    model = Model(
        scaler, forest, offset, settings.contamination, settings.seed, per_module
    )
    return model, with_anomaly_flag(scored_df, F.col("_raw") - offset).drop("_raw")
