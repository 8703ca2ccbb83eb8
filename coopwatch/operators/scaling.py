"""Feature standardization: fit and apply scalers, and profile the resulting z-scores."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coopwatch.functions.values import day_of, steady_mean
from coopwatch.operators.columns import create_local_df, unpivot_columns
from coopwatch.operators.quantiles import QUARTILES, approximate_quantiles, describe
from coopwatch.schema import FEATURES, SCALER_SCHEMA

# Features with a standard deviation below this are treated as constant and scaled by 1.
MIN_STD = 1e-9

CLIPPED_SCALER_SCHEMA = {
    "feature": "string",
    "n_rounds": "int",
    "n_kept": "bigint",
    "mean": "double",
    "std": "double",
}

# Values within this tolerance of a clipping bound are treated as in range.
_LIMIT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Scaler:
    """Mean and standard deviation of each feature, in feature order."""

    mean: Sequence[float]
    std: Sequence[float]
    n_rows: int | None = None

    @classmethod
    def identity(cls) -> "Scaler":
        """Return a no-op scaler for features that are already standardized."""
        return cls([0.0] * len(FEATURES), [1.0] * len(FEATURES))

    @classmethod
    def from_table(cls, params_df: DataFrame) -> "Scaler":
        """Build a scaler from a parameter table with one row per feature."""
        rows = params_df.orderBy("feature_no").take(len(FEATURES) + 1)
        if [row.feature_no for row in rows] != list(range(len(FEATURES))):
            raise ValueError(
                f"A scaler needs exactly one row for each of the {len(FEATURES)} features"
            )
        return cls(
            [row["mean"] for row in rows], [row["std"] for row in rows], rows[0].n_rows
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        params = enumerate(zip(FEATURES, self.mean, self.std))
        return create_local_df(
            spark,
            [(i, name, self.n_rows, mean, std) for i, (name, mean, std) in params],
            SCALER_SCHEMA,
        )

    def zscores(self) -> list[Column]:
        """Return a ``(value - mean) / std`` expression for each feature."""
        params = zip(FEATURES, self.mean, self.std)
        return [
            F.expr(f"({name} - double('{mean}')) / double('{std}')")
            for name, mean, std in params
        ]

    def transform(self, features: DataFrame) -> DataFrame:
        """Replace the feature columns with their z-scores. Also supports streaming DataFrames."""
        return features.withColumns(dict(zip(FEATURES, self.zscores())))


def fit_scalers(features: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit one scaler per group, returning ``n_rows`` and the ``mean`` and population ``std`` arrays."""
    std_exprs = ", ".join(
        f"if(stddev_pop({name}) < {MIN_STD}, 1, stddev_pop({name}))"
        for name in FEATURES
    )
    return features.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_rows"),
        F.array(*map(steady_mean, FEATURES)).alias("mean"),
        F.expr(f"array({std_exprs}) AS std"),
    )


def fit_scaler(features: DataFrame) -> Scaler:
    """Fit a single scaler on all rows. Raises ``ValueError`` if the input is empty."""
    stats = fit_scalers(features, []).first()
    if stats.n_rows == 0:
        raise ValueError("There is no complete feature row to fit a scaler on")
    return Scaler(stats["mean"], stats["std"], stats.n_rows)


def explode_scalers(scalers: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Explode the output of :func:`fit_scalers` into one row per group and feature."""
    exploded = scalers.select(
        "*", F.posexplode(F.lit(list(FEATURES))).alias("feature_no", "feature")
    )
    return exploded.selectExpr(
        *group_cols,
        "feature_no",
        "feature",
        "n_rows",
        "mean[feature_no] AS mean",
        "std[feature_no] AS std",
    )


def fit_clipped_scaler(
    features: DataFrame, n_sigma: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Fit outlier-robust scaler parameters by sigma clipping each feature independently.

    Each iteration permanently excludes values more than ``n_sigma`` standard deviations from the mean
    and refits, until convergence or ``max_iterations``. The retained values always form an interval, so
    each refit is a single aggregation over the unconverged features, and no rows are rewritten.
    """
    bounds = dict.fromkeys(FEATURES, (-math.inf, math.inf))
    params = {}
    for iteration in range(max_iterations + 1):
        stats_by_feature = _compute_clipped_stats(features, bounds)
        bounds = {}
        for name, stats in stats_by_feature.items():
            params[name] = (
                name,
                iteration,
                stats["n"],
                stats["mean"],
                stats["std"] if stats["std"] >= MIN_STD else 1.0,
            )
            max_deviation = n_sigma * stats["std"] + _LIMIT_TOLERANCE
            lower = stats["mean"] - max_deviation
            upper = stats["mean"] + max_deviation
            if stats["min"] < lower or stats["max"] > upper:
                bounds[name] = (max(stats["min"], lower), min(stats["max"], upper))
        if not bounds:
            break
    return create_local_df(
        features.sparkSession,
        [params[name] for name in FEATURES if name in params],
        CLIPPED_SCALER_SCHEMA,
    )


def _compute_clipped_stats(
    features: DataFrame, bounds: dict[str, tuple[float, float]]
) -> dict:
    """Compute count, mean, std, min and max of each feature's in-range values, omitting features with none."""
    values = features.select(
        F.posexplode(F.expr(f"CAST(array({', '.join(bounds)}) AS array<double>)"))
    )
    lower_bounds, upper_bounds = (
        ", ".join(f"double('{bound}')" for bound in side)
        for side in zip(*bounds.values())
    )
    stats = (
        values.filter(
            f"col BETWEEN array({lower_bounds})[pos] AND array({upper_bounds})[pos]"
        )
        .groupBy("pos")
        .agg(
            steady_mean("col").alias("mean"),
            *map(
                F.expr,
                [
                    "count(*) AS n",
                    "stddev_pop(col) AS std",
                    "min(col) AS min",
                    "max(col) AS max",
                ],
            ),
        )
    )
    feature_names = list(bounds)
    return {feature_names[row.pos]: row for row in stats.collect()}


def describe_features(zscores: DataFrame) -> DataFrame:
    """Compute count, mean, sample std, min, max and exact quartiles per feature. Scans ``zscores`` twice."""
    # Every value is joined and grouped by feature, which is much cheaper by index than by name.
    values = zscores.selectExpr(
        f"posexplode(CAST(array({', '.join(FEATURES)}) AS array<double>)) AS (feature_no, z)"
    )
    stats = describe(values, ["feature_no"], "z", QUARTILES)
    return stats.withColumn(
        "feature", F.get(F.lit(list(FEATURES)), "feature_no")
    ).selectExpr(
        "feature",
        "n_rows",
        "round(mean, 6) AS mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def approximate_feature_quartiles(
    zscores: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute count, min, max and approximate quartiles per feature in a single pass."""
    return (
        unpivot_columns(zscores, [], FEATURES, "feature", "z")
        .groupBy("feature")
        .agg(
            F.count("z").alias("n_rows"),
            F.min("z").alias("min_value"),
            *approximate_quantiles("z", QUARTILES, rank_error),
            F.max("z").alias("max_value"),
        )
    )


def compute_daily_drift(zscores: DataFrame) -> DataFrame:
    """Compute z-score statistics per day and feature to measure drift from the fitted mean 0 and std 1."""
    metric_exprs = ", ".join(
        f"""named_struct('feature', '{name}', 'n_rows', count(*), 'mean_z', avg({name}),
                         'std_z', stddev_pop({name}), 'mean_abs_z', avg(abs({name})))"""
        for name in FEATURES
    )
    daily_stats = zscores.groupBy(day_of("hora")).agg(
        F.expr(f"array({metric_exprs}) AS features")
    )
    return daily_stats.select("dia", F.inline("features"))
