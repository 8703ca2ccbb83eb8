"""Exact quantiles for groups of any size, without sorting or shuffling the raw values.

Spark's ``percentile`` holds all distinct values of a group in one task. Instead, each pass here
reduces a group to a histogram, which is aggregated map-side and whose size is independent of the
row count. Cumulative bin counts identify the *bracket*, the bin that contains a quantile.

The first pass uses logarithmic bins, which work at any scale. The final pass uses one bin per
distinct value within each bracket. Intermediate passes, which split the brackets into equal-width
bins, run only while a bracket has too many values for the final pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopwatch.operators.joins import Lookup
from coopwatch.runtime import materialize_with_metrics, rows_per_task

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Bins are 0.8% wide. The log of a double exceeds -750, so the offset keeps positive and negative bins disjoint.
_LOGARITHMIC_BIN = (
    "if(_value = 0, 0, signum(_value) * floor((ln(abs(_value)) + 750) * 128))"
)
_EVEN_SUB_BIN = "floor(try_divide(_value - {low}, {high} - {low}) * 65536)"


def describe(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact statistics of ``value_col`` per group, including ``quantiles`` (output name to probability).

    Also returns ``n_rows``, ``n_values``, ``mean``, ``std`` (sample), ``min_value`` and ``max_value``.
    Quantile p is interpolated at zero-based position p * (n - 1) of the non-null values, which must
    be finite. Keys must not be null. ``df`` is read at least twice.
    """
    values_df = df.selectExpr(*keys, f"double({value_col}) AS _value")
    probs = sorted(set(quantiles.values()))
    bound_exprs = [
        F.expr(bound)
        for i, prob in enumerate(probs)
        for bound in _quantile_bound_exprs(i, prob)
    ]
    contains_quantile = " OR ".join(
        f"first <= {_quantile_position_expr(prob)} AND {_quantile_position_expr(prob)} <= last"
        for prob in probs
    )
    bracket_size = F.expr(
        f"max(if(lowest < highest AND ({contains_quantile}), n, 0)) AS _inside"
    )

    bracketed_df = values_df
    bin_exprs = [_LOGARITHMIC_BIN]
    while True:
        bounds_df = (
            _build_histogram(bracketed_df, keys, bin_exprs)
            .groupBy(*keys)
            .agg(*bound_exprs, bracket_size)
        )
        bounds_df, (n_groups, max_bracket_size) = materialize_with_metrics(
            bounds_df, F.count("*"), F.max("_inside")
        )
        bracketed_df = Lookup(bounds_df, keys, n_groups).join(values_df)
        if (max_bracket_size or 0) <= rows_per_task(df.sparkSession):
            break
        bin_exprs = _bracket_bin_exprs(len(probs), _EVEN_SUB_BIN)

    stat_exprs = [
        "sum(n_rows) AS n_rows",
        "coalesce(sum(n), 0) AS n_values",
        "sum(total) / sum(nullif(n, 0)) AS mean",
        "sqrt(try_divide(sum(n * (variance + pow(total / n - group_mean, 2))), sum(n) - 1)) AS std",
        "min(lowest) AS min_value",
        "max(highest) AS max_value",
    ]
    exact_histogram = _build_histogram(
        bracketed_df, keys, _bracket_bin_exprs(len(probs), "_value")
    )
    stats_df = exact_histogram.groupBy(*keys).agg(
        *bound_exprs, *map(F.expr, stat_exprs)
    )
    quantile_exprs = [
        f"{_interpolation_expr(probs.index(prob), prob)} AS {name}"
        for name, prob in quantiles.items()
    ]
    return stats_df.selectExpr(
        *keys, *quantile_exprs, *stats_df.columns[-len(stat_exprs) :]
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return only the key and quantile columns from :func:`describe`."""
    return describe(df, keys, value_col, quantiles).select(*keys, *quantiles)


def approximate_quantiles(
    value_col: str, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Build single-pass quantile aggregates with a rank error of at most ``rank_error`` * n."""
    percentile_expr = f"percentile_approx({value_col}, array({', '.join(map(repr, quantiles.values()))}), {round(2 / rank_error)})"
    return [
        F.expr(f"{percentile_expr}[{i}] AS {name}") for i, name in enumerate(quantiles)
    ]


def _build_histogram(
    df: DataFrame, keys: Sequence[str], bin_exprs: Sequence[str]
) -> DataFrame:
    """Return one row per group and bin, with the zero-based ranks of its ``first`` and ``last`` values."""
    agg_exprs = [
        "count(*) AS n_rows",
        "count(_value) AS n",
        "min(_value) AS lowest",
        "max(_value) AS highest",
        "sum(_value) AS total",
        "var_pop(_value) AS variance",
    ]
    bins_df = df.groupBy(*keys, *map(F.expr, bin_exprs)).agg(*map(F.expr, agg_exprs))
    if not keys:
        bins_df = bins_df.repartition(1).withColumn("_task", F.spark_partition_id())
        keys = ["_task"]
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY lowest ROWS BETWEEN UNBOUNDED PRECEDING AND"
    running_window = f"OVER ({window_prefix} CURRENT ROW)"
    full_window = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    return bins_df.selectExpr(
        "*",
        f"sum(n) {running_window} - n AS first",
        f"sum(n) {running_window} - 1 AS last",
        f"sum(n) {full_window} AS n_values",
        f"try_divide(sum(total) {full_window}, sum(n) {full_window}) AS group_mean",
    )


def _quantile_position_expr(prob: float) -> str:
    return f"({prob!r}D * (n_values - 1))"


def _quantile_bound_exprs(index: int, prob: float) -> list[str]:
    """Build aggregates for the tightest known inclusive lower and upper bounds of a quantile."""
    position = _quantile_position_expr(prob)
    return [
        f"max(CASE WHEN last <= {position} THEN highest WHEN first <= {position} THEN lowest END) AS _low_{index}",
        f"min(CASE WHEN first >= {position} THEN lowest WHEN last >= {position} THEN highest END) AS _high_{index}",
    ]


def _bracket_bin_exprs(n_brackets: int, bin_template: str) -> list[str]:
    """Build interval and sub-bin keys: gaps between brackets get one bin each, and ``bin_template`` splits brackets."""
    interval_terms, cases = [], []
    for i in range(n_brackets):
        low, high = f"_low_{i}", f"_high_{i}"
        interval_terms.append(f"int(_value >= {low}) + int(_value > {high})")
        cases.append(
            f"WHEN _value >= {low} AND _value <= {high} THEN {bin_template.format(low=low, high=high)}"
        )
    return [" + ".join(interval_terms), f"CASE {' '.join(cases)} ELSE 0 END"]


def _interpolation_expr(index: int, prob: float) -> str:
    position = _quantile_position_expr(prob)
    return f"_low_{index} + (_high_{index} - _low_{index}) * ({position} - floor({position}))"
