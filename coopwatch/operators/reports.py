"""Reports on a results table: readings with an anomaly flag (``anomalia``) and usually a score.

Results may be edited manually, so every report expects the output of :func:`conform_results`.
Rows are uniquely identified by ``row_no``, their position in the results.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from coopwatch.functions.parsing import (
    is_missing,
    parse_flag,
    parse_number,
    parse_time,
    parse_whole_number,
)
from coopwatch.functions.values import finite_or_null, percentage
from coopwatch.operators.columns import (
    normalize_column_names,
    require_columns,
    unpivot_columns,
)
from coopwatch.operators.ordering import (
    drop_lookback_rows,
    slice_by_range,
    with_row_number,
    rank_top_n,
)
from coopwatch.operators.quantiles import QUARTILES, approximate_quantiles, describe
from coopwatch.runtime import materialize_and_count
from coopwatch.schema import FEATURES, READING_HASH, READING_KEYS, SENSORS, quoted

logger = logging.getLogger(__name__)

# Row position in the source file, used when the file has its own ``row_no`` column.
POSITION = "_position"

_REPORTED_SENSORS = (*SENSORS, "o2")
_INTEGER_COLUMNS = ("row_no", "id_lectura", "modulo", READING_HASH)
_NON_FEATURE_COLUMNS = (
    "row_no",
    POSITION,
    *READING_KEYS,
    READING_HASH,
    "anomalia",
    "anomaly_score",
)


def conform_results(results: DataFrame) -> DataFrame:
    """Cast any known string or numeric columns to their expected types, replacing NaN with null.

    Only ``anomalia`` is required. ``hora`` is left unchanged, since only some reports need a timestamp.
    """
    results = require_columns(normalize_column_names(results), ["anomalia"])
    casts = {"anomalia": parse_flag(F.col("anomalia").cast("string"))}
    for name, dtype in results.dtypes:
        if name in _INTEGER_COLUMNS and dtype == "string":
            casts[name] = parse_whole_number(name)
        elif name in (*_REPORTED_SENSORS, "anomaly_score"):
            casts[name] = (
                parse_number(name)
                if dtype == "string"
                else F.expr(f"nanvl(double({name}), NULL)")
            )
    return results.withColumns(casts)


def conform_zscores(raw_df: DataFrame) -> DataFrame:
    """Cast the string columns of a z-score file to their expected types.

    An unknown column is treated as a feature if all its non-missing values parse as numbers.
    Checking this requires a pass over the file.
    """
    numeric_cols = [name for name in raw_df.columns if name in FEATURES]
    unknown_cols = {
        name: F.col(quoted(name))
        for name in raw_df.columns
        if name not in (*FEATURES, *_NON_FEATURE_COLUMNS)
    }
    if unknown_cols:
        checks_df = raw_df.agg(
            *(
                F.every(is_missing(col) | parse_number(col).isNotNull())
                for col in unknown_cols.values()
            )
        )
        numeric_cols += [
            name
            for name, is_numeric in zip(unknown_cols, checks_df.first())
            if is_numeric
        ]
    key_casts = {
        name: parse_whole_number(name)
        for name in raw_df.columns
        if name in _INTEGER_COLUMNS
    }
    return raw_df.withColumns(
        {**key_casts, **{name: parse_number(quoted(name)) for name in numeric_cols}}
    )


def get_sensor_columns(results: DataFrame) -> list[str]:
    """Return the reported sensor columns present in ``results``."""
    return [name for name in _REPORTED_SENSORS if name in results.columns]


def filter_anomalies(results: DataFrame) -> DataFrame:
    """Return the rows whose anomaly flag is exactly 1."""
    return results.filter("anomalia = 1")


def filter_valid_timestamps(results: DataFrame) -> DataFrame:
    """Parse ``hora`` as a timestamp and drop rows where it is missing or invalid."""
    if dict(results.dtypes)["hora"] == "string":
        results = results.withColumn("hora", parse_time("hora"))
    return results.filter("hora IS NOT NULL")


def summarize_results(results: DataFrame) -> DataFrame:
    """Return total, normal and anomalous counts and the anomaly percentage as ``metrica``/``valor`` rows.

    Flags are summed, so a flag of 2 counts twice in this report, unlike in any other.
    """
    totals_df = results.selectExpr(
        "count(*) AS total", "coalesce(sum(anomalia), 0) AS anomalias"
    )
    anomaly_pct = F.bround(percentage(F.col("anomalias"), F.col("total")), 4)
    metrics_df = totals_df.select(
        "total",
        F.expr("total - anomalias AS normales"),
        "anomalias",
        anomaly_pct.alias("porcentaje_anomalias"),
    )
    return unpivot_columns(metrics_df, [], metrics_df.columns, "metrica", "valor")


def unpivot_finite_values(
    results: DataFrame, variables: Sequence[str], keep: Sequence[str] = ("anomalia",)
) -> DataFrame:
    """Unpivot ``variables`` into ``variable``/``valor`` rows, replacing non-finite values with null."""
    return unpivot_columns(results, keep, variables, "variable", "valor").withColumn(
        "valor", finite_or_null("valor")
    )


def describe_by_class(
    results: DataFrame, variables: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact statistics of each variable's finite values, grouped by anomaly flag."""
    return describe(
        unpivot_finite_values(results, variables),
        ["anomalia", "variable"],
        "valor",
        quantiles,
    )


def stats_by_class(
    results: DataFrame, variables: Sequence[str], stats_df: DataFrame | None = None
) -> DataFrame:
    """Return the reported statistics per class, reusing ``stats_df`` from :func:`describe_by_class` if given."""
    if stats_df is None:
        stats_df = describe_by_class(results, variables, {"median": 0.5})
    filtered_df = stats_df.filter(F.col("variable").isin(*variables))
    return filtered_df.select(
        "anomalia",
        "variable",
        "n_values",
        "mean",
        "median",
        "std",
        "min_value",
        "max_value",
    )


def sensor_stats(results: DataFrame, stats_df: DataFrame | None = None) -> DataFrame:
    """Return :func:`stats_by_class` for every sensor present."""
    return stats_by_class(results, get_sensor_columns(results), stats_df)


def score_stats(results: DataFrame, stats_df: DataFrame | None = None) -> DataFrame:
    """Return :func:`stats_by_class` for the anomaly score."""
    return stats_by_class(results, ["anomaly_score"], stats_df).drop("variable")


def approximate_quartiles(results: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of each sensor and the score per class, in one pass."""
    values_df = unpivot_finite_values(
        results, [*get_sensor_columns(results), "anomaly_score"]
    ).filter("valor IS NOT NULL")
    return values_df.groupBy("anomalia", "variable").agg(
        F.count("*").alias("n_values"),
        F.min("valor").alias("min_value"),
        *approximate_quantiles("valor", QUARTILES, rank_error),
        F.max("valor").alias("max_value"),
    )


def get_top_anomalies(results: DataFrame, limit: int = 50) -> DataFrame:
    """Return the anomalies with the lowest scores, keeping all columns."""
    return rank_top_n(
        filter_anomalies(results),
        [F.asc_nulls_last("anomaly_score"), "row_no"],
        limit,
        "anomaly_rank",
    )


def get_earliest_anomalies(
    results: DataFrame, limit: int = 10, ties: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Return the earliest anomalies that have a valid timestamp."""
    earliest_df = rank_top_n(
        filter_valid_timestamps(filter_anomalies(results)),
        ["hora", *ties],
        limit,
        "time_rank",
    )
    return earliest_df.select(
        "time_rank", "hora", "modulo", *get_sensor_columns(results), "anomaly_score"
    )


def count_by_module(results: DataFrame) -> DataFrame:
    """Count anomalies (``cantidad``) per non-null module, omitting modules with none."""
    return (
        filter_anomalies(results)
        .filter("modulo IS NOT NULL")
        .groupBy("modulo")
        .agg(F.count("*").alias("cantidad"))
    )


def rank_modules(counts_df: DataFrame) -> DataFrame:
    """Add a one-based ``module_rank``, ordered by ``cantidad`` descending and then by module."""
    keyed_df, n_modules = materialize_and_count(
        counts_df.selectExpr("*", "-cantidad AS _fewer")
    )
    ranked_df = with_row_number(
        keyed_df, ["_fewer", "modulo"], "module_rank", start=1, n_rows=n_modules
    )
    return ranked_df.selectExpr(*counts_df.columns, "int(module_rank) AS module_rank")


def count_by_hour(results: DataFrame) -> DataFrame:
    """Count anomalies (``cantidad``) per hour of the day, omitting hours with none."""
    anomalies = filter_valid_timestamps(filter_anomalies(results))
    return anomalies.groupBy(F.hour("hora").alias("hora_dia")).agg(
        F.count("*").alias("cantidad")
    )


def get_feature_columns(zscores: DataFrame) -> list[str]:
    """Return the numeric columns of a z-score table, excluding key and prediction columns."""
    numeric_cols = [
        field.name
        for field in zscores.schema
        if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in _NON_FEATURE_COLUMNS]


def row_counts_match(results: DataFrame, zscores: DataFrame) -> bool:
    """Return whether the two tables have the same row count, logging a warning if not."""
    tagged_df = results.selectExpr("true AS is_result").union(
        zscores.selectExpr("false AS is_result")
    )
    n_results, n_zscores = tagged_df.selectExpr(
        "count_if(is_result)", "count_if(NOT is_result)"
    ).first()
    if n_results != n_zscores:
        logger.warning(
            "%d results but %d rows of z-scores: the two are not paired",
            n_results,
            n_zscores,
        )
    return n_results == n_zscores


def deviation_by_feature(
    results: DataFrame, zscores: DataFrame, join_keys: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Rank features by mean absolute z-score across anomalies. ``join_keys`` must uniquely identify a row."""
    feature_cols = get_feature_columns(zscores)
    anomaly_zscores = zscores.join(
        filter_anomalies(results), list(join_keys), "left_semi"
    )
    means_df = anomaly_zscores.agg(
        *(F.avg(F.abs(finite_or_null(name))).alias(name) for name in feature_cols)
    )
    long_df = unpivot_columns(
        means_df, [], feature_cols, "feature", "promedio_abs_zscore"
    )
    order_by = [F.desc_nulls_last("promedio_abs_zscore"), "feature"]
    return rank_top_n(long_df, order_by, len(feature_cols), "feature_rank").select(
        *long_df.columns, "feature_rank"
    )


def find_dominant_feature(results: DataFrame, zscores: DataFrame) -> DataFrame:
    """Return the feature with the largest finite absolute z-score for each anomaly, along with its z-score."""
    candidates_sql = ", ".join(
        f"if(abs({col}) < double('inf'), struct(abs({col}) AS size, {-i} AS early, {col} AS z), NULL)"
        for i, col in enumerate(map(quoted, get_feature_columns(zscores)))
    )
    joined_df = (
        filter_anomalies(results)
        .select("row_no", "id_lectura", "modulo")
        .join(
            zscores.selectExpr("row_no", f"array_max(array({candidates_sql})) AS top"),
            "row_no",
            "left",
        )
    )
    feature = F.get(F.lit(get_feature_columns(zscores)), -F.col("top.early"))
    return joined_df.select(
        "row_no",
        "id_lectura",
        "modulo",
        feature.alias("feature"),
        F.col("top.z").alias("zscore"),
    )


def find_anomaly_episodes(results: DataFrame) -> DataFrame:
    """Return one row per run of consecutive anomalies in each module's time-ordered readings.

    Uses gaps and islands: the cumulative count of unflagged rows is constant within a run, so it serves as the run id.
    """
    valid_df = filter_valid_timestamps(results.filter("modulo IS NOT NULL"))
    slices = slice_by_range(
        valid_df.select("modulo", "hora", "row_no", "anomalia", "anomaly_score"),
        ["modulo", "hora", "row_no"],
    )
    runs_df = drop_lookback_rows(
        slices.rows.withColumn(
            "run", slices.running_total(F.expr("int(anomalia != 1)"))
        )
    )
    return (
        filter_anomalies(runs_df)
        .groupBy("modulo", "run")
        .agg(
            F.min_by("row_no", F.struct("hora", "row_no")).alias("first_row_no"),
            F.min("hora").alias("started"),
            F.max("hora").alias("ended"),
            F.count("*").alias("cantidad"),
            F.min(finite_or_null("anomaly_score")).alias("lowest_score"),
        )
        .select(
            "first_row_no", "modulo", "started", "ended", "cantidad", "lowest_score"
        )
    )
