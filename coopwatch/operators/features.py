"""Derive the eleven model features from historical readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopwatch.functions.values import all_finite
from coopwatch.operators.cleaning import DISTINCT_ORDER, is_valid, filter_valid_readings
from coopwatch.operators.columns import cast_to_schema
from coopwatch.operators.ordering import RangeSlices, drop_lookback_rows, slice_by_range
from coopwatch.schema import (
    FEATURES_SCHEMA,
    FEATURES,
    READING_HASH,
    READINGS_SCHEMA,
    ROW_KEY,
)

# Number of preceding readings in a moving average window, in addition to the current one.
LOOKBACK = 4

# Sensors with trend features, mapped to their (moving average, delta) column names.
TREND_COLUMNS = {
    "temperatura": ("temp_ma5", "delta_temp"),
    "co2": ("co2_ma5", "delta_co2"),
}

# Lag columns required by the trend features, mapped to their (sensor, lag offset).
LAGS = {
    f"_{sensor}_{lag}": (sensor, lag)
    for sensor in TREND_COLUMNS
    for lag in range(1, LOOKBACK + 1)
}


def series_keys(per_module: bool) -> list[str]:
    """Return the partition columns of a time series, or an empty list if all modules form one series."""
    return ["modulo"] if per_module else []


def with_lags(slices: RangeSlices, partition_cols: Sequence[str]) -> DataFrame:
    """Add the ``LAGS`` columns to rows that are sliced by ``partition_cols`` and time."""
    window = slices.window(*partition_cols)
    lag_cols = {
        name: F.lag(sensor, lag).over(window) for name, (sensor, lag) in LAGS.items()
    }
    return drop_lookback_rows(slices.rows.withColumns(lag_cols))


def features_from_lags(df: DataFrame, zero_first_delta: bool = False) -> DataFrame:
    """Replace the ``LAGS`` columns with the six derived features.

    Moving averages skip infinite values; deltas do not. The first row of a series has null
    deltas, or zeros if ``zero_first_delta`` is set.
    """
    feature_exprs = {"hora_dia": "hour(hora)", "heat_index": "temperatura * humedad"}
    for sensor, (average_col, delta_col) in TREND_COLUMNS.items():
        values = [*(f"_{sensor}_{lag}" for lag in range(LOOKBACK, 0, -1)), sensor]
        total = " + ".join(
            f"if({value} < double('inf'), {value}, 0)" for value in values
        )
        count = " + ".join(f"if({value} < double('inf'), 1, 0)" for value in values)
        delta = f"{sensor} - _{sensor}_1"
        feature_exprs[average_col] = f"try_divide({total}, {count})"
        feature_exprs[delta_col] = (
            f"coalesce({delta}, 0)" if zero_first_delta else delta
        )
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    ).drop(*LAGS)


def derive_features(readings: DataFrame, per_module: bool = False) -> DataFrame:
    """Return the deduplicated valid readings with their features, including incomplete rows.

    By default all modules form one time series; ``per_module`` uses a separate series for each.
    Deduplication and window functions share a single shuffle.
    """
    partition_cols = series_keys(per_module)
    sort_cols = [
        *partition_cols,
        *(name for name in DISTINCT_ORDER if name not in partition_cols),
    ]
    slices = slice_by_range(
        filter_valid_readings(readings), sort_cols, LOOKBACK, distinct=True
    )
    return _with_reading_hash(features_from_lags(with_lags(slices, partition_cols)))


def _with_reading_hash(valid_df: DataFrame) -> DataFrame:
    return valid_df.withColumn(READING_HASH, F.xxhash64(*READINGS_SCHEMA))


def drop_incomplete(derived_df: DataFrame) -> DataFrame:
    """Keep the rows whose eleven features are all non-null and finite."""
    return derived_df.filter(all_finite(*FEATURES))


def history_features(readings: DataFrame, per_module: bool = False) -> DataFrame:
    """The complete feature rows of a readings table, each with the hash of its reading."""
    return drop_incomplete(derive_features(readings, per_module)).select(
        *FEATURES_SCHEMA, READING_HASH
    )


def attach_to_readings(
    derived_df: DataFrame, readings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join ``columns`` from ``derived_df`` back to the source readings.

    The readings are deduplicated on the join key first, so duplicates cause neither fan-out nor skew.
    """
    join_keys = list(ROW_KEY)
    deduplicated_df = _with_reading_hash(
        filter_valid_readings(readings)
    ).dropDuplicates(join_keys)
    return deduplicated_df.join(
        derived_df.select(*join_keys, *columns).hint("merge"), join_keys
    )


def cleaning_counts(readings: DataFrame, derived_df: DataFrame) -> DataFrame:
    """Return one row with the counts used by :func:`cleaning_funnel` and :func:`null_profile`.

    ``derived_df`` is ``derive_features(readings)``. It already contains the distinct valid readings,
    so only the invalid ones need to be deduplicated here.
    """
    invalid_df = cast_to_schema(
        readings.filter(~is_valid()), READINGS_SCHEMA
    ).distinct()
    distinct_count_exprs = [
        "count(*) AS n_distinct",
        "count_if(o2 IS NULL) AS missing_o2",
    ]
    valid_counts_df = derived_df.agg(
        *map(F.expr, distinct_count_exprs),
        F.expr("count(*) AS n_valid"),
        F.count_if(all_finite(*FEATURES)).alias("n_complete"),
        *(F.count_if(~all_finite(name)).alias(f"missing_{name}") for name in FEATURES),
    )
    counts_df = valid_counts_df.unionByName(
        invalid_df.selectExpr(*distinct_count_exprs), allowMissingColumns=True
    )
    counts_df = counts_df.unionByName(
        readings.selectExpr("count(*) AS n_loaded"), allowMissingColumns=True
    )
    return counts_df.selectExpr(
        *(f"sum({name}) AS {name}" for name in counts_df.columns)
    )


def cleaning_funnel(counts_df: DataFrame) -> DataFrame:
    """Return the row count after each cleaning stage, from :func:`cleaning_counts`."""
    stages = ("loaded", "distinct", "valid", "complete")
    stack_args = ", ".join(
        f"{stage_no}, '{stage}', n_{stage}" for stage_no, stage in enumerate(stages, 1)
    )
    return counts_df.selectExpr(
        f"stack({len(stages)}, {stack_args}) AS (stage_no, stage, n_rows)"
    )


def null_profile(counts_df: DataFrame) -> DataFrame:
    """Return missing value counts for each feature and the oxygen sensor, from :func:`cleaning_counts`."""
    stack_args = [
        *(f"'{name}', n_valid, missing_{name}" for name in FEATURES),
        "'o2', n_distinct, missing_o2",
    ]
    return counts_df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, n_rows, n_missing)"
    )
