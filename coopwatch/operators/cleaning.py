"""Standardization, validation and deduplication of sensor readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopwatch.operators.columns import (
    cast_to_schema,
    normalize_column_names,
    require_columns,
)
from coopwatch.operators.ordering import deduplicate_with_row_number
from coopwatch.schema import READING_KEYS, READINGS_SCHEMA, SERIES_ORDER, VALID_RANGES

# Chronological sort key covering all nine columns, so only exact duplicates tie.
DISTINCT_ORDER = (*SERIES_ORDER, "o2")


def standardize_readings(raw_df: DataFrame) -> DataFrame:
    """Convert a readings table from any source to the standard schema.

    Column names are trimmed and lower-cased, and ``o2`` is optional. Raises ``ValueError`` if any
    other column is missing or a ``hora`` value cannot be parsed as a timestamp.
    """
    raw_df = normalize_column_names(raw_df)
    if "o2" not in raw_df.columns:
        raw_df = raw_df.withColumn("o2", F.lit(None))
    require_columns(raw_df, READINGS_SCHEMA)
    if dict(raw_df.dtypes)["hora"] not in ("timestamp_ntz", "timestamp", "date"):
        raw_df = raw_df.withColumn("hora", F.col("hora").cast("string"))
        invalid_row = raw_df.filter(
            "hora IS NOT NULL AND try_cast(hora AS timestamp_ntz) IS NULL"
        ).first()
        if invalid_row is not None:
            raise ValueError(
                f"Reading {invalid_row.id_lectura} has a hora that is not a time: {invalid_row.hora!r}"
            )
    return raw_df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in READINGS_SCHEMA.items()
        )
    )


def is_valid() -> Column:
    """Return a non-null predicate for readings with an id, module, timestamp and all five sensors in range.

    Uses plain comparisons on the source columns to allow predicate pushdown. Spark orders NaN
    above every number, so ranges with no upper bound must exclude it explicitly.
    """
    conditions = [f"{key} IS NOT NULL" for key in READING_KEYS]
    for sensor, (low, high) in VALID_RANGES.items():
        upper_check = f"NOT isnan({sensor})" if high is None else f"{sensor} <= {high}"
        conditions.append(
            f"{sensor} IS NOT NULL AND {sensor} >= {low} AND {upper_check}"
        )
    return F.expr(" AND ".join(conditions))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the valid readings with NaN replaced by null. Duplicates are preserved."""
    return cast_to_schema(readings.filter(is_valid()), READINGS_SCHEMA)


def clean_series(readings: DataFrame) -> DataFrame:
    """Deduplicate the valid readings, add a zero-based ``row_position`` in time order and drop ``o2``."""
    deduped_df = deduplicate_with_row_number(
        filter_valid_readings(readings), DISTINCT_ORDER, "row_position"
    )
    return deduped_df.select("row_position", *READINGS_SCHEMA).drop("o2")
