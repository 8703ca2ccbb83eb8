"""Numeric and timestamp column expressions. Missing values are always null here, never NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coopwatch.schema import quoted


def all_finite(*names: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite, and false otherwise."""
    predicate = " AND ".join(f"abs({quoted(name)}) < double('inf')" for name in names)
    return F.expr(f"coalesce({predicate}, false)")


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if(abs({quoted(name)}) < double('inf'), {quoted(name)}, NULL)")


def day_of(timestamp_col: str) -> Column:
    """Return the local date of a timestamp column, aliased as ``dia``."""
    return F.expr(f"CAST({quoted(timestamp_col)} AS date) AS dia")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two ``timestamp_ntz`` values, regardless of the session time zone."""
    return (end - start).cast("decimal(20, 6)")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if the total is 0."""
    return F.coalesce(F.try_divide(part * 100.0, total), F.lit(0.0))


def steady_mean(name: str) -> Column:
    """Return the mean clamped to [min, max], so that a constant column's mean has no rounding error."""
    column = quoted(name)
    return F.expr(f"least(greatest(avg({column}), min({column})), max({column}))")
