"""Window functions over a global sort order, without moving all rows to a single partition.

A window with no partition key runs in a single task, and one partitioned by module or day suffers
from skew. This module range-partitions the data into evenly sized slices (see
:mod:`coopwatch.operators.cuts`) and runs ordinary windows within each. Lookbacks use overlap rows
copied from earlier slices. Cumulative aggregates start from the aggregate of all earlier slices,
which requires collecting one value per slice to the driver.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coopwatch.operators.cuts import (
    IS_OVERLAP,
    SLICE,
    SliceBoundaries,
    array_literal,
    find_slice_boundaries,
)
from coopwatch.runtime import materialize, materialize_and_count

_COPY_NO = "_copy_no"


@dataclass(frozen=True)
class RangeSlices:
    """A range-partitioned table, before the shuffle (``labelled``) and after it (``rows``).

    Add the columns returned by these methods to ``rows``, then call :func:`drop_lookback_rows`.
    Each cumulative aggregate requires a pass over ``labelled``.
    """

    cuts: SliceBoundaries
    labelled: DataFrame
    rows: DataFrame

    def window(self, *partition_by: str) -> WindowSpec:
        """Return an ordered window within each slice. ``partition_by`` must be a prefix of the sort key."""
        return Window.partitionBy(SLICE, *partition_by).orderBy(
            *self.cuts.key[len(partition_by) :]
        )

    def position(self) -> Column:
        """Return the zero-based global row number."""
        offset = self._of_earlier_slices(F.count("*"), add, "bigint")
        return F.coalesce(offset, F.lit(0)) + F.row_number().over(self.window()) - 1

    def running_total(self, value: Column) -> Column:
        """Return the cumulative sum of an integer expression, including the current row."""
        offset = self._of_earlier_slices(F.sum(value), add, "bigint")
        return F.coalesce(offset, F.lit(0)) + F.sum(value).over(self._so_far())

    def running_max(self, value: Column, value_type: str) -> Column:
        """Return the cumulative maximum of a numeric expression, including the current row."""
        return F.greatest(
            self._of_earlier_slices(F.max(value), max, value_type),
            F.max(value).over(self._so_far()),
        )

    def _so_far(self) -> WindowSpec:
        return self.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _of_earlier_slices(
        self, agg_expr: Column, combine: Callable, value_type: str
    ) -> Column:
        """Return ``agg_expr`` over all slices preceding each row's slice, or null if they have no values."""
        slice_aggs = {}
        if self.cuts.n_slices > 1:
            slice_aggs = dict(
                self.labelled.filter(f"NOT {IS_OVERLAP}")
                .groupBy(SLICE)
                .agg(agg_expr)
                .collect()
            )
        acc, prefix_aggs = None, []
        for slice_id in range(self.cuts.n_slices):
            prefix_aggs.append("null" if acc is None else str(acc))
            if (value := slice_aggs.get(slice_id)) is not None:
                acc = value if acc is None else combine(acc, value)
        return F.expr(f"get({array_literal(prefix_aggs, value_type)}, {SLICE})")


def slice_by_range(
    df: DataFrame,
    order_by: Sequence[str],
    lookback: int = 0,
    *,
    distinct: bool = False,
    n_rows: int | None = None,
    slice_rows: int | None = None,
) -> RangeSlices:
    """Range-partition ``df`` on ``order_by``, copying at least ``lookback`` preceding rows into each slice.

    With ``distinct``, duplicates are dropped in the same shuffle and ``order_by`` must list all columns.
    If sampling finds more ties than fit in a slice, they are first deduplicated map-side (``distinct``)
    or given a unique tiebreaker so that slice boundaries can fall between them.
    """
    boundaries = find_slice_boundaries(df, order_by, lookback, n_rows, slice_rows)
    if boundaries.crowded and distinct:
        df, distinct = df.distinct(), False
    elif boundaries.crowded:
        # Materialize the tiebreaker ids, since a retried task could assign them differently.
        df, n_rows = materialize_and_count(
            df.withColumn(_COPY_NO, F.monotonically_increasing_id())
        )
        boundaries = find_slice_boundaries(
            df, [*order_by, _COPY_NO], lookback, n_rows, slice_rows
        )
    labelled_df = boundaries.assign(df)
    partitioned_df = boundaries.distribute(labelled_df)
    return RangeSlices(
        boundaries,
        labelled_df,
        partitioned_df.distinct() if distinct else partitioned_df,
    )


def drop_lookback_rows(df: DataFrame) -> DataFrame:
    """Drop the overlap rows and helper columns added by slicing."""
    return df.filter(f"NOT {IS_OVERLAP}").drop(SLICE, IS_OVERLAP, _COPY_NO)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    start: int = 0,
    n_rows: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``start``, ordered by ``order_by``. Reads ``df`` several times."""
    slices = slice_by_range(df, order_by, n_rows=n_rows)
    return drop_lookback_rows(
        slices.rows.withColumn(output_col, slices.position() + start)
    )


def deduplicate_with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Drop duplicates and add zero-based row numbers. ``order_by`` must list all columns."""
    slices = slice_by_range(df, order_by, distinct=True)
    deduped_df = materialize(slices.rows)
    return drop_lookback_rows(
        deduped_df.withColumn(
            output_col, RangeSlices(slices.cuts, deduped_df, deduped_df).position()
        )
    )


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, output_col: str
) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, with a one-based rank as the first column."""
    top_df = (
        df.orderBy(*order_by).limit(limit).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_df.selectExpr(
        f"int(monotonically_increasing_id() + 1) AS {output_col}", "*"
    )
