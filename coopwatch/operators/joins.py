"""Skew-safe joins between a large table and a lookup table with one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopwatch.runtime import (
    broadcast_rows,
    materialize,
    materialize_and_count,
    rows_per_task,
)

_BITS_PER_KEY = 4


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with at most one row per join key, and its row count."""

    table: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        table, size = materialize_and_count(table)
        return cls(table, keys, size)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        A small lookup is broadcast in full. For a large one, only the rows for hot keys are broadcast;
        the remaining keys cannot overload a task and use a sort-merge join. With no join keys, the
        lookup's single row is attached to every input row.
        """
        keys, spark = list(self.keys), df.sparkSession
        if not keys:
            lookup_row = self.table.select(F.struct("*")).scalar()
            return df.withColumn("_only_row", lookup_row).select(
                *df.columns, "_only_row.*"
            )
        if self.size <= broadcast_rows(spark):
            return df.join(F.broadcast(self.table), keys, how)

        key_counts = df.groupBy(*keys).agg(F.count("*").alias("_size"))
        skewed_keys = key_counts.filter(F.col("_size") > rows_per_task(spark)).orderBy(
            F.desc("_size")
        )
        hot_keys = F.broadcast(
            materialize(skewed_keys.limit(broadcast_rows(spark)).select(*keys))
        )
        hot_lookup = F.broadcast(self.table.join(hot_keys, keys, "left_semi"))
        hot_df = df.join(hot_keys, keys, "left_semi").join(hot_lookup, keys, how)
        remaining_df = df.join(hot_keys, keys, "left_anti").join(
            self.table.hint("merge"), keys, how
        )
        return hot_df.unionByName(remaining_df)

    def join_sparse(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Like :meth:`join`, but for wide rows with a low match rate. Most unmatched rows skip the shuffle.

        The keys of a large lookup are hashed into a blocked Bloom filter, stored as a table of 64-bit words
        small enough to broadcast. Only rows that pass the filter go through the exact join.
        """
        n_words = broadcast_rows(df.sparkSession)
        if not 0 < n_words < self.size:
            return self.join(df, how)

        dtypes = dict(self.table.dtypes)
        hash_expr = f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in self.keys)})"
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )

        def with_bloom_columns(input_df: DataFrame) -> DataFrame:
            exprs = (
                f"shiftrightunsigned(_hash, {6 * _BITS_PER_KEY}) % {n_words} AS _word",
                f"{mask_expr} AS _bits",
            )
            return input_df.withColumn("_hash", F.expr(hash_expr)).selectExpr(
                "* EXCEPT (_hash)", *exprs
            )

        bloom_df = materialize(
            with_bloom_columns(self.table)
            .groupBy("_word")
            .agg(F.bit_or("_bits").alias("_set"))
        )
        probed_df = with_bloom_columns(df).join(F.broadcast(bloom_df), "_word", "left")
        may_match = F.expr("(_bits & _set) <=> _bits")
        joined_df = self.join(probed_df.filter(may_match).select(*df.columns), how)
        if how in ("inner", "left_semi"):
            return joined_df
        return joined_df.unionByName(
            probed_df.filter(~may_match).select(*df.columns), allowMissingColumns=True
        )
