"""Range-partition a sort order into *slices* of about equal size, using sampled boundary keys.

Sampled keys come from real rows, so the range starting at a slice's k-th last sampled key contains
at least that slice's last k keys. Replicating this range to the next slice, flagged as *overlap*
rows, gives every row its k preceding keys without a second pass or a join.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coopwatch.runtime import materialize, rows_per_task

SLICE = "_slice"
IS_OVERLAP = "_borrowed"

_SAMPLED_KEYS_PER_SLICE = 300
_SLICE_TO_OVERLAP_RATIO = 20

# The sample is itself ranked in slices of this size, found recursively from a much smaller sample.
_SAMPLE_SLICE_ROWS = 500_000

# Smaller slices do not justify the overhead of a separate task.
_MIN_SLICE_ROWS = 4_000

_JSON_OPTIONS = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries that split rows ordered by ``key`` into slices of about ``slice_rows`` rows.

    ``starts`` holds the first key of every slice except the first, and ``handovers`` the key at which
    each of those slices' overlap begins, both as JSON strings. ``crowded`` lists the skewed slices,
    where duplicate keys push the row count above twice the target size.
    """

    key: Sequence[str]
    slice_rows: int
    starts: Sequence[str] = ()
    handovers: Sequence[str] = ()
    crowded: Sequence[int] = ()

    @property
    def n_slices(self) -> int:
        return len(self.starts) + 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Label rows with their ``SLICE`` and add overlap copies, flagged with ``IS_OVERLAP``."""
        if self.n_slices == 1:
            return df.repartition(1).withColumns(
                {SLICE: F.spark_partition_id(), IS_OVERLAP: F.lit(False)}
            )
        if not self.handovers:
            return with_bucket_index(df, self.key, self.starts, SLICE).withColumn(
                IS_OVERLAP, F.lit(False)
            )
        # Overlap starts and slice starts alternate, so a row with an odd bucket index belongs to two slices.
        boundaries = [
            boundary for pair in zip(self.handovers, self.starts) for boundary in pair
        ]
        return (
            with_bucket_index(df, self.key, boundaries, "_passed")
            .withColumn(
                SLICE,
                F.expr(
                    "explode(sequence(int(_passed div 2), int((_passed + 1) div 2)))"
                ),
            )
            .withColumn(IS_OVERLAP, F.expr(f"{SLICE} > _passed div 2"))
            .drop("_passed")
        )

    def distribute(self, labelled_df: DataFrame) -> DataFrame:
        """Repartition to one partition per slice."""
        return (
            labelled_df
            if self.n_slices == 1
            else labelled_df.repartitionById(self.n_slices, SLICE)
        )


def find_slice_boundaries(
    df: DataFrame,
    key: Sequence[str],
    overlap: int = 0,
    n_rows: int | None = None,
    slice_rows: int | None = None,
) -> SliceBoundaries:
    """Compute range boundaries on ``key`` so that each slice also includes the preceding ``overlap`` keys.

    Pass ``n_rows``, even as an estimate, to skip the count job. ``slice_rows`` overrides the default
    slice size, which is derived from the cluster configuration.
    """
    n_rows = df.count() if n_rows is None else n_rows
    slice_rows = slice_rows or _choose_slice_size(df.sparkSession, n_rows)
    n_slices = math.ceil(n_rows / slice_rows)
    if n_slices <= 1:
        return SliceBoundaries(key, slice_rows)

    # Each slice spans `stride` sampled keys. Undersample slightly so that sampling variance does
    # not create an extra, nearly empty slice at the end.
    stride = max(_SAMPLED_KEYS_PER_SLICE, _SLICE_TO_OVERLAP_RATIO * overlap)
    stride = max(min(stride, slice_rows), overlap)
    n_sampled = min(math.ceil((n_slices - 0.3) * stride), n_rows)
    sample_df = df.selectExpr(*key).sample(fraction=n_sampled / n_rows, seed=0)
    boundaries, sample_size = _select_boundary_keys(
        sample_df, n_sampled, f"key_no % {stride} IN (0, {stride - overlap})"
    )

    start_ranks = [rank for rank in sorted(boundaries) if rank and rank % stride == 0]
    start_offsets = [
        0,
        *(boundaries[rank - overlap].rows_before for rank in start_ranks),
    ]
    end_offsets = [*(boundaries[rank].rows_before for rank in start_ranks), sample_size]
    return SliceBoundaries(
        key,
        math.ceil(n_rows / n_slices),
        starts=[boundaries[rank].key for rank in start_ranks],
        handovers=(
            [boundaries[rank - overlap].key for rank in start_ranks] if overlap else ()
        ),
        crowded=[
            i
            for i, (start, end) in enumerate(zip(start_offsets, end_offsets))
            if end - start > 2 * stride
        ],
    )


def array_literal(json_items: Sequence[str], item_type: str) -> str:
    """Build a SQL array literal from one JSON string, which is cheap to parse and is constant-folded."""
    # JSON-escape quotes, which would end the SQL string, and dollar signs, which trigger variable substitution.
    escaped = re.sub(
        "['$]", lambda match: rf"\u{ord(match[0]):04x}", ",".join(json_items)
    )
    return f"from_json(r'[{escaped}]', 'array<{item_type}>', {_JSON_OPTIONS})"


def _choose_slice_size(spark: SparkSession, n_rows: int) -> int:
    """Return a slice size that fits in a task and, unless the table is tiny, balances load across all cores."""
    n_cores = max(
        min(spark.sparkContext.defaultParallelism, n_rows // _MIN_SLICE_ROWS), 1
    )
    n_waves = max(math.ceil(n_rows / rows_per_task(spark) / n_cores), 1)
    return max(math.ceil(n_rows / (n_waves * n_cores)), 1)


def _select_boundary_keys(
    sample_df: DataFrame, n_rows: int, predicate: str
) -> tuple[dict[int, Row], int]:
    """Rank a sample of about ``n_rows`` rows; return the boundary keys by dense rank and the exact sample size."""
    key = ", ".join(sample_df.columns)
    key_offsets = row_offsets = [0]
    if n_rows > _SAMPLE_SLICE_ROWS:
        sample_df = materialize(sample_df)
    boundaries = find_slice_boundaries(
        sample_df, sample_df.columns, n_rows=n_rows, slice_rows=_SAMPLE_SLICE_ROWS
    )
    partitioned_df = boundaries.distribute(boundaries.assign(sample_df))
    if boundaries.n_slices > 1:
        counts_df = partitioned_df.groupBy(SLICE).agg(
            F.expr(f"struct(count(DISTINCT struct({key})), count(*))")
        )
        counts_by_slice = dict(counts_df.collect())
        sizes = zip(
            *(
                counts_by_slice.get(slice_id, (0, 0))
                for slice_id in range(boundaries.n_slices)
            )
        )
        key_offsets, row_offsets = (
            list(accumulate(counts, initial=0)) for counts in sizes
        )

    def global_rank_sql(offsets: Sequence[int], rank_function: str) -> str:
        slice_offset = (
            f"get({array_literal(list(map(str, offsets)), 'bigint')}, {SLICE})"
        )
        return f"{slice_offset} + {rank_function} OVER (PARTITION BY {SLICE} ORDER BY {key})"

    ranked_df = partitioned_df.selectExpr(
        f"to_json(struct({key}), {_JSON_OPTIONS}) AS key",
        f"{global_rank_sql(key_offsets, 'dense_rank()')} - 1 AS key_no",
        f"{global_rank_sql(row_offsets, 'rank()')} - 1 AS rows_before",
        f"{global_rank_sql(row_offsets, 'row_number()')} AS rows_so_far",
        f"lead(false, 1, true) OVER (PARTITION BY {SLICE} ORDER BY {key}) AS is_last",
    )
    boundary_rows = ranked_df.filter(
        f"is_last OR (rows_so_far = rows_before + 1 AND {predicate})"
    ).collect()
    return {row.key_no: row for row in boundary_rows}, max(
        (row.rows_so_far for row in boundary_rows), default=0
    )


def with_bucket_index(
    df: DataFrame, key: Sequence[str], boundaries: Sequence[str], name: str
) -> DataFrame:
    """Add a bucket index column: the number of sorted ``boundaries`` at or below each row's key.

    Uses a binary search with one projection per bit of the index, so the generated code stays
    small even with many boundaries.
    """
    dtypes = dict(df.dtypes)
    key_type = f"struct<{', '.join(f'{column}: {dtypes[column]}' for column in key)}>"
    df = df.selectExpr("*", f"struct({', '.join(key)}) AS _key", f"0 AS {name}")
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = array_literal(boundaries[2**bit - 1 :: 2 ** (bit + 1)], key_type)
        df = df.withColumn(
            name,
            F.expr(f"shiftleft({name}, 1) + if(get({pivots}, {name}) <= _key, 1, 0)"),
        )
    return df.drop("_key")
