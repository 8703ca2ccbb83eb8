"""Point-in-time versions of the eleven features, using only data available when each reading arrived.

Readings arrive in id order. Each id is evaluated once, over a *context window* of its own rows and
those of the preceding ``CONTEXT_IDS`` ids, valid or not. The window's valid rows are sorted by time,
and the earliest gets deltas of 0. As a result, duplicates are retained, a late reading takes its lags
from the older rows in its window, and results are independent of batch boundaries.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coopwatch.functions.lookback import lag_within_reach
from coopwatch.operators.cleaning import is_valid
from coopwatch.operators.cuts import IS_OVERLAP, SLICE, find_slice_boundaries
from coopwatch.operators.features import (
    LAGS,
    LOOKBACK,
    drop_incomplete,
    features_from_lags,
    series_keys,
)
from coopwatch.operators.joins import Lookup
from coopwatch.operators.ordering import slice_by_range
from coopwatch.runtime import materialize
from coopwatch.schema import (
    FEATURES_SCHEMA,
    READING_KEYS,
    SENSORS,
    SERIES_ORDER,
    to_ddl,
)

CONTEXT_IDS = 50

# Process ids in chunks of this size to bound memory use per task.
_CHUNK_IDS = 2_000

# Enough rows to cover the context ids unless the duplicate rate is unusually high.
_TOP_ROWS = 2 * CONTEXT_IDS

# Hash buckets per module. The maximum ids of the buckets approximate where the module's context starts.
_ID_BUCKETS = CONTEXT_IDS * 5 // 4


def derive_live_features(
    readings: DataFrame,
    context: DataFrame | None = None,
    per_module: bool = False,
    n_rows: int | None = None,
) -> DataFrame:
    """The complete feature rows of ``readings``.

    ``context`` holds rows that arrived earlier. ``n_rows`` is the size of both together, if known.
    """
    series_cols = series_keys(per_module)
    df = _prepare_arrivals(readings, series_cols, wanted=True)
    if context is not None:
        df = df.unionByName(_prepare_arrivals(context, series_cols, wanted=False))

    boundaries = find_slice_boundaries(
        df, [*series_cols, "id_lectura"], CONTEXT_IDS, n_rows
    )
    df = (
        boundaries.assign(df)
        .withColumn("_wanted", F.expr(f"_wanted AND NOT {IS_OVERLAP}"))
        .drop(IS_OVERLAP)
    )
    if boundaries.crowded:
        is_skewed = F.col(SLICE).isin(*boundaries.crowded)
        skewed_df = _with_lags_by_time(
            df.filter(is_skewed).withColumnRenamed(SLICE, "_ids"),
            series_cols,
            boundaries.slice_rows,
        )
        lagged_df = _with_lags(
            boundaries.distribute(df.filter(~is_skewed)), series_cols
        ).unionByName(skewed_df)
    else:
        lagged_df = _with_lags(boundaries.distribute(df), series_cols)
    return drop_incomplete(features_from_lags(lagged_df, zero_first_delta=True)).select(
        *FEATURES_SCHEMA
    )


def get_context_ids(readings: DataFrame) -> list[int]:
    """Return the highest ``CONTEXT_IDS`` distinct ids in ascending order.

    Tries a top-N query first, which avoids a shuffle and almost always yields enough distinct ids.
    """
    ids_df = readings.select("id_lectura").dropna()
    top_rows = ids_df.orderBy(F.desc("id_lectura")).take(_TOP_ROWS)
    if len(top_rows) == _TOP_ROWS and len(set(top_rows)) < CONTEXT_IDS:
        top_rows = ids_df.distinct().orderBy(F.desc("id_lectura")).take(CONTEXT_IDS)
    return sorted({row.id_lectura for row in top_rows})[-CONTEXT_IDS:]


def get_latest_context(readings: DataFrame, per_module: bool = False) -> DataFrame:
    """Return the rows for each series' highest ``CONTEXT_IDS`` ids, the only context later readings need."""
    series_cols = series_keys(per_module)
    if not series_cols:
        latest_ids = get_context_ids(readings)
        return (
            readings.filter(f"id_lectura >= {latest_ids[0]}")
            if latest_ids
            else readings.limit(0)
        )
    # Bucket maxima are distinct ids, so the smallest of the top CONTEXT_IDS is a lower bound for the context.
    buckets = readings.groupBy(
        *series_cols, F.pmod(F.xxhash64("id_lectura"), F.lit(_ID_BUCKETS))
    )
    approx_bounds = _context_lower_bounds(
        buckets.agg(F.max("id_lectura").alias("id_lectura")), series_cols
    )
    recent_df = (
        approx_bounds.join(readings)
        .filter(f"id_lectura >= _floor OR _n_ids < {CONTEXT_IDS}")
        .select(*readings.columns)
    )
    exact_bounds = _context_lower_bounds(
        recent_df.select(*series_cols, "id_lectura").distinct(), series_cols
    )
    return (
        exact_bounds.join(readings)
        .filter("id_lectura >= _floor")
        .select(*readings.columns)
    )


def _context_lower_bounds(ids_df: DataFrame, series_cols: Sequence[str]) -> Lookup:
    """Return the minimum (``_floor``) and count (``_n_ids``) of each series' last ``CONTEXT_IDS`` distinct ids."""
    # Spark applies the window limit before the shuffle, so no single task receives all of a module's ids.
    recency = F.row_number().over(
        Window.partitionBy(*series_cols).orderBy(F.desc("id_lectura"))
    )
    latest = (
        ids_df.withColumn("_recency", recency)
        .filter(F.col("_recency") <= CONTEXT_IDS)
        .groupBy(*series_cols)
    )
    return Lookup.of(
        latest.agg(
            F.min("id_lectura").alias("_floor"), F.count("id_lectura").alias("_n_ids")
        ),
        series_cols,
    )


def _prepare_arrivals(
    readings: DataFrame, series_cols: Sequence[str], wanted: bool
) -> DataFrame:
    keyed_df = readings.dropna(subset=[*series_cols, "id_lectura"])
    return keyed_df.select(
        *READING_KEYS,
        *SENSORS,
        is_valid().alias("_valid"),
        F.lit(wanted).alias("_wanted"),
    )


def _with_lags(
    df: DataFrame, series_cols: Sequence[str], time_order: Sequence[str] = SERIES_ORDER
) -> DataFrame:
    """Return valid ``_wanted`` rows with ``LAGS`` from their context windows. ``df`` must be partitioned by slice."""
    id_rank = F.dense_rank().over(
        Window.partitionBy(SLICE, *series_cols).orderBy("id_lectura")
    )
    chunks_expr = (
        f"sequence(_rank div {_CHUNK_IDS}, (_rank + {CONTEXT_IDS}) div {_CHUNK_IDS})"
    )
    group_cols = [SLICE, *series_cols, "_chunk"]
    sorted_df = (
        df.withColumn("_rank", id_rank)
        .filter("_valid")
        .withColumn("_chunk", F.expr(f"explode({chunks_expr})"))
        .withColumn("_arrival", F.expr(f"_rank - _chunk * {_CHUNK_IDS}"))
        .withColumn("_wanted", F.expr("_wanted AND _arrival >= 0"))
        .select(*dict.fromkeys([*time_order, *group_cols]), "_arrival", "_wanted")
        .sortWithinPartitions(*group_cols, *time_order, "_wanted")
    )
    add_lags = partial(
        lag_within_reach,
        group=group_cols,
        arrival="_arrival",
        wanted="_wanted",
        lags=LAGS,
        reach=CONTEXT_IDS,
    )
    output_schema = {**dict(sorted_df.dtypes), **dict.fromkeys(LAGS, "double")}
    return sorted_df.mapInArrow(add_lags, to_ddl(output_schema)).select(
        *READING_KEYS, *SENSORS, *LAGS
    )


def _with_lags_by_time(
    df: DataFrame, series_cols: Sequence[str], slice_rows: int
) -> DataFrame:
    """Apply :func:`_with_lags` to id ranges (``_ids``) too large for one task by slicing them by time.

    Each slice needs two things from the other slices in its range: the preceding ``LOOKBACK`` rows
    of each id, and at least one row per id so that ids are ranked correctly. Both come from the last
    rows of each id in each slice, a small set regardless of skew. Excluding its skewed ids, a range
    has about ``slice_rows`` rows, so replication at most doubles a slice of that size.
    """
    slices = slice_by_range(df, ["_ids", *SERIES_ORDER], slice_rows=slice_rows)
    id_cols = ["_ids", *series_cols, "id_lectura", "_valid"]
    desc_window = Window.partitionBy(SLICE, *id_cols).orderBy(
        *map(F.desc, slices.cuts.key)
    )
    tail_df = slices.labelled.withColumn("_from_end", F.row_number().over(desc_window))
    tail_df = materialize(
        tail_df.filter(F.col("_from_end") <= LOOKBACK).drop("_from_end")
    )

    slice_spans = tail_df.groupBy("_ids").agg(
        F.min(SLICE).alias("_first"), F.max(SLICE).alias("_last")
    )
    last_target_slice = F.lead(SLICE, LOOKBACK).over(
        Window.partitionBy(*id_cols).orderBy(*slices.cuts.key)
    )
    target_slices_expr = (
        f"if(_until IS NULL, sequence(_first, _last), sequence({SLICE}, _until))"
    )
    replicated_df = (
        Lookup.of(slice_spans, ["_ids"])
        .join(tail_df.withColumn("_until", last_target_slice))
        .withColumn(
            "_target", F.expr(f"explode(array_remove({target_slices_expr}, {SLICE}))")
        )
        .withColumns({SLICE: F.col("_target"), "_wanted": F.lit(False)})
        .select(*slices.labelled.columns)
    )
    combined_df = slices.labelled.unionByName(replicated_df).repartitionById(
        slices.cuts.n_slices, SLICE
    )
    return _with_lags(combined_df, ["_ids", *series_cols], slices.cuts.key[1:])
