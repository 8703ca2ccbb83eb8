"""Compute a monitor's polling cycles over a table, thousands of cycles per pass.

A cycle reads the rows for the next ``IDS_PER_CYCLE`` ids above the cursor, plus the preceding
``CONTEXT_IDS`` ids as context, and derives features from that block alone. A row's block is
determined by the rank of its id. Only the distinct ids are ranked; the rows are then bucketed by
each cycle's start id and shuffled once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopwatch.operators.cleaning import is_valid
from coopwatch.operators.cuts import with_bucket_index
from coopwatch.operators.features import (
    LOOKBACK,
    drop_incomplete,
    features_from_lags,
    with_lags,
)
from coopwatch.operators.live_features import CONTEXT_IDS, get_context_ids
from coopwatch.operators.ordering import deduplicate_with_row_number, slice_by_range
from coopwatch.runtime import materialize_and_count
from coopwatch.schema import FEATURES_SCHEMA, READING_KEYS, SENSORS, SERIES_ORDER

IDS_PER_CYCLE = 5_000
CYCLES_PER_PASS = 20_000

CYCLE_METRICS_SCHEMA = dict.fromkeys(
    ("cycle_no", "first_id", "last_id", "n_read", "n_context", "n_scored", "n_flagged"),
    "bigint",
)


@dataclass(frozen=True)
class Cycles:
    """A batch of cycles. ``blocks`` has each reading once per cycle that reads it, with ``cycle_no`` and ``is_new``."""

    blocks: DataFrame
    n_rows: int
    last_cycle: int
    last_id: int

    @classmethod
    def after(
        cls,
        readings: DataFrame,
        cursor: int,
        ids_per_cycle: int = IDS_PER_CYCLE,
        completed_cycles: int = 0,
        cycles_per_pass: int = CYCLES_PER_PASS,
    ) -> Iterator["Cycles"]:
        """Yield batches of cycles covering all readings above ``cursor``, numbered from ``completed_cycles + 1``."""
        context_ids = get_context_ids(readings.filter(f"id_lectura <= {cursor}"))
        input_df = readings.filter(
            f"id_lectura >= {context_ids[0]}"
            if context_ids
            else f"id_lectura > {cursor}"
        )
        ranges_df, n_cycles = materialize_and_count(
            _cycle_id_ranges(input_df, len(context_ids), ids_per_cycle)
        )
        for offset in range(0, n_cycles, cycles_per_pass):
            batch_ranges = sorted(
                ranges_df.filter(
                    F.col("cycle").between(offset, offset + cycles_per_pass - 1)
                ).collect()
            )
            _, context_starts, starts, ends = zip(*batch_ranges)
            df = input_df.filter(
                F.col("id_lectura").between(context_starts[0], ends[-1])
            ).select(*READING_KEYS, *SENSORS)
            for name, bounds in {"_own": starts, "_last": context_starts}.items():
                df = with_bucket_index(
                    df,
                    ["id_lectura"],
                    [f'{{"id_lectura":{bound}}}' for bound in bounds],
                    name,
                )
            blocks = df.withColumn(
                "_cycle", F.expr("explode(sequence(greatest(_own, 1), _last))")
            ).selectExpr(
                *READING_KEYS,
                *SENSORS,
                f"_cycle + {completed_cycles + offset}L AS cycle_no",
                "_cycle = _own AS is_new",
            )
            yield cls(
                *materialize_and_count(blocks),
                completed_cycles + offset + len(batch_ranges),
                ends[-1],
            )

    def features(self) -> DataFrame:
        """The complete feature rows of the new readings, each with its ``cycle_no``."""
        slices = slice_by_range(
            self.blocks.filter(is_valid()),
            ["cycle_no", *SERIES_ORDER],
            LOOKBACK,
            n_rows=self.n_rows,
        )
        derived_df = features_from_lags(
            with_lags(slices, ["cycle_no"]).filter("is_new"), zero_first_delta=True
        )
        return drop_incomplete(derived_df).select("cycle_no", *FEATURES_SCHEMA)

    def metrics(self, scored_df: DataFrame) -> DataFrame:
        """Count the rows read, scored and flagged per cycle. ``scored_df`` is the scored output of :meth:`features`."""
        events_df = self.blocks.select("cycle_no", "id_lectura", "is_new").unionByName(
            scored_df.select("cycle_no", "anomalia"), allowMissingColumns=True
        )
        return events_df.groupBy("cycle_no").agg(
            F.expr("min(id_lectura) FILTER (WHERE is_new) AS first_id"),
            F.expr("max(id_lectura) FILTER (WHERE is_new) AS last_id"),
            F.expr("count_if(is_new) AS n_read"),
            F.expr("count_if(NOT is_new) AS n_context"),
            F.expr("count(anomalia) AS n_scored"),
            F.expr("count_if(anomalia = 1) AS n_flagged"),
        )


def _cycle_id_ranges(
    readings: DataFrame, n_context: int, ids_per_cycle: int
) -> DataFrame:
    """Return the first context id and the first and last new id for each zero-based ``cycle``."""
    ids_df = deduplicate_with_row_number(
        readings.select("id_lectura"), ["id_lectura"], "_rank"
    )
    position = f"(_rank - {n_context})"
    first = f"greatest({position}, 0) div {ids_per_cycle}"
    last = f"({position} + {CONTEXT_IDS}) div {ids_per_cycle}"
    by_cycle = ids_df.withColumn(
        "cycle", F.expr(f"explode(sequence({first}, {last}))")
    ).groupBy("cycle")
    start_id = F.expr(
        f"min(id_lectura) FILTER (WHERE {position} >= cycle * {ids_per_cycle}) AS start"
    )
    return by_cycle.agg(F.min("id_lectura"), start_id, F.max("id_lectura")).filter(
        "start IS NOT NULL"
    )
