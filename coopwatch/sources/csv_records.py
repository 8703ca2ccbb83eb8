"""Reassemble CSV records whose quoted fields contain line breaks.

Whether a line continues a field depends on all preceding lines, which is why Spark reads such a file in one task.
However, only the rare lines that open or close a multiline field change the quote state. Each file block is evaluated
for both initial states (inside and outside a quoted field), and the block boundaries are then resolved in order.
Each task merges the records contained in its blocks; only records that cross a block boundary are shuffled.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopwatch.operators.columns import create_local_df
from coopwatch.runtime import broadcast_rows, materialize

BLOCK_KEYS = ["file", "block"]
FILE_ORDER = [*BLOCK_KEYS, "line_no"]
IS_NON_BLANK = "trim(value) != ''"

# Matches complete fields followed by an unterminated quoted field. A quote only opens at the start of a field.
_QUOTED = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'

_EARLIER_BLOCK = -1


class _BlockBoundaries(NamedTuple):
    """Line numbers at which a block depends on the rest of its file, or None where not applicable.

    ``continued`` is the first line of a record from an earlier block that runs to ``first_closing`` or spans this block.
    ``unfinished`` is the first line of a record that ends in a later block.
    """

    file: str
    block: int
    header: int | None
    continued: int | None
    first_closing: int | None
    unfinished: int | None


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge freshly read lines (``FILE_ORDER`` and ``value``) into non-blank records with an ``is_header`` flag.

    ``line_no`` must be unique and increasing within a block. Each record takes the position of its first line.
    Raises ``ValueError`` if a quote is not closed within its file.
    """
    spark = lines_df.sparkSession
    value = F.col("value")
    closes_quote = value.contains('"') & ~has_unclosed_quote(
        F.concat(F.lit('"'), value)
    )
    # Materialize because a second scan may split the files into different blocks.
    flagged_df = materialize(lines_df).withColumns(
        {"opens": has_unclosed_quote(value), "closes": closes_quote}
    )

    boundaries = list(
        _resolve_block_boundaries(_summarize_block_boundaries(flagged_df))
    )
    boundaries_df = create_local_df(
        spark,
        boundaries,
        dict.fromkeys(_BlockBoundaries._fields, "bigint") | {"file": "string"},
    )
    if len(boundaries) <= broadcast_rows(spark):
        joined_df = flagged_df.join(F.broadcast(boundaries_df), BLOCK_KEYS, "left")
    else:
        joined_df = (
            flagged_df.join(boundaries_df.hint("merge"), BLOCK_KEYS, "left")
            .repartition(*BLOCK_KEYS)
            .sortWithinPartitions(*FILE_ORDER)
        )
    crossing_expr = "if(line_no >= unfinished, unfinished, if(line_no > first_closing, NULL, continued))"
    joined_df = joined_df.withColumns(
        {"is_header": F.expr("line_no <=> header"), "crossing": F.expr(crossing_expr)}
    )

    records_df = _merge_lines_within_partition(joined_df.filter("crossing IS NULL"))
    if any(boundary.unfinished is not None for boundary in boundaries):
        records_df = records_df.unionByName(
            _merge_lines_across_blocks(joined_df.filter("crossing IS NOT NULL"))
        )
    return records_df.filter(IS_NON_BLANK)


def _summarize_block_boundaries(lines_df: DataFrame) -> DataFrame:
    """Return each block's first non-blank and closing lines, and its unclosed record's start per initial quote state."""

    def update_quote_state(record_start: Column, transition: Column) -> Column:
        return F.when(
            record_start.isNull(), F.when(transition["opens"], transition["line_no"])
        ).when(~transition["closes"], record_start)

    blocks_df = lines_df.groupBy(*BLOCK_KEYS).agg(
        F.expr(f"min(if({IS_NON_BLANK}, line_no, NULL)) AS first_filled"),
        F.expr("min(if(closes, line_no, NULL)) AS first_closing"),
        F.expr(
            "sort_array(collect_list(if(opens OR closes, struct(line_no, opens, closes), NULL))) AS turns"
        ),
    )
    initial_states = {"from_outside": None, "from_inside": _EARLIER_BLOCK}
    final_states = {
        name: F.aggregate("turns", F.lit(state).cast("long"), update_quote_state)
        for name, state in initial_states.items()
    }
    return blocks_df.withColumns(final_states).drop("turns")


def _resolve_block_boundaries(summary_df: DataFrame) -> Iterator[_BlockBoundaries]:
    """Resolve each file's block boundaries in order on the driver, collecting only one row per input split."""
    for file, blocks in groupby(
        sorted(summary_df.collect(), key=attrgetter(*BLOCK_KEYS)), attrgetter("file")
    ):
        record_start, has_header = None, False
        for block in blocks:
            header = None if has_header else block.first_filled
            final_state = (
                block.from_outside if record_start is None else block.from_inside
            )
            unfinished = None if final_state == _EARLIER_BLOCK else final_state
            if (header, record_start, unfinished) != (None, None, None):
                yield _BlockBoundaries(
                    file,
                    block.block,
                    header,
                    record_start,
                    block.first_closing,
                    unfinished,
                )
            has_header |= header is not None
            if final_state != _EARLIER_BLOCK:
                record_start = final_state
        if record_start is not None:
            raise ValueError(f"Unclosed quote in {file}")


def _merge_lines_within_partition(lines_df: DataFrame) -> DataFrame:
    """Merge lines into records. All lines of a record must be in the same partition and in order."""
    passthrough_cols = [*FILE_ORDER, "is_header"]

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            opens_quote, closes_quote = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("opens", "closes")
            )
            is_record_start = np.ones(len(batch), bool)
            record_start = None
            for line_idx in np.flatnonzero(opens_quote | closes_quote).tolist():
                if record_start is None and opens_quote[line_idx]:
                    record_start = line_idx
                elif record_start is not None and closes_quote[line_idx]:
                    is_record_start[record_start + 1 : line_idx + 1], record_start = (
                        False,
                        None,
                    )
            n_complete = len(batch) if record_start is None else record_start
            offsets = np.flatnonzero(is_record_start[:n_complete])
            carryover = [batch[n_complete:]]
            record_lines = pa.ListArray.from_arrays(
                np.append(offsets, n_complete).astype(np.int32), batch["value"]
            )
            records = pc.binary_join(record_lines, pa.scalar("\n", batch["value"].type))
            yield batch.select(passthrough_cols).take(offsets).append_column(
                "value", records
            )

    return lines_df.select(*passthrough_cols, "value", "opens", "closes").mapInArrow(
        merge_lines, lines_df.select(*passthrough_cols, "value").schema
    )


def _merge_lines_across_blocks(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("file", F.col("crossing").alias("line_no")).agg(
        F.min("block").alias("block"),
        F.bool_or("is_header").alias("is_header"),
        F.expr(
            r"array_join(sort_array(collect_list(struct(block, line_no, value))).value, '\n') AS value"
        ),
    )
