"""Reduce a corpus to its duplicated passages by pruning windows that are known to be unique.

A *passage* is a contiguous span of one document: ``start`` is its offset in the document, ``content`` holds its
bytes, and every window fully contained in it is still a duplicate candidate. Positions are measured in words or
bytes, as the caller chooses. A range of positions is packed into one 64-bit integer, with the start in the high 32
bits and the end in the low 32 bits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopwatch.llm.arrays import (
    ByteUnits,
    Ragged,
    TokenizedWords,
    chunk_batches,
    positions_to_rows,
)
from coopwatch.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_keys,
    store,
    text_or_empty,
    wrap_columns,
)

PASSAGE_KEY_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "start"]
PASSAGE_DDL = "doc_key long, text_key long, start long"
PROBE_DDL = f"{PASSAGE_DDL}, windows long, head long, tail long"


def pack_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return starts << 32 | ends


def documents_to_passages(docs: DataFrame) -> DataFrame:
    """Convert each document to a single passage covering its full text."""
    keys = [column.alias(name) for name, column in document_keys().items()]
    return docs.select(
        *keys,
        F.lit(0).cast("long").alias("start"),
        text_or_empty().cast("binary").alias("content"),
    )


def build_probe_batch(
    passages: pa.RecordBatch,
    bounds: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    head: np.ndarray,
    tail: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per probe, identified by its ``head`` and ``tail`` hashes.

    Each row records that the windows starting in ``[start, stop)`` contain the probe.
    """
    rows = positions_to_rows(starts, bounds)
    windows = pack_ranges(starts - bounds[rows], stops - bounds[rows])
    columns = [
        *passages.select(PASSAGE_KEY_COLUMNS).take(rows).columns,
        windows,
        head.view(np.int64),
        tail.view(np.int64),
    ]
    return pa.record_batch(
        columns, names=[*PASSAGE_KEY_COLUMNS, "windows", "head", "tail"]
    )


def find_unique_windows(probes: DataFrame) -> DataFrame:
    """Return the ranges of windows whose probe occurs exactly once.

    Only unique probes need their location, so occurrences of a frequent probe are partially aggregated before the
    shuffle and no join back to them is required.
    """
    location_aggs = [
        F.max(name).alias(name) for name in [*PASSAGE_KEY_COLUMNS, "windows"]
    ]
    probe_counts = probes.groupBy("head", "tail").agg(
        F.count("*").alias("copies"), *location_aggs
    )
    return probe_counts.filter("copies = 1").select(*PASSAGE_KEY_COLUMNS, "windows")


def remove_unique_windows(
    passages: DataFrame,
    unique_windows: DataFrame,
    unit_cls: type[TokenizedWords | ByteUnits],
    window: int,
) -> DataFrame:
    """Prune ``unique_windows``, then materialize and return the remaining passages with their ``length``."""

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "content"):
            content = unit_cls(Ragged.of_bytes(batch["content"]))
            row_offsets = content.bounds[:-1]
            pruned_starts, pruned_ends = _unpack_ranges(batch["struck"], content.bounds)
            starts = np.sort(np.concatenate([row_offsets, pruned_ends]))
            stops = np.sort(
                np.concatenate(
                    [
                        pruned_starts,
                        np.maximum(content.bounds[1:] - window + 1, row_offsets),
                    ]
                )
            )
            starts, ends = starts[starts < stops], stops[starts < stops] + window - 1
            rows = positions_to_rows(starts, content.bounds)
            columns = [
                *batch.select(DOCUMENT_KEY_COLUMNS).take(rows).columns,
                batch["start"].to_numpy()[rows] + starts - row_offsets[rows],
                ends - starts,
                content.passages(starts, ends).to_binary(),
            ]
            yield pa.record_batch(
                columns, names=[*PASSAGE_KEY_COLUMNS, "length", "content"]
            )

    pruned_ranges = (
        unique_windows.repartition(*PASSAGE_KEY_COLUMNS)
        .groupBy(*PASSAGE_KEY_COLUMNS)
        .agg(F.collect_list("windows").alias("struck"))
    )
    joined = passages.join(store(pruned_ranges, "struck"), PASSAGE_KEY_COLUMNS, "left")
    return store(
        joined.mapInArrow(
            split_passages, f"{PASSAGE_DDL}, length long, content binary"
        ),
        "passages",
    )


def with_ranges(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the wrapped documents with the packed ``ranges`` of their passages (null if there are none)."""
    ranges_agg = F.collect_set(F.expr("shiftleft(start, 32) + start + length")).alias(
        "ranges"
    )
    return wrap_columns(docs, **document_keys()).join(
        store(passages.groupBy(*DOCUMENT_KEY_COLUMNS).agg(ranges_agg), "ranges"),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )


class Spans:
    """Spans formed by merging each document's overlapping or adjacent ``ranges``, as offsets into the flattened batch."""

    DDL = "array<struct<start: long, end: long>>"

    def __init__(self, ranges: pa.Array, bounds: np.ndarray):
        starts, ends = map(np.sort, _unpack_ranges(ranges, bounds))
        rows = positions_to_rows(starts, bounds)
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        self.starts = starts[is_span_start]
        self.ends = ends[np.roll(is_span_start, -1)]
        self._rows = rows[is_span_start]
        self._bounds = bounds

    def sizes(self) -> np.ndarray:
        """Return the number of covered positions in each document."""
        return np.bincount(
            self._rows, self.ends - self.starts, len(self._bounds) - 1
        ).astype(np.int64)

    def to_lists(self) -> pa.Array:
        row_offsets = self._bounds[self._rows]
        spans = pa.StructArray.from_arrays(
            [self.starts - row_offsets, self.ends - row_offsets], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(self.starts, self._bounds).astype(np.int32), spans
        )


def _unpack_ranges(
    packed: pa.Array, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ranges = Ragged.of_lists(packed)
    row_offsets = np.repeat(bounds[:-1], ranges.lengths)
    return row_offsets + (ranges.values >> 32), row_offsets + (
        ranges.values & 0xFFFFFFFF
    )
