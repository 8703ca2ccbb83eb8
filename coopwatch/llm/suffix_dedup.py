"""Exact substring deduplication using a sparse suffix array built by a distributed merge sort.

Each window selects a content-defined *anchor* (its minimizer), so equal windows have their anchor at the same
offset. Only suffixes that start at an anchor are sorted: about one in seventy. Each suffix is truncated at the end
of its last window and stored with its left context, the preceding bytes back to the start of its first window.

1. Suffixes with a unique prefix hash cannot match and are filtered out, as in Bingmann, Sanders and Schimek,
   "Communication-Efficient String Sorting", 2020.
2. Each task sorts its remaining suffixes and emits one front-coded run per bucket. Suffixes are bucketed by anchor
   hash, so those with a long common prefix always share a bucket.
3. Loser trees merge each bucket's runs and yield the longest common prefix (LCP) of adjacent suffixes. Two windows
   are equal if their suffixes match up to the window end and their left contexts match back to the window start.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopwatch.llm.arrays import (
    CHUNK_BYTES,
    ByteUnits,
    Ragged,
    lengths_to_bounds,
    chunk_batches,
    intervals_to_mask,
    hash_slices,
    sliding_uint64,
    minimizers,
    mix64,
    positions_to_rows,
    find_run_starts,
    text_slices,
)
from coopwatch.llm.frames import (
    ROW_STRUCT,
    num_partitions_for,
    text_or_empty,
    total,
    unwrap_columns,
)
from coopwatch.llm.passages import (
    PASSAGE_KEY_COLUMNS,
    PASSAGE_DDL,
    PROBE_DDL,
    Spans,
    pack_ranges,
    build_probe_batch,
    remove_unique_windows,
    find_unique_windows,
    documents_to_passages,
    with_ranges,
)
from coopwatch.llm.sorted_runs import Entry, LoserTree, front_encode, front_decode
from coopwatch.runtime import broadcast_rows

_RESULT_SCHEMA = {
    "n_bytes": "long",
    "n_removed": "long",
    "removed": Spans.DDL,
    "kept_bytes": "binary",
}
_RUN_DDL = "bucket long, shared array<long>, tails array<binary>, payloads binary"

# A payload holds the suffix length, its position in the passage and the passage key. A duplicate suffix
# (including its left context) has no unique windows, so its location is replaced with a sentinel.
_PAYLOAD_FIELDS = 2 + len(PASSAGE_KEY_COLUMNS)
_DUPLICATE_LOCATION = (-1,) * (_PAYLOAD_FIELDS - 1)

_SUFFIXES_PER_SORT = 100_000
_FAN_IN = 64


def remove_repeated_bytes(
    docs: DataFrame, window: int = 200, bucket_suffixes: int = 50_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once in ``docs``.

    Texts are compared exactly, as UTF-8 bytes. Matches may overlap or occur within one document, but never cross
    document boundaries. Each task merges about ``bucket_suffixes`` suffixes at a time.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (maximal spans as zero-based byte offsets, end exclusive) and
    ``kept_bytes``, which is binary because a span may end inside a character. Null text is treated as empty. Every row
    counts as an occurrence regardless of its id, so duplicate rows match each other and no copy is retained.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    sampling = _AnchorSampling(window, anchor_length=max(window // 3, 1))
    passages = _split_into_passages(documents_to_passages(docs), window)
    candidates = remove_unique_windows(
        passages, find_unique_windows(sampling.probes(passages)), ByteUnits, window
    )
    duplicates = remove_unique_windows(
        candidates,
        _find_unique_windows_by_sort(candidates, sampling, bucket_suffixes),
        ByteUnits,
        window,
    )

    remove_udf = F.arrow_udf(
        _remove_ranges,
        ", ".join(f"{name} {dtype}" for name, dtype in _RESULT_SCHEMA.items()),
    )
    result_df = with_ranges(docs, duplicates).select(
        ROW_STRUCT,
        remove_udf(text_or_empty(f"{ROW_STRUCT}.text"), "ranges").alias("cut"),
    )
    return unwrap_columns(
        result_df, **{name: F.col("cut")[name] for name in _RESULT_SCHEMA}
    )


def _split_into_passages(documents: DataFrame, window: int) -> DataFrame:
    """Split long texts into overlapping passages of bounded size, with each window in exactly one passage."""
    starts = F.sequence(
        F.lit(0).cast("long"), F.length("content") - window, F.lit(CHUNK_BYTES)
    )
    return (
        documents.filter(F.length("content") >= window)
        .withColumn("start", F.explode(starts))
        .withColumn(
            "content",
            F.expr(f"substring(content, int(start) + 1, {CHUNK_BYTES + window - 1})"),
        )
    )


@dataclass(frozen=True)
class _AnchorSampling:
    """Minimizer sampling scheme that selects one anchor per window."""

    window: int
    anchor_length: int

    @property
    def n_offsets(self) -> int:
        return self.window - self.anchor_length + 1

    def anchors(
        self, content: Ragged
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's flat position, its hash, and the start and stop of the window range that selected it."""
        leading_bytes = sliding_uint64(content.values) << np.uint64(
            8 * max(8 - self.anchor_length, 0)
        )
        window_anchors = minimizers(mix64(leading_bytes), self.n_offsets)
        starts = np.union1d(
            find_run_starts(window_anchors),
            content.bounds[content.bounds < len(window_anchors)],
        )
        last_window_starts = (
            content.bounds[positions_to_rows(starts, content.bounds) + 1] - self.window
        )
        stops = np.minimum(
            np.append(starts, len(window_anchors))[1:], last_window_starts + 1
        )
        starts, stops = starts[starts < stops], stops[starts < stops]
        positions = window_anchors[starts]
        return (
            positions,
            hash_slices(
                content.values, positions, np.full(len(positions), self.anchor_length)
            ),
            starts,
            stops,
        )

    def probes(self, passages: DataFrame) -> DataFrame:
        def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunk_batches(batches, "content"):
                content = Ragged.of_bytes(batch["content"])
                _, hashes, starts, stops = self.anchors(content)
                yield build_probe_batch(
                    batch, content.bounds, starts, stops, hashes, np.zeros_like(hashes)
                )

        return passages.mapInArrow(build_probes, PROBE_DDL)


def _find_unique_windows_by_sort(
    candidates: DataFrame, sampling: _AnchorSampling, bucket_suffixes: int
) -> DataFrame:
    """Return the exact ranges of windows that occur only once in ``candidates``."""
    n_suffixes = 2 * total(candidates, F.col("length")) / (sampling.n_offsets + 1)
    n_buckets = num_partitions_for(n_suffixes, bucket_suffixes)
    anchor_counts = (
        sampling.probes(candidates)
        .groupBy("head")
        .count()
        .filter(F.col("count") > bucket_suffixes)
    )
    top_anchors = anchor_counts.orderBy(F.desc("count"), "head").limit(
        broadcast_rows(candidates.sparkSession)
    )
    hot_anchors = frozenset(row["head"] for row in top_anchors.collect())

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _distinct_suffixes(batches, sampling, hot_anchors):
            yield from _build_sorted_runs(suffixes, n_buckets)

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(_deserialize_runs(batches), itemgetter(0)):
            yield _find_unique_windows_in_bucket(
                _merge_all_runs(run for _, run in runs), sampling
            )

    runs_df = candidates.mapInArrow(sort_runs, _RUN_DDL).repartitionById(
        n_buckets, F.col("bucket").cast("int")
    )
    return runs_df.sortWithinPartitions("bucket").mapInArrow(
        merge_runs, f"{PASSAGE_DDL}, windows long"
    )


def _distinct_suffixes(
    batches: Iterator[pa.RecordBatch],
    sampling: _AnchorSampling,
    hot_anchors: frozenset[int],
) -> Iterator[dict]:
    """Yield a task's suffixes in bounded chunks, as ``{(sort key, suffix length, partition hash): location}``.

    The sort key is the suffix followed by its reversed left context. To limit skew, a hot anchor that would overflow
    a bucket on its own is replaced with one suffix per window, partitioned by the hash of the whole window.
    """
    suffixes = {}
    hot_segment_counts = defaultdict(int)

    def add_suffix(key: tuple, location: tuple) -> None:
        suffixes[key] = _DUPLICATE_LOCATION if key in suffixes else location

    def add_window_suffixes(segment: bytes, position: int, passage_key: tuple) -> None:
        hot_segment_counts[segment] += 1
        if hot_segment_counts[segment] <= 2:
            starts = np.arange(len(segment) - sampling.window + 1)
            hashes = hash_slices(
                np.frombuffer(segment, np.uint8),
                starts,
                np.full(len(starts), sampling.window),
            )
            for start, partition_hash in enumerate(hashes.tolist()):
                add_suffix(
                    (
                        segment[start : start + sampling.window],
                        sampling.window,
                        partition_hash,
                    ),
                    (position + start, *passage_key),
                )

    for batch in chunk_batches(batches, "content"):
        content = Ragged.of_bytes(batch["content"])
        data = content.values.tobytes()
        row_offsets = content.bounds.tolist()
        passage_keys = list(
            zip(*(batch[name].to_pylist() for name in PASSAGE_KEY_COLUMNS))
        )
        positions, hashes, starts, stops = sampling.anchors(content)
        columns = (
            positions,
            hashes.view(np.int64),
            starts,
            stops + sampling.window - 1,
            positions_to_rows(starts, content.bounds),
        )
        for position, anchor_hash, start, end, row in zip(
            *(column.tolist() for column in columns)
        ):
            if anchor_hash in hot_anchors:
                add_window_suffixes(
                    data[start:end], start - row_offsets[row], passage_keys[row]
                )
            else:
                sort_key = data[position:end] + data[start:position][::-1]
                add_suffix(
                    (sort_key, end - position, anchor_hash),
                    (position - row_offsets[row], *passage_keys[row]),
                )
            if len(suffixes) >= _SUFFIXES_PER_SORT:
                yield suffixes
                suffixes.clear()
                hot_segment_counts.clear()
    yield suffixes


def _build_sorted_runs(suffixes: dict, n_buckets: int) -> Iterator[pa.RecordBatch]:
    by_bucket = defaultdict(list)
    for (sort_key, length, partition_hash), location in suffixes.items():
        by_bucket[partition_hash % n_buckets].append((sort_key, (length, *location)))
    rows = []
    for bucket, items in by_bucket.items():
        lcps, tails, payloads = zip(*front_encode(sorted(items)))
        payload_bytes = np.array(payloads, "<i8").T.tobytes()
        rows.append(
            {
                "bucket": bucket,
                "shared": lcps,
                "tails": tails,
                "payloads": payload_bytes,
            }
        )
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _deserialize_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[Entry]]]:
    for batch in batches:
        for bucket, lcps, tails, payload_bytes in zip(*batch.columns):
            payloads = (
                np.frombuffer(payload_bytes.as_buffer(), "<i8")
                .reshape(_PAYLOAD_FIELDS, -1)
                .T.tolist()
            )
            yield bucket.as_py(), list(zip(lcps.as_py(), tails.as_py(), payloads))


def _merge_all_runs(runs: Iterable[list[Entry]]) -> list[Entry]:
    """Merge any number of runs with bounded fan-in, so duplicate suffixes do not accumulate in memory."""
    levels = defaultdict(list)
    for run in runs:
        levels[0].append(run)
        level = 0
        while len(levels[level]) == _FAN_IN:
            levels[level + 1].append(_merge_runs(levels.pop(level)))
            level += 1
    return _merge_runs(
        [run for pending_runs in levels.values() for run in pending_runs]
    )


def _merge_runs(runs: list[list[Entry]]) -> list[Entry]:
    merged = []
    for lcp, tail, payload in LoserTree(runs):
        if not tail and merged[-1][2][0] == payload[0]:
            merged[-1] = (*merged[-1][:2], (payload[0], *_DUPLICATE_LOCATION))
        else:
            merged.append((lcp, tail, payload))
    return merged


def _find_unique_windows_in_bucket(
    run: list[Entry], sampling: _AnchorSampling
) -> pa.RecordBatch:
    """Return the ranges of windows that occur only once among a bucket's sorted suffixes."""
    lcps = np.array([entry[0] for entry in run])
    payloads = np.array([entry[2] for entry in run], np.int64)
    lengths = payloads[:, 0]
    positions = payloads[:, 1]
    left_contexts = [
        sort_key[length:]
        for sort_key, length in zip(front_decode(run), lengths.tolist())
    ]
    context_lengths = np.array([len(context) for context in left_contexts])
    context_lcps, _, order = zip(
        *front_encode(sorted(zip(left_contexts, range(len(run)))))
    )
    context_lcps = np.array(context_lcps)
    context_ranks = np.argsort(order)

    # Column 1 + k represents the window starting k bytes before the suffix; the first and last columns stay false.
    is_unique = np.zeros((len(run), sampling.n_offsets + 2), bool)
    for offset in range(sampling.n_offsets):
        covering_suffixes = np.flatnonzero(
            (context_lengths >= offset) & (lengths >= sampling.window - offset)
        )
        suffix_groups = np.cumsum(lcps < sampling.window - offset)[covering_suffixes]
        context_groups = np.cumsum(context_lcps < offset)[
            context_ranks[covering_suffixes]
        ]
        _, first_idx, counts = np.unique(
            suffix_groups << 32 | context_groups, return_index=True, return_counts=True
        )
        is_unique[covering_suffixes[first_idx[counts == 1]], offset + 1] = True
    is_unique[positions == _DUPLICATE_LOCATION[0]] = False

    suffix_idx, edges = np.nonzero(is_unique[:, 1:] != is_unique[:, :-1])
    suffix_idx = suffix_idx[::2]
    start_offsets = edges[::2]
    stop_offsets = edges[1::2]
    windows = pack_ranges(
        positions[suffix_idx] - stop_offsets + 1,
        positions[suffix_idx] - start_offsets + 1,
    )
    return pa.record_batch(
        [*payloads[suffix_idx, 2:].T, windows], names=[*PASSAGE_KEY_COLUMNS, "windows"]
    )


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    results = []
    for rows in text_slices(texts):
        content = Ragged.of_bytes(texts[rows])
        spans = Spans(ranges[rows], content.bounds)
        keep_mask = ~intervals_to_mask(spans.starts, spans.ends, len(content.values))
        kept_bytes = Ragged(
            content.values[keep_mask],
            lengths_to_bounds(content.lengths - spans.sizes()),
        )
        columns = [
            content.lengths,
            spans.sizes(),
            spans.to_lists(),
            kept_bytes.to_binary(),
        ]
        results.append(pa.StructArray.from_arrays(columns, list(_RESULT_SCHEMA)))
    return pa.concat_arrays(results)
