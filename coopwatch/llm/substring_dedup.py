"""Remove duplicated word sequences by iteratively doubling the probe length.

A window can be a duplicate only if all of its substrings are. Each window is therefore first represented by a short
*probe*: a minimizer, selected by content and shared with most neighboring windows. Only duplicated probes are doubled
in length and counted again, until none remain or they reach the full window length. The first iteration shuffles
about one row per dozen words, and later iterations process only text that is likely to be duplicated.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopwatch.llm.arrays import (
    Ragged,
    TokenizedWords,
    lengths_to_bounds,
    chunk_batches,
    intervals_to_mask,
    minimizers,
    positions_to_rows,
    find_run_starts,
    text_slices,
    window_hashes,
    window_starts,
)
from coopwatch.llm.frames import ROW_STRUCT, text_or_empty, unwrap_columns
from coopwatch.llm.passages import (
    PROBE_DDL,
    Spans,
    build_probe_batch,
    remove_unique_windows,
    find_unique_windows,
    documents_to_passages,
    with_ranges,
)

_RESULT_SCHEMA = {
    "n_words": "long",
    "n_removed": "long",
    "removed": Spans.DDL,
    "kept_text": "binary",
}


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, first_length: int = 9
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in ``docs``.

    Words are split on ASCII whitespace and compared without normalization, using 128-bit window hashes. All
    occurrences are removed, including those within a single document. ``first_length`` is the initial probe length;
    it affects performance but not the result.

    Adds ``n_words``, ``n_removed``, ``removed`` (merged spans as zero-based word offsets, end exclusive) and
    ``kept_text`` (the remaining words, joined by single spaces). A null text has no words. Every row counts as an
    occurrence regardless of its id, so duplicate rows match each other and their words are removed.
    """
    if min(window, first_length) < 1:
        raise ValueError("window and first_length must be at least 1")
    candidates = documents_to_passages(docs)
    probe_lengths = [min(first_length, window)]
    while True:
        unique_windows = find_unique_windows(
            _build_probes(candidates, probe_lengths, window)
        )
        candidates = remove_unique_windows(
            candidates, unique_windows, TokenizedWords, window
        )
        if probe_lengths[-1] == window or candidates.isEmpty():
            break
        probe_lengths = [*probe_lengths, min(2 * probe_lengths[-1], window)]

    remove_ranges_udf = F.arrow_udf(
        _remove_ranges,
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_SCHEMA.items()),
    )
    deduplicated = with_ranges(docs, candidates).select(
        ROW_STRUCT,
        remove_ranges_udf(text_or_empty(f"{ROW_STRUCT}.text"), "ranges").alias("cut"),
    )
    result_columns = {name: F.col("cut")[name] for name in _RESULT_SCHEMA}
    return unwrap_columns(
        deduplicated,
        **result_columns | {"kept_text": result_columns["kept_text"].cast("string")},
    )


def _build_probes(
    candidates: DataFrame, probe_lengths: Sequence[int], window: int
) -> DataFrame:
    """Build probes of length ``probe_lengths[-1]``, each with the range of windows it represents."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "content"):
            words = TokenizedWords(Ragged.of_bytes(batch["content"]))
            hashes = words.hashes()
            window_offsets = window_starts(words.bounds, window)
            if not len(window_offsets):
                continue
            probe_starts = _find_probe_starts(
                hashes, window_offsets, probe_lengths, window
            )
            run_starts = find_run_starts(probe_starts)
            stops = (
                window_offsets[np.append(run_starts[1:], len(window_offsets)) - 1] + 1
            )
            half_hashes = window_hashes(hashes, (probe_lengths[-1] + 1) // 2)
            head = half_hashes[probe_starts[run_starts]]
            tail = half_hashes[probe_starts[run_starts] + probe_lengths[-1] // 2]
            yield build_probe_batch(
                batch, words.bounds, window_offsets[run_starts], stops, head, tail
            )

    return candidates.mapInArrow(generate_probes, PROBE_DDL)


def _find_probe_starts(
    hashes: np.ndarray,
    window_offsets: np.ndarray,
    probe_lengths: Sequence[int],
    window: int,
) -> np.ndarray:
    """Return the start offset of each window's probe. Probes extend right if they fit in the window, otherwise left."""
    probe_starts = minimizers(
        window_hashes(hashes, probe_lengths[0]), window - probe_lengths[0] + 1
    )[window_offsets]
    for length, next_length in zip(probe_lengths, probe_lengths[1:]):
        left_extended_starts = np.maximum(
            probe_starts + length - next_length, window_offsets
        )
        probe_starts = np.where(
            probe_starts + next_length <= window_offsets + window,
            probe_starts,
            left_extended_starts,
        )
    return probe_starts


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    results = []
    for row_slice in text_slices(texts):
        words = TokenizedWords(Ragged.of_bytes(texts[row_slice]))
        spans = Spans(ranges[row_slice], words.bounds)
        kept_indices = np.flatnonzero(
            ~intervals_to_mask(spans.starts, spans.ends, len(words.starts))
        )
        columns = [
            np.diff(words.bounds),
            spans.sizes(),
            spans.to_lists(),
            _join_kept_words(words, kept_indices).to_binary(),
        ]
        results.append(pa.StructArray.from_arrays(columns, list(_RESULT_SCHEMA)))
    return pa.concat_arrays(results)


def _join_kept_words(words: TokenizedWords, kept_indices: np.ndarray) -> Ragged:
    """Join the words at ``kept_indices`` with single spaces, producing one string per text."""
    starts = words.starts[kept_indices]
    ends = words.ends[kept_indices]
    spaces_before = np.ones(len(kept_indices), np.int64)
    spaces_before[find_run_starts(positions_to_rows(kept_indices, words.bounds))] = 0
    output_bounds = lengths_to_bounds(spaces_before + ends - starts)
    joined = np.full(output_bounds[-1], ord(" "), np.uint8)
    text_bytes = words.texts.values
    joined[
        intervals_to_mask(
            output_bounds[:-1] + spaces_before, output_bounds[1:], len(joined)
        )
    ] = text_bytes[intervals_to_mask(starts, ends, len(text_bytes))]
    return Ragged(joined, output_bounds[np.searchsorted(kept_indices, words.bounds)])
