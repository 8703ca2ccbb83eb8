"""Flat NumPy representations of text, for vectorized tokenization and hashing of whole batches."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Intermediate arrays are tens of times larger than the input text; this chunk size keeps them in the CPU caches.
CHUNK_BYTES = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Build a ragged byte array from a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array) -> "Ragged":
        """Build a ragged array from a numeric list column. Nulls become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(lengths)
        )

    @classmethod
    def concatenate(cls, parts: Sequence["Ragged"]) -> "Ragged":
        values, lengths = zip(*((part.values, part.lengths) for part in parts))
        return cls(np.concatenate(values), lengths_to_bounds(np.concatenate(lengths)))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, rows: np.ndarray) -> "Ragged":
        return self.slices(self.bounds[rows], self.bounds[rows + 1])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> "Ragged":
        """Return a ragged array with one row per slice of the flat values."""
        return Ragged(
            self.values[concat_ranges(starts, ends - starts)],
            lengths_to_bounds(ends - starts),
        )

    def to_binary(self) -> pa.Array:
        offsets = (self.bounds * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )


def positions_to_rows(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Map each flat position to its row index."""
    return np.searchsorted(bounds, positions, side="right") - 1


def row_slices(bounds: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most ``max_values`` values in total. A longer row gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            int(positions_to_rows(bounds[start] + max_values, bounds)), start + 1
        )
        yield slice(start, stop)
        start = stop


def text_slices(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return row_slices(Ragged.of_bytes(column).bounds, chunk_bytes)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` bytes in ``column``."""
    for batch in batches:
        for row_slice in text_slices(batch[column], chunk_bytes):
            yield batch[row_slice]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte slice, eight bytes at a time."""
    lanes = sliding_uint64(data)

    def hash_lanes(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (lanes[positions] & _BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = hash_lanes(starts, lengths)
    long_slices = np.flatnonzero(lengths > 8)
    if len(long_slices):
        n_extra_lanes = (lengths[long_slices] - 1) // 8
        byte_offsets = 8 * concat_ranges(
            np.ones(len(long_slices), np.int64), n_extra_lanes
        )
        slice_indices = np.repeat(long_slices, n_extra_lanes)
        extra_hashes = hash_lanes(
            starts[slice_indices] + byte_offsets, lengths[slice_indices] - byte_offsets
        )
        hashes[long_slices] += np.add.reduceat(
            extra_hashes, lengths_to_bounds(n_extra_lanes)[:-1]
        )
    return hashes


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values by recursively combining the hashes of its halves."""
    if window_size == 1:
        return hashes
    half_hashes = window_hashes(hashes, (window_size + 1) // 2)
    shift = window_size // 2
    return mix64(half_hashes[:-shift] * _HASH_MULTIPLIER + half_hashes[shift:])


def window_starts(bounds: np.ndarray, window_size: int) -> np.ndarray:
    """Return the flat start positions of all windows of ``window_size`` values that fit within one row."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - window_size + 1, 0))


def minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of each sliding window's minimizer: the first hash with the smallest upper 32 bits.

    Identical windows select the same relative offset wherever they occur, and adjacent windows usually
    share a minimizer.
    """
    min_keys = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span += step
    return (min_keys & _LOW_32_MASK).view(np.int64)


def lower_ascii(texts: Ragged) -> Ragged:
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return Ragged(texts.values + is_upper * np.uint8(32), texts.bounds)


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes other than ASCII whitespace (space, and tab through carriage return)."""
    return (data != 32) & (data - np.uint8(9) > 4)


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all non-ASCII bytes."""
    return (
        ((data | 32) - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 127)
    )


class TokenizedWords:
    """Word offsets for a batch of texts: word j spans bytes ``starts[j]:ends[j]``, and ``bounds`` groups words by text."""

    def __init__(self, texts: Ragged, is_word_byte=is_not_space):
        in_word = is_word_byte(texts.values)
        is_continuation = np.zeros(len(in_word) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[texts.bounds] = False
        self.texts = texts
        self.starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        self.ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.texts.values, self.starts, self.ends - self.starts)

    def passages(self, start_indices: np.ndarray, stop_indices: np.ndarray) -> Ragged:
        """Return the text spanned by each ``[start, stop)`` range of word indices."""
        return self.texts.slices(
            self.starts[start_indices], self.ends[stop_indices - 1]
        )


class ByteUnits:
    """Byte-level counterpart of :class:`TokenizedWords`, for code that supports either unit."""

    def __init__(self, texts: Ragged):
        self.bounds = texts.bounds
        self.passages = texts.slices


def intervals_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the given sorted, disjoint intervals."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))
