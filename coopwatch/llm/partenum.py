"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", VLDB 2006).

Sets are grouped into size *bands*, and each pair is compared in the band of its larger set. Within a band, similar
sets have a Hamming distance of at most k. The hash domain is split into more than k/2 partitions, so at least one
partition contains at most one difference. Each partition is split into parts, and every combination of all but one
part yields a signature: the hash of the set's elements in those parts. One of these combinations excludes the
differing element, so its signature is equal for both sets.

Each band has extra partitions, for two reasons. A set can drop its sparsest signatures, which would collide with
those of unrelated sets. Similar sets are also guaranteed to share several signatures, so a few accidental collisions
do not produce a candidate pair.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from coopwatch.llm.arrays import Ragged, lengths_to_bounds, mix64, concat_ranges

_PARTS_PER_PARTITION = 3
_BAND_RATIO = 1.5
_EXTRA_MATCH_RATIO = 0.1
_EXTRA_PARTITION_RATIO = 0.1
_MAX_SET_SIZE = 2**31


@dataclass(frozen=True)
class Signatures:
    rows: np.ndarray
    bands: np.ndarray
    values: np.ndarray


class PartEnum:
    """Signature generator for a Jaccard ``threshold``.

    Two sets that meet the threshold share at least ``matches[b]`` signatures in some band b.
    """

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE / threshold:
            upper_bounds.append(math.ceil(upper_bounds[-1] * _BAND_RATIO))
        self._tops = np.array(upper_bounds)
        max_distances = self._most_differences(2 * self._tops)
        self.matches = 1 + (max_distances * _EXTRA_MATCH_RATIO).astype(np.int64)
        self._partitions = np.ceil(
            (max_distances + self.matches) * (1 + _EXTRA_PARTITION_RATIO) / 2
        ).astype(np.int64)

    def signatures(self, sets: Ragged) -> Signatures:
        """Compute signatures for sets of 64-bit hashes sorted in ascending order. Empty sets have no signatures."""
        sizes = sets.lengths
        max_match_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        first_band = np.searchsorted(self._tops, sizes)
        n_bands = np.where(
            sizes > 0, np.searchsorted(self._tops, max_match_sizes) - first_band + 1, 0
        )
        rows = np.repeat(np.arange(len(sets)), n_bands)
        bands = concat_ranges(first_band, n_bands)

        n_slots = self._partitions[bands] * _PARTS_PER_PARTITION
        sums, weights = _enumerate_signatures(sets.take(rows), n_slots)
        max_distances = self._most_differences(
            sizes[rows] + np.minimum(max_match_sizes[rows], self._tops[bands])
        )
        set_ids, slots = _select_top_signatures(
            weights, n_slots, max_distances + self.matches[bands]
        )
        slot_salts = mix64((bands[set_ids] << 40 | slots).astype(np.uint64))
        return Signatures(
            rows[set_ids],
            bands[set_ids],
            mix64(sums[lengths_to_bounds(n_slots)[set_ids] + slots] + slot_salts),
        )

    def _most_differences(self, summed_sizes: np.ndarray) -> np.ndarray:
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return summed_sizes * ratio.numerator // ratio.denominator


def _enumerate_signatures(
    sets: Ragged, n_slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each part of each set, return the hash sum and element count of the other parts in its partition."""
    slot_bounds = lengths_to_bounds(n_slots)
    high_bits = (sets.values >> 33).astype(np.int64)
    parts = np.repeat(slot_bounds[:-1], sets.lengths) + (
        high_bits * np.repeat(n_slots, sets.lengths) >> 31
    )
    counts = np.bincount(parts, minlength=slot_bounds[-1])
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix64(sets.values))]
    )
    sums = np.diff(prefix_sums[lengths_to_bounds(counts)])

    def sum_other_parts(per_part: np.ndarray) -> np.ndarray:
        return (
            np.repeat(
                sum(
                    per_part[part::_PARTS_PER_PARTITION]
                    for part in range(_PARTS_PER_PARTITION)
                ),
                _PARTS_PER_PARTITION,
            )
            - per_part
        )

    return sum_other_parts(sums), sum_other_parts(counts)


def _select_top_signatures(
    weights: np.ndarray, n_slots: np.ndarray, min_differences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and slot of each set's highest-weight signatures.

    Enough signatures are selected that changing all of them requires ``min_differences`` differing elements. Within
    a partition, one difference can change all but one signature, and changing all of them takes two. Every set ranks
    signatures by weight and then slot, so the top signatures that two sets have in common are selected by both.
    """
    set_ids = np.repeat(np.arange(len(n_slots)), n_slots)
    slot_bounds = lengths_to_bounds(n_slots)
    sort_keys = (
        set_ids << 40
        | (63 - np.minimum(weights, 63)) << 34
        | (np.arange(len(set_ids)) - slot_bounds[set_ids]) << 1
    )
    keys_by_part = [
        sort_keys[part::_PARTS_PER_PARTITION] for part in range(_PARTS_PER_PARTITION)
    ]
    min_keys = np.repeat(np.minimum.reduce(keys_by_part), _PARTS_PER_PARTITION)
    max_keys = np.repeat(np.maximum.reduce(keys_by_part), _PARTS_PER_PARTITION)
    sorted_keys = np.sort(sort_keys | (sort_keys == min_keys) | (sort_keys == max_keys))
    cumulative_differences = lengths_to_bounds(sorted_keys & 1)
    is_selected = (
        cumulative_differences[:-1]
        < (cumulative_differences[slot_bounds[:-1]] + min_differences)[set_ids]
    )
    return set_ids[is_selected], (sorted_keys[is_selected] & (1 << 34) - 1) >> 1
