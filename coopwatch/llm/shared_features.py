"""Count how many of each owner's hashed features occur more than once in the whole table.

Features far outnumber rows, so they are shuffled as *packets*: rows of packed arrays, one per hash bucket. The
partial counts are shuffled the same way, bucketed by owner.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from coopwatch.llm.arrays import Ragged, chunk_batches, mix64, find_run_starts
from coopwatch.llm.frames import num_partitions_for

Features = tuple[np.ndarray, np.ndarray]

_PACKET_DDL = "bucket int, owners binary, values binary"
_FEATURES_PER_SORT = 500_000
_BUCKETS_PER_OWNER_BUCKET = 4
_NO_OWNER = np.iinfo(np.int64).min
_KNOWN_SHARED = np.uint64(0)


def count_shared_features(
    texts: DataFrame,
    extract_features: Callable[[pa.RecordBatch], Features],
    n_features: float,
) -> DataFrame:
    """Return ``owner`` and ``n_shared`` for each owner with at least one repeated feature.

    ``extract_features`` maps a batch of ``texts`` to owners and 64-bit features. ``n_features`` is a rough estimate
    of the total feature count and determines the number of buckets.
    """
    n_buckets = num_partitions_for(n_features, _FEATURES_PER_SORT)
    n_owner_buckets = num_partitions_for(n_buckets, _BUCKETS_PER_OWNER_BUCKET)

    def extract_and_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in chunk_batches(batches, "text"):
            buffer.append(extract_features(batch))
            n_buffered += len(buffer[-1][0])
            if n_buffered >= _FEATURES_PER_SORT:
                yield _bucket_features(*map(np.concatenate, zip(*buffer)), n_buckets)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _bucket_features(*map(np.concatenate, zip(*buffer)), n_buckets)

    def count_shared_in_bucket(packets: pa.Table) -> pa.Table:
        owners, features = _unpack_packets(packets)
        is_shared = (_is_repeated(features) | (features == _KNOWN_SHARED)) & (
            owners != _NO_OWNER
        )
        owners, counts = np.unique(owners[is_shared], return_counts=True)
        return pa.table(
            _build_packets(
                mix64(owners.view(np.uint64)), n_owner_buckets, owners, counts
            )
        )

    def group_by_bucket(packets: DataFrame, n_partitions: int) -> GroupedData:
        return packets.repartitionById(n_partitions, "bucket").groupBy("bucket")

    partial_counts = group_by_bucket(
        texts.mapInArrow(extract_and_bucket, _PACKET_DDL), n_buckets
    ).applyInArrow(count_shared_in_bucket, _PACKET_DDL)
    return group_by_bucket(partial_counts, n_owner_buckets).applyInArrow(
        _sum_shared_by_owner, "owner long, n_shared long"
    )


def _bucket_features(
    owners: np.ndarray, features: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition features into one row per bucket.

    A feature that already repeats within this batch is sent to its bucket only once, without an owner. Its
    occurrences are marked as shared and spread across buckets by salting with the owner. This prevents frequent
    features from causing skew.
    """
    is_shared = _is_repeated(features)
    shared_features = np.unique(features[is_shared])
    partition_keys = np.concatenate(
        [
            np.where(is_shared, mix64(owners.view(np.uint64) + features), features),
            shared_features,
        ]
    )
    features = np.concatenate(
        [np.where(is_shared, _KNOWN_SHARED, features), shared_features]
    )
    owners = np.concatenate([owners, np.full(len(shared_features), _NO_OWNER)])
    return _build_packets(partition_keys, n_buckets, owners, features)


def _build_packets(
    partition_keys: np.ndarray, n_buckets: int, owners: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    sorted_keys = np.sort(
        (partition_keys % np.uint64(n_buckets)).astype(np.int64) << 32
        | np.arange(len(partition_keys))
    )
    buckets = (sorted_keys >> 32).astype(np.int32)
    order = sorted_keys & 0xFFFFFFFF
    bounds = np.append(find_run_starts(buckets), len(buckets))
    arrays = (Ragged(column[order], bounds).to_binary() for column in (owners, values))
    return pa.record_batch(
        [buckets[bounds[:-1]], *arrays], names=["bucket", "owners", "values"]
    )


def _unpack_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    owners, values = (
        Ragged.of_bytes(packets[name].combine_chunks()).values
        for name in ("owners", "values")
    )
    return owners.view(np.int64), values.view(np.uint64)


def _sum_shared_by_owner(packets: pa.Table) -> pa.Table:
    owners, counts = _unpack_packets(packets)
    partial_counts = pa.table({"owner": owners, "count": counts.view(np.int64)})
    return (
        partial_counts.group_by("owner", use_threads=False)
        .aggregate([("count", "sum")])
        .rename_columns(["owner", "n_shared"])
    )


def _is_repeated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ties = np.flatnonzero(np.diff(values[order]) == 0)
    is_repeated = np.zeros(len(values), bool)
    is_repeated[order[ties]] = is_repeated[order[ties + 1]] = True
    return is_repeated
