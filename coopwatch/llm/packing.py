"""Pack documents into full training sequences with approximately equal compute cost.

With attention masked to each document segment, a segment of n tokens has cost proportional to n + n^2 / (6 d) in a
transformer of width d. Documents are distributed evenly across partitions (*pools*) of bounded size. Within each
partition, segments are assigned, longest first, to the lowest-cost sequence with enough remaining capacity.
"""

import heapq
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopwatch.llm.arrays import Ragged, lengths_to_bounds, chunk_batches, row_slices
from coopwatch.llm.frames import num_partitions_for, text_or_empty, total
from coopwatch.llm.tokens import WordCachingTokenizer

_PIECE_SCHEMA = {
    "doc_id": "long",
    "doc_tokens": "long",
    "start": "long",
    "length": "long",
    "sequence_id": "long",
    "offset": "long",
    "cost": "double",
    "token_ids": "binary",
}
_BYTES_PER_ROW = 64
_BYTES_PER_BATCH = 4 << 20
_TOKENS_PER_BATCH = 1 << 19


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 2048,
    model_width: int = 1024,
    pool_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize ``docs``, append the EOS token ``end_id`` to each, and pack into sequences of up to ``capacity`` tokens.

    Returns one row per segment: the document's ``doc_id`` and ``doc_tokens``, the segment's ``start`` in the document
    and ``length``, its ``sequence_id`` and ``offset``, its ``cost``, and ``token_ids`` as little-endian uint32 values.
    Every token belongs to exactly one segment, sequences have no gaps, and each partition of about ``pool_bytes`` of
    text needs less than one sequence of padding in total. Sequence ids are unique but not consecutive.
    ``tokenizer_path`` points to a local JSON file in the ``tokenizers`` library's format.

    Null or empty text produces only the EOS token. Every row is packed, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    n_partitions = num_partitions_for(
        total(texts, F.octet_length("text") + _BYTES_PER_ROW), pool_bytes
    )
    # Worker processes reuse broadcast values across tasks, which preserves the tokenizer's word cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache = tokenizer_broadcast.value
        if "tokenizer" not in worker_cache:
            worker_cache["tokenizer"] = WordCachingTokenizer(worker_cache["definition"])
        doc_ids, encoded = [], []
        for batch in chunk_batches(batches, "text", _BYTES_PER_BATCH):
            partition_id = batch["pool"][0].as_py()
            ids = worker_cache["tokenizer"].encode(batch["text"])
            doc_ids.extend(batch["doc_id"].to_pylist())
            encoded.append(
                Ragged(
                    np.insert(ids.values, ids.bounds[1:], end_id),
                    lengths_to_bounds(ids.lengths + 1),
                )
            )
        if not doc_ids:
            return
        doc_ids = pa.array(doc_ids, pa.int64())
        tokens = Ragged.concatenate(encoded)
        segments = np.array(
            sorted(balance(tokens.lengths.tolist(), capacity, model_width))
        )
        for row_slice in row_slices(
            lengths_to_bounds(segments[:, -1]), _TOKENS_PER_BATCH
        ):
            sequence_index, offset, doc_index, start, length = segments[row_slice].T
            token_start = tokens.bounds[doc_index] + start
            sequence_id = sequence_index * n_partitions + partition_id
            columns = [
                doc_ids.take(doc_index),
                tokens.lengths[doc_index],
                start,
                length,
                sequence_id,
                offset,
            ]
            columns += [
                attention_cost(length, model_width),
                tokens.slices(token_start, token_start + length).to_binary(),
            ]
            yield pa.record_batch(columns, names=list(_PIECE_SCHEMA))

    # Round-robin partitioning also spreads duplicate rows evenly; sorting makes task retries deterministic.
    partitioned = (
        texts.repartition(n_partitions)
        .sortWithinPartitions("doc_id", "text")
        .withColumn("pool", F.spark_partition_id())
    )
    return partitioned.mapInArrow(
        pack_partition,
        ", ".join(f"{name} {data_type}" for name, data_type in _PIECE_SCHEMA.items()),
    )


def attention_cost(length, model_width: int):
    return length + length * length / (6 * model_width)


def balance(
    lengths: Sequence[int], capacity: int, model_width: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``(sequence_index, offset, doc_index, start, length)`` per segment, using the fewest possible sequences.

    Documents longer than ``capacity`` are split into segments. A segment that fits in no sequence is split again: the
    first part fills the sequence with the most free space and the remainder is requeued.
    """
    pending = [
        (-min(length - start, capacity), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapq.heapify(pending)
    cost_heap = [
        (0.0, sequence_index, capacity)
        for sequence_index in range(num_partitions_for(sum(lengths), capacity))
    ]
    deferred_heap = []
    while pending:
        negative_length, doc_index, start = heapq.heappop(pending)
        length = -negative_length
        while deferred_heap and -deferred_heap[0][0] >= length:
            heapq.heappush(cost_heap, heapq.heappop(deferred_heap)[1])
        while cost_heap and cost_heap[0][2] < length:
            heapq.heappush(deferred_heap, (-cost_heap[0][2], heapq.heappop(cost_heap)))

        cost, sequence_index, free_space = (
            heapq.heappop(cost_heap) if cost_heap else heapq.heappop(deferred_heap)[1]
        )
        if length > free_space:
            heapq.heappush(
                pending, (free_space - length, doc_index, start + free_space)
            )
            length = free_space
        yield sequence_index, capacity - free_space, doc_index, start, length
        if free_space > length:
            heapq.heappush(
                cost_heap,
                (
                    cost + attention_cost(length, model_width),
                    sequence_index,
                    free_space - length,
                ),
            )
