"""``lag`` in event-time order, restricted to a lookback window in arrival order.

A SQL window supports only one ordering, but this needs two: rows are ordered by time, and each
row's window includes only rows whose arrival number is at most ``reach`` below its own.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lag_within_reach(
    batches: Iterator[pa.RecordBatch],
    group: Sequence[str],
    arrival: str,
    wanted: str,
    lags: Mapping[str, tuple[str, int]],
    reach: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the rows flagged by ``wanted``, with lag columns appended.

    ``lags`` maps each output column to its source column and offset. Batches must be sorted by
    ``group`` and then by time. Only the last few rows per arrival number in the current group are
    carried over between batches, so a group does not have to fit in memory.
    """
    depth = max(offset for _, offset in lags.values())
    carryover = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = pa.concat_batches([*carryover, batch])
        group_ids = _assign_run_ids([rows[name].to_numpy() for name in group])
        local_arrival = rows[arrival].to_numpy()
        global_arrival = (
            group_ids * (int(np.ptp(local_arrival)) + reach + 1) + local_arrival
        )

        output_indices = (
            np.flatnonzero(batch[wanted].to_numpy(zero_copy_only=False))
            + len(rows)
            - len(batch)
        )
        predecessors = find_predecessors(global_arrival, reach, depth)[
            :, output_indices
        ]
        result = rows.take(output_indices)
        for name, (source, offset) in lags.items():
            indices = predecessors[offset - 1]
            result = result.append_column(
                name, rows[source].take(pa.array(indices, mask=indices < 0))
            )
        yield result

        carryover = [
            rows.filter(
                pa.array(
                    (group_ids == group_ids[-1]) & _is_in_last_n(global_arrival, depth)
                )
            )
        ]


def find_predecessors(arrival: np.ndarray, reach: int, depth: int) -> np.ndarray:
    """Return the indices of each row's 1st to ``depth``-th predecessors, or -1 where there is none.

    Rows must be in time order. Each row is replicated under every arrival number whose window includes
    it. Once these keys are sorted, a row's predecessors directly precede the key for its own arrival number.
    """
    n = len(arrival)
    row_keys = arrival * n + np.arange(n)
    window_keys = np.sort((row_keys[:, None] + n * np.arange(reach + 1)).ravel())
    lag_positions = (
        np.searchsorted(window_keys, row_keys) - np.arange(1, depth + 1)[:, None]
    )
    indices = window_keys[np.maximum(lag_positions, 0)] - arrival * n
    return np.where((lag_positions >= 0) & (indices >= 0), indices, -1)


def _assign_run_ids(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Assign a zero-based ID to each run of consecutive rows that are equal in all columns."""
    changes = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return np.concatenate([[0], np.cumsum(changes)])


def _is_in_last_n(values: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the last ``n`` occurrences of each value."""
    order = np.argsort(values, kind="stable")
    mask = np.ones(len(values), bool)
    mask[order[:-n]] = values[order[:-n]] != values[order[n:]]
    return mask
