"""Per-task n-gram counters and the block format used to shuffle them.

A counter is identified by two hashes: the key of its prefix (all but the last word) and of its last word.
There are about as many counters as words, so they are shuffled as arrays, with one row per bucket.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from samplekin.llm.batches import find_run_starts
from samplekin.vectors import to_list_array

COUNTER_KEY_COLUMNS = ["prefix", "last", "first_step"]
BLOCK_SCHEMA = "bucket int, prefix array<long>, last array<long>, first_step array<short>, count array<long>"

_ROTATION_BITS = 17
# SQL expression for a counter's key. A single word has prefix 0, so its key equals its hash.
KEY_EXPR = f"(shiftleft(prefix, {_ROTATION_BITS}) | shiftrightunsigned(prefix, {64 - _ROTATION_BITS})) ^ last"

_COUNTERS_PER_CHUNK = 500_000


def compute_key(prefix: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Compute counter keys; the NumPy equivalent of ``KEY_EXPR``."""
    bits = prefix.view(np.uint64)
    return (bits << _ROTATION_BITS | bits >> 64 - _ROTATION_BITS).view(np.int64) ^ last


def sum_counters(tables: Iterable[pa.Table]) -> pa.Table:
    """Sum ``count`` by counter key. Sort-based aggregation uses far less memory than hash aggregation."""
    combined = pa.concat_tables(tables)
    keys = compute_key(
        _column_to_numpy(combined, "prefix"), _column_to_numpy(combined, "last")
    )
    order = np.argsort(keys)
    starts = find_run_starts(pa.array(keys[order]))
    first_idx = order[starts]
    counts = np.add.reduceat(_column_to_numpy(combined, "count")[order], starts)
    return pa.table(
        {
            name: _column_to_numpy(combined, name)[first_idx]
            for name in COUNTER_KEY_COLUMNS
        }
        | {"count": counts}
    )


def sum_counters_in_chunks(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Yield partial sums by applying ``sum_counters`` to a bounded number of rows at a time."""
    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) >= _COUNTERS_PER_CHUNK:
            partial_sums, buffer = sum_counters(buffer), []
            yield partial_sums
    if buffer:
        yield sum_counters(buffer)


def pack_counters(counters: pa.Table, buckets: int) -> pa.RecordBatch:
    """Pack counters into one ``BLOCK_SCHEMA`` row per non-empty bucket.

    A phrase's prefix selects one sixteenth of the buckets and its key selects a bucket in that range.
    This co-locates equal prefixes so that they compress well.
    """
    prefix = counters["prefix"].to_numpy()
    key = compute_key(prefix, counters["last"].to_numpy())
    bucket_hash = (
        np.where(prefix == 0, key, prefix) & 0xF000_0000 | key >> 32 & 0x0FFF_FFFF
    )
    bucket = bucket_hash * buckets >> 32
    order = np.argsort(bucket << 32 | prefix & 0xFFFF_FFFF)
    sorted_buckets = pa.array(bucket[order], pa.int32())
    starts = find_run_starts(sorted_buckets)
    lengths = np.diff(starts, append=len(order))
    list_columns = {
        name: to_list_array(counters[name].to_numpy()[order], lengths)
        for name in (*COUNTER_KEY_COLUMNS, "count")
    }
    return pa.record_batch({"bucket": sorted_buckets.take(starts), **list_columns})


def unpack(blocks: pa.RecordBatch) -> pa.Table:
    return pa.table(
        {name: blocks[name].flatten() for name in (*COUNTER_KEY_COLUMNS, "count")}
    )


def _column_to_numpy(table: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([chunk.to_numpy() for chunk in table[name].chunks])
