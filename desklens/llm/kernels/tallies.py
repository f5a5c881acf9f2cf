"""Pre-aggregate large numbers of small counts in Arrow before passing them to Spark as rows.

The last column of a batch is ``count``, preceded by the most granular grouping key column.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from desklens.llm.kernels.arrays import lengths_to_offsets

_HELD_COUNTS = 500_000
_BATCH_ROWS = 1 << 16


def bundle(buckets: int, counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts and hash-partition them by key into ``entries`` lists per ``bucket``."""
    for batch in _partial_aggregate(counts):
        keys = batch.columns[-2].to_numpy(zero_copy_only=False)
        hashes = (
            np.fromiter(map(zlib.crc32, keys), np.int64)
            if keys.dtype == object
            else keys
        )
        bucket_ids = (hashes % buckets).astype(np.int32)
        distinct_buckets, sizes = np.unique(bucket_ids, return_counts=True)
        entries = batch.take(np.argsort(bucket_ids)).to_struct_array()
        entry_lists = pa.ListArray.from_arrays(lengths_to_offsets(sizes), entries)
        yield pa.record_batch({"bucket": distinct_buckets, "entries": entry_lists})


def merge(bundles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flatten bundled entries back into rows and partially aggregate them again."""
    return _partial_aggregate(
        pa.RecordBatch.from_struct_array(batch["entries"].flatten())
        for batch in bundles
    )


def _partial_aggregate(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum counts by key in a bounded buffer, so a key may be emitted more than once."""
    buffer, num_rows = [], 0
    for batch in counts:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _HELD_COUNTS:
            buffer = _sum_by_key(buffer)
            num_rows = sum(map(len, buffer))
            if num_rows > _HELD_COUNTS // 2:
                yield from buffer
                buffer, num_rows = [], 0
    if num_rows:
        yield from _sum_by_key(buffer)


def _sum_by_key(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    sums = table.group_by(table.column_names[:-1], use_threads=False).aggregate(
        [("count", "sum")]
    )
    renamed = sums.rename_columns({"count_sum": "count"}).select(table.column_names)
    return renamed.combine_chunks().to_batches(_BATCH_ROWS)
