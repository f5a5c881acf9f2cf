"""Extract terms from texts and count them by key or by ordinal.

A key is the language and the term joined by a null byte. Terms never contain that byte, so a single
sorted key list covers all languages and preserves term order within each one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from desklens.llm.kernels.arrays import (
    as_bytes,
    flatten_bytes,
    slices_by_size,
    split_runs,
)
from desklens.llm.kernels.transducers import Transducer

_SLICE_BYTES = 1 << 20
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# A term is a run of ASCII letters and non-ASCII characters.
_IS_TERM_BYTE = np.array(
    [byte >= 0x80 or bytes([byte]).isalpha() for byte in range(256)]
)
_SEPARATOR = pa.scalar(b"\x00", pa.large_binary())


def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency (``count``) of each ``key``, per slice of documents."""
    for _, keys, key_idx, row_idx in _iter_occurrences(batches):
        _, pair_keys, _ = _count_pairs(row_idx, key_idx)
        yield pa.record_batch({"key": keys, "count": np.bincount(pair_keys)})


def count_keys(
    starts: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each slice's terms by ``group`` and ``key``, adding the shard's ``first_ordinal``."""
    for rows, keys, key_idx, row_idx in _iter_occurrences(batches):
        group, key, count = _count_pairs(rows["group"].to_numpy()[row_idx], key_idx)
        shard = _find_shard(starts, keys)[key]
        counts = {
            "first_ordinal": shard,
            "group": group,
            "key": keys.take(key),
            "count": count,
        }
        yield pa.record_batch(counts).filter(shard >= 0)


def count_ordinals(
    shards: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Like :func:`count_keys`, but count by ``ordinal`` and drop out-of-vocabulary terms."""
    vocabulary = _Shards(shards)
    for rows, keys, key_idx, row_idx in _iter_occurrences(batches):
        group, key, count = _count_pairs(rows["group"].to_numpy()[row_idx], key_idx)
        ordinal = vocabulary.ordinals(keys)[key]
        counts = pa.record_batch({"group": group, "ordinal": ordinal, "count": count})
        yield counts.filter(ordinal >= 0)


def translate_keys(shard: pa.Table, counts: pa.Table) -> pa.Table:
    """Convert one shard's :func:`count_keys` output to the :func:`count_ordinals` equivalent."""
    ordinal = _Shards(shard).ordinals(counts["key"])
    columns = {"group": counts["group"], "ordinal": ordinal, "count": counts["count"]}
    return pa.table(columns).filter(ordinal >= 0)


def build_shard(terms: pa.Table) -> pa.Table:
    """Build the transducer for one vocabulary range and serialise it into a single row."""
    sorted_terms = terms.sort_by("ordinal")
    arcs = Transducer.of_sorted(sorted_terms["key"].to_numpy()).arcs.tobytes()
    range_start = {
        "first_ordinal": sorted_terms["ordinal"][:1],
        "first_key": sorted_terms["key"][:1],
    }
    return pa.table({**range_start, "arcs": [arcs]})


class _Shards:
    def __init__(self, shards: pa.Table):
        transducers = (
            Transducer.from_bytes(arcs.as_buffer()) for arcs in shards["arcs"]
        )
        self._starts = shards
        self._transducers = dict(zip(shards["first_ordinal"].to_pylist(), transducers))

    def ordinals(self, keys: pa.Array) -> np.ndarray:
        keys, result = as_bytes(keys), np.full(len(keys), -1)
        shard = _find_shard(self._starts, keys)
        for first_ordinal in np.unique(shard[shard >= 0]):
            key_idx = np.flatnonzero(shard == first_ordinal)
            local = self._transducers[first_ordinal].ordinals(keys.take(key_idx))
            result[key_idx[local >= 0]] = first_ordinal + local[local >= 0]
        return result


def _find_shard(starts: pa.Table, keys: pa.Array) -> np.ndarray:
    """Return the first ordinal of each key's shard, or -1 for keys before the first shard."""
    first_keys = starts["first_key"].to_numpy()
    first_ordinals = starts["first_ordinal"].to_numpy()
    insertion_points = np.searchsorted(
        first_keys, keys.to_numpy(zero_copy_only=False), "right"
    )
    return np.append(-1, first_ordinals)[insertion_points]


def _iter_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each slice's rows, distinct keys, and the key and row index of every term occurrence.

    Slices with no terms are skipped.
    """
    for batch in batches:
        row_offset = 0
        for texts in slices_by_size(as_bytes(batch["text"]), _SLICE_BYTES):
            rows = batch.slice(row_offset, len(texts))
            row_offset = row_offset + len(texts)
            data, offsets = flatten_bytes(texts)
            terms, term_offsets = split_runs(
                _LOWER_CASE[data], offsets, _IS_TERM_BYTE[data]
            )
            if not len(terms):
                continue
            terms = terms.dictionary_encode()
            langs = as_bytes(rows["lang"]).dictionary_encode()
            row_idx = np.repeat(np.arange(len(rows)), np.diff(term_offsets))
            codes = _pack_pair(
                langs.indices.to_numpy()[row_idx], terms.indices.to_numpy()
            )
            codes = pa.array(codes).dictionary_encode()
            lang_idx, term_idx = np.divmod(codes.dictionary.to_numpy(), 1 << 32)
            key_parts = langs.dictionary.take(lang_idx), terms.dictionary.take(term_idx)
            keys = pc.binary_join_element_wise(*key_parts, _SEPARATOR).cast(pa.binary())
            yield rows, keys, codes.indices.to_numpy(), row_idx


def _pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def _count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct element-wise pairs of two arrays and their counts."""
    codes, counts = np.unique(_pack_pair(first, second), return_counts=True)
    return *np.divmod(codes, 1 << 32), counts
