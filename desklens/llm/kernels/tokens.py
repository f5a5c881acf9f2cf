"""Encode and decode batches of texts. Each task caches merged pieces to avoid repeating work."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from desklens.llm.kernels.arrays import (
    as_bytes,
    binary_array_from_offsets,
    flatten_bytes,
    slices_by_size,
)
from desklens.llm.kernels.merges import MergeRules, merge_pieces
from desklens.llm.kernels.pieces import find_piece_offsets

TOKEN_ID = np.dtype("<u4")

_SLICE_BYTES = 1 << 20
_REMEMBERED_BYTES = 32 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id and merge rules. With ``whole_pieces``, exact token matches skip BPE."""

    tokens: pa.LargeBinaryArray
    rules: MergeRules
    whole_pieces: bool


class Encoder:
    """BPE encoder with a size-limited cache of token ids per piece."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets for each slice of texts."""
        for chunk in slices_by_size(as_bytes(texts), _SLICE_BYTES):
            data, offsets = flatten_bytes(chunk)
            piece_offsets = find_piece_offsets(data, offsets)
            pieces = binary_array_from_offsets(data, piece_offsets).dictionary_encode()
            cache_idx = self._remember(pieces.dictionary)
            ids = self._ids.take(cache_idx).take(pieces.indices)
            yield ids.values.to_numpy(), ids.offsets.to_numpy()[
                np.searchsorted(piece_offsets, offsets)
            ]

    def _forget(self) -> None:
        """Reset the cache, keeping only the pieces that bypass merging."""
        count = len(self._vocabulary.tokens) if self._vocabulary.whole_pieces else 0
        self._pieces = self._vocabulary.tokens[:count]
        self._ids = _to_token_id_lists(np.arange(count), np.arange(count + 1))

    def _remember(self, pieces: pa.LargeBinaryArray) -> np.ndarray:
        """Merge and cache any uncached pieces, then return the cache index of every piece."""
        if self._pieces.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        piece_idx = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_idx = np.full(len(pieces), -1)
        cache_idx[piece_idx[piece_idx >= 0]] = np.flatnonzero(piece_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._pieces) + np.arange(len(misses))

        new_pieces = pieces.take(misses)
        new_ids = _to_token_id_lists(
            *merge_pieces(*flatten_bytes(new_pieces), self._vocabulary.rules)
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return cache_idx


def _to_token_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(offsets, ids.astype(TOKEN_ID))


def encode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode the ``value`` column from text to packed token ids."""
    encoder = Encoder(vocabulary)
    for batch in batches:
        packed = (
            binary_array_from_offsets(ids, offsets)
            for ids, offsets in encoder.encode(batch["value"])
        )
        yield from _iter_value_batches(batch, packed)


def decode_batches(
    tokens: pa.LargeBinaryArray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode the ``value`` column from packed token ids to bytes."""

    def decode(packed: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        ids, offsets = flatten_bytes(packed)
        if (offsets % TOKEN_ID.itemsize).any():
            raise ValueError(
                "packed token ids must be a whole number of 32-bit integers"
            )
        data, token_offsets = flatten_bytes(tokens.take(np.frombuffer(ids, TOKEN_ID)))
        return binary_array_from_offsets(
            data, token_offsets[offsets // TOKEN_ID.itemsize]
        )

    for batch in batches:
        chunks = slices_by_size(as_bytes(batch["value"]), _SLICE_BYTES)
        yield from _iter_value_batches(batch, map(decode, chunks))


def _iter_value_batches(
    batch: pa.RecordBatch, chunks: Iterator[pa.Array]
) -> Iterator[pa.RecordBatch]:
    row_offset = 0
    for chunk in chunks:
        rows = batch["row"].slice(row_offset, len(chunk))
        yield pa.record_batch({"row": rows, "value": chunk.cast(pa.binary())})
        row_offset += len(chunk)
