"""Sequence packing: choose the cut points that split a block's token stream into windows."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from desklens.llm.kernels.arrays import (
    binary_array_from_offsets,
    lengths_to_offsets,
    positions_in_runs,
)
from desklens.llm.kernels.tokens import Encoder, Vocabulary

_CHUNKS_PER_BATCH = 1024


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings. Each penalty is the cost of one cut, in padding tokens.

    Cuts at document boundaries are free. A sentence longer than ``long_sentence`` tokens may also
    be cut every ``forced_step`` tokens, since it might not fit in any window otherwise.
    """

    window: int = 2048
    end_id: int = 1
    sentence_penalty: int = 32
    forced_penalty: int = 96
    long_sentence: int = 128
    forced_step: int = 16
    block_bytes: int = 24 << 20


def find_candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, settings: PackingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate cut positions, from 0 to the end of the stream, and their penalties."""
    boundaries = np.sort(np.concatenate([doc_offsets, sentence_ends]))
    gaps = np.diff(boundaries)
    step = min(settings.forced_step, settings.window)
    num_forced = np.where(
        gaps > min(settings.long_sentence, settings.window), (gaps - 1) // step, 0
    )
    forced_cuts = np.repeat(boundaries[:-1], num_forced) + step * (
        positions_in_runs(num_forced) + 1
    )
    cuts_by_type = [doc_offsets, sentence_ends, forced_cuts]
    penalties = [0, settings.sentence_penalty, settings.forced_penalty]
    positions, first_idx = np.unique(np.concatenate(cuts_by_type), return_index=True)
    return (
        positions,
        np.repeat(penalties, [len(cuts) for cuts in cuts_by_type])[first_idx],
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the cuts, from the first position to the last, that minimize padding plus penalties.

    Total padding is the total window capacity minus the token count, so each window simply costs
    its size. A cut's best predecessor is then the cheapest one within a window's length, found at
    the front of a monotonic queue. Each position is pushed and popped at most once.
    """
    predecessors = [0]
    queue = deque([(0, positions[0], 0)])
    for i in range(1, len(positions)):
        position = positions[i]
        while queue[0][1] < position - window:
            queue.popleft()
        cost, _, prev_idx = queue[0]
        cost += window + penalties[i]
        predecessors.append(prev_idx)
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, i))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[i] for i in reversed(path)]


@dataclass(frozen=True)
class Packer:
    """Tokenizes documents and packs them into windows.

    ``closes`` and ``opens`` are masks, indexed by token id, of the tokens that can end a sentence
    and of those that can follow one.
    """

    vocabulary: Vocabulary
    closes: np.ndarray
    always_closes: np.ndarray
    opens: np.ndarray
    settings: PackingSettings

    def __call__(
        self, block_bytes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pack a task's blocks sequentially, one whole block at a time."""
        encoder = Encoder(self.vocabulary)
        settings = self.settings
        for block_id, slices in groupby(
            _iter_blocks(batches, block_bytes), itemgetter(0)
        ):
            doc_ids, token_ids, doc_offsets = self._stream(
                encoder, (batch for _, batch in slices)
            )
            positions, penalties = find_candidate_cuts(
                doc_offsets, self.sentence_ends(token_ids), settings
            )
            cuts = np.array(
                find_optimal_cuts(
                    positions.tolist(), penalties.tolist(), settings.window
                )
            )
            yield from _pieces(doc_ids, token_ids, doc_offsets, cuts, block_id << 32)

    def sentence_ends(self, token_ids: np.ndarray) -> np.ndarray:
        ends = np.flatnonzero(self.closes[token_ids[:-1]])
        return (
            ends[self.always_closes[token_ids[ends]] | self.opens[token_ids[ends + 1]]]
            + 1
        )

    def _stream(self, encoder: Encoder, batches: Iterator[pa.RecordBatch]) -> tuple:
        """Return a block's document ids, concatenated token ids and document offsets."""
        doc_ids, terminated_ids, lengths = [], [], []
        for batch in batches:
            # Copy the ids, since a slice would keep the batch's texts in memory.
            doc_ids.append(batch["id"].take(np.arange(len(batch))))
            for token_ids, offsets in encoder.encode(batch["text"]):
                terminated_ids.append(
                    np.insert(token_ids, offsets[1:], self.settings.end_id)
                )
                lengths.append(np.diff(offsets) + 1)
        doc_offsets = lengths_to_offsets(np.concatenate(lengths))
        return pa.concat_arrays(doc_ids), np.concatenate(terminated_ids), doc_offsets


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple]:
    """Yield ``(block id, batch slice)`` pairs, assigning sorted rows by starting byte offset.

    All duplicates of a row go to the same task. Those that start beyond the first occurrence's
    block get separate, even-numbered blocks, so that two tasks never share a block.
    """
    position = prev_key = first_block = None
    for batch in batches:
        position = batch["first_byte"][0].as_py() if position is None else position
        keys = zip(batch["id"].to_pylist(), batch["hash"].to_pylist())
        block_ids = []
        for key, size in zip(keys, pc.binary_length(batch["text"]).to_pylist()):
            if key != prev_key:
                prev_key = key
                first_block = position // block_bytes
            block_ids.append(
                2 * (position // block_bytes) + (position // block_bytes == first_block)
            )
            position += size + 1
        for block_id, start, count in zip(
            *np.unique(block_ids, return_index=True, return_counts=True)
        ):
            yield int(block_id), batch.slice(start, count)


def _pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> Iterator[pa.RecordBatch]:
    all_bounds = np.union1d(doc_offsets, cuts)
    for batch_start in range(0, len(all_bounds) - 1, _CHUNKS_PER_BATCH):
        bounds = all_bounds[batch_start : batch_start + _CHUNKS_PER_BATCH + 1]
        starts = bounds[:-1]
        doc_idx, window_idx = (
            np.searchsorted(offsets, starts, "right") - 1
            for offsets in (doc_offsets, cuts)
        )
        packed = binary_array_from_offsets(
            token_ids[bounds[0] : bounds[-1]], bounds - bounds[0]
        )
        yield pa.record_batch(
            {
                "id": doc_ids.take(doc_idx),
                "start": starts - doc_offsets[doc_idx],
                "length": np.diff(bounds),
                "doc_tokens": doc_offsets[doc_idx + 1] - doc_offsets[doc_idx],
                "sequence_id": first_sequence_id + window_idx,
                "offset": starts - cuts[window_idx],
                "token_ids": packed.cast(pa.binary()),
            }
        )
