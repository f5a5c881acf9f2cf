"""Pack pieces into sequences with the online sum-of-squares bin packing heuristic."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_NO_SEQUENCE = 1 << 40


class OpenSequences:
    """Tracks the sequences that can still fit a piece, indexed by gap (remaining capacity).

    A sequence closes once its gap is below ``shortest``, the minimum piece length. If ``n`` open
    sequences share a gap, adding one changes the sum of squared counts by ``2n + 1`` and removing
    one by ``1 - 2n``. Both deltas are stored per gap, so adding two slices gives the cost of every
    possible placement at once.
    """

    def __init__(self, window: int, shortest: int):
        self._window = window
        self._shortest = shortest
        self._opened = 0
        self._with_gap = [[] for _ in range(window + 1)]
        self._one_more = (np.arange(window + 1) >= shortest).astype(np.int64)
        self._one_fewer = np.append(np.full(window, _NO_SEQUENCE), 0)

    def place(self, length: int) -> tuple[int, int]:
        """Assign the sequence and offset that minimise the sum of squares; ties use best fit."""
        new_gap = int((self._one_fewer[length:] + self._one_more[:-length]).argmin())
        gap = new_gap + length
        if gap == self._window:
            sequence, self._opened = self._opened, self._opened + 1
        else:
            sequence = self._with_gap[gap].pop()
            self._reprice(gap)
        if new_gap >= self._shortest:
            self._with_gap[new_gap].append(sequence)
            self._reprice(new_gap)
        return sequence, self._window - gap

    def _reprice(self, gap: int) -> None:
        count = len(self._with_gap[gap])
        self._one_more[gap] = 2 * count + 1
        self._one_fewer[gap] = 1 - 2 * count if count else _NO_SEQUENCE


def place_batches(
    window: int, shortest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack one group's rows, replacing ``group`` and ``length`` with a sequence id and offset."""
    sequences = OpenSequences(window, shortest)
    for batch in batches:
        local_ids, offsets = np.array(
            [sequences.place(n) for n in batch["length"].to_pylist()]
        ).T
        sequence_ids = batch["group"].to_numpy().astype(np.int64) << 32 | local_ids
        yield pa.record_batch(
            {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
        )
