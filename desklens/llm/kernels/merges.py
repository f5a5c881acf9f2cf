"""Apply byte-pair encoding (BPE) merges using a segment tree.

Leaf ``i`` of a piece's tree stores ``rank * width + i`` for the pair starting at byte ``i``. Each
internal node stores the minimum of its children, so the root identifies the leftmost pair with the
lowest rank. A merge updates three leaves, found through a doubly linked list of live positions, so
it takes logarithmic time in the length of the piece.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from desklens.llm.kernels.arrays import lengths_to_offsets

# Marks padding and positions removed by a merge. The last position of a row is always padding.
_TOMBSTONE = -1
_MAX_BATCH_CELLS = 1 << 16
_MIN_BATCH_ROWS = 32


@dataclass(frozen=True)
class MergeRules:
    """BPE lookup tables: token id per byte, rank per mergeable pair and merged id per rank."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged_ids: np.ndarray

    @property
    def no_rank(self) -> int:
        return len(self.merged_ids)

    @cached_property
    def rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.pairs), np.append(self.ranks, self.no_rank)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        index, ranks = self._index
        return ranks[index.get_indexer(pair_key(left, right))]


def pair_key(left, right):
    """Combine two ids below 2**24 into one key. The odd multiplier improves hash distribution."""
    return left * 16_777_259 + right


def merge_pieces(
    data: np.ndarray, offsets: np.ndarray, rules: MergeRules
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the pieces of ``data`` delimited by ``offsets`` into token ids and their offsets."""
    ids = rules.byte_ids[data]
    lengths = np.diff(offsets)
    widths = 1 << np.frexp(lengths)[1].astype(np.int64)
    for width in np.unique(widths[lengths > 1]).tolist():
        bucket = np.flatnonzero(widths == width)
        batch_size = max(1, _MAX_BATCH_CELLS // width)
        for start in range(0, len(bucket), batch_size):
            pieces = bucket[start : start + batch_size]
            is_valid = np.arange(width) < lengths[pieces, None]
            positions = (offsets[pieces, None] + np.arange(width))[is_valid]
            rows = np.full(is_valid.shape, _TOMBSTONE)
            rows[is_valid] = ids[positions]
            if len(rows) >= _MIN_BATCH_ROWS:
                rows = merge_batch(rows, rules)
            else:
                rows = np.array([merge_single(row, rules) for row in rows])
            ids[positions] = rows[is_valid]
    is_live = ids != _TOMBSTONE
    return ids[is_live], lengths_to_offsets(is_live)[offsets]


def merge_single(row: np.ndarray, rules: MergeRules) -> list[int]:
    """Apply BPE merges to one padded piece."""
    width = len(row)
    no_rank = rules.no_rank
    get_rank = rules.rank_by_pair.get
    ids = row.tolist()
    tree = memoryview(_build_trees(row[None], rules))
    next_pos, prev_pos = (
        memoryview(np.roll(np.arange(width), shift)) for shift in (-1, 1)
    )
    while tree[1] < no_rank * width:
        rank, left = divmod(tree[1], width)
        right = next_pos[left]
        ids[left], ids[right] = int(rules.merged_ids[rank]), _TOMBSTONE
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for pos in (right, left, prev_pos[left]):
            node = width + pos
            pair = pair_key(ids[pos], ids[next_pos[pos]])
            min_value = get_rank(pair, no_rank) * width + pos
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1
    return ids


def merge_batch(rows: np.ndarray, rules: MergeRules) -> np.ndarray:
    """Vectorised :func:`merge_single` for equal-width pieces, with one merge per piece per step."""
    num_rows, width = rows.shape
    ids = rows.ravel()
    trees = _build_trees(rows, rules)
    next_pos, prev_pos = (
        np.tile(np.roll(np.arange(width), shift), num_rows) for shift in (-1, 1)
    )
    row_starts = np.arange(num_rows) * width
    while len(
        row_starts := row_starts[trees[2 * row_starts + 1] < rules.no_rank * width]
    ):
        tree_starts = 2 * row_starts
        rank, left = np.divmod(trees[tree_starts + 1], width)
        before = prev_pos[row_starts + left]
        right = next_pos[row_starts + left]
        after = next_pos[row_starts + right]
        merged = rules.merged_ids[rank]
        ids[row_starts + left], ids[row_starts + right] = merged, _TOMBSTONE
        next_pos[row_starts + left], prev_pos[row_starts + after] = after, left
        for pos, new_rank in (
            (right, rules.no_rank),
            (left, rules.ranks_of(merged, ids[row_starts + after])),
            (before, rules.ranks_of(ids[row_starts + before], merged)),
        ):
            node = tree_starts + width + pos
            min_value = new_rank * width + pos
            for _ in range(width.bit_length() - 1):
                trees[node] = min_value
                min_value = np.minimum(min_value, trees[node ^ 1])
                node = (node + tree_starts) >> 1
            trees[node] = min_value
    return ids.reshape(num_rows, width)


def _build_trees(rows: np.ndarray, rules: MergeRules) -> np.ndarray:
    """Build concatenated segment trees, one per row: root at index 1, leaves in the second half."""
    num_rows, width = rows.shape
    ranks = rules.ranks_of(rows.ravel(), np.roll(rows.ravel(), -1)).reshape(
        num_rows, width
    )
    trees = np.zeros((num_rows, 2 * width), np.int64)
    trees[:, width:] = ranks * width + np.arange(width)
    while width := width // 2:
        children = trees[:, 2 * width : 4 * width]
        trees[:, width : 2 * width] = np.minimum(children[:, ::2], children[:, 1::2])
    return trees.ravel()
