"""Vectorized tree ensemble inference over Arrow batches. Runs on executors.

Row sets are stored as bitmasks, so one instruction routes 64 rows through a split with no branch
mispredictions. Each distinct threshold is evaluated once for all trees. A row's path code, one
bit per level, then identifies its leaf.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Large enough to amortize NumPy call overhead, small enough for a level's masks to fit in CPU cache.
_BATCH_ROWS = 32_768
# Maximum tree depth for using a dense lookup table with one entry per possible path.
_TABLE_DEPTH = 16


class Tree(NamedTuple):
    """A tree stored as internal node indices and split IDs per level, and a path code and value per leaf."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    turns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, depths: np.ndarray, split_ids: np.ndarray, values: np.ndarray
    ) -> "Tree":
        """Build a tree from nodes in preorder. Leaves have split ID -1."""
        height, levels = int(depths.max()), []
        path_codes = np.zeros(len(depths), np.int64)
        prefixes = np.zeros(1, np.int64)
        for depth in range(height + 1):
            nodes = np.flatnonzero(depths == depth)
            path_codes[nodes] = prefixes << (height - depth)
            internal_indices = np.flatnonzero(split_ids[nodes] >= 0)
            levels.append((internal_indices, split_ids[nodes[internal_indices]]))
            prefixes = (2 * prefixes[internal_indices, None] + [0, 1]).ravel()
        return cls(levels[:-1], path_codes[split_ids < 0], values[split_ids < 0])

    def leaf_values(self, right_masks: np.ndarray) -> np.ndarray:
        """Return each row's leaf value, given a bitmask per split of the rows that go right."""
        num_words = right_masks.shape[1]
        height = len(self.levels)
        node_masks = np.full((1, num_words), ~np.uint64(0))
        path_codes = np.zeros(
            64 * num_words, np.uint16 if height <= _TABLE_DEPTH else np.int64
        )
        for start_depth in range(0, height, 8):
            levels = self.levels[start_depth : start_depth + 8]
            path_byte = np.zeros(64 * num_words, np.uint8)
            for internal_indices, split_ids in levels:
                parents = node_masks[internal_indices]
                children = np.empty((len(internal_indices), 2, num_words), np.uint64)
                right = np.bitwise_and(
                    parents, right_masks[split_ids], out=children[:, 1]
                )
                np.bitwise_xor(parents, right, out=children[:, 0])
                node_masks = children.reshape(-1, num_words)
                path_byte += path_byte
                path_byte += np.unpackbits(np.bitwise_or.reduce(right).view(np.uint8))
            path_codes <<= len(levels)
            path_codes += path_byte
        if height > _TABLE_DEPTH:
            return self.values[np.searchsorted(self.turns, path_codes)]
        lookup_table = np.empty(1 << height)
        lookup_table[self.turns] = self.values
        return lookup_table.take(path_codes, mode="wrap")


class Ensemble(NamedTuple):
    """Trees and their distinct thresholds per feature. Split IDs enumerate the thresholds in order."""

    trees: list[Tree]
    thresholds: dict[int, np.ndarray]

    @classmethod
    def of(
        cls, depths: np.ndarray, inputs: np.ndarray, numbers: np.ndarray
    ) -> "Ensemble":
        """Build an ensemble from all trees' nodes in preorder.

        ``numbers`` holds each node's threshold, or its leaf value where ``inputs`` is -1.
        """
        split_ids = np.full(len(inputs), -1, np.int32)
        thresholds = {}
        for feature_index in np.unique(inputs[inputs >= 0]).tolist():
            uses_feature = inputs == feature_index
            offset = sum(map(len, thresholds.values()))
            thresholds[feature_index], threshold_indices = np.unique(
                numbers[uses_feature], return_inverse=True
            )
            split_ids[uses_feature] = offset + threshold_indices
        root_indices = np.flatnonzero(depths == 0)[1:]
        per_tree_arrays = (
            np.split(array, root_indices) for array in (depths, split_ids, numbers)
        )
        return cls([Tree.of(*nodes) for nodes in zip(*per_tree_arrays)], thresholds)

    def leaf_sums(
        self, numeric: Sequence[np.ndarray], indicator_positions: np.ndarray
    ) -> np.ndarray:
        """Sum each row's leaf values across trees. Indicators follow ``numeric``, with 1-based positions."""
        right_masks = self._goes_right(numeric, indicator_positions)
        sums = np.zeros(len(indicator_positions))
        for tree in self.trees:
            sums += tree.leaf_values(right_masks)[: len(sums)]
        return sums

    def leaf_numbers(
        self, numeric: Sequence[np.ndarray], indicator_positions: np.ndarray
    ) -> np.ndarray:
        """Return the leaf index for each row and tree. Leaves are indexed from 0 in preorder."""
        right_masks = self._goes_right(numeric, indicator_positions)
        indexed_trees = (
            tree._replace(values=np.arange(len(tree.values))) for tree in self.trees
        )
        leaf_indices = [
            tree.leaf_values(right_masks)[: len(indicator_positions)]
            for tree in indexed_trees
        ]
        return np.column_stack(leaf_indices).astype(np.int32)

    def _goes_right(
        self, numeric: Sequence[np.ndarray], indicator_positions: np.ndarray
    ) -> np.ndarray:
        num_rows, offset = len(indicator_positions), 0
        masks = np.zeros(
            (sum(map(len, self.thresholds.values())), -(-num_rows // 64) * 8), np.uint8
        )
        for feature_index, thresholds in self.thresholds.items():
            indicator = feature_index - len(numeric) + 1
            values = (
                indicator_positions == indicator
                if indicator > 0
                else numeric[feature_index]
            )
            left_masks = np.packbits(values <= thresholds[:, None], axis=1)
            masks[offset : offset + len(left_masks), : left_masks.shape[1]] = (
                ~left_masks
            )
            offset += len(left_masks)
        return masks.view(np.uint64)


def add_leaf_sums(
    kept: Sequence[str],
    ensembles: Mapping[str, tuple[Ensemble, Sequence[int]]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the ``kept`` columns plus each ensemble's leaf sums, using its indices into ``_inputs``."""
    for batch in _coalesce_batches(batches):
        scored_batch = batch.select(kept)
        indicator_positions = batch["_hot_place"].to_numpy()
        inputs = batch["_inputs"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
        for name, (ensemble, feature_indices) in ensembles.items():
            sums = ensemble.leaf_sums(
                [inputs[index] for index in feature_indices], indicator_positions
            )
            scored_batch = scored_batch.append_column(name, pa.array(sums))
        yield scored_batch


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)
