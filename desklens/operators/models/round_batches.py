"""Executor-side leaf statistics for all rounds of a boosting pass, for examples that fit in one task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

TALLY_COLUMNS = (
    "tree int, held_out boolean, leaf int, trades bigint, adverse_trades bigint, gradient double,"
    " hessian double, loss double"
)


def tally_rounds(
    leaf_values: Callable[[int, dict[int, tuple]], list[float]],
    probability_range: tuple[float, float],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-leaf statistics before each tree is added, then final totals after the last tree.

    ``leaf_values`` computes a tree's leaf values from its index and per-leaf non-holdout statistics.
    """
    examples = pa.concat_batches(list(batches))
    held_out, adverse, margin = (
        examples[name].to_numpy(zero_copy_only=False)
        for name in ("held_out", "adverse", "margin")
    )
    leaves_by_tree = (
        examples["leaves"].flatten().to_numpy().reshape(len(examples), -1).T
    )
    schema = pa.schema(
        [("tree", "int32"), ("held_out", "bool"), ("leaf", "int32")]
        + [(name, "int64") for name in ("trades", "adverse_trades")]
        + [(name, "double") for name in ("gradient", "hessian", "loss")]
    )
    for tree_index, leaf_indices in enumerate(
        [*leaves_by_tree, np.zeros(len(examples), np.int32)]
    ):
        p, group_ids = 1 / (1 + np.exp(-margin)), 2 * leaf_indices + held_out
        loss = -np.log(np.clip(np.abs(1 - adverse - p), *probability_range))
        nonempty_groups = np.flatnonzero(np.bincount(group_ids))
        terms = (None, adverse, p - adverse, p * (1 - p), loss)
        sums = [np.bincount(group_ids, weights)[nonempty_groups] for weights in terms]
        columns = [
            np.full(len(nonempty_groups), tree_index),
            nonempty_groups % 2 == 1,
            nonempty_groups // 2,
            *sums,
        ]
        stats_batch = pa.record_batch(columns, schema.names).cast(schema)
        yield stats_batch
        if tree_index < len(leaves_by_tree):
            stats_rows = zip(
                *(column.to_pylist() for column in stats_batch.columns[1:-1])
            )
            stats_by_leaf = {
                leaf: stats
                for is_held_out, leaf, *stats in stats_rows
                if not is_held_out
            }
            margin = (
                margin + np.array(leaf_values(tree_index, stats_by_leaf))[leaf_indices]
            )
