"""Plain Python data structures, tree finalization and early stopping for boosting rounds."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from desklens.operators.models.examples import TreeSettings


class TreeStructure(NamedTuple):
    """A tree without leaf values. Nodes are identified by their ``L``/``R`` path from the root.

    ``splits`` maps each internal node to its feature index and threshold. Values at or below the
    threshold go left.
    """

    splits: dict[str, tuple[int, float]]
    leaves: list[str]


class GradientStats(NamedTuple):
    """Sums over a set of training trades, with gradient ``p - adverse`` and hessian ``p * (1 - p)``."""

    trades: int = 0
    adverse_trades: int = 0
    gradient: float = 0.0
    hessian: float = 0.0

    def plus(self, other: GradientStats) -> GradientStats:
        return GradientStats(*(a + b for a, b in zip(self, other)))


class TreeNode(NamedTuple):
    """A tree node. Internal nodes set ``input`` and ``threshold``; leaves set ``leaf_value``."""

    path: str
    trades: int
    adverse_trades: int
    gradient: float
    hessian: float
    input: int | None = None
    threshold: float | None = None
    gain: float = 0.0
    leaf_value: float | None = None


class BoostingRound(NamedTuple):
    """A tree's nodes sorted by path, and the model's log losses after adding the tree."""

    nodes: list[TreeNode]
    fit_log_loss: float
    holdout_log_loss: float


def finalize_tree(
    shape: TreeStructure, by_leaf: Mapping[int, GradientStats], settings: TreeSettings
) -> list[TreeNode]:
    """Select splits best-first by gain, up to the leaf limit, and compute the leaf values.

    Each leaf value is a Newton step on the L2-regularized log loss, scaled by the learning rate.
    """
    stats = defaultdict(GradientStats)
    for leaf_index, leaf_path in enumerate(shape.leaves):
        for depth in range(len(leaf_path) + 1):
            stats[leaf_path[:depth]] = stats[leaf_path[:depth]].plus(
                by_leaf.get(leaf_index, GradientStats())
            )

    def newton_step(path: str) -> float:
        return -stats[path].gradient / (stats[path].hessian + settings.l2_penalty)

    def split_gain(path: str) -> float:
        parent, left, right = (
            stats[path + suffix].gradient * newton_step(path + suffix)
            for suffix in ("", *"LR")
        )
        return parent - left - right

    gains = {path: split_gain(path) for path in shape.splits}
    internal_nodes, leaf_paths = [], [""]
    while len(leaf_paths) < settings.boosted_leaves:
        best_path = max(leaf_paths, key=lambda path: gains.get(path, 0))
        if gains.get(best_path, 0) <= 0:
            break
        internal_nodes.append(
            TreeNode(
                best_path, *stats[best_path], *shape.splits[best_path], gains[best_path]
            )
        )
        leaf_paths = [path for path in leaf_paths if path != best_path] + [
            best_path + "L",
            best_path + "R",
        ]
    learning_rate = settings.learning_rate
    leaf_nodes = [
        TreeNode(path, *stats[path], leaf_value=learning_rate * newton_step(path))
        for path in leaf_paths
    ]
    return sorted(internal_nodes + leaf_nodes)


def map_leaf_values(shape: TreeStructure, nodes: Sequence[TreeNode]) -> list[float]:
    """Map each leaf of the unpruned ``shape`` to the value of the finalized leaf that contains it."""
    leaf_nodes = [node for node in nodes if node.input is None]
    return [
        next(node.leaf_value for node in leaf_nodes if path.startswith(node.path))
        for path in shape.leaves
    ]


def settled_values(
    shapes: Sequence[TreeStructure],
    settings: TreeSettings,
    tree: int,
    by_leaf: Mapping[int, Sequence],
) -> list[float]:
    """Finalize ``shapes[tree]`` from its per-leaf statistics and apply :func:`map_leaf_values`."""
    return map_leaf_values(shapes[tree], finalize_tree(shapes[tree], by_leaf, settings))


def find_best_round(losses: Sequence[float]) -> int:
    """Return the 1-based number of the earliest round with the lowest loss."""
    return 1 + losses.index(min(losses))


def is_finished(losses: Sequence[float], settings: TreeSettings) -> bool:
    """Return whether ``max_rounds`` is reached or the loss has not improved for ``patience`` rounds."""
    num_rounds = len(losses)
    return num_rounds > 0 and num_rounds >= min(
        settings.max_rounds, find_best_round(losses) + settings.patience
    )
