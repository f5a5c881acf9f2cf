"""Gradient boosting with log loss that resumes from saved rounds after an interruption.

Each example has a margin (its current log-odds), initialized from the training base rate. Each pass
uses MLlib regression trees to find the splits for the next few rounds, with the Newton step as the
label and the hessian as the weight. Then, for each round, one aggregation sums the gradients and
hessians per leaf at the current margins, which finalizes that round's tree and updates the margins.
If a pass is small enough for one task, all of its aggregations run in a single job.
After each pass, the trees are saved and the margins are checkpointed, so no round is fitted twice.

MLlib's built-in boosting cannot do this. It starts from zero, applies no shrinkage to its first
tree, has no leaf limit, L2 penalty or early-stopping patience, and does not support warm starts.
"""

import json
import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from functools import partial
from hashlib import sha256
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.functions.markouts import MAX_PROBABILITY, MIN_PROBABILITY
from desklens.operators.models import round_batches, tree_batches
from desklens.operators.models import rounds as round_values
from desklens.operators.models.bins import Bins
from desklens.operators.models.ensembles import BoostedTrees, Forest, ForestLearner
from desklens.operators.models.examples import Examples
from desklens.operators.models.inputs import NUMERIC_FEATURES, numeric_inputs
from desklens.operators.models.round_batches import TALLY_COLUMNS
from desklens.operators.models.rounds import (
    TreeNode,
    BoostingRound,
    TreeStructure,
    GradientStats,
    find_best_round,
    is_finished,
    finalize_tree,
    settled_values,
    map_leaf_values,
)
from desklens.sources.filesystem import join_path, exists, read_json, write_json
from desklens.sources.tables import compute_content_digest
from desklens.sources.workspace import cached, new_scratch_path

cloudpickle.register_pickle_by_value(round_batches)
cloudpickle.register_pickle_by_value(round_values)
cloudpickle.register_pickle_by_value(tree_batches)

# Each split-search task initializes, shuffles and merges a histogram per node. That overhead costs
# about as much as aggregating this many examples into the histograms.
_SEARCH_TASK_ROWS = 25_000
# Keeps the initial log-odds finite when all training trades have the same label.
_SMALLEST_SHARE = 1e-9
# Labels and weights are quantized to this grid for the split search. This makes its sums exact, so
# ties between splits do not depend on task completion order.
_GRID = 4096
_TOTALS = (
    "struct(count(*), sum(adverse), sum(p - adverse), sum(p * (1 - p)),"
    f" sum(-ln(least(greatest(abs(1 - adverse - p), {MIN_PROBABILITY}D), {MAX_PROBABILITY}D))))"
)


@dataclass(frozen=True)
class Boosting:
    """A boosting run for one horizon, with all rounds fitted so far."""

    examples: Examples
    tau: int
    base_margin: float
    rounds: list[BoostingRound]

    @classmethod
    def run(cls, examples: Examples, tau: int, rounds_dir: str) -> "Boosting":
        """Train until early stopping or the round limit, saving each pass in ``rounds_dir``.

        Training resumes from any rounds saved there for the same examples and settings.
        """
        rows = examples.rows.withColumns(
            {"adverse": F.col(f"adverse_{tau}"), "numeric": numeric_inputs(tau)}
        )
        run_name = f"horizon-{tau}-{_compute_fingerprint(examples, rows)}"
        round_log = _RoundLog(rows.sparkSession, join_path(rounds_dir, run_name))
        base_rate = rows.where("NOT held_out").agg(F.avg("adverse")).first()[0]
        base_rate = min(max(base_rate, _SMALLEST_SHARE), 1 - _SMALLEST_SHARE)
        boosting = cls(
            examples, tau, math.log(base_rate / (1 - base_rate)), round_log.read()
        )
        return boosting if boosting.is_finished else boosting._carry_on(rows, round_log)

    @property
    def is_finished(self) -> bool:
        return is_finished(self._holdout_losses, self.examples.settings)

    @property
    def kept(self) -> list[BoostingRound]:
        """The rounds up to the one with the lowest holdout loss."""
        return self.rounds[: find_best_round(self._holdout_losses)]

    def model(self) -> BoostedTrees:
        """Build an MLlib classifier for the encoder's feature vectors from the ``kept`` rounds."""
        return self._model_of(self.kept)

    @property
    def _holdout_losses(self) -> list[float]:
        return [boosting_round.holdout_log_loss for boosting_round in self.rounds]

    def _model_of(self, rounds: list[BoostingRound]) -> BoostedTrees:
        spark = self.examples.rows.sparkSession
        num_features = len(self.examples.encoder.input_names)
        trees = [boosting_round.nodes for boosting_round in rounds]
        path = new_scratch_path(spark, "boosted")
        return BoostedTrees.assemble(spark, self.base_margin, trees, num_features, path)

    def _carry_on(self, rows: DataFrame, round_log: "_RoundLog") -> "Boosting":
        numeric_features = F.col("numeric")
        max_bins = self.examples.settings.boosted_bins
        bins = Bins.fit(
            rows.where("NOT held_out"),
            numeric_features,
            len(NUMERIC_FEATURES),
            max_bins,
        )
        state = self._with_margins(rows).select(
            "held_out",
            "adverse",
            "hot_place",
            bins.of(numeric_features).alias("bins"),
            "margin",
        )
        num_partitions = math.ceil(self.examples.count / _SEARCH_TASK_ROWS)
        boosting = self
        state = state.checkpoint().coalesce(num_partitions)
        while not boosting.is_finished:
            start_round = len(boosting.rounds)
            boosting, state = boosting._one_pass(state, bins)
            round_log.add(start_round, boosting.rounds[start_round:])
        return boosting

    def _with_margins(self, rows: DataFrame) -> DataFrame:
        if not self.rounds:
            return rows.withColumn("margin", F.lit(self.base_margin))
        vectors = self.examples.encoder.with_vectors(rows, [self.tau])
        model = self._model_of(self.rounds).setFeaturesCol(f"features_{self.tau}")
        return model.transform(vectors).withColumn("margin", model.margin())

    def _one_pass(self, state: DataFrame, bins: Bins) -> tuple["Boosting", DataFrame]:
        forest = self._search_splits(state)
        leaf_assignments = state.withColumn(
            "leaves", _predict_leaves(forest)
        ).checkpoint()

        structures = [
            _unbin_thresholds(structure, bins) for structure in forest.shapes()
        ]
        boosting = self
        leaf_values = [[0.0] * len(structure.leaves) for structure in structures]
        precomputed_stats = self._tally_at_once(leaf_assignments, structures)

        def get_stats_before(tree_index: int) -> _Tally:
            return (
                precomputed_stats[tree_index]
                if precomputed_stats
                else _Tally.of(leaf_assignments, leaf_values, tree_index)
            )

        stats = get_stats_before(0)
        for tree_index, structure in enumerate(structures):
            nodes = finalize_tree(structure, stats.by_leaf, self.examples.settings)
            leaf_values[tree_index] = map_leaf_values(structure, nodes)
            stats = get_stats_before(tree_index + 1)
            boosting = replace(
                self, rounds=[*boosting.rounds, BoostingRound(nodes, *stats.log_losses)]
            )
            if boosting.is_finished:
                break
        return boosting, leaf_assignments.withColumn(
            "margin", F.expr(_updated_margin_sql(leaf_values))
        ).drop("leaves")

    def _tally_at_once(
        self, leaf_assignments: DataFrame, structures: list[TreeStructure]
    ) -> list["_Tally"]:
        """Compute the statistics before and after each tree of a pass in a single job.

        Return an empty list if the pass is too large for one task.
        """
        if self.examples.tasks_for(len(structures)) > 1:
            return []
        compute_leaf_values = partial(
            settled_values,
            structures,
            SimpleNamespace(**asdict(self.examples.settings)),
        )
        aggregate_rounds = partial(
            round_batches.tally_rounds,
            compute_leaf_values,
            (MIN_PROBABILITY, MAX_PROBABILITY),
        )
        rows = leaf_assignments.select(
            "held_out", "adverse", "margin", "leaves"
        ).coalesce(1)
        groups_by_tree = [[] for _ in range(len(structures) + 1)]
        for tree_index, held_out, leaf, *sums in rows.mapInArrow(
            aggregate_rounds, TALLY_COLUMNS
        ).collect():
            groups_by_tree[tree_index].append((held_out, leaf, sums))
        return [_Tally.of_groups(groups) for groups in groups_by_tree]

    def _search_splits(self, state: DataFrame) -> Forest:
        """Fit trees whose weighted variance reduction equals the second-order gain in log loss.

        MLlib scans its input three times and validates every stored value in each scan. Nearly all
        one-hot indicators are 0, so the input is cached as sparse vectors.
        """
        settings = self.examples.settings
        start_round = len(self.rounds)
        p = 1 / (1 + F.exp(-F.col("margin")))
        weight = F.greatest(F.rint(p * (1 - p) * _GRID), F.lit(1.0)) / _GRID
        newton_step = F.rint((F.col("adverse") - p) / weight * _GRID) / _GRID
        dense_df = self._with_binned_vectors(state.where("NOT held_out"))
        sparse_df = VectorAssembler(
            inputCols=["features"], outputCol="packed"
        ).transform(dense_df)
        train_df = sparse_df.select(
            "packed", newton_step.alias("label"), weight.alias("weight")
        )
        estimator = ForestLearner(
            featuresCol="packed",
            numTrees=min(settings.rounds_per_pass, settings.max_rounds - start_round),
            maxDepth=settings.boosted_depth,
            maxBins=settings.boosted_bins,
            minInstancesPerNode=settings.boosted_leaf_rows,
            featureSubsetStrategy=str(float(settings.boosted_input_share)),
            bootstrap=False,
            weightCol="weight",
            seed=settings.seed + start_round,
        )
        with cached(train_df):
            return estimator.fit(train_df)

    def _with_binned_vectors(self, state: DataFrame) -> DataFrame:
        vector = self.examples.encoder.vector(
            F.col("bins").cast("array<double>"), "features"
        )
        return state.select("*", vector)


class _Tally(NamedTuple):
    """Per-leaf gradient statistics for the next tree, and the train and holdout loss before it."""

    by_leaf: dict[int, GradientStats]
    log_losses: tuple[float, float]

    @classmethod
    def of(
        cls, leaf_assignments: DataFrame, values: list[list[float]], tree_index: int
    ) -> "_Tally":
        probability_sql = f"1 / (1 + exp(-({_updated_margin_sql(values)}))) AS p"
        scored = leaf_assignments.selectExpr(
            "held_out",
            f"nvl(get(leaves, {tree_index}), 0) AS leaf",
            "adverse",
            probability_sql,
        )
        return cls.of_groups(
            scored.groupBy("held_out", "leaf").agg(F.expr(_TOTALS)).collect()
        )

    @classmethod
    def of_groups(cls, groups: Iterable[tuple]) -> "_Tally":
        stats_by_leaf = {}
        losses = [0.0, 0.0]
        counts = [0, 0]
        for held_out, leaf, (*sums, loss) in sorted(groups):
            losses[held_out] += loss
            counts[held_out] += sums[0]
            if not held_out:
                stats_by_leaf[leaf] = GradientStats(*sums)
        train_loss = losses[False] / counts[False]
        return cls(
            stats_by_leaf,
            (train_loss, losses[True] / counts[True] if counts[True] else train_loss),
        )


@dataclass(frozen=True)
class _RoundLog:
    """Saved boosting rounds: one file per completed pass, named by the number of prior rounds."""

    spark: SparkSession
    folder: str

    def read(self) -> list[BoostingRound]:
        rounds = []
        while exists(self.spark, path := self._path(len(rounds))):
            for nodes, *losses in read_json(self.spark, path)["rounds"]:
                rounds.append(
                    BoostingRound([TreeNode(*node) for node in nodes], *losses)
                )
        return rounds

    def add(self, start_round: int, rounds: list[BoostingRound]) -> None:
        write_json(self.spark, self._path(start_round), {"rounds": rounds})

    def _path(self, start_round: int) -> str:
        return join_path(self.folder, f"after-round-{start_round:04d}.json")


def _compute_fingerprint(examples: Examples, rows: DataFrame) -> str:
    """Hash the data, encoder indicators and settings that determine the boosting rounds."""
    content_digest = compute_content_digest(
        rows, ["trade_id", "held_out", "adverse", "hot_place", "numeric"]
    )
    inputs = [content_digest, examples.encoder.indicators, asdict(examples.settings)]
    return sha256(json.dumps(inputs).encode()).hexdigest()[:24]


def _predict_leaves(forest: Forest) -> Column:
    """Return each binned row's leaf per tree, using Arrow batches to avoid building vectors."""
    ensemble = forest.ensemble

    @F.arrow_udf("array<int>")
    def assign_leaves(bins: pa.Array, one_hot_indices: pa.Array) -> pa.Array:
        numeric_features = bins.flatten().to_numpy().reshape(len(bins), -1).T.copy()
        leaves = ensemble.leaf_numbers(numeric_features, one_hot_indices.to_numpy())
        return pa.ListArray.from_arrays(
            np.arange(len(bins) + 1) * leaves.shape[1], leaves.ravel()
        )

    return assign_leaves("bins", "hot_place")


def _unbin_thresholds(structure: TreeStructure, bins: Bins) -> TreeStructure:
    splits = {
        path: (feature, bins.threshold(feature, cut))
        for path, (feature, cut) in structure.splits.items()
    }
    return TreeStructure(splits, structure.leaves)


def _updated_margin_sql(values: list[list[float]]) -> str:
    """Build SQL that adds a row's leaf value from each tree of the pass to its margin.

    Arrays are passed to generated code by reference, so all rounds share one compiled plan.
    """
    array_exprs = (
        f"from_json('{json.dumps(leaf_values)}', 'array<double>')"
        for leaf_values in values
    )
    return " + ".join(
        ["margin", *(f"{expr}[leaves[{i}]]" for i, expr in enumerate(array_exprs))]
    )
