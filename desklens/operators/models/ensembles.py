"""Lightweight wrappers for MLlib tree ensembles, with support for importing and exporting trees.

PySpark's built-in classes eagerly wrap each tree in a Python object on construction, which takes
seconds for a few hundred trees. Overriding ``trees`` as a plain property makes this lazy.

The random forest is a regressor. With 0/1 labels, variance selects the same splits as Gini
impurity, and a leaf's mean is its adverse rate. MLlib's random forest classifier would merge
sibling leaves on the same side of 0.5, producing coarser probabilities.
"""

import json
import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, SparkSession

from desklens.functions.frames import create_local_df
from desklens.operators.models.rounds import TreeNode, TreeStructure, GradientStats
from desklens.operators.models.tree_batches import Ensemble
from desklens.sources.filesystem import join_path, unique_name, write_bytes

# A model's debug string lists each tree in preorder, with one indented line per split or leaf.
_DEBUG_NODE_PATTERN = re.compile(
    r"\n( ++)(?:If \(feature (\d+) <= (\S+)\)|Predict: (\S+))"
)

# Schemas of the two Parquet tables in a saved MLlib ensemble.
_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_DATA_SCHEMA = """
    treeID int, nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
        gain double, leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>
    >
"""
# MLlib interprets a boosted classifier's weighted sum of leaf values as half the log-odds.
_TREE_WEIGHT = 0.5


class _EnsembleMixin:
    @cached_property
    def ensemble(self) -> Ensemble:
        """The trees as NumPy arrays, for scoring on executors."""
        indents, feature_indices, thresholds, values = zip(
            *_DEBUG_NODE_PATTERN.findall(self.toDebugString)
        )
        return Ensemble.of(
            np.array([len(indent) - len(indents[0]) for indent in indents]),
            np.array([int(feature_index or -1) for feature_index in feature_indices]),
            np.array(
                [
                    float(threshold or value)
                    for threshold, value in zip(thresholds, values)
                ]
            ),
        )


class BoostedTrees(_EnsembleMixin, GBTClassificationModel):
    @property
    def trees(self) -> list:
        return super().trees

    @classmethod
    def load(cls, path: str) -> "BoostedTrees":
        return cls(
            _jvm().org.apache.spark.ml.classification.GBTClassificationModel.load(path)
        )

    @classmethod
    def assemble(
        cls,
        spark: SparkSession,
        base_margin: float,
        trees: Sequence[Sequence[TreeNode]],
        num_features: int,
        path: str,
    ) -> "BoostedTrees":
        """Save trees to a new ``path`` in MLlib's format and load the resulting model.

        Any Spark application can score with the saved model. Its first tree is a single leaf that
        holds ``base_margin``.
        """
        trees = [
            [TreeNode("", *GradientStats(trades=1), leaf_value=base_margin)],
            *trees,
        ]
        sizes = {"numFeatures": num_features, "numTrees": len(trees)}
        model_metadata = _metadata(
            spark, "classification.GBTClassificationModel", **sizes
        )
        write_bytes(
            spark, join_path(path, "metadata", "part-00000"), model_metadata.encode()
        )

        tree_metadata = _metadata(spark, "regression.DecisionTreeRegressionModel")
        tree_rows = [
            (tree_id, tree_metadata, _TREE_WEIGHT) for tree_id in range(len(trees))
        ]
        node_rows = [
            (tree_id, node)
            for tree_id, tree in enumerate(trees)
            for node in _to_mllib_nodes(tree)
        ]
        create_local_df(spark, tree_rows, _TREE_METADATA_SCHEMA).write.parquet(
            join_path(path, "treesMetadata")
        )
        create_local_df(spark, node_rows, _NODE_DATA_SCHEMA).write.parquet(
            join_path(path, "data")
        )
        return cls.load(path)

    def margin(self) -> Column:
        """Return the log-odds for rows that this model has transformed."""
        return vector_to_array(self.getRawPredictionCol())[1] / _TREE_WEIGHT


class Forest(_EnsembleMixin, RandomForestRegressionModel):
    @property
    def trees(self) -> list:
        return super().trees

    @classmethod
    def load(cls, path: str) -> "Forest":
        return cls(
            _jvm().org.apache.spark.ml.regression.RandomForestRegressionModel.load(path)
        )

    def shapes(self) -> Iterator[TreeStructure]:
        """Yield each tree's splits and leaves, with leaves ordered by their MLlib leaf index."""
        structure = TreeStructure({}, [])
        path_stack = [""]
        for _, feature_index, threshold, _ in _DEBUG_NODE_PATTERN.findall(
            self.toDebugString
        ):
            path = path_stack.pop()
            if feature_index:
                structure.splits[path] = int(feature_index), float(threshold)
                path_stack += [path + "R", path + "L"]
            else:
                structure.leaves.append(path)
            if not path_stack:
                yield structure
                structure = TreeStructure({}, [])
                path_stack = [""]


class ForestLearner(RandomForestRegressor):
    def _create_model(self, java_model) -> Forest:
        return Forest(java_model)


def _to_mllib_nodes(tree: Sequence[TreeNode]) -> Iterator[tuple]:
    """Yield a tree's nodes in MLlib's storage format.

    Each gain is divided by the node's row count because MLlib multiplies by that count again.
    """
    ids_by_path = {node.path: node_id for node_id, node in enumerate(tree)}
    for node_id, node in enumerate(tree):
        child_ids = (ids_by_path.get(node.path + direction, -1) for direction in "LR")
        split = (
            (-1, [], -1) if node.input is None else (node.input, [node.threshold], -1)
        )
        statistics = 0.0, [node.trades, 0.0, 0.0], node.trades, node.gain / node.trades
        yield node_id, node.leaf_value or 0.0, *statistics, *child_ids, split


def _metadata(spark: SparkSession, model_class: str, **extra: int) -> str:
    metadata = {
        "class": f"org.apache.spark.ml.{model_class}",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": unique_name("boosted"),
        "paramMap": {},
        "defaultParamMap": {"impurity": "variance"},
    }
    return json.dumps(metadata | extra)


def _jvm():
    return SparkSession.active()._jvm
