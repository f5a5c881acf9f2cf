"""Tests for vectorized tree scoring, validated against MLlib predictions."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from desklens.functions.markouts import clip_probability
from desklens.operators.flow.splits import TRAIN, only
from desklens.operators.models import adversity
from desklens.operators.models.adversity import AdversityModels, labelled_features
from desklens.operators.models.examples import Examples, TreeSettings
from desklens.operators.models.tree_batches import Ensemble
from desklens.operators.models.trees import BOOSTED, KINDS, Classifier, predict
from desklens.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan

SMALL_LEAF_SETTINGS = TreeSettings(
    max_rounds=3, forest_trees=7, boosted_leaf_rows=10, forest_leaf_rows=2
)


@pytest.fixture(scope="module")
def table(spark, awkward_tables):
    return labelled_features(read_table(spark, awkward_tables, "trades"))


@pytest.fixture(scope="module")
def examples(table, tmp_path_factory):
    return Examples.draw(
        only(table, TRAIN), str(tmp_path_factory.mktemp("encoder")), SMALL_LEAF_SETTINGS
    )


@pytest.mark.parametrize("kind", KINDS)
def test_batch_scores_match_mllib_predictions(table, examples, kind, folder):
    encoder = examples.encoder
    classifier = Classifier.fit(examples, 10, kind, folder)
    scores_df = predict(table, encoder, {"p": classifier}, ["trade_id"])
    assert "UDF" not in get_physical_plan(scores_df)

    output_col = F.col(f"{kind}_output_10")
    probability = clip_probability(
        vector_to_array(output_col)[1] if kind == BOOSTED else output_col
    )
    mllib_df = classifier.model.transform(
        encoder.with_vectors(encoder.prepare(table), [10])
    )
    assert_same_rows(
        scores_df, mllib_df.select("trade_id", probability.alias("p")), 1e-14, 0
    )


@pytest.mark.parametrize("height", [0, 1, 8, 9, 16, 17, 30])
def test_scoring_reaches_every_leaf_at_any_tree_height(height):
    skewed_tree = [
        node for n in range(height) for node in ((n, 0, n), (n + 1, -1, 10.0 * n))
    ]
    one_hot_stump = [(0, 2, 0.5), (1, -1, 0.0), (1, -1, 0.25)]
    nodes = [*skewed_tree, (height, -1, 10.0 * height), *one_hot_stump]
    ensemble = Ensemble.of(*map(np.array, zip(*nodes)))
    values = np.append(np.arange(-1, 35, 0.5), np.nan)
    one_hot_indices = np.arange(73) % 3
    leaf_indices = np.clip(np.nan_to_num(np.ceil(values), nan=height), 0, height)
    expected = 10 * leaf_indices + 0.25 * (one_hot_indices == 2)
    assert ensemble.leaf_sums([values], one_hot_indices).tolist() == expected.tolist()


def test_all_horizons_are_scored_in_one_pass_without_recomputation(
    table, examples, folder
):
    classifiers = {
        tau: Classifier.fit(examples, tau, KINDS[1], folder) for tau in (5, 30)
    }
    models = AdversityModels(folder, examples.encoder, None, classifiers, [])
    with patch.object(adversity, "apply_to", wraps=adversity.apply_to) as apply_to_spy:
        scores_df = models.score_trades(table)
    assert apply_to_spy.call_count == 1 and "MapInArrow" not in get_physical_plan(
        scores_df
    )
    for tau, classifier in classifiers.items():
        expected_df = predict(
            table, examples.encoder, {"probability": classifier}, ["trade_id"]
        )
        assert_same_rows(
            scores_df.where(F.col("tau") == tau).select(expected_df.columns),
            expected_df,
            0,
            0,
        )
