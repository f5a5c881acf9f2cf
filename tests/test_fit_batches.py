"""Tests for batched binning and leaf assignment, and that forest fits do not block boosting."""

import time
from itertools import product
from threading import Lock
from unittest.mock import patch

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from desklens.functions.markouts import HORIZONS
from desklens.operators.models.bins import Bins
from desklens.operators.models.ensembles import ForestLearner
from desklens.operators.models.examples import Examples, TreeSettings
from desklens.operators.models.inputs import Encoder
from desklens.operators.models.trees import (
    BOOSTED,
    KINDS,
    RANDOM,
    Classifier,
    fit_classifiers,
)
from tests.support import make_dataframe


def test_bin_index_is_number_of_cut_points_below_value(spark):
    rows = [
        ([0.0, 1.0],),
        ([-0.0, None],),
        ([0.5, 2.0],),
        ([None, 3.0],),
        ([np.inf, np.nan],),
    ]
    inputs_df = make_dataframe(spark, "inputs array<double>", rows).coalesce(1)
    binned = inputs_df.select(
        Bins([[-1.0, 0.0, 1.0], []]).of(F.col("inputs"))
    ).collect()
    assert [bins for (bins,) in binned] == [[1, 0], [1, 0], [2, 0], [0, 0], [3, 0]]


def test_leaf_indices_match_mllib(spark):
    train_df = spark.range(0, 333, numPartitions=1).select(
        array_to_vector(F.expr("array(id % 7, id % 11, int(id % 3 = 1))")).alias(
            "features"
        ),
        F.expr("double(id % 7 * (id % 11) % 5 + 4 * int(id % 3 = 1))").alias("label"),
    )
    forest = ForestLearner(numTrees=5, maxDepth=6, minInstancesPerNode=9, seed=1).fit(
        train_df
    )
    expected = (
        forest.setLeafCol("leaves").transform(train_df).select("leaves").collect()
    )
    ids = np.arange(333)
    leaf_indices = forest.ensemble.leaf_numbers([ids % 7, ids % 11], ids % 3)
    assert leaf_indices.tolist() == [
        vector.toArray().tolist() for (vector,) in expected
    ]
    assert leaf_indices.max() > 5


def test_core_saturating_forests_run_serially_while_boosting_runs_concurrently(spark):
    cores = spark.sparkContext.defaultParallelism
    lock = Lock()
    settings = TreeSettings(forest_trees=1)
    examples = Examples(
        spark.range(1), 25_000 * cores, 0, Encoder(None, None), settings
    )
    active_fits = dict.fromkeys(KINDS, 0)
    peak_concurrency = dict.fromkeys(KINDS, 0)

    def fake_fit(
        _examples: Examples, tau: int, kind: str, _folder: str
    ) -> tuple[int, str]:
        with lock:
            active_fits[kind] += 1
            peak_concurrency[kind] = max(peak_concurrency[kind], active_fits[kind])
        time.sleep(1.5 if kind == BOOSTED else 0.2)
        with lock:
            active_fits[kind] -= 1
        return tau, kind

    model_specs = list(product(HORIZONS, KINDS))
    with patch.object(Classifier, "fit", fake_fit), patch.object(
        Examples, "fits_at_once", len(model_specs)
    ):
        assert fit_classifiers(examples, model_specs, "unused") == model_specs
    assert peak_concurrency == {BOOSTED: len(HORIZONS), RANDOM: 1}
