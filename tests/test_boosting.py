"""Node-level boosting tests on a small, dirty trade tape. See ``test_models`` for full-size runs."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx
from desklens.operators.flow.splits import TRAIN, only
from desklens.operators.models import boosting
from desklens.operators.models.adversity import labelled_features
from desklens.operators.models.bins import Bins
from desklens.operators.models.boosting import Boosting
from desklens.operators.models.ensembles import ForestLearner
from desklens.operators.models.examples import Examples, TreeSettings
from desklens.operators.models.inputs import Encoder
from desklens.operators.models.rounds import (
    TreeStructure,
    GradientStats,
    find_best_round,
    is_finished,
    finalize_tree,
)
from desklens.operators.models.trees import BOOSTED, Classifier, predict
from desklens.sources.tables import read_table
from tests.model_support import mean_log_loss
from tests.support import Stop, make_dataframe

SMALL_TREE_SETTINGS = TreeSettings(
    learning_rate=0.1,
    max_rounds=5,
    rounds_per_pass=2,
    boosted_leaves=6,
    boosted_leaf_rows=15,
)


@pytest.fixture(scope="module")
def table(spark, awkward_tables):
    return labelled_features(read_table(spark, awkward_tables, "trades"))


@pytest.fixture(scope="module")
def examples(table, tmp_path_factory):
    return Examples.draw(
        only(table, TRAIN), str(tmp_path_factory.mktemp("encoder")), SMALL_TREE_SETTINGS
    )


def _flatten_rounds(rounds) -> list:
    return [
        value
        for nodes, *losses in rounds
        for values in (*nodes, losses)
        for value in values
    ]


def test_early_stopping_triggers_after_patience_rounds_without_improvement():
    losses = [5, 6, 4, 4, 7, 6]
    settings = TreeSettings(patience=3)
    assert [is_finished(losses[:n], settings) for n in range(7)] == [False] * 6 + [True]
    assert find_best_round(losses) == 3 and not is_finished(
        losses, TreeSettings(patience=4)
    )
    assert is_finished([3, 2, 1], TreeSettings(max_rounds=3))


def test_leaf_limit_keeps_highest_gain_splits():
    structure = TreeStructure(
        {"": (0, 1.5), "L": (1, 2.5), "R": (2, 3.5)}, ["LL", "LR", "RL", "RR"]
    )
    leaf_stats = dict(
        enumerate(GradientStats(8, 4, gradient, 1.95) for gradient in (-4, -3, 1, 5))
    )
    nodes = finalize_tree(structure, leaf_stats, TreeSettings(boosted_leaves=3))
    leaf_values = {node.path: node.leaf_value for node in nodes}
    assert leaf_values == approx(
        {
            "": None,
            "L": 0.025 * 7 / 4,
            "R": None,
            "RL": -0.025 / 2.05,
            "RR": -0.125 / 2.05,
        }
    )


def test_quantile_bins_split_between_values_and_ignore_rounding_error(spark):
    rows = [
        ([float(n), n % 3 + n * 1e-13, 7.0, float(max(n, 900))],) for n in range(1000)
    ]
    inputs_df = make_dataframe(spark, "inputs array<double>", rows)
    bins = Bins.fit(inputs_df, F.col("inputs"), width=4, most=4)
    assert bins.cuts == [[249.5, 499.5, 749.5], [0.5, 1.5], [], [900.5]]
    test_input = F.lit([499.5, 1.6, 8.0, float("nan")])
    assert inputs_df.select(bins.of(test_input)).first()[0] == [1, 2, 0, 1]


def test_interrupted_fit_resumes_without_refitting_checkpointed_rounds(
    examples, tmp_path
):
    baseline = Boosting.run(examples, 30, tmp_path)
    checkpoint_dir = tmp_path / "b"
    write_json = boosting.write_json

    def write_then_crash(spark, path: str, content: dict) -> None:
        write_json(spark, path, content)
        raise Stop

    with patch.object(boosting, "write_json", write_then_crash), pytest.raises(Stop):
        Boosting.run(examples, 30, checkpoint_dir)
    with patch.object(
        ForestLearner, "fit", autospec=True, side_effect=ForestLearner.fit
    ) as fit_spy:
        resumed = Boosting.run(examples, 30, checkpoint_dir)
        assert [call.args[0].getNumTrees() for call in fit_spy.call_args_list] == [2, 1]
        assert _flatten_rounds(resumed.rounds) == approx(
            _flatten_rounds(baseline.rounds), abs=1e-10
        )

        relabelled_df = examples.rows.withColumn("adverse_30", F.col("adverse_5"))
        with (
            patch.object(boosting, "write_json", write_then_crash),
            pytest.raises(Stop),
        ):
            Boosting.run(replace(examples, rows=relabelled_df), 30, checkpoint_dir)
    assert len(list(Path(checkpoint_dir).iterdir())) == 2


def test_assembled_model_matches_recorded_loss_and_split_gains(examples, table, folder):
    booster = Boosting.run(
        replace(examples, settings=replace(SMALL_TREE_SETTINGS, max_rounds=2)),
        10,
        folder,
    )
    classifier = Classifier.of(10, BOOSTED, booster.model())
    train_df = table.join(examples.rows.where("NOT held_out"), "trade_id", "semi")
    scores = predict(
        train_df, examples.encoder, {"p": classifier}, ["adverse_10"]
    ).toPandas()
    loss = mean_log_loss(scores.adverse_10, scores.p)
    assert loss == approx(booster.kept[-1].fit_log_loss, rel=1e-12)
    gains = np.zeros(len(examples.encoder.input_names))
    for node in (node for round_ in booster.kept for node in round_.nodes if node.gain):
        gains[node.input] += node.gain
    assert classifier.model.featureImportances.toArray() == approx(gains / gains.sum())


def test_indicators_below_min_leaf_size_do_not_affect_trees(examples, table, tmp_path):
    full_search_settings = replace(
        SMALL_TREE_SETTINGS, max_rounds=2, rounds_per_pass=1, boosted_input_share=1
    )
    all_clients_settings = replace(full_search_settings, forest_leaf_rows=1)
    wide_examples = Examples.draw(
        only(table, TRAIN), str(tmp_path / "encoder"), all_clients_settings
    )
    assert (
        len(wide_examples.encoder.indicators)
        == wide_examples.encoder.clients.width
        > 10
    )
    narrow_examples = replace(examples, settings=full_search_settings)
    actual, expected = (
        Boosting.run(dataset, 30, tmp_path).rounds
        for dataset in (narrow_examples, wide_examples)
    )
    assert _flatten_rounds(actual) == approx(_flatten_rounds(expected), abs=1e-10)


def test_single_class_labels_produce_finite_model(examples, folder):
    negative_examples = replace(
        examples,
        rows=examples.rows.withColumn("adverse_5", F.lit(0)),
        settings=replace(SMALL_TREE_SETTINGS, max_rounds=1),
    )
    booster = Boosting.run(negative_examples, 5, folder)
    assert -30 < booster.base_margin < -10 and [
        len(round_.nodes) for round_ in booster.kept
    ] == [1]


def test_small_pass_skips_per_round_jobs_and_matches_distributed_result(
    examples, tmp_path
):
    with patch.object(boosting._Tally, "of", side_effect=Stop):
        single_task = Boosting.run(examples, 15, tmp_path / "small")
    with (
        patch.object(Examples, "tasks_for", return_value=2),
        patch.object(boosting._Tally, "of", wraps=boosting._Tally.of) as aggregate_spy,
    ):
        distributed = Boosting.run(examples, 15, tmp_path / "large")
    assert (
        aggregate_spy.call_count
        > len(single_task.rounds)
        == SMALL_TREE_SETTINGS.max_rounds
    )
    assert _flatten_rounds(single_task.rounds) == approx(
        _flatten_rounds(distributed.rounds), abs=1e-10
    )
