"""Tests that the model jobs avoid redundant scans, materializations and shuffles of the tape."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from desklens.functions.markouts import HORIZONS
from desklens.operators.flow import features
from desklens.operators.flow.splits import DATE_ORDERS, TRAIN, DateSplit, only
from desklens.operators.flow.tape import get_timestamped_trades
from desklens.operators.models import adversity, examples, inputs, metrics
from desklens.operators.models.adversity import AdversityModels, labelled_features
from desklens.operators.models.examples import TreeSettings
from desklens.operators.models.trees import predict
from desklens.operators.scale import numbering
from desklens.plans import (
    backtesting,
    modelling,
    recovered_study,
    study,
)
from desklens.queries import models as queries
from desklens.sources.tables import read_table
from desklens.sources.workspace import materialize
from tests.support import Stop, assert_same_rows, make_dataframe, get_physical_plan

MINIMAL_TREE_SETTINGS = TreeSettings(
    max_rounds=1, boosted_depth=2, forest_trees=2, forest_leaf_rows=20
)


@pytest.fixture(scope="module")
def trades(spark, awkward_tables):
    return read_table(spark, awkward_tables, "trades")


@pytest.fixture(scope="module")
def table(trades):
    return labelled_features(trades)


@pytest.fixture(scope="module")
def models(table, tmp_path_factory):
    return AdversityModels.train(
        table, str(tmp_path_factory.mktemp("models")), settings=MINIMAL_TREE_SETTINGS
    )


@pytest.fixture
def training(models):
    """Patch training to return the small pretrained models without fitting or saving."""
    with patch.object(AdversityModels, "train", return_value=models) as train_mock:
        yield train_mock


@pytest.mark.usefixtures("training")
def test_recovered_study_reports_from_single_materialized_copy_of_scores(table, folder):
    with (
        patch.object(recovered_study, "publish_quality"),
        patch.object(recovered_study, "publish_thresholds") as publish_mock,
    ):
        recovered_study._train_and_tune(table, folder, folder, MINIMAL_TREE_SETTINGS)
    scores = publish_mock.call_args.args[0]
    assert scores.count() == len(HORIZONS) * table.count()
    assert (
        table.sparkSession.read.parquet(*scores.inputFiles()).count() == table.count()
    )


def test_decile_ranking_reuses_materialized_scores(models, table):
    scores = models.score_trades(table)
    with patch.object(
        numbering, "materialize", wraps=numbering.materialize
    ) as materialize_spy:
        report = metrics.build_decile_report(scores)
    assert set(materialize_spy.call_args.args[0].inputFiles()) == set(
        scores.inputFiles()
    )
    assert report.agg(F.sum("trades")).first()[0] == scores.count()


@pytest.fixture
def histories(training):
    """Spy on `materialize` to record each feature table that is computed and written."""
    with patch.object(
        inputs, "materialize", wraps=inputs.materialize
    ) as materialize_spy:
        yield materialize_spy


def test_training_and_scoring_share_one_feature_table(
    spark, trades, table, models, training, histories, folder
):
    with patch.object(queries, "tape_and_models_dir", return_value=(trades, folder)):
        scores = queries.score_trades(spark, folder)
    assert (training.call_count, histories.call_count) == (1, 1)
    assert_same_rows(scores, models.score_trades(table), 0, 0)


def test_small_request_batch_uses_one_task_per_horizon(spark, models):
    requests = [{"request_id": n, "tau": HORIZONS[n % 5]} for n in range(50)]
    predictions = models.score_requests(
        make_dataframe(spark, "score_requests", requests)
    )
    scored = predictions.dropna().select("tau", F.spark_partition_id()).collect()
    assert len(scored) == 50 and len(set(scored)) == 5


def test_study_builds_features_once_and_tunes_on_held_out_scores(
    spark, trades, table, histories, folder
):
    with (
        patch.object(study, "publish_thresholds", side_effect=Stop) as publish_mock,
        pytest.raises(Stop),
    ):
        study.run_study(spark, trades, folder)
    assert histories.call_count == 1
    held_out_count = table.where(F.col("split") != TRAIN).count()
    assert publish_mock.call_args.args[0].count() == len(HORIZONS) * held_out_count


@pytest.mark.parametrize("order", DATE_ORDERS)
def test_splits_use_materialized_dates_without_reparsing_tape(trades, order):
    with patch.object(DateSplit, "of", wraps=DateSplit.of) as date_split_spy:
        labelled = labelled_features(trades, date_order=order)
    assert set(date_split_spy.call_args.args[0].inputFiles()) == set(
        labelled.inputFiles()
    )
    timestamped = get_timestamped_trades(trades)
    expected = (
        DateSplit.of(timestamped, order).assign(timestamped).select("trade_id", "split")
    )
    assert_same_rows(labelled.select(expected.columns), expected, 0, 0)


def test_shared_threshold_tuning_builds_features_once(
    spark, trades, training, histories, folder
):
    tuned = modelling.tune_shared_threshold(spark, trades, folder)
    assert (training.call_count, histories.call_count, tuned.count()) == (
        1,
        1,
        len(HORIZONS),
    )


def test_model_backtest_parses_tape_dates_once(spark, trades, training, folder):
    training.side_effect = Stop
    with (
        patch.object(DateSplit, "of", wraps=DateSplit.of) as date_split_spy,
        pytest.raises(Stop),
    ):
        backtesting.backtest_with_model(spark, trades, folder)
    assert (
        sum(
            "trade_date" in call.args[0].columns
            for call in date_split_spy.call_args_list
        )
        == 1
    )


def test_materialized_history_omits_derived_columns_and_numeric_dictionary_encoding(
    table,
):
    row_group = pq.read_metadata(
        table.inputFiles()[0].removeprefix("file://")
    ).row_group(0)
    column_chunks = {
        chunk.path_in_schema: chunk
        for chunk in map(row_group.column, range(row_group.num_columns))
    }
    assert set(features.HISTORY_FEATURES) <= set(table.columns)
    assert not {"side_m0_change_10", "side_signed_flow_20", "spread_ratio_50"} & set(
        column_chunks
    )
    assert (
        column_chunks["client"].has_dictionary_page
        and not column_chunks["spread"].has_dictionary_page
    )


def test_walk_forward_fitting_and_scoring_prune_week_partitions(trades):
    with (
        patch.object(adversity, "fit_and_score", side_effect=Stop) as fit_mock,
        pytest.raises(Stop),
    ):
        adversity.walk_forward_scores(trades, 30)
    assert fit_mock.called
    for df in (df for call in fit_mock.call_args_list for df in call.args[:2]):
        assert "PartitionFilters: [isnotnull(week_start" in get_physical_plan(df)


def test_training_examples_are_sampled_and_materialized_before_ranking(table):
    train = only(table, TRAIN)
    settings = TreeSettings(max_train_rows=40)
    with patch.object(
        examples, "number_rows", wraps=examples.number_rows
    ) as number_rows_spy:
        sampled = examples._sample_examples(train, settings)[0]
    assert set(number_rows_spy.call_args.args[0].inputFiles()).isdisjoint(
        train.inputFiles()
    )
    sample_hash = F.pmod(F.xxhash64("trade_id", F.lit(settings.seed)), F.lit(2**53))
    expected = train.orderBy(sample_hash).limit(40).select("trade_id")
    assert_same_rows(sampled.select("trade_id"), expected, 0, 0)


def test_scoring_skips_shuffle_when_table_has_a_file_per_core(spark, table, models):
    repartitioned = materialize(
        table.repartition(spark.sparkContext.defaultParallelism + 1)
    )
    unshuffled, shuffled = (
        predict(df, models.encoder, {"p": models.classifiers[30]}, ["trade_id"])
        for df in (repartitioned, table)
    )
    assert [
        get_physical_plan(df).count(" Exchange ") for df in (unshuffled, shuffled)
    ] == [0, 1]
    assert_same_rows(unshuffled, shuffled, 0, 0)
