"""Tests for classifier training, persistence and scoring.

A single training run with the default settings is evaluated on held-out dates. Tests that compare
several training runs use ``SMALL_ENSEMBLE_SETTINGS``, since their checks don't depend on model size.
"""

import csv
import math
import statistics
from collections import defaultdict
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pytest import approx

from desklens.functions.markouts import HORIZONS, FUTURE_MID_COLUMNS
from desklens.operators.flow.features import MARKET_FEATURES
from desklens.operators.flow.splits import TEXT_ORDER, TRAIN, only, assign_trade_splits
from desklens.operators.flow.tape import get_timestamped_trades
from desklens.operators.models import adversity
from desklens.operators.models.adversity import AdversityModels, labelled_features
from desklens.operators.models.ensembles import ForestLearner
from desklens.operators.models.examples import FIT_BYTES_SETTING, Examples, TreeSettings
from desklens.operators.models.inputs import NUMERIC_FEATURES, Encoder
from desklens.operators.models.metrics import build_decile_report, log_loss
from desklens.operators.models.trees import KINDS, RANDOM, Classifier, predict
from desklens.plans import modelling, study
from desklens.plans.backtesting import backtest_strategies, backtest_with_model
from desklens.queries import features_sql
from desklens.queries import models as queries
from desklens.session import session_settings
from desklens.sources.tables import read_table
from desklens.streaming.decisions import RequestScoring
from tests.streaming_support import run_with_simulated_crash
from tests.support import (
    Stop,
    assert_same_rows,
    create_duckdb_views,
    make_dataframe,
    get_physical_plan,
    records,
    report_lines,
    make_trade,
)

SMALL_ENSEMBLE_SETTINGS = TreeSettings(
    max_rounds=3, forest_trees=5, boosted_leaf_rows=20, forest_leaf_rows=60
)


@pytest.fixture(scope="module")
def trained(spark, tables, tmp_path_factory) -> str:
    """Run the full externalization job and return its output folder. Queries reuse its models."""
    output_dir = str(tmp_path_factory.mktemp("trained"))
    trades, models_dir = queries.tape_and_models_dir(spark, tables)
    modelling.tune_externalization(spark, trades, output_dir, models_dir)
    return output_dir


def _read_report_rows(folder: str, name: str) -> list[dict]:
    header, *rows = report_lines(folder, name)
    return [dict(zip(header, row)) for row in rows]


def _with_reversed_outcomes(trades, condition: str):
    reflected_mids = {
        m: F.expr(f"if({condition}, 2 * trade_price - {m}, {m})")
        for m in FUTURE_MID_COLUMNS
    }
    return (
        assign_trade_splits(trades)
        .withColumns(reflected_mids)
        .select(*trades.columns)
        .repartition(5)
    )


def test_selected_models_beat_constant_baseline_on_every_split(trained):
    split_metrics = _read_report_rows(trained, "split_metrics")
    assert [row["split"] for row in split_metrics] == ["train", "validation", "test"]
    assert all(
        float(row["log_loss"]) < float(row["baseline_log_loss"]) - 0.01
        for row in split_metrics
    )
    assert len(_read_report_rows(trained, "horizon_metrics")) == 18


def test_model_with_lower_validation_loss_is_selected_without_refitting(trained):
    candidates = _read_report_rows(trained, "model_selection")
    validation_metrics = [
        row
        for row in _read_report_rows(trained, "horizon_metrics")
        if row["split"] == "validation"
    ]
    assert len(candidates) == 12
    for boosted, forest, metrics in zip(
        candidates[::2], candidates[1::2], validation_metrics, strict=True
    ):
        better, worse = sorted(
            [boosted, forest], key=lambda row: float(row["val_log_loss"])
        )
        assert (better["chosen"], worse["chosen"]) == ("true", "false")
        assert float(metrics["log_loss"]) == approx(
            float(better["val_log_loss"]), rel=1e-12
        )


def test_client_thresholds_are_consistent_with_saved_probabilities(spark, trained):
    scores = defaultdict(list)
    for row in (
        spark.read.parquet(f"{trained}/probabilities")
        .where("client IS NOT NULL")
        .collect()
    ):
        scores[row.split, row.client, row.tau].append((row.probability, row.pnl or 0.0))

    def compute_pnl(key: tuple, theta: float) -> float:
        return sum(pnl for probability, pnl in scores[key] if probability <= theta)

    report = _read_report_rows(trained, "client_thresholds")
    keys = [(row["client"], int(row["tau"])) for row in report]
    assert keys == sorted(key[1:] for key in scores if key[0] == "validation")
    for key, row in zip(keys, report):
        grid = (step * 0.01 for step in range(101))
        theta = max(
            grid, key=lambda theta: round(compute_pnl(("validation", *key), theta), 6)
        )
        assert float(row["theta_star"]) == theta
        if ("test", *key) in scores:
            assert float(row["final_pnl"]) == approx(
                compute_pnl(("test", *key), theta), abs=1e-6
            )
        else:
            assert row["final_pnl"] == ""
    assert len(_read_report_rows(trained, "threshold_curve")) == 606


def test_reloaded_models_return_identical_probabilities(spark, tables, trained):
    with patch.object(AdversityModels, "train", side_effect=Stop):
        reloaded_scores = queries.score_trades(spark, tables).where("split <> 'train'")
    assert_same_rows(
        reloaded_scores, spark.read.parquet(f"{trained}/probabilities"), 0, 0
    )


@pytest.mark.usefixtures("trained")
def test_requests_are_scored_after_filling_missing_values(spark, tables):
    database = create_duckdb_views(tables)
    database.register("answers", queries.request_scoring(spark, tables).toArrow())
    rows = database.sql(f"""
        SELECT a.status = c.status AND a.tau = c.tau, c.status, probability, rate
        FROM answers a FULL JOIN ({features_sql.COMPLETE_REQUESTS}) c USING (request_id)
        LEFT JOIN (FROM ({features_sql.ADVERSE_RATE_TABLES}) WHERE rate_level = 'client')
            USING (client)
    """).fetchall()
    assert all(
        matches and (status == "ok") == (p is not None)
        for matches, status, p, _ in rows
    )
    assert (
        statistics.correlation(*zip(*(row[2:] for row in rows if None not in row)))
        > 0.5
    )


@pytest.mark.usefixtures("trained")
def test_restarted_request_stream_matches_batch_scoring(
    spark, tables, awkward_tables, tmp_path
):
    models = AdversityModels.load(spark, queries.tape_and_models_dir(spark, tables)[1])
    stream_scores = run_with_simulated_crash(
        spark,
        lambda: RequestScoring(spark, str(tmp_path / "answers"), models),
        awkward_tables,
        "score_requests",
        tmp_path / "inbox",
    )
    requests = read_table(spark, awkward_tables, "score_requests")
    assert_same_rows(stream_scores, models.score_requests(requests), 0, 0)


@pytest.mark.usefixtures("trained")
def test_model_alpha_matches_request_scoring(spark, tables):
    trades, models_dir = queries.tape_and_models_dir(spark, tables)
    alphas = queries.model_alpha(spark, tables)
    complete_trades = get_timestamped_trades(trades).dropna(
        subset=["client", "side", *MARKET_FEATURES]
    )
    requests = complete_trades.drop("trade_day", "ts", "seconds").selectExpr(
        "*", "trade_id AS request_id", "20 AS tau", "20 AS horizon"
    )
    request_scores = AdversityModels.load(spark, models_dir).score_requests(requests)
    assert_same_rows(
        alphas.join(complete_trades, "trade_id", "semi").select("trade_id", "alpha"),
        request_scores.selectExpr("request_id AS trade_id", "probability AS alpha"),
    )
    rows_without_timestamp = alphas.join(
        get_timestamped_trades(trades), "trade_id", "anti"
    ).collect()
    assert rows_without_timestamp and all(
        row[2:] == (None, row.proxy_alpha) for row in rows_without_timestamp
    )

    test_trades = assign_trade_splits(trades, "test").join(alphas, "trade_id")
    is_adverse = F.expr("(side * (m20 - trade_price) < 0) IS TRUE")
    mean_alpha = dict(test_trades.groupBy(is_adverse).avg("alpha").collect())
    assert mean_alpha[True] > mean_alpha[False]


@pytest.mark.usefixtures("trained")
def test_feature_importance_covers_all_features_and_ranks_an_adverse_rate_first(
    spark, tables
):
    rows = records(queries.feature_importance(spark, tables), "tau", "importance_rank")
    for tau in HORIZONS:
        ranked = [rows[tau, rank] for rank in range(1, 49)]
        assert {row.feature for row in ranked} == {*NUMERIC_FEATURES, "client"}
        assert sum(row.importance for row in ranked) == approx(1)
        assert ranked[0].feature.endswith("adverse_rate")


def test_alpha_falls_back_to_spread_proxy_with_insufficient_training_data(
    spark, folder
):
    trades = make_dataframe(spark, "trades", [make_trade(1, spread=0.03)])
    row = adversity.with_model_alpha(
        trades, modelling.get_alpha_model(trades, folder)
    ).first()
    assert (row.model_probability, row.alpha) == (None, approx(0.5))
    with pytest.raises(ValueError, match="no trades in split: train, validation"):
        modelling.train_models(spark, trades, folder)


@pytest.mark.parametrize(
    "query", [queries.boosted_tree_scores, queries.random_tree_scores]
)
def test_each_model_type_beats_constant_baseline_on_test_split(spark, tables, query):
    scores = query(spark, tables)
    base_rate = only(scores, TRAIN).agg(F.avg("adverse")).first()[0]
    losses = only(scores, "test").agg(
        log_loss(F.col("probability")), log_loss(F.lit(base_rate))
    )
    model_loss, baseline_loss = losses.first()
    assert model_loss < baseline_loss


@pytest.mark.parametrize("kind", KINDS)
def test_probabilities_are_independent_of_held_out_labels_and_row_order(
    spark, awkward_tables, kind
):
    trades = read_table(spark, awkward_tables, "trades")

    def compute_scores(tape):
        features = labelled_features(tape)
        return adversity.fit_and_score(
            only(features, TRAIN),
            features,
            kind,
            30,
            ["trade_id"],
            SMALL_ENSEMBLE_SETTINGS,
        )

    original_scores = compute_scores(trades).drop("adverse").toArrow()
    altered_scores = compute_scores(
        _with_reversed_outcomes(trades, "split <> 'train'")
    ).drop("adverse")
    assert len(original_scores["probability"].unique()) > 5
    assert_same_rows(altered_scores, original_scores, 1e-12, 0)


def test_walk_forward_trains_only_on_earlier_weeks(spark, awkward_tables):
    trades = read_table(spark, awkward_tables, "trades")
    altered_trades = _with_reversed_outcomes(trades, "trade_day >= '2026-03-09'")
    before, after = (
        records(
            adversity.walk_forward_scores(tape, 30, SMALL_ENSEMBLE_SETTINGS), "trade_id"
        )
        for tape in (trades, altered_trades)
    )
    changed_rows = [
        row for id_, row in before.items() if row.probability != after[id_].probability
    ]
    assert {str(row.week_start) for row in changed_rows} == {"2026-03-16"}
    trade_days = [row.trade_day for row in get_timestamped_trades(trades).collect()]
    for row in before.values():
        assert row.train_trades == sum(day < row.week_start for day in trade_days)
    assert len(before) == sum(str(day) >= "2026-03-02" for day in trade_days)


def test_feature_vector_contains_imputed_features(spark, awkward_tables, folder):
    features = labelled_features(read_table(spark, awkward_tables, "trades"))
    clients = ["", "A ", "Big", 'x,"y"', "\U0001f600"]
    encoder = Encoder.fit(only(features, TRAIN), folder).with_indicators_of(
        clients, folder
    )
    encoded = encoder.with_vectors(encoder.prepare(features), [10])
    vectors = dict(encoded.select("trade_id", "features_10").collect())
    imputed_rows = (
        Encoder.load(spark, folder).filler.matrix(features).where("tau = 10").collect()
    )
    assert len(NUMERIC_FEATURES) == 47
    for row in imputed_rows:
        expected = [row[name] or 0.0 for name in NUMERIC_FEATURES]
        expected += [row.client == client for client in clients]
        assert vectors[row.trade_id].toArray().tolist() == expected


def test_walk_forward_beats_historical_base_rate(spark, tables):
    trades = read_table(spark, tables, "trades")
    rows = adversity.walk_forward_scores(
        trades, 30, TreeSettings(max_rounds=5)
    ).collect()
    is_adverse = "(side * (m30 - trade_price) < 0) IS TRUE"
    labels = (
        get_timestamped_trades(trades).selectExpr("trade_day", is_adverse).collect()
    )
    base_rates = {
        week: statistics.mean(adverse for day, adverse in labels if day < week)
        for week in {row.week_start for row in rows}
    }
    assert sum(math.log(abs(1 - row.adverse - row.probability)) for row in rows) > sum(
        math.log(abs(1 - row.adverse - base_rates[row.week_start])) for row in rows
    )


def test_high_cardinality_clients_use_single_fit_within_row_and_memory_limits(
    spark, folder
):
    column_exprs = {
        "trade_id": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(24_999))),
        "client": F.expr(
            "if(trade_id % 5 = 0, 'big ' || trade_id % 3, string(trade_id))"
        ),
        "instrument": F.expr("string(trade_id % 11)"),
        "trade_date": F.expr("concat('0', 5 + trade_id div 5000, '-01-2026')"),
        "m5": F.expr("99D + trade_id % 2 * 2"),
    }
    trades = make_dataframe(spark, "trades", [make_trade(0)])
    for name, expr in column_exprs.items():
        trades = trades.withColumn(name, expr)
    features = labelled_features(trades)
    examples = Examples.draw(
        features, folder, replace(SMALL_ENSEMBLE_SETTINGS, max_train_rows=23_000)
    )
    with patch.object(
        ForestLearner, "fit", autospec=True, side_effect=ForestLearner.fit
    ) as fit_spy:
        forest = Classifier.fit(examples, 5, RANDOM, folder)

    ((_, training_data), _), *other_fit_calls = fit_spy.call_args_list
    assert (
        training_data.count(),
        other_fit_calls,
        training_data.rdd.getNumPartitions(),
    ) == (23_000, [], 2)
    encoder = examples.encoder
    assert (encoder.clients.width, encoder.indicators) == (
        20_003,
        ["big 0", "big 1", "big 2"],
    )
    counts_by_date = examples.rows.groupBy("trade_day").count().collect()
    assert [count for _, count in counts_by_date] == approx([4600] * 5, rel=0.02)
    assert (
        predict(features, encoder, {"p": forest}, ["trade_id"]).dropna().count()
        == 25_000
    )
    for budget_factor in (0.1, 3.5):
        bytes_per_core = int(
            budget_factor * examples.fit_bytes / spark.sparkContext.defaultParallelism
        )
        with session_settings(spark, {FIT_BYTES_SETTING: str(bytes_per_core)}):
            assert examples.fits_at_once == max(1, int(budget_factor))


@pytest.mark.usefixtures("trained")
def test_scoring_all_horizons_shuffles_trades_once(spark, tables):
    trades, models_dir = queries.tape_and_models_dir(spark, tables)
    models = AdversityModels.load(spark, models_dir)
    features = labelled_features(trades)
    with patch.object(
        adversity, "materialize", wraps=adversity.materialize
    ) as materialize_spy:
        scores = models.score_trades(features)
    plans = [
        get_physical_plan(df)
        for df in (scores, *(call.args[0] for call in materialize_spy.call_args_list))
    ]
    assert [plan.count(" Exchange ") for plan in plans] == [0, 1]
    assert "Join" not in plans[0]


def test_deciles_use_exact_ranks_and_break_ties_by_trade_id(spark):
    schema = "split string, tau int, trade_id long, probability double, adverse int, pnl double"
    rows = [("test", 5, n, (24 - n) // 5 / 10, n % 2, float(n)) for n in range(25)]
    report = build_decile_report(
        make_dataframe(spark, schema, [*rows, ("test", 10, 1, 0.5, 1, None)])
    )
    rows = records(report, "tau", "decile")
    assert [rows[5, decile].trades for decile in range(1, 11)] == [3, 2] * 5
    assert rows[5, 1][3:] == (3, 0, 0, 0, 1, 20 + 21 + 22)
    assert rows[5, 10][3:] == (2, 0.4, 0.4, 0.4, 1, 3 + 4)
    assert rows[10, 1][3:] == (1, 0.5, 0.5, 0.5, 1, 0)


@pytest.mark.usefixtures("trained")
def test_shared_thresholds_are_consistent_with_saved_probabilities(
    spark, tables, folder
):
    trades, models_dir = queries.tape_and_models_dir(spark, tables)
    tuned_thresholds = records(
        modelling.tune_shared_threshold(spark, trades, folder, models_dir), "tau"
    )
    scores = defaultdict(list)
    for row in spark.read.parquet(f"{folder}/probabilities").collect():
        scores[row.split, row.tau].append((row.probability, row.pnl or 0.0))

    def compute_pnl(split: str, tau: int, theta: float) -> float:
        return sum(
            pnl for probability, pnl in scores[split, tau] if probability <= theta
        )

    for tau in HORIZONS:
        grid = (step * 0.01 for step in range(101))
        theta = max(
            grid, key=lambda theta: round(compute_pnl("validation", tau, theta), 6)
        )
        externalized_count = sum(
            probability > theta for probability, _ in scores["test", tau]
        )
        counts = len(scores["test", tau]), externalized_count
        test_pnls = compute_pnl("test", tau, theta), compute_pnl("test", tau, 1)
        expected = theta, compute_pnl("validation", tau, theta), *counts, *test_pnls
        assert tuned_thresholds[tau][1:] == approx(expected, abs=1e-6)
    assert len(_read_report_rows(folder, "shared_thresholds")) == 6


@pytest.mark.usefixtures("trained")
def test_valid_requests_are_routed_to_one_model_and_invalid_requests_are_rejected(
    spark, tables, folder
):
    trades, models_dir = queries.tape_and_models_dir(spark, tables)
    payloads = [{"tau": 5}, {"horizon": 7}, {"trade_time": "noon"}]
    requests = make_dataframe(
        spark,
        "score_requests",
        [{"request_id": n, **r} for n, r in enumerate(payloads)],
    )
    request_scores = modelling.score_requests(
        spark, requests, trades, folder, models_dir
    )
    assert [row.request_id for row in request_scores.dropna().collect()] == [0]
    rejected = sorted(spark.read.parquet(f"{folder}/rejected_requests").collect())
    assert rejected == [(1, 7, "bad_horizon"), (2, 30, "bad_timestamp")]
    plan = get_physical_plan(
        AdversityModels.load(spark, models_dir).score_requests(requests)
    )
    assert all(
        plan.count(f"EqualTo(status,ok), EqualTo(tau,{tau})") == 1 for tau in HORIZONS
    )


def test_interrupted_study_resumes_without_rerunning_completed_stages(
    spark, awkward_tables, folder
):
    trades = read_table(spark, awkward_tables, "trades")
    with patch.object(study, "publish_thresholds", side_effect=Stop), pytest.raises(
        Stop
    ):
        study.run_study(spark, trades, folder, SMALL_ENSEMBLE_SETTINGS)
    assert not Path(folder, "client_thresholds").exists()
    report_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*.csv")
    }

    summary = records(
        study.run_study(spark, trades, folder, SMALL_ENSEMBLE_SETTINGS), "report"
    )
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in report_mtimes.items()
    )
    assert len(list(Path(folder, "models").glob("generation-*"))) == 1
    client_count, validation_client_count = (
        df.agg(F.count_distinct("client")).first()[0]
        for df in (trades, assign_trade_splits(trades, "validation"))
    )
    assert {name: (row.stage, row.row_count) for name, row in summary.items()} == {
        "adversity_profile": (1, client_count),
        "client_pnl": (2, client_count),
        "split_metrics": (3, 3),
        "horizon_metrics": (3, 18),
        "model_selection": (3, 12),
        "client_thresholds": (4, 6 * validation_client_count),
        "threshold_curve": (4, 606),
        "strategy_summary": (5, 3),
    }

    with patch.object(study, "report_adversity", side_effect=Stop), pytest.raises(Stop):
        study.run_study(
            spark, trades.where("trade_id > 0"), folder, SMALL_ENSEMBLE_SETTINGS
        )
