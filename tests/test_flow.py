"""Example and property tests for markouts, client metrics, splits, features and thresholds."""

import math
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pytest import approx

from desklens.operators.flow import clients, features, splits
from desklens.operators.flow.adverse_rates import adverse_counts, rate_table
from desklens.operators.flow.tape import get_timestamped_trades, compute_markouts
from desklens.operators.models.metrics import compute_classification_metrics
from desklens.queries.clients import approx_markout_quantiles
from desklens.queries.features import approx_feature_medians
from desklens.sources.tables import read_table
from tests.support import assert_same_rows, make_dataframe, records, make_trade

SCORE_SCHEMA = "split string, client string, tau int, probability double, pnl double"


def test_zero_and_missing_markouts_count_as_non_adverse(spark):
    mids = [99.0, 100.0, 101.0, None, -math.inf]
    trades_df = make_dataframe(
        spark, "trades", [make_trade(id_, mid) for id_, mid in enumerate(mids)]
    )
    assert clients.adversity_profile(trades_df, [5, 30]).collect() == [
        ("A", 20.0, 20.0)
    ]


def test_profitable_client_can_require_positive_half_spread(spark):
    trades_df = make_dataframe(
        spark, "trades", [make_trade(1, 99.75, trade_price=99.5)]
    )
    metrics = clients.expected_pnl(trades_df).first()
    assert (metrics.agg_pnl, metrics.delta_star) == (2.5, 0.25)
    assert clients.classify_clients(trades_df).first().client_class == "profitable"


def test_expected_pnl_is_mean_of_means_over_selected_horizons(spark):
    trades_df = make_dataframe(
        spark, "trades", [make_trade(1, 101.0), make_trade(2, None, m5=103.0)]
    )
    metrics = clients.expected_pnl(trades_df, [5, 10]).first()
    assert (metrics.tau_5, metrics.tau_10, metrics.agg_pnl) == (20.0, 10.0, 15.0)


def test_date_split_supports_chronological_and_lexicographic_order(spark):
    days = ["30-01", "31-01", "01-02", "02-02", "03-02"]
    rows = [make_trade(id_, trade_date=f"{day}-2026") for id_, day in enumerate(days)]
    trades_df = get_timestamped_trades(make_dataframe(spark, "trades", rows))

    def get_test_dates(order: str) -> list[date]:
        test_df = splits.DateSplit.of(trades_df, order).assign(trades_df, splits.TEST)
        return [row.trade_day for row in test_df.collect()]

    assert get_test_dates(splits.CALENDAR_ORDER) == [date(2026, 2, 3)]
    assert get_test_dates(splits.TEXT_ORDER) == [date(2026, 1, 31)]


def test_trade_slice_ignores_split_name_case_and_rejects_unknown_values(spark):
    trades_df = make_dataframe(
        spark,
        "trades",
        [make_trade(n, trade_date=f"0{n}-01-2026") for n in range(1, 6)],
    )
    expected = {"Train": {1, 2, 3}, "VAL": {4}, "validation": {4}, "test": {5}}
    for name, ids in {**expected, "All": {1, 2, 3, 4, 5}}.items():
        assert (
            set(records(splits.get_trade_slice(trades_df, "A", 10, name), "trade_id"))
            == ids
        )
    with pytest.raises(ValueError, match="unknown split"):
        splits.get_trade_slice(trades_df, "A", 10, "holdout")
    with pytest.raises(ValueError, match="unknown horizon"):
        splits.get_trade_slice(trades_df, "A", 7, "test")


def test_volatility_starts_at_seventh_trade_and_is_zero_for_constant_increments(spark):
    trades_df = make_dataframe(
        spark, "trades", [make_trade(id_, m0=1e6 * id_) for id_ in range(1, 70)]
    )
    rows = records(
        features.with_history_features(get_timestamped_trades(trades_df)), "trade_id"
    )
    assert [rows[id_].m0_volatility_20 for id_ in (6, 7, 69)] == [None, 0.0, 0.0]
    assert [rows[id_].m0_volatility_50 for id_ in (11, 12, 69)] == [None, 0.0, 0.0]
    assert [rows[id_].signed_flow_20 for id_ in (1, 69)] == [
        None,
        approx(20 * math.log(11)),
    ]


def test_history_features_have_no_lookahead_bias(spark, small_tables):
    trades_df = get_timestamped_trades(read_table(spark, small_tables, "trades"))
    morning_filter = "seconds < 12 * 3600"
    columns = ["trade_id", *features.HISTORY_FEATURES]
    assert_same_rows(
        features.with_history_features(trades_df).where(morning_filter).select(columns),
        features.with_history_features(trades_df.where(morning_filter)).select(columns),
    )


def test_holdout_labels_do_not_leak_into_adverse_rates(spark, small_tables):
    trades_df = splits.assign_trade_splits(read_table(spark, small_tables, "trades"))
    perturbed_df = trades_df.withColumn(
        "m30", F.expr("if(split = 'train', m30, -m30)")
    ).drop("split")
    train_dfs = (
        splits.assign_trade_splits(df, splits.TRAIN) for df in (trades_df, perturbed_df)
    )
    assert_same_rows(*(rate_table(adverse_counts(train_df)) for train_df in train_dfs))


def test_undefined_precision_and_recall_are_zero(spark):
    scores_df = make_dataframe(
        spark, "adverse int, probability double", [(1, 0.4), (0, 0.4)]
    )
    assert tuple(compute_classification_metrics(scores_df, []).first()) == approx(
        (2, 0.5, 0, 0, 0.713558)
    )


@pytest.mark.parametrize("source", ["tables", "awkward_tables"])
def test_pnl_quantile_rank_error_is_within_tolerance(spark, request, source):
    data_dir = request.getfixturevalue(source)
    pnl_by_key = defaultdict(list)
    markouts_df = compute_markouts(read_table(spark, data_dir, "trades")).select(
        "client", "tau", "pnl"
    )
    for client, tau, pnl in markouts_df.dropna().orderBy("pnl").collect():
        pnl_by_key[client, tau].append(pnl)

    estimates = records(approx_markout_quantiles(spark, data_dir), "client", "tau")
    assert estimates.keys() == pnl_by_key.keys()
    for key, values in pnl_by_key.items():
        count = len(values)
        assert estimates[key].value_count == count
        for name, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimates[key][name] in values[max(min_rank, 1) - 1 : max_rank]


@pytest.mark.parametrize("source", ["tables", "awkward_tables"])
def test_feature_median_rank_error_is_within_tolerance(spark, request, source):
    data_dir = request.getfixturevalue(source)
    train_df = splits.assign_trade_splits(
        read_table(spark, data_dir, "trades"), splits.TRAIN
    )
    feature_table = features.with_history_features(train_df).toArrow()

    estimates = approx_feature_medians(spark, data_dir).collect()
    assert len(estimates) == 20
    for feature, count, null_count, median in estimates:
        values = sorted(feature_table[feature].drop_null().to_pylist())
        assert (count, null_count) == (len(values), feature_table[feature].null_count)
        min_rank = max(1, math.floor(0.499 * count))
        max_rank = math.ceil(0.501 * count)
        assert (
            values[min_rank - 1] <= median <= values[max_rank - 1]
            if values
            else median is None
        )
