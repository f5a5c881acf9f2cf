"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from desklens.operators.flow.adverse_rates import AdverseRates
from desklens.operators.scale.lookup import BROADCAST_BYTES_SETTING
from desklens.queries import clients, curves, features, quoting, swaps, tape, thresholds
from desklens.session import session_settings
from desklens.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan

# Maximum shuffle count and expected Python operator count in each query's final plan.
PLAN_BUDGETS = {
    tape.trade_markouts: (0, 0),
    clients.client_class: (1, 0),
    clients.breakeven_spread_holdout: (1, 0),
    features.horizon_features: (1, 0),
    features.adverse_rate_features: (0, 0),
    thresholds.client_thresholds: (2, 0),
    thresholds.walk_forward_thresholds: (2, 0),
    quoting.fill_probability: (1, 0),
    quoting.baseline_replay: (1, 0),
    quoting.inventory_replay: (1, 1),
    quoting.daily_pnl: (2, 1),
    curves.swap_jacobian: (2, 1),
    curves.discount_factors: (1, 0),
    swaps.payment_schedules: (0, 0),
    swaps.swap_quote_risk: (1, 0),
}


@pytest.mark.parametrize("query", PLAN_BUDGETS, ids=lambda query: query.__name__)
def test_query_meets_shuffle_and_python_operator_budgets(spark, small_tables, query):
    plan = get_physical_plan(query(spark, small_tables))
    max_shuffles, expected_python_operators = PLAN_BUDGETS[query]
    assert len(re.findall(r"\bExchange ", plan)) <= max_shuffles
    assert (
        len(re.findall("MapInArrow|Pandas|EvalPython", plan))
        == expected_python_operators
    )
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def test_rolling_spread_prunes_columns_and_avoids_redundant_computation(
    spark, small_tables
):
    plan = get_physical_plan(features.rolling_spread(spark, small_tables))
    scanned_columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)]", plan).group(1)
    )
    assert scanned_columns == [
        "trade_id",
        "instrument",
        "trade_date",
        "trade_time",
        "spread",
    ]
    assert plan.count("Sort [") == plan.count("regexp_replace") == 1


def test_client_filter_is_pushed_down_to_scan(spark, small_tables):
    assert "EqualTo(client," in get_physical_plan(tape.trade_slice(spark, small_tables))


def test_top_swaps_limit_is_applied_before_shuffle_by_book(spark, small_tables):
    plan = get_physical_plan(swaps.valuation_method_gaps(spark, small_tables))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_client_rates_above_broadcast_threshold_shuffle_trades_once(spark, tables):
    trades = read_table(spark, tables, "trades")
    rates = AdverseRates.fit(trades)
    broadcast_limits = {
        BROADCAST_BYTES_SETTING: str(rates.clients.stored_bytes - 1),
        "spark.sql.autoBroadcastJoinThreshold": "1",
    }
    broadcast_result = rates.attach(trades).toArrow()
    with session_settings(spark, broadcast_limits):
        shuffle_result = rates.attach(trades)
        shuffle_keys = re.findall(
            r"Exchange hashpartitioning\((\w+)#\d+, \d+\)",
            get_physical_plan(shuffle_result),
        )
        assert (
            shuffle_keys == ["client", "client"]
            and get_physical_plan(shuffle_result).count(" Exchange ") == 2
        )
        assert_same_rows(shuffle_result, broadcast_result, 0, 0)


def test_symmetric_replay_sorts_trades_once_for_all_scenarios(spark, small_tables):
    plan = get_physical_plan(quoting.baseline_replay(spark, small_tables))
    assert plan.count("Sort [") == 1
    assert "scenario_id" not in plan[plan.index("Window [") :]
