"""Tests for the quoting rules and their replay."""

import math

import pytest
from pyspark.sql import functions as F
from pytest import approx
from desklens.operators.flow.tape import get_timestamped_trades
from desklens.operators.quoting.inputs import build_quote_inputs
from desklens.operators.quoting.states import (
    compute_skewed_quotes,
    compute_symmetric_quotes,
)
from desklens.queries import quoting
from desklens.sources.tables import read_table
from tests.support import assert_same_rows, make_dataframe, records, make_trade


def test_skewed_quotes_match_reference_values(spark):
    cases = [
        ((75.0, 1e-4, 0.5, 0.0), (1e-4, 1e-4)),
        ((475.0, 1e-4, 0.5, 0.0), (1.456956e-4, 5.430435e-5)),
        ((475.0, 1e-4, 0.8, 1.0), (2.670869e-4, 5e-5)),
        ((0.0, 0.02, 0.0, 0.0), (0.005, 0.005)),
        ((math.nan,) * 4, (1e-6, 1e-6)),
    ]
    states = make_dataframe(
        spark, "market_states", [(id_, *state) for id_, (state, _) in enumerate(cases)]
    )
    for row in compute_skewed_quotes(states).collect():
        assert (row.delta_bid, row.delta_ask) == approx(
            cases[row.state_id][1], rel=1e-6
        )


def test_infinite_volatility_caps_symmetric_quotes_and_floors_skewed_quotes(spark):
    states = make_dataframe(spark, "market_states", [(1, 0.0, math.inf, 0.0, 0.0)])
    assert [row.delta for row in compute_symmetric_quotes(states).collect()] == [
        0.005,
        0.005,
    ]
    assert compute_skewed_quotes(states).first().delta_bid == 1e-6


def test_negating_inventory_swaps_bid_and_ask(spark, awkward_tables):
    states = read_table(spark, awkward_tables, "market_states")
    negated_inventory_quotes = compute_skewed_quotes(
        states.withColumn("inventory", -F.col("inventory"))
    )
    assert_same_rows(
        compute_skewed_quotes(states).select("state_id", "delta_bid", "delta_ask"),
        negated_inventory_quotes.selectExpr(
            "state_id", "delta_ask AS delta_bid", "delta_bid AS delta_ask"
        ),
        absolute=0,
    )


def test_finite_input_alpha_overrides_spread_proxy(spark):
    timestamped_trades = get_timestamped_trades(
        make_dataframe(
            spark, "trades", [make_trade(id_, spread=0.03) for id_ in range(4)]
        )
    )
    trades_with_alpha = timestamped_trades.withColumn(
        "alpha", F.expr("array(0.9D, 7D, double('nan'), null)[int(trade_id)]")
    )
    rows = build_quote_inputs(trades_with_alpha).rows.orderBy("trade_id").collect()
    assert [row.alpha for row in rows] == approx([0.9, 1.0, 0.5, 0.5])
