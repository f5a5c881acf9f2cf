"""Tests for shuffles in swap query plans when the curves are too large to broadcast."""

import pytest

from desklens.operators.rates.cash_flows import project_payments
from desklens.operators.rates.curves import assemble_curves
from desklens.operators.rates.discounting import build_pricing_lookup
from desklens.operators.rates.risk import quote_risks
from desklens.operators.rates.swaps import get_priceable_swaps, swap_terms, valuations
from desklens.operators.scale.balance import MIN_HOT_KEY_ROWS_SETTING
from desklens.operators.scale.lookup import BROADCAST_BYTES_SETTING
from desklens.session import session_settings
from desklens.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def book(spark, awkward_tables):
    quotes_df = read_table(spark, awkward_tables, "curve_quotes")
    terms_df = swap_terms(read_table(spark, awkward_tables, "swaps"))
    return terms_df, build_pricing_lookup(assemble_curves(quotes_df), jacobian=True)


def _plan_after_expansion(spark, build_query, min_hot_key_rows: int) -> str:
    """Return the shuffle join plan after payment expansion; assert rows match a broadcast join."""
    broadcast_result = build_query().toArrow()
    no_broadcast_settings = {
        BROADCAST_BYTES_SETTING: "0",
        MIN_HOT_KEY_ROWS_SETTING: str(min_hot_key_rows),
        "spark.sql.autoBroadcastJoinThreshold": "1",
    }
    with session_settings(spark, no_broadcast_settings):
        plan = get_physical_plan(shuffled_df := build_query())
        assert_same_rows(shuffled_df, broadcast_result)
    return plan[: plan.index("[payment_no#")]


@pytest.mark.parametrize("hot_rows", [1, 100_000])
def test_valuations_and_risks_aggregate_without_shuffle_after_curve_join(
    spark, book, hot_rows
):
    for build_query in (
        lambda: valuations(get_priceable_swaps(*book)),
        lambda: quote_risks(*book, ["book"]),
    ):
        assert "Exchange" not in _plan_after_expansion(spark, build_query, hot_rows)


@pytest.mark.parametrize("hot_rows", [1, 100_000])
def test_projected_payments_are_neither_shuffled_nor_sorted(spark, book, hot_rows):
    plan = _plan_after_expansion(spark, lambda: project_payments(*book), hot_rows)
    assert "Exchange" not in plan and "Sort" not in plan
