"""Worked examples and property tests for curve building, swap valuation and risk."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from desklens.operators.rates import (
    books,
    bootstrap,
    discounting,
    par_equations,
    risk,
    swaps,
)
from desklens.operators.rates.curves import assemble_curves
from desklens.plans.book_pricing import check_swaps, shock_books, value_swaps
from desklens.plans.curve_building import (
    build_swap_curves,
    check_curves,
    refit_swap_curves,
)
from desklens.queries.curves import swap_curve_refit
from desklens.queries.curves_sql import CURVE_CTES, payments, weights_sql
from tests.support import create_duckdb_views, make_dataframe, records

TENORS = "1D 1W 2W 1M 2M 3M 6M 1Y 2Y 3Y 5Y 10Y 20Y 40Y".split()


def _make_curve_quotes(
    curve_id: int, tenors: list[str], cash_rates: list[float], swap_rates: list[float]
) -> list[tuple]:
    return [
        (curve_id, pillar, *quote)
        for pillar, quote in enumerate(zip(tenors, cash_rates, swap_rates))
    ]


def _make_market_quotes(
    curve_id: int = 0, bumped_pillar: int | None = None, bump: float = 0.0
) -> list[tuple]:
    bumps = [bump * (pillar == bumped_pillar) for pillar in range(len(TENORS))]
    cash_rates = [
        (510 - 6 * pillar) / 100 + shift for pillar, shift in enumerate(bumps)
    ]
    swap_rates = [
        (360 + 3 * pillar) / 100 + shift for pillar, shift in enumerate(bumps)
    ]
    return _make_curve_quotes(curve_id, TENORS, cash_rates, swap_rates)


def _make_swap(
    swap_id: int, curve_id: int = 0, rate: float = 6.0, maturity="25Y", period="1m"
) -> tuple:
    return swap_id, curve_id, "book", 100.0, rate, maturity, period, "6m"


def _build_pricing_inputs(spark, quotes: list[tuple], book: list[tuple]):
    curves = assemble_curves(make_dataframe(spark, "curve_quotes", quotes))
    return swaps.swap_terms(
        make_dataframe(spark, "swaps", book)
    ), discounting.build_pricing_lookup(curves, True)


def _locate_on_curves(spark, quotes: list[tuple], times: list[float]):
    requests = make_dataframe(
        spark, "discount_requests", [(int(t), 0, float(t)) for t in times]
    )
    return discounting.locate_segments(
        requests, _build_pricing_inputs(spark, quotes, [])[1]
    )


def test_discount_factors_match_worked_example(spark):
    located = _locate_on_curves(
        spark,
        _make_curve_quotes(0, ["6M", "1Y"], [5.0, 5.0], [4.0, 4.0]),
        [90, 180, 270, 360],
    )
    rows = records(discounting.discount_factors(located), "request_id")
    assert (rows[90].status, rows[90].cash_linear) == ("out_of_range", None)
    assert (rows[270].cash_linear, rows[360].cash_linear) == approx(
        (0.963925, 0.952381), abs=1e-6
    )
    assert (rows[180].swap_linear, rows[360].swap_avgquad) == approx(
        (0.980392, 0.961169), abs=1e-6
    )


def test_averaged_quadratic_weights_match_worked_example(spark):
    quotes = _make_curve_quotes(0, ["1M", "2M", "3M", "4M"], [1.0] * 4, [1.0] * 4)
    located = _locate_on_curves(spark, quotes, [45, 75, 105])
    rows = (
        discounting.compute_pillar_weights(located)
        .where("method = 'avgquad'")
        .collect()
    )
    assert {(row.request_id, row.pillar): 16 * row.weight for row in rows} == {
        **{(45, 0): 8, (45, 1): 8},
        **{(75, 0): -1, (75, 1): 9, (75, 2): 9, (75, 3): -1},
        **{(105, 1): -2, (105, 2): 12, (105, 3): 6},
    }


def test_payment_schedule_puts_stub_period_last(spark):
    book = [
        _make_swap(1, maturity="400D", period="6m"),
        _make_swap(2, maturity="3M", period="6m"),
    ]
    schedules = swaps.build_payment_schedules(
        swaps.swap_terms(make_dataframe(spark, "swaps", book))
    )
    assert sorted(schedules.select("swap_id", "t_days", "accrual").collect()) == [
        (1, 180, 0.5),
        (1, 360, 0.5),
        (1, 400, 1 / 9),
        (2, 90, 0.25),
    ]


def test_bootstrap_matches_known_values(spark):
    solved = bootstrap.bootstrap(
        assemble_curves(make_dataframe(spark, "curve_quotes", _make_market_quotes()))
    )
    nodes = records(bootstrap.get_swap_nodes(solved), "method", "t_days")
    expected = {
        "linear": [0.962958997474, 0.677296681977, 0.204063634918],
        "avgquad": [0.962958997474, 0.677281004134, 0.203840787569],
    }
    for method, values in expected.items():
        assert [nodes[method, days].df for days in (360, 3600, 14400)] == approx(
            values, abs=1e-12
        )


def test_monthly_swap_short_end_risks_match_known_values(spark):
    quotes = _make_market_quotes()
    quotes[3:5] = [(0, 3, "1M", 5.08, 3.69), (0, 4, "2M", 5.0, 3.74)]
    risks = records(
        risk.quote_risks(*_build_pricing_inputs(spark, quotes, [_make_swap(1)])),
        "t_days",
    )
    assert [
        risks[days][name] for days in (1, 7, 14) for name in bootstrap.VARIANTS
    ] == [0.0] * 12
    expected_1m = [
        0.0004131611645,
        0.0004131611645,
        0.000414115937923,
        0.000414115937923,
    ]
    assert [risks[30][name] for name in bootstrap.VARIANTS] == approx(
        expected_1m, rel=1e-11
    )
    expected_2m = (0.000819616146438, 0.00082304077949)
    assert (risks[60].cash_linear, risks[60].swap_linear) == approx(
        expected_2m, rel=1e-11
    )


def test_swap_at_par_rate_has_zero_pv(spark):
    terms, curves = _build_pricing_inputs(spark, _make_market_quotes(), [_make_swap(1)])
    par_rates = swaps.valuations(swaps.get_priceable_swaps(terms, curves)).collect()
    book = [_make_swap(id_, rate=row.par_rate_pct) for id_, row in enumerate(par_rates)]
    par_swaps = swaps.get_priceable_swaps(
        swaps.swap_terms(make_dataframe(spark, "swaps", book)), curves
    )
    values = records(swaps.valuations(par_swaps), "swap_id", "variant")
    assert [values[id_, row.variant].pv for id_, row in enumerate(par_rates)] == approx(
        [0] * 4
    )


def test_quote_risk_matches_bump_and_reprice(spark):
    step, pillars = 1e-4, range(len(TENORS))
    bumps = {
        sign * (1 + pillar): (pillar, sign * step)
        for pillar in pillars
        for sign in (1, -1)
    }
    quotes = _make_market_quotes() + [
        quote
        for id_, bump in bumps.items()
        for quote in _make_market_quotes(id_, *bump)
    ]
    terms, curves = _build_pricing_inputs(
        spark, quotes, [_make_swap(id_, id_) for id_ in (0, *bumps)]
    )

    values = records(
        swaps.valuations(swaps.get_priceable_swaps(terms, curves)), "swap_id", "variant"
    )
    risks = records(risk.quote_risks(terms.where("swap_id = 0"), curves), "pillar")
    for name in bootstrap.VARIANTS:
        slopes = [
            (values[1 + p, name].pv - values[-1 - p, name].pv) / (2 * step)
            for p in pillars
        ]
        assert [risks[pillar][name] for pillar in pillars] == approx(slopes, abs=1e-6)


@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(
    gaps=st.lists(st.integers(20, 4000), min_size=1, max_size=5),
    rates=st.lists(st.floats(-0.01, 0.25), min_size=6, max_size=6),
    quadratic=st.booleans(),
)
def test_bootstrap_selects_largest_root_and_fails_only_if_none_exists(
    gaps, rates, quadratic
):
    days = np.cumsum([90.0, *gaps])
    rates = np.array([rates[: len(gaps) + 1]])
    with np.errstate(all="ignore"):
        (log_factors,) = par_equations.bootstrap(days, rates, quadratic)
        for pillar in np.flatnonzero(days >= par_equations.PERIOD_DAYS):
            accruals, leg_weights = par_equations.build_swap_leg(
                days[: pillar + 1], days[pillar], quadratic
            )
            candidates = np.append(
                np.linspace(par_equations.MIN_LOG_DF, -1e-6, 3000), log_factors[pillar]
            )
            factors = np.exp(
                leg_weights[:, :-1] @ log_factors[:pillar]
                + np.outer(candidates, leg_weights[:, -1])
            )
            residuals = 1 - np.exp(candidates) - rates[0, pillar] * (factors @ accruals)
            if math.isnan(log_factors[pillar]):
                assert len(set(np.sign(residuals[:-1]))) == 1
                break
            assert residuals[-1] == approx(0, abs=1e-12)
            assert (residuals[candidates > log_factors[pillar] + 1e-9] < 0).all()


@pytest.mark.parametrize("source", ["tables", "awkward_tables"])
def test_refitted_curves_reprice_every_quote(spark, request, source):
    data_dir = request.getfixturevalue(source)
    database = create_duckdb_views(data_dir)
    database.register("refitted", swap_curve_refit(spark, data_dir).toArrow())
    quotes_sql = (
        "(SELECT curve_id, t_days AS maturity, swap_rate, days, pillar_ids FROM valid)"
    )
    max_residual, quote_count = database.sql(f"""
        {CURVE_CTES},
        factors AS (
            SELECT w.curve_id, maturity, swap_rate, t, accrual, exp(sum(weight * ln(df))) AS factor
            FROM ({weights_sql(payments(quotes_sql, "maturity", "180"))}) w
            JOIN refitted r ON r.curve_id = w.curve_id AND r.pillar = pillar_ids[node]
            WHERE method = 'avgquad' GROUP BY ALL)
        SELECT max(abs(miss)), count(miss) FROM (
            SELECT 1 - arg_max(factor, t) - swap_rate * sum(accrual * factor) AS miss
            FROM factors GROUP BY curve_id, maturity, swap_rate)
    """).fetchall()[0]
    node_count, max_bootstrap_error, max_refit_change = database.sql(f"""
        {CURVE_CTES}
        SELECT count(*), max(coalesce(abs(s.df - bootstrap_df), 1)), max(abs(r.df - bootstrap_df))
        FROM (FROM solved WHERE method = 'avgquad') s FULL JOIN refitted r USING (curve_id, pillar)
    """).fetchall()[0]
    assert quote_count == node_count
    assert max(max_residual, max_bootstrap_error) < 1e-12
    assert 1e-6 < max_refit_change < 0.05


def test_failures_are_quarantined_with_reasons(spark, folder):
    flat_rates = [3.0] * 3
    quotes = make_dataframe(
        spark,
        "curve_quotes",
        _make_curve_quotes(0, ["3M", "1Y", "5Y"], flat_rates, [0.5] * 3)
        + _make_curve_quotes(1, ["3M", "1Y", "12M"], flat_rates, flat_rates)
        + _make_curve_quotes(2, ["3M", "1Y", "5Y"], flat_rates, [3.0, -0.1, 3.0])
        + _make_curve_quotes(3, ["1Y", "2Y", "5Y"], flat_rates, flat_rates),
    )
    book = [_make_swap(id_, id_, maturity="2Y", period="6m") for id_ in (0, 1, 2, 3, 9)]
    book = make_dataframe(spark, "swaps", [*book, _make_swap(5, maturity="2.5Y")])
    for job in (check_curves, build_swap_curves, refit_swap_curves):
        job(spark, quotes, folder)
    for job in (check_swaps, value_swaps, shock_books):
        job(spark, book, quotes, folder)

    def read_output(name: str, *columns: str) -> set:
        return set(
            map(
                tuple, spark.read.parquet(f"{folder}/{name}").select(*columns).collect()
            )
        )

    rejected = {
        (1, "bad_curve"),
        (3, "out_of_range"),
        (5, "bad_terms"),
        (9, "unknown_curve"),
    }
    failed = {(2, 1, "no_root"), (3, 1, "payment_before_first_pillar")}
    assert read_output("rejected_quotes", "curve_id", "reason") == {
        (1, "not_increasing")
    }
    assert read_output("failed_curves", "curve_id", "pillar", "reason") == failed
    assert read_output("unconverged_curves", "curve_id") == set()
    assert read_output("rejected_swaps", "swap_id", "reason") == rejected
    assert read_output("unpriced_swaps", "swap_id", "reason") == rejected | {
        (2, "bootstrap_failed")
    }
    assert read_output("broken_curves", "curve_id", "shift_bp") == {(0, -100)}


def test_bootstrapped_curve_that_fails_refit_is_reported_as_unconverged(spark, folder):
    steep_quotes = _make_curve_quotes(
        1, ["6M", "5Y", "20Y", "21Y"], [5.0] * 4, [5.0, 7.0, 11.0, 12.0]
    )
    nodes = refit_swap_curves(
        spark,
        make_dataframe(spark, "curve_quotes", _make_market_quotes() + steep_quotes),
        folder,
    )
    assert {(row.curve_id, row.df is None) for row in nodes.collect()} == {
        (0, False),
        (1, True),
    }
    assert spark.read.parquet(f"{folder}/unconverged_curves").collect() == [(1,)]


def test_hedged_book_has_zero_net_risk(spark):
    book = [_make_swap(1), _make_swap(2, rate=2.0, maturity="45D")]
    hedges = books.compute_hedge_notionals(
        *_build_pricing_inputs(spark, _make_market_quotes(), book)
    ).collect()
    for row in hedges:
        _, _, tenor, _, par_rate = _make_market_quotes()[row.pillar]
        book.append(
            (
                10 + row.pillar,
                0,
                "book",
                row.hedge_notional,
                par_rate,
                tenor,
                "6m",
                "6m",
            )
        )
    hedged = books.compute_hedge_notionals(
        *_build_pricing_inputs(spark, _make_market_quotes(), book)
    ).collect()
    assert max(abs(row.net_risk) for row in hedges) > 1
    assert [row.net_risk for row in hedged] == approx([0] * len(TENORS), abs=1e-10)


def test_oversized_curve_collects_one_row_per_tenor(spark):
    quotes = spark.range(50_000).selectExpr(
        "1L AS curve_id",
        "int(id) AS pillar",
        "array('1M', '6M', 'junk')[int(id % 3)] AS tenor",
        "3D AS cash_rate_pct",
        "3D AS swap_rate_pct",
    )
    curve = (
        assemble_curves(quotes)
        .select("pillars", "status", F.col("days").isNull())
        .first()
    )
    assert tuple(curve) == (50_000, "bad_tenor", True)
