"""Tests on small synthetic tables with hand-calculated expected results."""

import hashlib
import math
import statistics
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pytest import approx

from desklens.plans import desk_close
from desklens.queries import clients, curves, features, quoting, swaps, tape, thresholds
from desklens.sources.tables import table_path
from desklens.sources.trade_files import HEADER_NAMES
from tests.support import (
    Stop,
    make_arrow_table,
    make_dataframe,
    records,
    report_lines,
    make_trade,
)

# Spreads whose scores are 0.119, 0.269 and 0.881.
TIGHT, USUAL, WIDE = 0.01, 0.02, 0.05

# (client, spread, profit) per trade, keyed by day of January. The first three dates are the train
# split; the following Monday is the validation split and Tuesday is the test split.
FIVE_DAY_TRADES = {
    5: [("A", TIGHT, 10), ("A", WIDE, -20)],
    6: [("A", TIGHT, 5), ("B", USUAL, -10)],
    7: [("B", USUAL, 30)],
    12: [("A", TIGHT, 20), ("A", WIDE, -10), ("B", USUAL, -30)],
    13: [
        ("A", TIGHT, 10),
        ("A", WIDE, -40),
        ("B", TIGHT, 7),
        ("C", TIGHT, 2),
        (None, WIDE, 1),
    ],
}

# A six-month swap at 6% on a notional of 100, with cash at 5% and swaps at 4%.
CASH_PV = 100 - 103 / 1.025
SWAP_PV = 100 - 103 / 1.02
CASH_RISK = 0.515 / 1.025**2
SWAP_RISK = 0.515 / 1.02**2


def _write_input_tables(data_dir: Path, **tables: list) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), table_path(data_dir, name))
    return str(data_dir)


def _make_trade_on_day(
    day: int, trade_id: int, later_mid: float = 100.0, **fields
) -> dict:
    return make_trade(trade_id, later_mid, trade_date=f"{day:02}-01-2026", **fields)


def _trade_ids_with_draw_in_range(low: float, high: float):
    """Yield trade IDs with a fill draw in (low, high) in scenario 2 and no fill in the others."""
    for trade_id in count():
        keys = (f"fill{scenario}:{trade_id}".encode() for scenario in range(3))
        *other_draws, draw = (
            int(hashlib.md5(key).hexdigest()[:8], 16) / 2**32 for key in keys
        )
        if low < draw < high and min(other_draws) > 0.5:
            yield trade_id


def _collect_approx_rows(df, *columns: str) -> list:
    return [
        approx(tuple(row)) for row in sorted(df.selectExpr(*columns or "*").collect())
    ]


@pytest.fixture(scope="module")
def five_days(tmp_path_factory) -> str:
    trade_ids = count()
    trades = [
        _make_trade_on_day(
            day, next(trade_ids), 100 + profit / 10, client=client, spread=spread
        )
        for day, rows in FIVE_DAY_TRADES.items()
        for client, spread, profit in rows
    ]
    return _write_input_tables(tmp_path_factory.mktemp("five-days"), trades=trades)


@pytest.fixture(scope="module")
def desk(tmp_path_factory) -> str:
    tenors = {0: ["6M", "1Y"], 1: ["180D", "12M"]}
    quotes = [
        (id_, *pillar, 5.0, 4.0) for id_ in tenors for pillar in enumerate(tenors[id_])
    ]
    humped_curve = {"6M": 1.0, "1Y": 2.0, "5Y": 6.0, "10Y": 3.0}
    quotes += [
        (2, n, tenor, 5.0, rate) for n, (tenor, rate) in enumerate(humped_curve.items())
    ]
    positions = [(1, 0, "b", 100.0), (2, 1, "b", -40.0), (3, 9, None, 1.0)]
    return _write_input_tables(
        tmp_path_factory.mktemp("desk"),
        curve_quotes=quotes,
        swaps=[(*swap, 6.0, "6M", "6m", "6m") for swap in positions],
        quote_ticks=[(1, 0, 0, datetime(2026, 1, 6), None, 4.5)],
    )


def test_calendar_and_price_features(spark, tmp_path):
    sell_fields = {
        "side": -1,
        "volume": 4.0,
        "trade_price": 49.0,
        "m0": 50.0,
        "spread": 0.25,
    }
    edge_case_trade = make_trade(2, trade_date="2026-01-05", spread=0.0, volume=-1.0)
    data_dir = _write_input_tables(
        tmp_path,
        trades=[
            _make_trade_on_day(11, 1, trade_time="13:02:03", **sell_fields),
            edge_case_trade,
        ],
    )
    calendar_df = features.calendar_features(spark, data_dir)
    assert _collect_approx_rows(calendar_df) == [
        (1, 13, 2, 3, 6, 46_923),
        (2, 9, 0, 0, 0, 32_400),
    ]
    assert _collect_approx_rows(features.price_volume_features(spark, data_dir)) == [
        (1, -1, 1, 0.005, -4, 4, 1, 4, -4, math.log(5), -math.log(5)),
        (2, 0, 0, 0, None, None, 0, None, -1, None, None),
    ]


def test_client_class_drift(spark, five_days):
    drift_df = clients.client_class_drift(spark, five_days)
    assert _collect_approx_rows(
        drift_df, "client", "day(week_start)", *drift_df.columns[2:]
    ) == [
        ("A", 5, 3, -5 / 3, "costly", None, False),
        ("A", 12, 4, -5, "costly", "costly", False),
        ("B", 5, 2, 10, "profitable", None, False),
        ("B", 12, 2, -11.5, "costly", "profitable", True),
        ("C", 12, 1, 2, "profitable", None, False),
    ]


def test_breakeven_spread_holdout(spark, five_days):
    holdout_df = clients.breakeven_spread_holdout(spark, five_days)
    assert _collect_approx_rows(holdout_df) == [
        ("A", 1 / 6, 2, -15, -15 + 10 / 6),
        ("B", 0, 1, 7, 7),
    ]


def test_prior_day_adverse_rates(spark, five_days):
    rates_df = features.prior_day_adverse_rates(spark, five_days).where("tau = 15")
    assert _collect_approx_rows(
        rates_df, "client", "day(trade_day)", "prior_trades", "rate"
    ) == [
        *[
            ("A", 5, 0, None),
            ("A", 6, 2, 1 / 2),
            ("A", 12, 3, 1 / 3),
            ("A", 13, 5, 2 / 5),
        ],
        *[("B", 6, 0, 1 / 2), ("B", 7, 1, 1), ("B", 12, 2, 1 / 2), ("B", 13, 3, 2 / 3)],
        ("C", 13, 0, 4 / 8),
    ]


def test_threshold_summary(spark, five_days):
    rows = records(
        thresholds.threshold_summary(spark, five_days), "scope", "client", "tau"
    )
    assert rows["tau", None, 5][3:] == approx((2, 0.06, 10))
    assert rows["client", "A", None][3:] == approx((6, 0.12, 60))
    assert rows["client", "B", None][3:] == (6, 0, 0)
    assert rows["all", None, None][3:] == approx((12, 0.06, 60))


def test_externalization_uplift(spark, five_days):
    assert _collect_approx_rows(
        thresholds.externalization_uplift(spark, five_days).where("tau = 30")
    ) == [
        (30, "drop_costly", 1, -27, -7),
        (30, "keep_all", 0, -20, 0),
        (30, "per_client", 3, 12, 32),
        (30, "shared", 2, 19, 39),
    ]


def test_walk_forward_thresholds(spark, five_days):
    daily_df = thresholds.walk_forward_thresholds(spark, five_days).where("tau = 10")
    assert _collect_approx_rows(
        daily_df, "client", "day(trade_day)", "theta", "day_pnl"
    ) == [
        *[("A", 6, 0.12, 5), ("A", 12, 0.12, 20), ("A", 13, 0.12, 10)],
        *[("B", 7, 0, 0), ("B", 12, 0.27, -30), ("B", 13, 0, 0)],
    ]


def test_daily_sigma_and_fill_probability(spark, tmp_path):
    mids = {"X": [100, 110, 99, None, 100], "flat": [100, 100], "lone": [100]}
    instrument_mids = [
        (instrument, mid) for instrument in mids for mid in mids[instrument]
    ]
    trades = [
        make_trade(n, instrument=instrument, m0=mid, spread=WIDE)
        for n, (instrument, mid) in enumerate(instrument_mids)
    ]
    data_dir = _write_input_tables(
        tmp_path, trades=trades, fill_scenarios=[(0, 0.5, 2.0, 0.0), (1, 3.0, 2.0, 0.0)]
    )
    sigmas_df = quoting.daily_sigma(spark, data_dir).drop("trade_day")
    assert _collect_approx_rows(sigmas_df) == [
        ("X", 5, 2, 0.1),
        ("flat", 2, 1, 0),
        ("lone", 1, 0, 1e-6),
    ]

    probabilities = records(
        quoting.fill_probability(spark, data_dir), "trade_id", "scenario_id"
    )
    width = 0.5 + 1 / (1 + math.exp(-2))
    assert probabilities[0, 0][2:] == approx((width * 1e-6, 0.5 * math.exp(-2 * width)))
    assert probabilities[2, 0][2:] == approx((0.005, 0.5 * math.exp(-0.1)))
    assert probabilities[2, 1].p_fill == 1


def test_backtest_metrics(spark, tmp_path):
    # At the volatility floor, a quote is 1e-4 from the mid and fills with probability 0.9 / e.
    filled_ids = _trade_ids_with_draw_in_range(0, 0.33)
    unfilled_ids = _trade_ids_with_draw_in_range(0.34, 1)
    trades = [
        _make_trade_on_day(5, next(filled_ids), 101, volume=100.0),
        _make_trade_on_day(5, next(unfilled_ids), 101, side=-1, trade_time="10:00:00"),
        _make_trade_on_day(
            5, next(filled_ids), 101, volume=50.0, side=-1, instrument="Y"
        ),
        _make_trade_on_day(6, next(filled_ids), 99.6, volume=200.0),
        *(_make_trade_on_day(day, next(unfilled_ids)) for day in (7, 8, 9)),
    ]
    metrics_df = quoting.backtest_metrics(
        spark, _write_input_tables(tmp_path, trades=trades)
    )
    row = records(metrics_df, "split", "strategy", "scenario_id")[
        "train", "vol_alpha", 2
    ]
    total_pnl = -29.965
    pnl_stddev = statistics.pstdev([100.01 - 49.995, -79.98, 0])
    penalty = 1e-6 * (50**2 + 200**2) * 1e-6
    assert row[3:9] == approx(
        (
            total_pnl,
            penalty,
            total_pnl,
            total_pnl / 3,
            pnl_stddev,
            total_pnl / pnl_stddev,
        )
    )
    assert row[9:] == approx((79.98, 3 / 5, 450 / 5, 350 / 4, 1e-6, 1e-6))
    assert row.total_gross_pnl - row.total_net_pnl == approx(penalty, rel=1e-3)


def test_parameter_search_selects_smallest_skew_that_avoids_adverse_fill(
    spark, tmp_path
):
    # When long 100 at the close with no dead zone, the bid's fill probability is 0.266 at a skew
    # of 0.3 and 0.213 at 0.6. A dead zone increases that probability.
    unfilled_ids = _trade_ids_with_draw_in_range(0.9, 1)
    trades = [
        *(_make_trade_on_day(day, next(unfilled_ids)) for day in (5, 6, 7, 9)),
        _make_trade_on_day(
            8, next(_trade_ids_with_draw_in_range(0, 0.1)), 101, volume=100.0
        ),
        _make_trade_on_day(
            8,
            next(_trade_ids_with_draw_in_range(0.22, 0.26)),
            97,
            volume=100.0,
            trade_time="16:00:00",
        ),
    ]
    result_df = quoting.quote_parameter_search(
        spark, _write_input_tables(tmp_path, trades=trades)
    )
    for (skew, dead_zone), row in records(result_df, "skew", "dead_zone").items():
        edge = 0.01 * (1 + 3 * skew * math.tanh(max(100 - dead_zone, 0) / 400))
        profit = 100.01 if skew > 0.3 and dead_zone == 0 else 100.01 - 300 + edge
        assert row[2:] == approx((profit / 3, 0, (skew, dead_zone) == (0.6, 0)))


def test_trade_file_audit(spark, tmp_path):
    header = ",".join(HEADER_NAMES)
    line = "05-01-2026,09:00:00,A,1" + ",1" * 10
    body = "\n".join([header, line, "", line, "short"])
    files = [
        ("X", body),
        ("Y", body),
        ("X", body),
        ("X", "\ufeff"),
        ("X", header[5:-4]),
    ]
    rows = [
        {"file_id": n, "instrument": instrument, "body": text}
        for n, (instrument, text) in enumerate(files)
    ]
    assert sorted(
        tape.trade_file_audit(
            spark, _write_input_tables(tmp_path, trade_files=rows)
        ).collect()
    ) == [
        (0, "ok", None, 2, 1, 0),
        (1, "ok", None, 2, 1, 1),
        (2, "ok", None, 2, 1, 0),
        (3, "empty", None, 0, 0, 3),
        (4, "missing_columns", "Date,M30", 0, 0, 4),
    ]


def test_book_risk_ladder(spark, desk):
    assert _collect_approx_rows(
        swaps.book_risk_ladder(spark, desk).where("variant LIKE '%linear'")
    ) == [
        ("b", "cash_linear", 180, 2, 0.6 * CASH_RISK, 1.4 * CASH_RISK),
        ("b", "cash_linear", 360, 2, 0, 0),
        ("b", "swap_linear", 180, 2, 0.6 * SWAP_RISK, 1.4 * SWAP_RISK),
        ("b", "swap_linear", 360, 2, 0, 0),
    ]


def test_book_pnl_explain(spark, desk):
    closing_pv = 100 - 103 / 1.0225 - 0.4 * SWAP_PV
    pnl_explain_df = swaps.book_pnl_explain(spark, desk)
    assert _collect_approx_rows(pnl_explain_df) == [
        ("b", 2, 0.6 * SWAP_PV, closing_pv, 0.5 * SWAP_RISK)
    ]


def test_valuation_method_gaps(spark, desk):
    assert _collect_approx_rows(swaps.valuation_method_gaps(spark, desk)) == [
        (1, "b", 1, SWAP_PV, CASH_PV, CASH_PV - SWAP_PV),
        (2, "b", 2, -0.4 * CASH_PV, -0.4 * SWAP_PV, 0.4 * (CASH_PV - SWAP_PV)),
    ]


def test_book_hedge_notionals(spark, desk):
    assert _collect_approx_rows(swaps.book_hedge_notionals(spark, desk)) == [
        ("b", 0, 0, 180, SWAP_RISK, -103 / 1.02),
        ("b", 0, 1, 360, 0, 0),
        ("b", 1, 0, 180, -0.4 * SWAP_RISK, 0.4 * 103 / 1.02),
        ("b", 1, 1, 360, 0, 0),
    ]


def test_repricing_fails_only_where_later_pillar_affects_interpolation(spark, desk):
    rows = curves.curve_repricing_check(spark, desk).collect()
    assert len(rows) == 16 and [row[:3] for row in rows if row.off_quote] == [
        (2, "avgquad", 2)
    ]
    assert all(
        row.off_quote or row.implied_rate_pct == approx(row.quoted_rate_pct)
        for row in rows
    )


def test_desk_close_resumes_accounts_for_all_swaps_and_applies_new_ticks(
    spark, desk, folder
):
    def run_close(ticks) -> dict:
        quotes_path = table_path(desk, "curve_quotes")
        swaps_path = table_path(desk, "swaps")
        return records(
            desk_close.close_desk(spark, quotes_path, ticks, swaps_path, folder),
            "book",
            "variant",
        )

    totals = run_close(table_path(desk, "quote_ticks"))
    closing_pv_and_risk = (
        100 - 103 / 1.0225 - 0.4 * SWAP_PV,
        0.515 / 1.0225**2 - 0.4 * SWAP_RISK,
    )
    assert totals["b", "swap_avgquad"][2:] == approx((2, 0, 0, 2, *closing_pv_and_risk))
    assert totals[None, "cash_linear"][2:] == (1, 1, 0, 0, 0, 0)

    invalid_ticks = [(id_, id_, 1, datetime(2026, 1, 6), None, -1.0) for id_ in (0, 77)]
    ticks_df = make_dataframe(spark, "quote_ticks", invalid_ticks)
    with patch.object(desk_close, "_price_swaps", side_effect=Stop), pytest.raises(
        Stop
    ):
        run_close(ticks_df)
    with pytest.raises(FileNotFoundError):
        desk_close.read_close(spark, folder)
    with patch.object(desk_close, "_build_curves", side_effect=Stop):
        totals = run_close(ticks_df)
    assert totals["b", "swap_linear"][2:] == approx(
        (2, 0, 1, 1, -0.4 * SWAP_PV, -0.4 * SWAP_RISK)
    )
    assert desk_close.read_close(spark, folder, "unmatched_ticks").first().tick_id == 77
    assert desk_close.read_close(spark, folder, "failed_curves").count() == 2
    assert desk_close.read_close(spark, folder, "curves").count() == 4 * 8 - 2 * 2
    assert len(report_lines(folder, "book_totals")) == 1 + 8
