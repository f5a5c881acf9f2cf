"""Tests for P&L restatement, cash flow projection and feature drift, using hand-checkable cases."""

import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pytest import approx
from desklens.plans.book_pricing import project_cash_flows, value_swaps
from desklens.plans.restatement import report_restatements
from desklens.queries.features_sql import UNFILLED_FEATURES
from desklens.queries.models import feature_drift_report
from tests.support import (
    create_duckdb_views,
    make_dataframe,
    records,
    report_lines,
    make_trade,
)


def _ks_statistic(sample_a, sample_b) -> float | None:
    if not (len(sample_a) and len(sample_b)):
        return None
    sample_a, sample_b = np.sort(np.round(sample_a, 9)), np.sort(np.round(sample_b, 9))
    pooled = np.concatenate([sample_a, sample_b])
    cdfs = [
        np.searchsorted(sample, pooled, "right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()


def test_restatement_reconciles_final_pnl_with_midnight_snapshot(spark, folder):
    before_midnight = datetime(2026, 1, 5, 23, 59, 59)
    midnight = datetime(2026, 1, 6)
    tape = [make_trade(n, later_mid=100.0 + n) for n in range(1, 7)]
    tape += [
        make_trade(7, 107.0, received_at=midnight),
        make_trade(8, trade_time="noon"),
    ]
    change_events = [
        (before_midnight, "amend", make_trade(1, 101.5)),
        (midnight, "amend", make_trade(2, 102.25)),
        (midnight, "cancel", make_trade(3)),
        (midnight, "amend", make_trade(4, 104.0, client=None)),
        (before_midnight, "cancel", make_trade(5)),
        (midnight, "book", make_trade(5, 105.0)),
        (midnight, "void", make_trade(6)),
    ]
    changes = [
        dict(row, change_id=change_id, changed_at=changed_at, change_kind=kind)
        for change_id, (changed_at, kind, row) in enumerate(change_events)
    ]
    inputs = make_dataframe(spark, "trades", tape), make_dataframe(
        spark, "trade_changes", changes * 2
    )
    rows = records(
        report_restatements(spark, *inputs, folder).where("tau = 5"), "client"
    )
    assert rows["A"][3:] == (5, 15 + 20 + 30 + 40 + 60, 50 + 70, 30 + 40, 2.5, 5, 217.5)
    assert rows[None][3:] == (0, 0, 40, 0, 0, 1, 40)

    restated = spark.read.parquet(f"{folder}/restated_trades").where("tau = 5")
    actual = restated.select("trade_id", "restatement", "first_pnl", "final_pnl")
    assert sorted(actual.collect()) == [
        (2, "amended", 20, 22.5),
        (3, "removed", 30, None),
        (4, "added", None, 40),
        (4, "removed", 40, None),
        (5, "added", None, 50),
        (7, "added", None, 70),
    ]
    for name, reason in {
        "untimed_trades": "bad_time",
        "unknown_changes": "unknown_kind",
    }.items():
        assert spark.read.parquet(f"{folder}/{name}").select("reason").collect() == [
            (reason,)
        ]
    assert len(report_lines(folder, "pnl_restatement")) == 1 + 12
    with pytest.raises(ValueError, match="lacks required columns: received_at"):
        report_restatements(spark, inputs[0].drop("received_at"), inputs[1], folder)


def test_projected_cash_flows_match_curve_and_sum_to_swap_pv(spark, folder):
    tenors = ("3M", "6M", "9M", "1Y")
    quotes = make_dataframe(
        spark, "curve_quotes", [(1, n, t, 4.0, 4.0) for n, t in enumerate(tenors)]
    )
    swap_terms = [("9M", "6m", "3m"), ("350D", "4m", "6m"), ("1Y", "6m", "1m")]
    swaps = make_dataframe(
        spark,
        "swaps",
        [(n, 1, None, 100.0, 5.0, *terms) for n, terms in enumerate(swap_terms)],
    )
    monthly_cash_flows = project_cash_flows(spark, swaps, quotes, folder).where(
        "variant = 'cash_linear'"
    )

    rows = records(monthly_cash_flows, "month_no")
    counts = {month: row.swap_count for month, row in rows.items()}
    assert counts == {3: 1, 4: 1, 6: 2, 8: 1, 9: 1, 12: 1}
    assert rows[3][4:] == approx((0, 1, 1 / 1.01))
    assert rows[9][4:6] == approx((1.25, 100 * (1.03 / 1.02 - 1)))
    values = (
        value_swaps(spark, swaps, quotes, folder)
        .where("variant = 'cash_linear'")
        .collect()
    )
    assert len(values) == 3
    total_pv = sum(row.pv for row in values if row.swap_id < 2)
    assert sum(row.net_pv for row in rows.values()) == approx(total_pv)
    unprojected = spark.read.parquet(f"{folder}/unprojected_swaps").select(
        "swap_id", "reason"
    )
    assert unprojected.collect() == [(2, "float_out_of_range")] * 4
    assert len(report_lines(folder, "book_cash_flows")) == 1 + 4 * 6


def test_feature_drift_matches_exact_reference_distances(spark, tables):
    inputs = create_duckdb_views(tables).sql(UNFILLED_FEATURES).df()
    groups = dict(list(inputs.groupby(["split", "tau"])))
    rows = feature_drift_report(spark, tables).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 2 * 6 * 48
    for row in rows:
        train, held_out = (
            groups[split, row.tau][row.feature] for split in ("train", row.split)
        )
        assert row[3:7] == (
            train.count(),
            train.isna().sum(),
            held_out.count(),
            held_out.isna().sum(),
        )
        if row.feature == "client":
            shares = Counter(train.value_counts(normalize=True).to_dict())
            shares.subtract(held_out.value_counts(normalize=True).to_dict())
            assert row.distance == approx(sum(map(abs, shares.values())) / 2)
        else:
            exact_ks = _ks_statistic(
                *(sample.dropna().to_numpy(float) for sample in (train, held_out))
            )
            assert row.distance == approx(exact_ks, abs=0.0041), row
