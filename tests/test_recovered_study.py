"""Tests for studies on a tape that includes trades recovered by lenient timestamp parsing."""

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pytest import approx

from desklens.operators.flow.splits import assign_trade_splits
from desklens.operators.flow.tape import get_timestamped_trades
from desklens.operators.models.examples import TreeSettings
from desklens.operators.quoting.inputs import build_quote_inputs
from desklens.plans import recovered_study
from desklens.plans.backtesting import backtest_strategies
from desklens.plans.loading import load_tape
from desklens.sources.tables import read_table
from desklens.sources.tape import compute_tape_fingerprint, open_tape
from tests.support import Stop, make_dataframe, records, report_lines, make_trade

SMALL_ENSEMBLE_SETTINGS = TreeSettings(
    max_rounds=2, forest_trees=2, boosted_leaf_rows=20, forest_leaf_rows=60
)


def test_recovered_trades_are_ordered_by_exact_timestamp(spark, folder):
    times = ["9:00:00.75", "09:00:00", "9:0:0.25", "9h01", "noon"]
    raw = make_dataframe(
        spark,
        "trades",
        [make_trade(n, trade_time=time) for n, time in enumerate(times)],
    )
    stored = records(load_tape(spark, raw, folder, recover=True), "trade_id")
    assert [stored[n].seq for n in range(5)] == [3, 1, 2, 4, None]
    assert (stored[0].ts, stored[4].status) == (
        datetime(2026, 1, 5, 9, 0, 0, 750_000),
        "bad_time",
    )

    tape = open_tape(spark, f"{folder}/tape")
    inputs = build_quote_inputs(get_timestamped_trades(tape)).rows.select(
        "trade_id", "place", "eta"
    )
    assert sorted(inputs.collect()) == [(0, 3, 0), (1, 1, 0), (2, 2, 0), (3, 4, 1)]
    assert compute_tape_fingerprint(tape) != compute_tape_fingerprint(
        raw.where("trade_id < 4")
    )


def test_date_format_does_not_affect_results_and_failed_rerun_preserves_output(
    spark, awkward_tables, folder
):
    raw = read_table(spark, awkward_tables, "trades")
    timestamped = get_timestamped_trades(raw)
    should_reformat = F.expr("trade_id % 3 = 0 OR trade_day = '2026-03-18'")
    mixed_format_date = F.when(
        should_reformat, F.date_format("trade_day", "d/M/yyyy")
    ).otherwise(raw.trade_date)
    reformatted = timestamped.withColumn("trade_date", mixed_format_date).select(
        *raw.columns
    )
    tape = reformatted.union(
        make_dataframe(spark, "trades", [make_trade(5000, trade_date="some day")])
    )
    summary = recovered_study.study_recovered_tape(
        spark, tape, folder, SMALL_ENSEMBLE_SETTINGS
    )

    rows = records(summary, "split", "strategy")
    count_exprs = (
        F.count_distinct("trade_day"),
        F.count("*"),
        F.count_if(should_reformat),
    )
    for split, *counts in (
        assign_trade_splits(raw).groupBy("split").agg(*count_exprs).collect()
    ):
        assert list(rows[split, "fixed"][2:5]) == counts
    for expected in backtest_strategies(spark, raw, f"{folder}-strict").collect():
        for name in summary.columns[-4:]:
            assert rows["test", expected.strategy][name] == approx(expected[name])
    assert rows["train", "fixed"].log_loss < rows["train", "fixed"].baseline_log_loss
    summaries = (
        report_lines(output_dir, "strategy_summary")
        for output_dir in (folder, f"{folder}-strict")
    )
    assert next(summaries)[0] == next(summaries)[0]
    assert len(report_lines(folder, "threshold_curve")) == 1 + 606
    untimed = spark.read.parquet(f"{folder}/untimed_trades").select(
        "trade_id", "reason"
    )
    assert (
        untimed.collect() == [(5000, "bad_date")]
        and not Path(folder, "models").exists()
    )

    published_files = sorted(Path(folder).rglob("part-*"))
    with patch.object(
        recovered_study, "labelled_features", side_effect=Stop
    ), pytest.raises(Stop):
        recovered_study.study_recovered_tape(
            spark, tape.limit(9), folder, SMALL_ENSEMBLE_SETTINGS
        )
    assert sorted(Path(folder).rglob("part-*")) == published_files
