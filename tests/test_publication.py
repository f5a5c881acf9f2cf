"""Tests that outputs are published atomically, regardless of when a job crashes."""

import json
from contextlib import contextmanager, suppress
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from desklens.plans import backtesting, book_pricing, curve_building
from desklens.plans.case_valuation import value_cases
from desklens.plans.loading import load_tape
from desklens.sources import filesystem
from desklens.sources.publication import publish_tables, publishing, read_published
from desklens.sources.reports import read_report, write_report
from desklens.sources.tables import read_table
from desklens.sources.tape import open_tape
from desklens.sources.versioned import AppendOnlyTable
from tests.support import Stop, make_dataframe, report_lines, make_trade


@contextmanager
def _before_each_rename(action):
    """Call ``action`` before each commit step. Every step, including the record write, is one rename."""
    original_move = filesystem.move
    step_counter = count()

    def move_with_hook(*args) -> None:
        action(next(step_counter))
        original_move(*args)

    with patch.object(filesystem, "move", move_with_hook):
        yield


def _crash_at_step(step: int):
    def maybe_crash(current_step: int) -> None:
        if current_step == step:
            raise Stop

    return _before_each_rename(maybe_crash)


def _make_trade_on_day(day: int, trade_id: int, **fields) -> dict:
    return make_trade(trade_id, trade_date=f"0{day}-01-2026", **fields)


def _read_stored_trades(spark, folder: str) -> list[tuple]:
    timestamped_trades = open_tape(spark, f"{folder}/tape").selectExpr(
        "trade_id", "string(day(trade_day))"
    )
    rejected_trades = read_published(spark, folder, "untimed_trades").select(
        "trade_id", "reason"
    )
    return sorted(map(tuple, timestamped_trades.union(rejected_trades).collect()))


def _commits(folder: Path | str) -> list[list[str]]:
    """Return each commit's outputs, asserting that together they match the folder's visible entries."""
    record_paths = sorted(Path(folder).glob("_publications/*/published.json"))
    commits = [
        json.loads(record_path.read_text())["entries"] for record_path in record_paths
    ]
    assert {path.name for path in Path(folder).glob("[!_]*")} == set().union(*commits)
    return commits


def test_failed_write_preserves_old_tables_and_interrupted_commit_exposes_new_tables(
    spark, folder
):
    def get_row_counts() -> list[int]:
        return [
            read_published(spark, folder, name).count()
            for name in ("priced", "unpriced")
        ]

    assert (
        publish_tables(folder, priced=spark.range(2), unpriced=spark.range(1)).count()
        == 2
    )
    failing_df = spark.range(5).selectExpr(
        "if(id < 4, id, raise_error('broken')) AS id"
    )
    with pytest.raises(PySparkException, match="broken"):
        publish_tables(folder, priced=spark.range(9), unpriced=failing_df)
    assert get_row_counts() == [2, 1]

    with _crash_at_step(3), pytest.raises(Stop):
        publish_tables(folder, priced=spark.range(3), unpriced=spark.range(0))
    assert get_row_counts() == [3, 0]


def test_retried_append_archives_previous_attempt(spark, folder):
    table = AppendOnlyTable(spark, folder, "id bigint")
    table.append(0, spark.range(3))
    table.append(0, spark.range(7, 8))
    assert table.read().collect() == [(7,)]
    (superseded_dir,) = Path(folder, "_superseded").iterdir()
    assert spark.read.parquet(str(superseded_dir)).count() == 3


@pytest.mark.parametrize(
    "job, inputs, outputs",
    [
        (curve_building.build_swap_curves, "curve_quotes", "failed_curves swap_curves"),
        (
            curve_building.refit_swap_curves,
            "curve_quotes",
            "refitted_curves unconverged_curves",
        ),
        (book_pricing.check_swaps, "swaps curve_quotes", "rejected_swaps swap_terms"),
        (book_pricing.value_swaps, "swaps curve_quotes", "unpriced_swaps valuations"),
        (book_pricing.shock_books, "swaps curve_quotes", "broken_curves shocked_books"),
        (value_cases, "rate_files", "failed_files report_lines reports"),
        (backtesting.backtest_strategies, "trades", "strategy_summary untimed_trades"),
    ],
)
def test_results_and_rejects_are_published_in_one_commit(
    spark, awkward_tables, folder, job, inputs, outputs
):
    input_tables = (read_table(spark, awkward_tables, name) for name in inputs.split())
    assert job(spark, *input_tables, folder).collect()
    assert _commits(folder) == [outputs.split()]


def test_failed_report_write_leaves_previous_report_readable(spark, folder):
    write_report(spark.range(2), folder, "totals", "id")
    failing_df = spark.range(5).selectExpr(
        "id", "if(id < 4, id, raise_error('broken')) AS total"
    )
    with pytest.raises(PySparkException, match="broken"):
        write_report(failing_df, folder, "totals", "id")
    assert report_lines(folder, "totals") == [["id"], ["0"], ["1"]]
    assert not list(Path(folder).rglob("draft"))

    with _crash_at_step(2), pytest.raises(Stop):
        write_report(spark.range(7, 8), folder, "totals", "id")
    assert read_report(spark, folder, "totals").collect() == [("7",)]


@pytest.mark.parametrize("step", range(6))
def test_next_run_completes_interrupted_commit(spark, folder, step):
    def publish(run_name: str, *partitions: str) -> None:
        with publishing(spark, folder, by_partition=["table"]) as staging_dir:
            for partition in partitions:
                Path(staging_dir, "table", partition).mkdir(parents=True)
                Path(staging_dir, "table", partition, run_name).touch()

    publish("first", "p=1", "p=2", "p=3")
    with _crash_at_step(step), pytest.raises(Stop):
        publish("second", "p=2", "p=3")
    publish("third", "p=3")
    run_names = [path.name for path in sorted(Path(folder, "table").glob("*/*"))]
    assert run_names == ["first", "second" if step else "first", "third"]


def test_readers_see_consistent_snapshot_at_every_reload_step(spark, folder):
    initial_trades = [
        _make_trade_on_day(5, 1),
        _make_trade_on_day(6, 2),
        _make_trade_on_day(6, 3, trade_time="noon"),
        _make_trade_on_day(7, 4),
    ]
    load_tape(spark, make_dataframe(spark, "trades", initial_trades), folder)
    old_snapshot = [(1, "5"), (2, "6"), (3, "bad_time"), (4, "7")]
    new_snapshot = [(1, "5"), (2, "bad_date"), (3, "6"), (4, "8")]

    snapshots = []

    def record_snapshot_and_maybe_crash(step: int) -> None:
        snapshots.append(_read_stored_trades(spark, folder))
        if step == 7:
            raise Stop

    updated_trades = [
        make_trade(2, trade_date="unknown"),
        _make_trade_on_day(6, 3),
        _make_trade_on_day(8, 4),
    ]
    with _before_each_rename(record_snapshot_and_maybe_crash), suppress(Stop):
        load_tape(spark, make_dataframe(spark, "trades", updated_trades), folder)
    assert snapshots == [old_snapshot, *[new_snapshot] * 7]

    load_tape(
        spark,
        make_dataframe(
            spark, "trades", [_make_trade_on_day(9, 5), make_trade(6, trade_date=None)]
        ),
        folder,
    )
    assert _read_stored_trades(spark, folder) == [
        *new_snapshot,
        (5, "9"),
        (6, "bad_date"),
    ]
    assert spark.read.parquet(f"{folder}/untimed_trades").count() == 2
