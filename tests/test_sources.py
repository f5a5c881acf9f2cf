"""Tests for raw file sources, reports and related jobs. All file contents are synthetic."""

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from desklens import cli
from desklens.operators.flow.splits import assign_trade_splits
from desklens.operators.rates.bootstrap import VARIANTS
from desklens.plans.backtesting import backtest_strategies
from desklens.plans.case_valuation import value_cases
from desklens.plans.client_reports import report_adversity, report_client_pnl
from desklens.plans.consolidation import consolidate_tape
from desklens.plans.loading import (
    ingest_rate_files,
    ingest_trade_files,
    load_tape,
    recover_trades,
)
from desklens.session import session_settings
from desklens.sources.reports import read_report
from desklens.sources.tables import table_path
from desklens.sources.tape import compute_tape_fingerprint, open_tape
from desklens.sources.trade_files import HEADER_NAMES
from desklens.streaming.jobs import watch_drop_folder
from tests.support import (
    Stop,
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    report_lines,
    make_trade,
    write_files,
)

HEADER = ",".join(HEADER_NAMES)
CASE = "3\n3M,5,4\n1Y,5,4.1\n5Y,5.2,4.3\n200\n4.5,2Y,6m,3m\n"
EXPECTED_REJECTED_FILES = [
    ("X/empty.csv", "empty"),
    ("Y/mark.csv", "empty"),
    ("Z/.draft.csv", "hidden"),
]


def _make_csv_line(
    client: str = "A", day: str = "05-01-2026", volume: str = "10"
) -> str:
    return f"{day},09:00:00,{client},1,{volume},100,100,0.02,99,99,99,101,101,101"


def _read_output_rows(
    spark, output_dir: str, table_name: str, *columns: str
) -> list[tuple]:
    return sorted(
        map(
            tuple,
            spark.read.parquet(f"{output_dir}/{table_name}").select(*columns).collect(),
        )
    )


def test_csv_trade_ids_follow_file_order_across_partitions(spark, tmp_path):
    lines = [_make_csv_line(volume=str(number)) for number in range(1, 401)]
    files = {"X/1.csv": lines[:300], "Y/2.csv": lines[300:]}
    contents = {
        name: "\n".join([HEADER, *file_lines]) for name, file_lines in files.items()
    }
    path = write_files(tmp_path, contents)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        rows = (
            open_tape(spark, path).select("trade_id", "volume", "instrument").collect()
        )
    assert sorted(rows) == [(n, n, "X" if n <= 300 else "Y") for n in range(1, 401)]


def test_error_lists_missing_columns(spark, tmp_path, folder):
    header = HEADER.replace("Spread", "spread").replace(",M30", "")
    path = write_files(tmp_path / "in", {"tape.csv": header})
    with pytest.raises(ValueError, match="lacks required columns: Spread, M30"):
        report_adversity(spark, path, folder)
    with pytest.raises(ValueError, match="lacks required columns: side, m5"):
        report_client_pnl(
            spark, make_dataframe(spark, "trades", []).drop("side", "m5"), folder
        )


def test_client_report_sorts_rows_preserves_names_and_overwrites_previous_run(
    spark, folder
):
    names = ["b", " a", "", 'q"uote, comma', "two\nlines", "B "]
    report_client_pnl(
        spark,
        make_dataframe(spark, "trades", [make_trade(1, client="earlier run")]),
        folder,
    )
    trades = [make_trade(id_, client=name) for id_, name in enumerate([*names, None])]
    report_client_pnl(spark, make_dataframe(spark, "trades", trades), folder)

    header, *rows = report_lines(folder, "client_pnl")
    assert header == [
        "client",
        *(f"tau={tau}" for tau in range(5, 31, 5)),
        "agg_pnl",
        "delta_star",
    ]
    assert [row[0] for row in rows] == sorted(names)
    assert read_report(spark, folder, "client_pnl").count() == len(names)
    with pytest.raises(FileNotFoundError):
        read_report(spark, folder, "adversity_profile")


def test_cli_runs_job_on_single_csv_file(tmp_path, folder):
    body = "\r\n".join(["\ufeff" + HEADER, _make_csv_line('"A, B"')])
    path = write_files(tmp_path / "in", {"tape.csv": body})
    cli.main(["report-adversity", "--tape", f"{path}/tape.csv", "--output-dir", folder])
    assert report_lines(folder, "adversity_profile")[1:] == [
        ["A, B", *["100.0"] * 3, *["0.0"] * 3]
    ]


def test_every_job_has_help(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit):
            cli.main([job.__name__.replace("_", "-"), "--help"])
        assert "--output-dir" in capsys.readouterr().out


def test_trade_file_ingestion_is_idempotent_and_quarantines_rejects(
    spark, tmp_path, folder
):
    invalid_lines = [
        _make_csv_line('"open'),
        _make_csv_line() + ",extra",
        _make_csv_line(day="31-02-2026"),
        _make_csv_line(volume="ten"),
    ]
    reversed_column_lines = (
        ",".join(line.split(",")[::-1])
        for line in (HEADER, _make_csv_line("C", "2026-01-06"))
    )
    files = {
        "X/a b+c%.csv": "\r\n".join(
            [
                "\ufeff" + HEADER,
                _make_csv_line(),
                "",
                *invalid_lines,
                _make_csv_line("B"),
            ]
        ),
        "Y/shuffled.csv": "\n".join(reversed_column_lines),
        "Y/short.csv": "\n".join([HEADER.replace("time", "Time"), _make_csv_line()]),
    }
    path = write_files(tmp_path / "drop é", files)
    for _ in range(2):
        accepted_df = ingest_trade_files(spark, path, folder)

    rows = sorted(accepted_df.select("instrument", "line_no", "client").collect())
    assert rows == [("X", 2, "A"), ("X", 8, "B"), ("Y", 2, "C")]
    reasons = ["broken_quoting", "wrong_field_count", "bad_date", "bad_number"]
    rejected_lines = _read_output_rows(
        spark, folder, "rejected_lines", "line_no", "line", "reason"
    )
    assert rejected_lines == list(zip(range(4, 8), invalid_lines, reasons))
    rejected_files = _read_output_rows(
        spark, folder, "rejected_files", "file_name", "missing_columns"
    )
    assert rejected_files == [("Y/short.csv", "time")]
    assert Path(folder, "trades", "trade_day=2026-01-06").is_dir()
    assert report_adversity(spark, f"{folder}/trades", folder).count() == 3


def test_watch_drop_folder_deduplicates_files_by_content_and_instrument(
    spark, tmp_path, folder
):
    body = "\n".join(["\ufeff" + HEADER, _make_csv_line(), _make_csv_line()])
    watch_drop_folder(
        spark, write_files(tmp_path / "drop", {"X/first.csv": body}), folder
    )
    new_files = {
        "X/resent.csv": body,
        "X/more.csv": f"{body}\n{_make_csv_line()}",
        "Y/first.csv": body,
    }
    summary_df = watch_drop_folder(
        spark, write_files(tmp_path / "drop", new_files), folder
    )
    totals = sorted(summary_df.select("instrument", "files", "trades").collect())
    assert totals == [("X", 2, 5), ("Y", 1, 2)]


def _make_edge_case_files(body: str) -> dict[str, str]:
    """Return three valid files, the three in ``EXPECTED_REJECTED_FILES`` and two metadata files."""
    valid_files = {"X/good.csv": body, "X/_late.csv": f"{body}\n", "_Y/x.csv": body}
    rejected_files = {"X/empty.csv": "", "Y/mark.csv": "\ufeff", "Z/.draft.csv": body}
    return valid_files | rejected_files | {"_SUCCESS": "", "X/.gone.csv.crc": "crc"}


@pytest.mark.parametrize("job", [ingest_trade_files, watch_drop_folder])
def test_every_trade_file_is_loaded_or_rejected(spark, tmp_path, folder, job):
    job(
        spark,
        write_files(
            tmp_path / "drop", _make_edge_case_files(f"{HEADER}\n{_make_csv_line()}")
        ),
        folder,
    )
    assert _read_output_rows(spark, folder, "trades", "instrument") == [
        ("X",),
        ("X",),
        ("_Y",),
    ]
    assert (
        _read_output_rows(spark, folder, "rejected_files", "file_name", "reason")
        == EXPECTED_REJECTED_FILES
    )


def test_every_pricing_file_is_loaded_or_rejected(spark, tmp_path, folder):
    path = write_files(tmp_path / "drop", _make_edge_case_files(CASE))
    ingest_rate_files(spark, path, folder)
    value_cases(spark, path, folder)
    reported_files = (
        spark.read.text(f"{folder}/reports").select("file_name").distinct().collect()
    )
    expected_files = [("X/_late.csv",), ("X/good.csv",), ("_Y/x.csv",)]
    assert (
        _read_output_rows(spark, folder, "query_times", "file_name")
        == sorted(reported_files)
        == expected_files
    )
    for table_name in ("rejected_files", "failed_files"):
        assert (
            _read_output_rows(spark, folder, table_name, "file_name", "reason")
            == EXPECTED_REJECTED_FILES
        )


def test_file_format_is_detected_from_content(spark, tmp_path, folder):
    body = f"{HEADER}\n{_make_csv_line()}"
    text_dir = write_files(
        tmp_path / "text", {"misnamed.parquet": body, "_late.csv": body}
    )
    assert open_tape(spark, text_dir).count() == 2
    (tmp_path / "table").mkdir()
    row = {"file_id": 7, "instrument": "X", "file_name": "a", "body": body}
    pq.write_table(
        make_arrow_table("trade_files", [row]), tmp_path / "table" / "000000_0"
    )
    assert (
        ingest_trade_files(spark, str(tmp_path / "table"), folder).first().file_id == 7
    )


def test_reload_leaves_no_duplicates_when_date_partition_becomes_empty(spark, folder):
    def make_trade_on_day(day: int, trade_id: int, **fields) -> dict:
        return make_trade(trade_id, trade_date=f"0{day}-01-2026", **fields)

    initial_trades = [
        make_trade_on_day(5, 1),
        make_trade_on_day(6, 2),
        make_trade_on_day(6, 3, trade_time="noon"),
        make_trade_on_day(7, 4),
        make_trade_on_day(7, 5),
        make_trade_on_day(8, 6),
    ]
    load_tape(spark, make_dataframe(spark, "trades", initial_trades), folder)
    monday_files = set(Path(folder, "tape", "trade_day=2026-01-05").iterdir())
    updated_trades = [
        make_trade_on_day(6, 2, trade_time="noon"),
        make_trade(4, trade_date="unknown"),
        make_trade_on_day(9, 6),
    ]
    stored_df = load_tape(
        spark, make_dataframe(spark, "trades", updated_trades), folder
    )
    assert sorted(
        stored_df.selectExpr("trade_id", "status", "day(ts)", "seq").collect()
    ) == [
        (1, "ok", 5, 1),
        (2, "bad_time", None, None),
        (4, "bad_date", None, None),
        (5, "ok", 7, 1),
        (6, "ok", 9, 1),
    ]
    assert set(Path(folder, "tape", "trade_day=2026-01-05").iterdir()) == monday_files


def test_recover_trades_parses_nonstandard_dates_and_times(spark, folder):
    cases = {
        ("13/03/2025", "9:00:01"): datetime(2025, 3, 13, 9, 0, 1),
        (" 01-19-2026\t", "11h42"): datetime(2026, 1, 19, 11, 42),
        ("2026/01/07", "23:59:59.9999999"): datetime(2026, 1, 7, 23, 59, 59, 999_999),
        ("2026.31.1", " 0:5 "): datetime(2026, 1, 31, 0, 5),
        ("2.1.2026", "09:00:00.5"): datetime(2026, 1, 2, 9, 0, 0, 500_000),
    }
    for text in ("1/2-2026", "30.2.2026", "1.1.26", "1.1.0000", None):
        cases[text, "x"] = "bad_date"
    for text in ("24:00", "9h5:1", "9:05.5", "9:1:60", None):
        cases["1.1.2026", text] = "bad_time"
    trades = [
        make_trade(n, trade_date=day, trade_time=time)
        for n, (day, time) in enumerate(cases)
    ]
    result_df = recover_trades(
        spark, make_dataframe(spark, "trades", [*trades, make_trade(99)]), folder
    )
    assert [row.ts or row.status for row in sorted(result_df.collect())] == list(
        cases.values()
    )
    assert _read_output_rows(
        spark, folder, "recovered_trades", "trade_id", "trade_time"
    )[1] == (1, "11h42")
    assert len(_read_output_rows(spark, folder, "unrecovered_trades", "reason")) == 10


def test_consolidation_deduplicates_keeping_first_occurrence(spark, folder):
    def make_change(change_id: int, kind: str, row: dict) -> dict:
        return dict(
            row, change_id=change_id, changed_at=datetime(2026, 1, 6), change_kind=kind
        )

    tape = [
        make_trade(1),
        make_trade(2, trade_date="2026-01-05"),
        make_trade(3),
        make_trade(4),
    ]
    tape.append(make_trade(5, trade_time=""))
    changes = [
        make_change(1, "cancel", make_trade(1)),
        make_change(2, "amend", make_trade(4, client="B")),
        make_change(3, "void", make_trade(3)),
    ]
    duplicate_line = "05-01-2026,09:00:00,A,1,10,100,100,0.02" + ",100" * 6
    body = "\n".join(
        [HEADER, duplicate_line, _make_csv_line("C"), _make_csv_line("C"), "short"]
    )
    files = [{"file_id": 0, "instrument": "X", "file_name": "a", "body": body}]
    inputs = {"trades": tape, "trade_changes": changes, "trade_files": files}
    combined_df = consolidate_tape(
        spark, *(make_dataframe(spark, *item) for item in inputs.items()), folder
    )
    rows = sorted(
        combined_df.select(
            "client", "source", "source_id", "line_no", "copies"
        ).collect()
    )
    assert rows == [
        ("A", "tape", 2, 0, 3),
        ("B", "tape", 4, 0, 1),
        ("C", "file", 0, 3, 2),
    ]
    assert [row[:2] for row in report_lines(folder, "adversity_profile")[2:]] == [
        ["B", "0.0"],
        ["C", "100.0"],
    ]
    for table_name in ("untimed_trades", "unknown_changes", "rejected_lines"):
        assert len(_read_output_rows(spark, folder, table_name, "reason")) == 1

    def rerun_consolidation() -> None:
        tables = dict.fromkeys(inputs, []) | {"trades": [make_trade(9, client="Z")]}
        consolidate_tape(
            spark, *(make_dataframe(spark, *item) for item in tables.items()), folder
        )

    def read_and_verify_clients() -> list[str]:
        reported_clients = [row[0] for row in report_lines(folder, "client_pnl")[1:]]
        assert [
            client
            for (client,) in _read_output_rows(spark, folder, "combined_tape", "client")
        ] == reported_clients
        return reported_clients

    crash_on_write = patch(
        "desklens.plans.consolidation.write_tables", side_effect=Stop
    )
    with crash_on_write, pytest.raises(Stop):
        rerun_consolidation()
    assert read_and_verify_clients() == ["A", "B", "C"]
    rerun_consolidation()
    assert read_and_verify_clients() == ["Z"]


def test_reload_overwrites_only_affected_date_partition(spark, folder):
    tuesday = "06-01-2026"
    valid_trades = [make_trade(1), make_trade(2, trade_date=tuesday)]
    invalid_timestamp_trades = [
        make_trade(3, trade_date=tuesday, trade_time="noon"),
        make_trade(4, trade_date=None),
    ]
    load_tape(
        spark,
        make_dataframe(spark, "trades", valid_trades + invalid_timestamp_trades),
        folder,
    )
    reload_df = make_dataframe(
        spark, "trades", [make_trade(id_, trade_date=tuesday) for id_ in (3, 5)]
    )
    stored_df = load_tape(spark, reload_df, folder).select(
        "trade_id", "status", "ts", "seq"
    )
    assert sorted(stored_df.collect()) == [
        (1, "ok", datetime(2026, 1, 5, 9), 1),
        (3, "ok", datetime(2026, 1, 6, 9), 1),
        (4, "bad_date", None, None),
        (5, "ok", datetime(2026, 1, 6, 9), 2),
    ]


def test_stored_tape_matches_raw_backtest_and_prunes_partitions(
    spark, small_tables, folder
):
    raw_path = table_path(small_tables, "trades")
    stored_path = f"{folder}/tape"
    load_tape(spark, raw_path, folder)
    assert_same_rows(
        *(
            backtest_strategies(spark, path, folder, "VAL")
            for path in (stored_path, raw_path)
        )
    )
    assert [row[:2] for row in report_lines(folder, "strategy_summary")] == [
        ["strategy", "split"],
        *([name, "validation"] for name in ("fixed", "inventory_skew", "vol_alpha")),
    ]
    assert _read_output_rows(spark, folder, "untimed_trades", "reason")
    test_split_df = assign_trade_splits(open_tape(spark, stored_path), "test")
    assert "PartitionFilters: []" not in get_physical_plan(test_split_df)


def test_backtest_rejects_unknown_or_empty_split(spark, folder):
    single_day_df = make_dataframe(spark, "trades", [make_trade(1)])
    with pytest.raises(ValueError, match="unknown split"):
        backtest_strategies(spark, single_day_df, folder, "holdout")
    with pytest.raises(ValueError, match="no trades in split: train"):
        backtest_strategies(spark, single_day_df, folder, "train")


def test_fingerprint_depends_on_content_not_row_order_or_partitioning(spark):
    rows = [make_trade(1, m5=None), make_trade(2)]
    fingerprint = compute_tape_fingerprint(make_dataframe(spark, "trades", rows))
    assert (
        compute_tape_fingerprint(
            make_dataframe(spark, "trades", rows[::-1]).repartition(3)
        )
        == fingerprint
    )
    assert (
        compute_tape_fingerprint(
            make_dataframe(spark, "trades", [make_trade(1, m10=None), make_trade(2)])
        )
        != fingerprint
    )


def test_pricing_files_are_ingested_and_reported_independently(spark, tmp_path, folder):
    malformed_files = {
        "bad_count": CASE.replace("3\n", "three\n", 1),
        "missing_lines": CASE.replace("3\n", "4\n", 1),
        "bad_tenor": CASE.replace("1Y", "1.5Y"),
        "bad_rate": CASE.replace("4.1", ""),
        "not_increasing": CASE.replace("1Y", "90D"),
        "bad_query_time": CASE.replace("200", "soon"),
        "bad_swap": CASE.replace(",3m", ""),
        "empty": ",,\n",
    }
    unpriceable_files = {
        "bad_cash_df": CASE.replace("5.2", "-30"),
        "bootstrap_failed": CASE.replace("4.3", "-1"),
        "query_time_out_of_range": CASE.replace("200", "89"),
        "swap_out_of_range": CASE.replace("2Y", "6Y"),
    }
    valid_body = "\ufeff" + CASE.replace("\n", " ,\r\n,\r\n") + "a note"
    path = write_files(tmp_path / "cases", {"good one": valid_body, **malformed_files})

    assert ingest_rate_files(spark, path, folder).count() == 3
    assert _read_output_rows(spark, folder, "quotes", "pillar", "t_days") == [
        (0, 90),
        (1, 360),
        (2, 1800),
    ]
    assert _read_output_rows(
        spark, folder, "query_times", "file_name", "query_days"
    ) == [("good one", 200)]
    assert _read_output_rows(spark, folder, "swaps", "fixed_rate", "float_days") == [
        (0.045, 90)
    ]
    rejected_files = _read_output_rows(
        spark, folder, "rejected_files", "file_name", "reason"
    )
    assert rejected_files == [(name, name) for name in sorted(malformed_files)]

    write_files(tmp_path / "cases", unpriceable_files)
    lines = value_cases(spark, path, folder).orderBy("line_no").collect()
    failed_files = _read_output_rows(
        spark, folder, "failed_files", "file_name", "reason"
    )
    assert failed_files == [
        (name, name) for name in sorted({**malformed_files, **unpriceable_files})
    ]
    assert [line.item for line in lines] == [
        "df",
        "pv",
        "par_rate_pct",
        "risk",
        "risk",
        "risk",
    ]
    (report_path,) = Path(folder, "reports").glob("file_name=good one/part-*")
    expected = [
        ",".join(f"{line[variant]:.12g}" for variant in VARIANTS) for line in lines
    ]
    assert report_path.read_text().splitlines() == expected

    value_cases(
        spark,
        make_dataframe(
            spark, "rate_files", [(1, "a", valid_body), (2, "again", valid_body)]
        ),
        folder,
    )
    report_rows = _read_output_rows(spark, folder, "reports", "file_id", "body")
    assert report_rows == [(1, "\n".join(expected)), (2, "\n".join(expected))]
