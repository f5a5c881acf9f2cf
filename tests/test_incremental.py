"""Stored tables must reach the same state regardless of update order, batching and retries."""

import re
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from desklens.plans.quote_ticks import QuoteStore, upsert_ticks
from desklens.plans.tape_changes import ClientTotals, TapeStore, refresh_totals
from desklens.queries import curves_sql, tape_sql
from desklens.sources.tables import read_table
from desklens.sources.versioned import AppendOnlyTable, KeyedTable
from desklens.streaming.live_quotes import LiveQuotes
from tests.support import (
    Stop,
    assert_same_rows,
    create_duckdb_views,
    make_dataframe,
    crash_before_commit,
    make_trade,
)

# Simulate out-of-order, overlapping batches, with the latest changes arriving first.
BATCH_FILTERS = ("second({0}) >= 12", "second({0}) < 5", "second({0}) BETWEEN 3 AND 14")


def test_keyed_table_upserts_deletes_and_compacts(spark, folder):
    schema = "key string, value int"
    table = KeyedTable(
        spark, folder, schema, ["key"], "0", "value IS NULL", compact_every=3
    )
    batches = [
        [("a", 1), (None, 1)],
        [("b", 2)],
        [("a", None), (None, 3)],
        [("b", 4)],
        [("a", 5)],
    ]
    assert table.read().collect() == []
    for version, rows in enumerate(batches):
        table.commit(version, make_dataframe(spark, schema, rows))
    table.commit(4, make_dataframe(spark, schema, [("repeated", 0)]))

    with pytest.raises(ValueError, match="lacks the version before 6"):
        table.commit(6, make_dataframe(spark, schema, []))
    assert dict(table.read().collect()) == {"a": 5, "b": 4, None: 3}
    assert dict(table.read(before=3).collect()) == {"b": 2, None: 3}
    scanned_dirs = {path.split("/")[-3] for path in table.read().inputFiles()}
    assert scanned_dirs == {"snapshot-000000000003", "changes-000000000004"}


def test_only_frequently_updated_partition_is_compacted(spark, folder):
    schema = "id bigint, version int"
    table = KeyedTable(spark, folder, schema, ["id"], "id div 10", compact_every=2)
    for version, id_range in enumerate([(0, 30), (12, 13), (12, 14), (25, 26)]):
        table.commit(
            version, spark.range(*id_range).selectExpr("id", f"{version} AS version")
        )
    assert [path.name for path in Path(folder).glob("snapshot-*/part=*")] == ["part=1"]
    assert dict(table.read().collect()) == dict.fromkeys(range(30), 0) | {
        12: 2,
        13: 2,
        25: 3,
    }


@contextmanager
def _track_first_version_scans():
    """Record which partitions of each keyed table's first version are scanned."""
    scanned_partitions = {}
    original_scan = KeyedTable._scan

    def record_scan(table, folders):
        df = original_scan(table, folders)
        for name, partition in re.findall(
            r"(\w+)/changes-0+/part=(\d+)", " ".join(df.inputFiles())
        ):
            scanned_partitions.setdefault(name, set()).add(int(partition))
        return df

    with patch.object(KeyedTable, "_scan", record_scan):
        yield scanned_partitions


def test_tick_upsert_scans_only_affected_partitions(spark, folder):
    store = QuoteStore(spark, folder)
    quoted_at = datetime(2026, 1, 6)
    store.seed(
        make_dataframe(
            spark, "curve_quotes", [(n * 1024, 0, "1Y", 1.0, 1.0) for n in range(4)]
        )
    )
    store.apply(make_dataframe(spark, "quote_ticks", [(1, 0, 0, quoted_at, 2.0, None)]))
    with _track_first_version_scans() as scanned_partitions:
        store.apply(
            make_dataframe(
                spark, "quote_ticks", [(5 << 20, 2048, 0, quoted_at, 3.0, None)]
            )
        )
    assert scanned_partitions == {"quotes": {2}}
    assert [row.cash_rate_pct for row in sorted(store.quotes().collect())] == [
        2,
        1,
        3,
        1,
    ]


def test_trade_change_scans_only_affected_partitions(spark, folder):
    tape = TapeStore(spark, folder)
    totals = ClientTotals(tape, folder)
    tape.seed(
        make_dataframe(
            spark, "trades", [make_trade(n << 20, client=str(n)) for n in range(6)]
        )
    )
    totals.refresh()
    with _track_first_version_scans() as scanned_partitions:
        tape.apply(
            make_dataframe(
                spark, "trade_changes", [(1, 3 << 20, datetime(2026, 1, 6), "cancel")]
            )
        )
        totals.refresh()
    assert (
        scanned_partitions["tape"] == {3}
        and len(scanned_partitions["client_totals"]) == 1
    )
    assert {row.client for row in totals.totals().collect()} == set("01245")


def test_live_trade_scans_only_its_date_partition(spark, folder):
    job = LiveQuotes(spark, folder)
    trades = [make_trade(n, trade_date=f"1970-01-0{n}") for n in (2, 3, 4)]
    job.write_batch(job.transform(make_dataframe(spark, "trades", trades)), 0)
    with _track_first_version_scans() as scanned_partitions:
        job.write_batch(
            job.transform(
                make_dataframe(spark, "trades", [{**trades[1], "trade_id": 9}])
            ),
            1,
        )
    assert scanned_partitions == {"quotes": {2}}
    assert [row.trades for row in sorted(job.result().collect())] == [1, 2, 1]


def test_retried_batch_overwrites_previous_attempt(spark, folder):
    table = AppendOnlyTable(spark, folder, "id bigint")
    assert table.read().collect() == []
    for batch_id, id_range in [(0, (0, 2)), (1, (2, 9)), (1, (2, 4))]:
        table.append(batch_id, spark.range(*id_range))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3]


def test_tape_and_totals_tolerate_reordering_duplicates_and_crash(
    spark, awkward_tables, folder
):
    trades = read_table(spark, awkward_tables, "trades")
    changes = read_table(spark, awkward_tables, "trade_changes")
    first_batch, second_batch, third_batch = (
        changes.where(condition.format("changed_at")) for condition in BATCH_FILTERS
    )
    refresh_totals(spark, trades, first_batch, folder)
    with crash_before_commit("client_totals"), pytest.raises(Stop):
        refresh_totals(spark, trades, second_batch, folder)
    refresh_totals(spark, trades, second_batch, folder)
    totals = refresh_totals(spark, trades, third_batch, folder)

    database = create_duckdb_views(awkward_tables)
    store = TapeStore(spark, folder)
    assert_same_rows(
        totals, database.sql(tape_sql.CLIENT_TOTALS_REFRESH).to_arrow_table()
    )
    assert_same_rows(
        store.trades(), database.sql(tape_sql.TRADE_CHANGE_MERGE).to_arrow_table()
    )
    unknown_changes = changes.where(
        "nvl(change_kind, '') NOT IN ('book', 'amend', 'cancel')"
    ).distinct()
    assert_same_rows(store.unknown.read(), unknown_changes)


def test_cancellations_preserve_precision_and_remove_clients_without_trades(
    spark, folder
):
    trades = [
        make_trade(1, 100.1),
        make_trade(2, 100.3, volume=1e15),
        make_trade(3, client="gone"),
    ]
    cancellations = [(id_, id_, datetime(2026, 1, 6), "cancel") for id_ in (2, 3)]
    totals = refresh_totals(
        spark,
        make_dataframe(spark, "trades", trades),
        make_dataframe(spark, "trade_changes", cancellations),
        folder,
    )
    rows = totals.where("tau = 5").select("client", "trades", "total_pnl").collect()
    assert rows == [("A", 1, pytest.approx(1.0, abs=1e-9))]


def test_quote_upserts_tolerate_reordering_duplicates_and_crash(
    spark, awkward_tables, folder
):
    quotes = read_table(spark, awkward_tables, "curve_quotes")
    ticks = read_table(spark, awkward_tables, "quote_ticks")
    first_batch, second_batch, third_batch = (
        ticks.where(condition.format("quoted_at")) for condition in BATCH_FILTERS
    )
    upsert_ticks(spark, quotes, first_batch, folder)
    with crash_before_commit("quotes"), pytest.raises(Stop):
        upsert_ticks(spark, quotes, second_batch, folder)
    upsert_ticks(spark, quotes, third_batch, folder)
    current_quotes = upsert_ticks(spark, quotes, second_batch, folder)

    expected = (
        create_duckdb_views(awkward_tables)
        .sql(curves_sql.QUOTE_TICK_UPSERT)
        .to_arrow_table()
    )
    assert_same_rows(current_quotes, expected)
    unmatched_tick_ids = (
        ticks.join(quotes, ["curve_id", "pillar"], "anti").select("tick_id").distinct()
    )
    assert_same_rows(
        QuoteStore(spark, folder).unknown_ticks().select("tick_id"), unmatched_tick_ids
    )
