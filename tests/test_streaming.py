"""Each stream must match the batch result across micro-batches, late data and a restart."""

import pytest
from pyspark.errors import StreamingQueryException

from desklens.queries import streams_sql as sql
from desklens.sources.tables import read_table, stream_table, table_path
from desklens.streaming.decisions import Externalization
from desklens.streaming.file_ingest import TradeFileIngest
from desklens.streaming.live_quotes import LiveQuotes
from desklens.streaming.recalibration import CurveRecalibration
from desklens.streaming.trade_monitors import ClientAdversity, FlowWindows, ResendFilter
from tests.streaming_support import run_with_simulated_crash
from tests.support import assert_same_rows, create_duckdb_views, crash_before_commit

# Job class -> (streaming source table, static input tables, SQL for the expected final state).
JOBS = {
    TradeFileIngest: ("trade_files", [], sql.STREAM_TRADE_FILE_INGEST),
    ClientAdversity: ("trades", [], sql.STREAM_CLIENT_ADVERSITY),
    FlowWindows: ("trades", [], sql.STREAM_FLOW_WINDOWS),
    ResendFilter: ("trades", [], sql.STREAM_RESEND_FILTER),
    LiveQuotes: ("trades", [], sql.STREAM_LIVE_QUOTES),
    Externalization: ("trades", ["trades"], sql.STREAM_EXTERNALIZATION),
    CurveRecalibration: (
        "quote_ticks",
        ["curve_quotes"],
        sql.STREAM_CURVE_RECALIBRATION,
    ),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stream_restart_causes_no_data_loss_or_duplicates(
    spark, awkward_tables, tmp_path, folder, job
):
    source_table, static_tables, expected_sql = JOBS[job]
    static_dfs = [read_table(spark, awkward_tables, name) for name in static_tables]
    result_df = run_with_simulated_crash(
        spark,
        lambda: job(spark, folder, *static_dfs),
        awkward_tables,
        source_table,
        tmp_path / "inbox",
    )
    expected = create_duckdb_views(awkward_tables).sql(expected_sql).to_arrow_table()
    assert_same_rows(result_df.select(expected.column_names), expected)


def test_recalibration_recovers_from_crash_between_quote_and_curve_commits(
    spark, awkward_tables, folder
):
    job = CurveRecalibration(
        spark, folder, read_table(spark, awkward_tables, "curve_quotes")
    )
    ticks_df = stream_table(
        spark, table_path(awkward_tables, "quote_ticks"), "quote_ticks"
    )
    with crash_before_commit("curves"), pytest.raises(StreamingQueryException):
        job.run(ticks_df)
    expected = (
        create_duckdb_views(awkward_tables)
        .sql(sql.STREAM_CURVE_RECALIBRATION)
        .to_arrow_table()
    )
    assert_same_rows(job.run(ticks_df), expected)
