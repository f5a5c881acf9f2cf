"""Queries for loading, correcting and slicing the trade tape."""

from pyspark.sql import DataFrame, SparkSession

from desklens.operators.flow import splits, tape
from desklens.operators.flow.clients import most_active_client
from desklens.plans.consolidation import consolidate_tape
from desklens.plans.loading import ingest_trade_files, load_tape, recover_trades
from desklens.plans.restatement import report_restatements
from desklens.plans.tape_changes import merge_changes, refresh_totals
from desklens.sources.tables import read_table
from desklens.sources.trade_files import audit_trade_files
from desklens.sources.workspace import new_scratch_path


def trade_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the raw trade files into typed rows."""
    files = read_table(spark, data_dir, "trade_files")
    return ingest_trade_files(
        spark, files, new_scratch_path(spark, "trade-ingest")
    ).drop("trade_day")


def trade_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw trade file's load status, missing columns and whether it is a duplicate."""
    return audit_trade_files(read_table(spark, data_dir, "trade_files"))


def trade_tape_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tape partitioned by date and return each trade's timestamp and sequence number."""
    loaded_trades = load_tape(
        spark, read_table(spark, data_dir, "trades"), new_scratch_path(spark, "tape")
    )
    return loaded_trades.select(
        "trade_id", "instrument", "status", "trade_day", "ts", "seq"
    )


def untimed_trade_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover timestamps with lenient parsing for trades that fail strict parsing."""
    trades = read_table(spark, data_dir, "trades")
    return recover_trades(spark, trades, new_scratch_path(spark, "recovery"))[
        "trade_id", "status", "ts"
    ]


def tape_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and deduplicate trades from the tape, its change log and the raw trade files."""
    inputs = *_read_trades_and_changes(spark, data_dir), read_table(
        spark, data_dir, "trade_files"
    )
    return consolidate_tape(spark, *inputs, new_scratch_path(spark, "combined")).drop(
        "trade_day"
    )


def trade_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all bookings, amendments and cancellations into the stored tape and return it."""
    return merge_changes(
        spark,
        *_read_trades_and_changes(spark, data_dir),
        new_scratch_path(spark, "merged")
    )


def client_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the original tape's client totals from the change log."""
    return refresh_totals(
        spark,
        *_read_trades_and_changes(spark, data_dir),
        new_scratch_path(spark, "totals")
    )


def pnl_restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's client PnL as of midnight with the final restated PnL."""
    scratch_path = new_scratch_path(spark, "restatement")
    return report_restatements(
        spark, *_read_trades_and_changes(spark, data_dir), scratch_path
    )


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's markout, PnL and adverse label at the six horizons."""
    return tape.compute_markouts(read_table(spark, data_dir, "trades"))


def date_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trading date to the train, validation or test split."""
    return splits.split_dates(
        tape.get_timestamped_trades(read_table(spark, data_dir, "trades"))
    )


def date_split_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split dates in lexicographic DD-MM-YYYY order, for comparison with earlier studies."""
    timestamped_trades = tape.get_timestamped_trades(
        read_table(spark, data_dir, "trades")
    )
    return splits.split_dates(timestamped_trades, splits.TEXT_ORDER)


def trade_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active client's validation trades with the mid price at horizon 20."""
    trades = read_table(spark, data_dir, "trades")
    return splits.get_trade_slice(
        trades, most_active_client(trades), tau=20, split="val"
    )


def _read_trades_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trades"), read_table(
        spark, data_dir, "trade_changes"
    )
