"""Queries that run each streaming job until its source table is fully consumed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from desklens.queries.models import tape_and_models_dir
from desklens.sources.tables import table_path
from desklens.sources.workspace import new_scratch_path
from desklens.streaming import jobs


def stream_trade_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingested trades per instrument and date, deduplicating files by content."""
    return _run_streaming_job(jobs.watch_trade_files, spark, data_dir, "trade_files")


def stream_client_adversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running adverse trade percentage and expected PnL per client and horizon."""
    return _run_streaming_job(jobs.watch_adversity, spark, data_dir, "trades")


def stream_flow_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flow, adverse trades and PnL per instrument in 15-minute tumbling windows."""
    return _run_streaming_job(jobs.watch_flow, spark, data_dir, "trades")


def stream_resend_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent trades, returning the copy count and first and last arrival times."""
    trades = _run_streaming_job(jobs.watch_resends, spark, data_dir, "trades")
    return trades.select("trade_id", "copies", "first_received_at", "last_received_at")


def stream_live_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest inventory, volatility and bid/ask offsets per instrument and date."""
    return _run_streaming_job(jobs.watch_quotes, spark, data_dir, "trades")


def stream_externalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the externalization decision and the threshold applied for each incoming trade."""
    return _run_streaming_job(
        jobs.watch_externalization, spark, data_dir, "trades", "trades"
    )


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming request with the saved classifiers."""
    _, models_dir = tape_and_models_dir(spark, data_dir)
    tables = ("score_requests", "trades")
    return _run_streaming_job(
        jobs.watch_requests, spark, data_dir, *tables, models_dir=models_dir
    )


def stream_curve_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published swap curves after all quote ticks have been processed."""
    return _run_streaming_job(
        jobs.watch_ticks, spark, data_dir, "quote_ticks", "curve_quotes"
    )


def _run_streaming_job(
    job: Callable, spark: SparkSession, data_dir: str, *tables: str, **options
) -> DataFrame:
    paths = (table_path(data_dir, table) for table in tables)
    return job(spark, *paths, new_scratch_path(spark, job.__name__), **options)
