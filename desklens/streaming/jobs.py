"""Entry points for the streaming jobs.

A streaming source is a streaming DataFrame or a folder that receives Parquet files. When ``every``
sets a trigger interval, such as ``"1 minute"``, a job runs until stopped. Otherwise it processes
the available data and returns its current result. Both modes resume from the output folder.
"""

from pyspark.sql import DataFrame, SparkSession

from desklens.plans.modelling import MODELS_SUBDIR, load_or_train
from desklens.sources.filesystem import join_path
from desklens.sources.tables import Source, open_table, stream_table
from desklens.sources.tape import open_tape
from desklens.sources.text_files import TextFolder
from desklens.streaming.decisions import Externalization, RequestScoring
from desklens.streaming.file_ingest import DropFolderIngest, TradeFileIngest
from desklens.streaming.live_quotes import LiveQuotes
from desklens.streaming.recalibration import CurveRecalibration
from desklens.streaming.trade_monitors import ClientAdversity, FlowWindows, ResendFilter

# Polling interval for staging the files in a drop folder that Spark would otherwise skip.
_STAGING_SECONDS = 30


def watch_trade_files(
    spark: SparkSession, files: Source, output_dir: str, every: str | None = None
) -> DataFrame:
    """Ingest a streaming table of trade files, deduplicating by file content."""
    return TradeFileIngest(spark, output_dir).run(
        stream_table(spark, files, "trade_files"), every
    )


def watch_drop_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Ingest new CSV files from a folder's instrument subfolders, deduplicating by content.

    The stream contains only paths, so files can be of any size.
    """
    files = TextFolder(spark, folder, join_path(output_dir, "staged_files"))
    files.stage(by_line=True)
    job = DropFolderIngest(files, output_dir)
    query = job.start(files.arrivals(files_per_batch), every)
    while not query.awaitTermination(_STAGING_SECONDS):
        files.stage(by_line=True)
    return job.result()


def watch_adversity(
    spark: SparkSession, trades: Source, output_dir: str, every: str | None = None
) -> DataFrame:
    """Track each client's adverse trade percentage and expected PnL."""
    return ClientAdversity(spark, output_dir).run(
        stream_table(spark, trades, "trades"), every
    )


def watch_flow(
    spark: SparkSession, trades: Source, output_dir: str, every: str | None = None
) -> DataFrame:
    """Track each instrument's flow and PnL in 15-minute windows."""
    return FlowWindows(spark, output_dir).run(
        stream_table(spark, trades, "trades"), every
    )


def watch_resends(
    spark: SparkSession, trades: Source, output_dir: str, every: str | None = None
) -> DataFrame:
    """Deduplicate resent trades into a table with one row per unique trade."""
    return ResendFilter(spark, output_dir).run(
        stream_table(spark, trades, "trades"), every
    )


def watch_quotes(
    spark: SparkSession, trades: Source, output_dir: str, every: str | None = None
) -> DataFrame:
    """Publish each instrument's next bid and ask whenever it trades."""
    return LiveQuotes(spark, output_dir).run(
        stream_table(spark, trades, "trades"), every
    )


def watch_externalization(
    spark: SparkSession,
    trades: Source,
    tape: Source,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Internalize or externalize each incoming trade using thresholds tuned on a stored tape."""
    job = Externalization(spark, output_dir, open_tape(spark, tape))
    return job.run(stream_table(spark, trades, "trades"), every)


def watch_requests(
    spark: SparkSession,
    requests: Source,
    tape: Source,
    output_dir: str,
    models_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming request once, training models on the tape if none are saved."""
    models = load_or_train(
        open_tape(spark, tape), models_dir or join_path(output_dir, MODELS_SUBDIR)
    )
    job = RequestScoring(spark, output_dir, models)
    return job.run(stream_table(spark, requests, "score_requests"), every)


def watch_ticks(
    spark: SparkSession,
    ticks: Source,
    quotes: Source,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Bootstrap swap curves from the opening quotes and recalibrate as ticks update them."""
    job = CurveRecalibration(
        spark, output_dir, open_table(spark, quotes, "curve_quotes")
    )
    return job.run(stream_table(spark, ticks, "quote_ticks"), every)
