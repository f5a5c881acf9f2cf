"""Exactly-once streaming ingestion of trade CSV files, deduplicated by content."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.functions.numbers import sum_or_zero
from desklens.operators.scale.concurrency import run_concurrently
from desklens.operators.scale.lookup import Lookup
from desklens.sources.filesystem import join_path
from desklens.sources.text_files import TextFolder
from desklens.sources.trade_files import (
    ACCEPTED_SCHEMA,
    REJECTED_FILES_SCHEMA,
    REJECTED_LINES_SCHEMA,
    TradeFiles,
    content_hash,
    compute_file_hashes,
)
from desklens.sources.versioned import AppendOnlyTable, KeyedTable, partition_by_hash
from desklens.sources.workspace import cached, materialize
from desklens.streaming.runner import StreamingJob


class TradeFileIngest(StreamingJob):
    """Appends valid lines to ``trades``, partitioned by date, and quarantines rejects with reasons.

    Files are deduplicated by a hash of instrument and body, regardless of name. Deduplication
    shuffles only hashes, never file bodies. Duplicates are recorded in ``resent_files``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)

        def make_table(name: str, schema: str, *partition_by: str) -> AppendOnlyTable:
            return AppendOnlyTable(spark, join_path(folder, name), schema, partition_by)

        seen_path = join_path(folder, "seen_files")
        schema = "content string, file_id bigint"
        self.seen = KeyedTable(
            spark, seen_path, schema, ["content"], partition_by_hash("content")
        )
        self.resent_files = make_table(
            "resent_files", "file_id bigint, file_name string"
        )
        self.trades = make_table("trades", ACCEPTED_SCHEMA, "trade_day")
        self.rejected_files = make_table("rejected_files", REJECTED_FILES_SCHEMA)
        self.rejected_lines = make_table("rejected_lines", REJECTED_LINES_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def read_files(new_file_ids: DataFrame) -> TradeFiles:
            return TradeFiles.from_table(batch_df.join(new_file_ids, "file_id", "semi"))

        self._load(
            batch_df.select("file_id", "file_name", content_hash().alias("content")),
            read_files,
            batch_id,
        )

    def _load(
        self,
        files: DataFrame,
        read_files: Callable[[DataFrame], TradeFiles],
        batch_id: int,
    ) -> None:
        """Record the batch's ``content`` hashes and load unseen files with ``read_files``."""
        unique_files = files.groupBy("content").agg(F.min("file_id").alias("file_id"))
        self.seen.commit(batch_id, self.seen.unseen(unique_files, before=batch_id))
        new_file_ids = self.seen.changes(batch_id).select("file_id")
        duplicates = files.drop("content").join(new_file_ids, "file_id", "anti")
        validated = read_files(new_file_ids)
        with cached(validated.lines):
            run_concurrently(
                files.sparkSession,
                lambda: self.trades.append(batch_id, validated.accepted_lines()),
                lambda: self.rejected_lines.append(
                    batch_id, validated.rejected_lines()
                ),
                lambda: self.rejected_files.append(
                    batch_id, validated.rejected_files()
                ),
                lambda: self.resent_files.append(batch_id, duplicates),
            )

    def result(self) -> DataFrame:
        """Summarize the ingested trades by instrument and date."""
        return (
            self.trades.read()
            .groupBy("instrument", "trade_day")
            .agg(
                F.count_distinct("file_id").alias("files"),
                F.count("*").alias("trades"),
                sum_or_zero("volume").alias("total_volume"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )


class DropFolderIngest(TradeFileIngest):
    """Ingests trade files from a stream of paths, reading each batch's file splits in parallel."""

    def __init__(self, files: TextFolder, folder: str) -> None:
        super().__init__(files.spark, folder)
        self.files = files

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = self.files.lines([path for (path,) in batch_df.collect()])

        def read_files(new_file_ids: DataFrame) -> TradeFiles:
            new_lines = Lookup.store(new_file_ids).attach(
                lines, ["file_id"], "line_no", "inner"
            )
            return TradeFiles.from_lines(new_lines)

        self._load(materialize(compute_file_hashes(lines)), read_files, batch_id)
