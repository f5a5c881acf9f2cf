"""Consolidate the recorded tape, back-office changes and trade files into a deduplicated tape."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.operators.flow.tape import get_timestamped_trades, untimed_trades
from desklens.plans.client_reports import publish_client_reports
from desklens.plans.tape_changes import merge_tape_changes, unknown_changes
from desklens.sources.publication import publishing, read_published
from desklens.sources.tables import (
    TRADE_FIELDS,
    Source,
    open_table,
    write_table,
    write_tables,
)
from desklens.sources.tape import open_tape
from desklens.sources.trade_files import TradeFiles

# Deduplication key. Uses the parsed timestamp so that duplicates match across date formats.
_CONTENT_COLUMNS = [
    "ts" if name == "trade_date" else name
    for name in TRADE_FIELDS
    if name != "trade_time"
]


def consolidate_tape(
    spark: SparkSession, tape: Source, changes: Source, files: Source, output_dir: str
) -> DataFrame:
    """Publish and return ``combined_tape``, deduplicated and partitioned by date.

    Each row identifies the first trade in its duplicate group (tape before files, then lowest id
    and line number) and holds the group size in ``copies``. Both client reports are built from this
    table. Invalid records go to ``untimed_trades``, ``unknown_changes``, ``rejected_files`` and
    ``rejected_lines``. A rerun overwrites all outputs in one commit.
    """
    changes = open_table(spark, changes, "trade_changes")
    merged = merge_tape_changes(open_tape(spark, tape), changes)
    trade_files = TradeFiles.open(spark, files).stored()

    def select_with_origin(df: DataFrame, origin_expr: str) -> DataFrame:
        return df.selectExpr(
            f"struct({origin_expr}) AS origin", *_CONTENT_COLUMNS, "trade_day"
        )

    deduplicated = (
        select_with_origin(
            get_timestamped_trades(merged),
            "false AS filed, trade_id AS source_id, 0 AS line_no",
        )
        .union(
            select_with_origin(
                trade_files.accepted_lines(),
                "true AS filed, file_id AS source_id, line_no",
            )
        )
        .groupBy(*_CONTENT_COLUMNS, "trade_day")
        .agg(F.min("origin").alias("first"), F.count("*").alias("copies"))
    )
    source_exprs = (
        "if(first.filed, 'file', 'tape') AS source",
        "first.source_id",
        "first.line_no",
    )
    combined = deduplicated.selectExpr(
        *source_exprs, *_CONTENT_COLUMNS, "copies", "trade_day"
    )
    with publishing(spark, output_dir) as staging_dir:
        publish_client_reports(
            write_table(combined, staging_dir, "combined_tape", "trade_day"),
            staging_dir,
        )
        write_tables(
            staging_dir,
            untimed_trades=untimed_trades(merged),
            unknown_changes=unknown_changes(changes).withColumn(
                "reason", F.lit("unknown_kind")
            ),
            rejected_files=trade_files.rejected_files(),
            rejected_lines=trade_files.rejected_lines(),
        )
    return read_published(spark, output_dir, "combined_tape", combined.schema)
