"""Reconcile daily client PnL as reported at the midnight cutoff with its final value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.operators.flow.restatements import (
    reconcile_pnl,
    restated_trades,
    build_trade_views,
)
from desklens.operators.flow.tape import untimed_trades
from desklens.plans.tape_changes import (
    filter_known_changes,
    merge_tape_changes,
    unknown_changes,
)
from desklens.sources.publication import publishing
from desklens.sources.reports import write_report
from desklens.sources.tables import Source, open_table, write_tables
from desklens.sources.tape import open_tape
from desklens.sources.workspace import materialize


def report_restatements(
    spark: SparkSession, tape: Source, changes: Source, output_dir: str
) -> DataFrame:
    """Publish and return ``pnl_restatement``, comparing each day's PnL at midnight to its final PnL.

    A date's first view includes trades received and changes made before the next day began, so
    the tape requires ``received_at``. The final view includes everything. Per date, client and
    horizon, ``final_pnl = first_pnl + added_pnl - removed_pnl + amended_pnl``. Missing PnL counts
    as 0, and null clients form their own group.

    ``restated_trades`` lists the trades that caused the differences. ``untimed_trades`` holds active
    trades with no valid timestamp after all changes, and ``unknown_changes`` holds changes of an
    unknown kind. A rerun overwrites all four atomically.
    """
    trades = open_table(spark, open_tape(spark, tape), "trades")
    changes = open_table(spark, changes, "trade_changes")
    views = build_trade_views(trades, filter_known_changes(changes))
    report = materialize(reconcile_pnl(views))
    with publishing(spark, output_dir) as staging_dir:
        write_tables(
            staging_dir,
            restated_trades=restated_trades(views),
            untimed_trades=untimed_trades(merge_tape_changes(trades, changes)),
            unknown_changes=unknown_changes(changes).withColumn(
                "reason", F.lit("unknown_kind")
            ),
        )
        write_report(
            report, staging_dir, "pnl_restatement", "trade_day", "client", "tau"
        )
    return report
