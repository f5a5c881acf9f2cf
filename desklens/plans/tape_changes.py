"""Merge back-office changes into a stored tape and incrementally update its client totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.functions.frames import by_horizon, unpivot_horizons, union_all
from desklens.functions.markouts import HORIZONS, is_adverse, pnl
from desklens.operators.flow.clients import clean_client_trades
from desklens.operators.scale.concurrency import run_concurrently
from desklens.sources.filesystem import join_path
from desklens.sources.tables import (
    SCHEMAS,
    TRADE_FIELDS,
    Source,
    columns_to_ddl,
    open_table,
)
from desklens.sources.tape import TAPE_COLUMNS, open_tape
from desklens.sources.versioned import (
    KeyedTable,
    partition_by_hash,
    partition_by_id_range,
)
from desklens.sources.workspace import materialize

CHANGE_KINDS = ("book", "amend", "cancel")

_LATEST_CHANGE_FIELDS = {
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
    "cancelled": "boolean",
}

# PnL is stored as an integer part plus a remainder. The integer parts sum exactly, so retracting
# a very large erroneous trade leaves no residual floating-point error.
_TOTALS_FIELDS = {
    **dict.fromkeys(("trades", "adverse_trades", "pnl_trades"), "bigint"),
    **dict.fromkeys(("pnl_whole", "pnl_rest"), "double"),
}


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each trade's latest change of a known kind, breaking ties by highest ``change_id``."""
    return (
        filter_known_changes(changes)
        .withColumn("cancelled", F.col("change_kind") == "cancel")
        .groupBy("trade_id")
        .agg(
            F.max_by(
                F.struct(*TRADE_FIELDS, *_LATEST_CHANGE_FIELDS), _change_order_key()
            ).alias("outcome")
        )
        .select("trade_id", "outcome.*")
    )


def merge_tape_changes(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the active trades after applying all changes."""
    latest_changes = materialize(get_latest_changes(changes))
    active_dfs = trades.join(latest_changes, "trade_id", "anti"), latest_changes.where(
        "NOT cancelled"
    )
    return union_all(df.select(*TAPE_COLUMNS) for df in active_dfs)


def filter_known_changes(changes: DataFrame) -> DataFrame:
    return changes.where(_is_known_change_kind())


def unknown_changes(changes: DataFrame) -> DataFrame:
    return changes.where(~_is_known_change_kind()).distinct()


class TapeStore:
    """A tape that applies bookings, amendments and cancellations idempotently and in any order.

    Each trade records its latest applied change, and cancelled trades are kept as tombstones.
    A late-arriving older change therefore cannot overwrite a trade or undo its cancellation.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        def make_table(name: str, columns: dict[str, str], key: str) -> KeyedTable:
            schema = columns_to_ddl(columns)
            return KeyedTable(
                spark,
                join_path(base_dir, name),
                schema,
                [key],
                partition_by_id_range(key),
            )

        self.table = make_table(
            "tape", {**TAPE_COLUMNS, **_LATEST_CHANGE_FIELDS}, "trade_id"
        )
        self.unknown = make_table(
            "unknown_changes", SCHEMAS["trade_changes"], "change_id"
        )

    def seed(self, trades: DataFrame) -> None:
        """Initialize the table with the original tape. No-op if already initialized."""
        change_defaults = (
            "null AS change_id",
            "null AS changed_at",
            "false AS cancelled",
        )
        self.table.commit(0, trades.selectExpr(*TAPE_COLUMNS, *change_defaults))

    def apply(self, changes: DataFrame) -> None:
        """Upsert a batch of changes, quarantining those of unknown kind in ``unknown_changes``.

        Reads only the ``trade_id`` range partitions affected by the changes.
        """
        existing = self.table.matching(changes.select("trade_id")).where(
            "change_id IS NOT NULL"
        )
        applied = existing.select("trade_id", _change_order_key().alias("applied"))
        is_newer = F.col("applied").isNull() | (_change_order_key() > F.col("applied"))
        updates = (
            get_latest_changes(changes)
            .join(applied, "trade_id", "left")
            .where(is_newer)
        )
        run_concurrently(
            self.table.spark,
            lambda: self.table.commit(self.table.next_version(), updates),
            lambda: self.unknown.commit(
                self.unknown.next_version(), unknown_changes(changes)
            ),
        )

    def trades(self) -> DataFrame:
        """Return the active trades, each with its latest applied ``change_id``, if any."""
        return (
            self.table.read().where("NOT cancelled").select(*TAPE_COLUMNS, "change_id")
        )


class ClientTotals:
    """Incremental adversity and PnL totals per client and horizon over a :class:`TapeStore`.

    Version n of the totals corresponds to version n of the tape, so an interrupted refresh resumes
    from the first unprocessed version.
    """

    def __init__(self, tape: TapeStore, base_dir: str) -> None:
        self.tape = tape
        self.table = KeyedTable(
            tape.table.spark,
            join_path(base_dir, "client_totals"),
            columns_to_ddl({"client": "string", "tau": "int", **_TOTALS_FIELDS}),
            keys=["client", "tau"],
            partition=partition_by_hash("client"),
            removed="trades = 0",
        )

    def refresh(self) -> None:
        """Process new tape versions, adding changed trades and retracting their previous values."""
        for version in range(self.table.next_version(), self.tape.table.next_version()):
            self.table.commit(version, self._touched_totals(version))

    def totals(self) -> DataFrame:
        total_pnl = "if(pnl_trades = 0, 0, pnl_whole + pnl_rest) AS total_pnl"
        return self.table.read().selectExpr(
            "client", "tau", "trades", "adverse_trades", "pnl_trades", total_pnl
        )

    def _touched_totals(self, version: int) -> DataFrame:
        changed = self.tape.table.changes(version)
        additions = changed.where("NOT cancelled").selectExpr(
            *TAPE_COLUMNS, "1 AS sign"
        )
        if version == 0:
            return _compute_signed_totals(additions)
        previous_trades = self.tape.table.matching(
            changed.select("trade_id"), before=version
        )
        retractions = previous_trades.where("NOT cancelled").selectExpr(
            *TAPE_COLUMNS, "-1 AS sign"
        )
        deltas = materialize(_compute_signed_totals(additions.unionByName(retractions)))
        previous_totals = self.table.matching(deltas.select("client"), before=version)
        sum_exprs = (F.sum(name).alias(name) for name in _TOTALS_FIELDS)
        return (
            previous_totals.unionByName(deltas).groupBy("client", "tau").agg(*sum_exprs)
        )


def merge_changes(
    spark: SparkSession, tape: Source, changes: Source, output_dir: str
) -> DataFrame:
    """Merge changes into the stored tape and return it, seeding from ``tape`` on the first run."""
    store = TapeStore(spark, output_dir)
    store.seed(open_tape(spark, tape))
    store.apply(open_table(spark, changes, "trade_changes"))
    return store.trades()


def refresh_totals(
    spark: SparkSession, tape: Source, changes: Source, output_dir: str
) -> DataFrame:
    """Merge changes into the stored tape, then refresh and return its client totals."""
    store = TapeStore(spark, output_dir)
    store.seed(open_tape(spark, tape))
    totals = ClientTotals(store, output_dir)
    totals.refresh()
    store.apply(open_table(spark, changes, "trade_changes"))
    totals.refresh()
    return totals.totals()


def _is_known_change_kind() -> Column:
    return F.coalesce(F.col("change_kind").isin(*CHANGE_KINDS), F.lit(False))


def _change_order_key() -> Column:
    return F.struct("changed_at", "change_id")


def _compute_signed_totals(trades: DataFrame) -> DataFrame:
    """Aggregate totals per client and horizon, weighting each trade by its ``sign``."""
    trade_metrics = clean_client_trades(trades).select(
        "client", "sign", *by_horizon("pnl", pnl), *by_horizon("adverse", is_adverse)
    )
    expr_templates = {
        "adverse_trades": "adverse_{0}",
        "pnl_trades": "int(pnl_{0} IS NOT NULL)",
        "pnl_whole": "rint(pnl_{0})",
        "pnl_rest": "(pnl_{0} - rint(pnl_{0}))",
    }
    sum_exprs = [
        F.expr(f"nvl(sum(sign * {template.format(tau)}), 0) AS {name}_{tau}")
        for name, template in expr_templates.items()
        for tau in HORIZONS
    ]
    client_totals = trade_metrics.groupBy("client").agg(
        F.sum("sign").alias("trades"), *sum_exprs
    )
    return unpivot_horizons(client_totals, ["client", "trades"], *expr_templates)
