"""Stateful streaming aggregations over incoming trades.

Late trades must always be counted, so there is no watermark and Spark keeps one state row per key.
Each batch is pre-aggregated map-side, and only updated keys are written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.functions.frames import by_horizon, nullify_non_finite, unpivot_horizons
from desklens.functions.markouts import LONGEST_HORIZON, is_adverse, pnl, signed_volume
from desklens.functions.numbers import sum_or_zero
from desklens.functions.text import build_timestamp_ntz
from desklens.operators.flow.clients import adverse_percentage, clean_client_trades
from desklens.operators.flow.tape import get_timestamped_trades
from desklens.sources.filesystem import join_path
from desklens.sources.tables import TRADE_FIELDS, columns_to_ddl
from desklens.sources.versioned import KeyedTable, partition_by_hash
from desklens.streaming.runner import StreamingJob

_WINDOW_SECONDS = 15 * 60


class _StreamingMonitor(StreamingJob):
    """A streaming aggregation that upserts its results into the ``current`` table."""

    output_mode = "update"
    schema: str
    keys: tuple[str, ...]
    partition: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        table_path = join_path(folder, "current")
        self.table = KeyedTable(
            spark, table_path, self.schema, self.keys, self.partition
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # Spark commits a batch's state only when its rows are consumed, even on a replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.commit(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class ClientAdversity(_StreamingMonitor):
    """Tracks each client's adverse trade percentage and expected PnL per horizon."""

    schema = (
        "client string, tau int, trades bigint, adverse_pct double, mean_pnl double"
    )
    keys = ("client", "tau")
    partition = "tau"

    def transform(self, stream: DataFrame) -> DataFrame:
        trades_by_client = clean_client_trades(stream).groupBy("client")
        client_metrics = trades_by_client.agg(
            F.count("*").alias("trades"),
            *by_horizon("adverse_pct", adverse_percentage),
            *by_horizon("mean_pnl", lambda tau: F.avg(pnl(tau))),
        )
        return unpivot_horizons(
            client_metrics, ["client", "trades"], "adverse_pct", "mean_pnl"
        )


class FlowWindows(_StreamingMonitor):
    """Tracks each instrument's net flow, adverse trades and PnL in 15-minute event-time windows."""

    schema = (
        "instrument string, window_start timestamp_ntz, trades bigint, adverse_trades bigint,"
        " net_volume double, pnl double"
    )
    keys = ("instrument", "window_start")
    partition = "unix_date(date(window_start)) div 7"

    def transform(self, stream: DataFrame) -> DataFrame:
        window_start = build_timestamp_ntz(
            F.col("trade_day"), F.expr(f"seconds - seconds % {_WINDOW_SECONDS}")
        )
        return (
            get_timestamped_trades(stream)
            .groupBy("instrument", window_start.alias("window_start"))
            .agg(
                F.count("*").alias("trades"),
                F.sum(is_adverse(LONGEST_HORIZON)).alias("adverse_trades"),
                sum_or_zero(signed_volume()).alias("net_volume"),
                sum_or_zero(pnl(LONGEST_HORIZON)).alias("pnl"),
            )
        )


class ResendFilter(_StreamingMonitor):
    """Deduplicates trades that differ only in id and arrival time, keeping one full row per trade.

    State grows by one row per trade, so it is stored in RocksDB rather than on the executor heap.
    """

    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    schema = (
        "trade_id bigint, copies bigint, first_received_at timestamp_ntz,"
        f" last_received_at timestamp_ntz, {columns_to_ddl(TRADE_FIELDS)}"
    )
    keys = tuple(TRADE_FIELDS)
    partition = partition_by_hash("trade_date")

    def transform(self, stream: DataFrame) -> DataFrame:
        grouped_trades = nullify_non_finite(stream).groupBy(*TRADE_FIELDS)
        return grouped_trades.agg(
            F.min("trade_id").alias("trade_id"),
            F.count("*").alias("copies"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
