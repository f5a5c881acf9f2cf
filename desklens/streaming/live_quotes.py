"""Incrementally update each series' position, volatility and next quote as trades arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from desklens.functions.markouts import signed_volume, spread_alpha
from desklens.functions.numbers import sum_or_zero
from desklens.operators.flow.tape import get_timestamped_trades
from desklens.operators.quoting.inputs import (
    SIGMA_WINDOW_TRADES,
    mean_square_return,
    quoting_sigma,
    with_return,
)
from desklens.operators.quoting.states import compute_skewed_quotes
from desklens.operators.scale.series import SERIES_KEYS
from desklens.sources.filesystem import join_path
from desklens.sources.versioned import KeyedTable
from desklens.sources.workspace import cached
from desklens.streaming.runner import StreamingJob

_ORDER_COLUMNS = ("seconds", "trade_id")
_TAIL_FIELDS = (*_ORDER_COLUMNS, "m0", "alpha")
_SCHEMA = (
    "instrument string, trade_day date, trades bigint, last_trade_id bigint, inventory double,"
    " sigma double, alpha double, delta_bid double, delta_ask double,"
    " tail array<struct<seconds: int, trade_id: bigint, m0: double, alpha: double>>"
)


class LiveQuotes(StreamingJob):
    """Publishes a new quote for each series with new trades, treating every trade as filled.

    A series' state consists of its totals and its ``tail``: the latest 21 trades by event time. A
    late trade either enters the tail or is too old to affect it. Both are reduced map-side before
    the shuffle, so a high-volume series is never sent to a single task in full. Each batch reads
    state only for the dates it contains.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        partition_expr = "unix_date(trade_day)"
        self.table = KeyedTable(
            spark, join_path(folder, "quotes"), _SCHEMA, SERIES_KEYS, partition_expr
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        derived_columns = {"alpha": spread_alpha(), "size": signed_volume()}
        return (
            get_timestamped_trades(stream)
            .withColumns(derived_columns)
            .select(*SERIES_KEYS, *_TAIL_FIELDS, "size")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.table.commit(batch_id, self._new_quotes(batch_df, batch_id))

    def result(self) -> DataFrame:
        return self.table.read().drop("tail")

    def _new_quotes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        keys = list(SERIES_KEYS)
        batch_totals = batch_df.groupBy(*keys).agg(
            F.count("*").alias("trades"), F.sum("size").alias("inventory")
        )
        previous_state = self.table.matching(batch_df.select(*keys), before=batch_id)
        totals = (
            batch_totals.unionByName(previous_state.select(*batch_totals.columns))
            .groupBy(*keys)
            .agg(
                F.sum("trades").alias("trades"),
                sum_or_zero("inventory").alias("inventory"),
            )
        )
        tails = _aggregate_series_tails(
            batch_df.drop("size").unionByName(
                previous_state.select(*keys, F.inline("tail"))
            )
        )
        return compute_skewed_quotes(
            totals.join(tails, keys).withColumn("eta", F.lit(1.0))
        )


def _aggregate_series_tails(trades: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_KEYS)
    recency_rank = F.row_number().over(
        series_window.orderBy(*map(F.desc, _ORDER_COLUMNS))
    )
    latest_trades = trades.withColumn("age", recency_rank).where(
        F.col("age") <= SIGMA_WINDOW_TRADES + 1
    )
    return (
        with_return(latest_trades, series_window.orderBy(*_ORDER_COLUMNS))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min_by("trade_id", "age").alias("last_trade_id"),
            F.min_by("alpha", "age").alias("alpha"),
            quoting_sigma(mean_square_return()).alias("sigma"),
            F.collect_list(F.struct(*_TAIL_FIELDS)).alias("tail"),
        )
    )
