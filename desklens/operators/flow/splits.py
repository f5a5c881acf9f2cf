"""Train, validation and test splits: the first 60%, next 20% and last 20% of the trading dates."""

from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from desklens.functions.markouts import future_mid
from desklens.operators.flow.tape import get_timestamped_trades

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
ALL_SPLITS = "all"

# End boundary of each split, in fifths of the date count, rounded down.
_SPLIT_END_FIFTHS = {TRAIN: 3, VALIDATION: 4, TEST: 5}

# SQL sort key for each date order. Sorting day-first strings interleaves the months, which leaks
# future data into training; it is supported to reproduce studies that were split that way.
DATE_ORDERS = {"calendar": "trade_day", "text": "date_format(trade_day, 'dd-MM-yyyy')"}
CALENDAR_ORDER, TEXT_ORDER = DATE_ORDERS


def parse_split_name(text: str) -> str:
    """Normalize a split name: ``train``, ``validation`` (or ``val``), ``test`` or ``all``."""
    name = VALIDATION if text.lower() == "val" else text.lower()
    if name not in (*SPLITS, ALL_SPLITS):
        raise ValueError(
            f"unknown split {text!r}; expected train, validation, val, test or all"
        )
    return name


def split_dates(
    timestamped_trades: DataFrame, order: str = CALENDAR_ORDER
) -> DataFrame:
    """Return one row per trading date, with its rank, split and trade count.

    The unpartitioned window is safe because it holds only one row per date.
    """
    date_window = Window.orderBy(_sort_key(order))
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = F.row_number().over(date_window)
    num_dates = F.count("*").over(full_window)
    split = F.coalesce(
        *(
            F.when(5 * rank <= end * num_dates, name)
            for name, end in _SPLIT_END_FIFTHS.items()
        )
    )
    daily_counts = timestamped_trades.groupBy("trade_day").agg(
        F.count("*").alias("trades")
    )
    return daily_counts.select(
        "trade_day", rank.alias("date_rank"), split.alias("split"), "trades"
    )


@dataclass(frozen=True)
class DateSplit:
    """The first and last date of each non-empty split.

    Filters compare against these literal bounds, which avoids a join and allows partition pruning.
    """

    periods: dict[str, tuple[date, date] | tuple[str, str]]
    order: str = CALENDAR_ORDER

    @classmethod
    def of(
        cls, timestamped_trades: DataFrame, order: str = CALENDAR_ORDER
    ) -> "DateSplit":
        """Compute the split boundaries from the distinct dates, which are few enough to collect."""
        distinct_days = timestamped_trades.select("trade_day").distinct()
        dates = sorted(
            day for (day,) in distinct_days.select(_sort_key(order)).collect()
        )
        bounds = pairwise(
            [0, *(len(dates) * end // 5 for end in _SPLIT_END_FIFTHS.values())]
        )
        dates_by_split = {
            name: dates[start:end]
            for name, (start, end) in zip(_SPLIT_END_FIFTHS, bounds)
        }
        return cls(
            {
                name: (days[0], days[-1])
                for name, days in dates_by_split.items()
                if days
            },
            order,
        )

    def holds(self, *splits: str) -> Column:
        """Return a predicate that matches timestamped trades in any of the given splits."""
        predicate = F.lit(ALL_SPLITS in splits)
        for split in splits:
            if split in self.periods:
                predicate |= _sort_key(self.order).between(*self.periods[split])
        return predicate

    def assign(self, timestamped_trades: DataFrame, *splits: str) -> DataFrame:
        """Add the ``split`` column, filtering to ``splits`` if any are given."""
        filtered_trades = (
            timestamped_trades.where(self.holds(*splits))
            if splits
            else timestamped_trades
        )
        label = F.when(self.holds(TRAIN), TRAIN).when(
            self.holds(VALIDATION), VALIDATION
        )
        return filtered_trades.withColumn("split", label.otherwise(TEST))

    def require(self, *splits: str) -> "DateSplit":
        """Raise ``ValueError`` if any of the given splits has no trades."""
        non_empty_splits = {*self.periods, ALL_SPLITS} if self.periods else set()
        empty_splits = [split for split in splits if split not in non_empty_splits]
        if empty_splits:
            raise ValueError(
                f"the tape has no trades in split: {', '.join(empty_splits)}"
            )
        return self


def assign_trade_splits(trades: DataFrame, *splits: str) -> DataFrame:
    """Return timestamped trades with a ``split`` column, filtered to ``splits`` if given."""
    timestamped_trades = get_timestamped_trades(trades)
    return DateSplit.of(timestamped_trades).assign(timestamped_trades, *splits)


def only(trades: DataFrame, split: str) -> DataFrame:
    """Filter trades to a single split."""
    return trades.where(F.col("split") == split)


def get_trade_slice(
    trades: DataFrame, client: str | None, tau: int, split: str
) -> DataFrame:
    """Return a client's trades in the given split, with the mid price at horizon ``tau``.

    Split boundaries are computed from the dates of the whole tape.
    """
    mid = future_mid(tau).alias("mid_tau")
    client_trades = assign_trade_splits(trades, parse_split_name(split)).where(
        F.col("client") == F.lit(client)
    )
    return client_trades.select(
        "trade_id", "instrument", "client", "ts", "side", "volume", "trade_price", mid
    )


def _sort_key(order: str) -> Column:
    if order not in DATE_ORDERS:
        raise ValueError(f"unknown date order {order!r}; expected calendar or text")
    return F.expr(DATE_ORDERS[order])
