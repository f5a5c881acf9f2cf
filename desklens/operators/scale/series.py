"""Ordered windows over trade series of any length.

A series is one instrument's timestamped trades on one date, ordered by time, then ``trade_id``. A
standard window would process a large series in a single task. Here a series above the hot key
threshold is split into consecutive blocks, and windows run per block. Only those series incur
the overhead of splitting.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from desklens.operators.scale.balance import find_hot_keys
from desklens.operators.scale.lookup import Lookup
from desklens.operators.scale.numbering import number_rows

SERIES_KEYS = ("instrument", "trade_day")
SERIES_ORDER = ("ts", "trade_id")
POSITION_COLUMNS = ("place", "first_second", "last_second")

_BLOCKS_PER_TASK = 8
_LAYOUT_COLUMNS = ("cut", "block", *POSITION_COLUMNS)


@dataclass(frozen=True)
class Series:
    """Timestamped trades prepared for ordered window functions.

    If any series was split, ``block_rows`` is set, and every row has a ``cut`` flag (whether its
    series was split) and a ``block`` index. Unsplit series use block 0.
    """

    rows: DataFrame
    block_rows: int | None = None

    @classmethod
    def of(cls, trades: DataFrame, *columns: Column | str) -> "Series":
        """Split oversized series into blocks. Pass ``columns`` to drop other non-series columns."""
        if columns:
            trades = trades.select(*SERIES_KEYS, *SERIES_ORDER, "seconds", *columns)
        time_bounds = (
            F.min("seconds").alias("first_second"),
            F.max("seconds").alias("last_second"),
        )
        threshold, hot_keys = find_hot_keys(trades, SERIES_KEYS, *time_bounds)
        if hot_keys is None:
            return cls(trades)

        keys = list(SERIES_KEYS)
        block_rows = max(1, threshold // _BLOCKS_PER_TASK)
        # Unlike the join, this filter is pushed down to the scan, before any date is parsed.
        is_hot_instrument = F.col("instrument").isin(
            list({row.instrument for row in hot_keys.collect()})
        )
        hot_trades = number_rows(
            trades.where(is_hot_instrument).join(hot_keys, keys, "semi"),
            keys,
            SERIES_ORDER,
            "place",
        )
        hot_trades = hot_trades.join(hot_keys.drop("size"), keys).selectExpr(
            "*", "true AS cut", f"(place - 1) div {block_rows} AS block"
        )
        other_trades = trades.join(hot_keys, keys, "anti").selectExpr(
            "*", "false AS cut", "0L AS block"
        )
        return cls(
            hot_trades.unionByName(other_trades, allowMissingColumns=True), block_rows
        )

    @property
    def is_cut(self) -> bool:
        return self.block_rows is not None

    @property
    def block_keys(self) -> list[str]:
        return [*SERIES_KEYS, "cut", "block"] if self.is_cut else list(SERIES_KEYS)

    def with_rows(self, df: DataFrame) -> "Series":
        return replace(self, rows=df)

    def look_back(
        self, max_lag: int, transform: Callable[[DataFrame, WindowSpec], DataFrame]
    ) -> "Series":
        """Apply ``transform(df, window)``, which may read up to ``max_lag`` preceding trades.

        Each row also gets its 1-based position in the full series (``place``) and the series'
        ``first_second`` and ``last_second``. The preceding ``max_lag`` trades are replicated into
        each block as overlap and dropped afterwards.
        """
        window = self._window()
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        position_exprs = {
            "place": F.row_number().over(window).cast("bigint"),
            "first_second": F.min("seconds").over(unbounded_window),
            "last_second": F.max("seconds").over(unbounded_window),
        }
        if not self.is_cut:
            return self.with_rows(
                transform(self.rows.withColumns(position_exprs), window)
            )

        last_overlap_block = F.expr(
            f"coalesce((place - 1 + {max_lag}) div {self.block_rows}, 0)"
        )
        with_overlap = (
            self.rows.withColumnRenamed("block", "_home")
            .withColumn("block", F.explode(F.sequence("_home", last_overlap_block)))
            .withColumns(
                {name: F.coalesce(name, expr) for name, expr in position_exprs.items()}
            )
        )
        return self.with_rows(
            transform(with_overlap, window).where("block = _home").drop("_home")
        )

    def opens_block(self) -> Column:
        """Return whether a trade is the first in its block. Use after :meth:`look_back`."""
        block_start_clause = (
            f" OR cut AND (place - 1) % {self.block_rows} = 0" if self.is_cut else ""
        )
        return F.expr(f"place = 1{block_start_clause}")

    def numbered_by_date(self, name: str) -> DataFrame:
        """Return the trades with their 1-based position in the series as column ``name``.

        Rows are range-partitioned by date, so each task later writes to few date partitions.
        """
        other_keys = (key for key in self.block_keys if key != "trade_day")
        position = F.row_number().over(self._window()).cast("bigint")
        if self.is_cut:
            position = F.coalesce("place", position)
        partitioned = self.rows.repartitionByRange("trade_day", *other_keys)
        return partitioned.withColumn(name, position).drop(*_LAYOUT_COLUMNS)

    def running_sums(self, values: Mapping[str, Column]) -> "Series":
        """Add a cumulative sum column for each entry in ``values``, including the current trade.

        The sums are added in one projection, so they reuse the sort of any earlier series window.
        """
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_sums = {
            name: F.sum(value).over(running_window) for name, value in values.items()
        }
        if not (self.is_cut and values):
            return self.with_rows(self.rows.withColumns(local_sums))

        keys = self.block_keys
        offset_columns = {name: f"_carried_{name}" for name in values}
        total_exprs = (F.sum(value).alias(name) for name, value in values.items())
        block_totals = self.rows.where("cut").groupBy(*keys).agg(*total_exprs)
        preceding_window = Window.partitionBy(*SERIES_KEYS).orderBy("block")
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        offsets = (
            F.sum(name).over(preceding_window).alias(alias)
            for name, alias in offset_columns.items()
        )
        offset_lookup = Lookup.store(block_totals.select(*keys, *offsets))
        series_sums = {
            name: F.zeroifnull(offset_columns[name]) + local_sum
            for name, local_sum in local_sums.items()
        }
        with_sums = offset_lookup.attach(self.rows, keys, "trade_id").withColumns(
            series_sums
        )
        return self.with_rows(with_sums.drop(*offset_columns.values()))

    def trades(self) -> DataFrame:
        """Return the trades without the series metadata columns."""
        return self.rows.drop(*_LAYOUT_COLUMNS)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.block_keys).orderBy(*SERIES_ORDER)
