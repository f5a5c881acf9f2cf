"""Per-trade inputs for the quoting rules."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from desklens.functions.markouts import FUTURE_MID_COLUMNS, spread_alpha
from desklens.functions.numbers import clip, finite_or_null
from desklens.functions.quotes import SIGMA_FLOOR
from desklens.operators.scale.series import SERIES_KEYS, Series

# Number of preceding trades in the rolling window for realized volatility.
SIGMA_WINDOW_TRADES = 20


def build_quote_inputs(timestamped_df: DataFrame) -> Series:
    """Return trades with ``sigma``, ``eta``, ``alpha`` and the columns a backtest needs to settle fills.

    ``sigma`` is the rolling realized volatility. ``eta`` is the elapsed fraction of the series; it
    depends on the last trade's timestamp, so it uses look-ahead information. ``alpha`` comes from
    the input column of that name where finite, and falls back to the spread-based score.
    """
    alpha = spread_alpha()
    if "alpha" in timestamped_df.columns:
        alpha = clip(F.coalesce(finite_or_null(F.col("alpha")), alpha), 0.0, 1.0)
    exit_mid = F.expr(f"({' + '.join(FUTURE_MID_COLUMNS)}) / {len(FUTURE_MID_COLUMNS)}")
    columns = ["side", "volume", "m0", alpha.alias("alpha"), exit_mid.alias("exit_mid")]
    return Series.of(timestamped_df, *columns).look_back(
        SIGMA_WINDOW_TRADES + 1, _with_sigma_and_eta
    )


def daily_sigma(timestamped_df: DataFrame) -> DataFrame:
    """Compute the full-day realized volatility of each series."""
    returns_df = Series.of(timestamped_df, "m0").look_back(1, with_return).rows
    return returns_df.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("trades"),
        F.count("mid_return").alias("return_count"),
        full_day_sigma().alias("daily_sigma"),
    )


def with_return(rows: DataFrame, series: WindowSpec) -> DataFrame:
    """Add ``mid_return``, the relative change in mid price since the previous trade."""
    previous_mid = F.lag("m0").over(series)
    return rows.withColumn(
        "mid_return", F.try_divide(F.col("m0") - previous_mid, previous_mid)
    )


def mean_square_return() -> Column:
    """Return an aggregate for the mean squared ``mid_return``, without demeaning."""
    return F.avg(F.expr("mid_return * mid_return"))


def quoting_sigma(mean_square: Column) -> Column:
    """Return the volatility used for quoting, floored at ``SIGMA_FLOOR``."""
    return F.greatest(F.sqrt(mean_square), F.lit(SIGMA_FLOOR))


def full_day_sigma() -> Column:
    """Return an aggregate for daily volatility, using ``SIGMA_FLOOR`` only if there are no returns."""
    return F.coalesce(F.sqrt(mean_square_return()), F.lit(SIGMA_FLOOR))


def _with_sigma_and_eta(rows: DataFrame, series: WindowSpec) -> DataFrame:
    rolling_mean_square = mean_square_return().over(
        series.rowsBetween(-SIGMA_WINDOW_TRADES, -1)
    )
    eta = F.expr("(seconds - first_second) / greatest(last_second - first_second, 1)")
    return with_return(rows, series).withColumns(
        {"sigma": quoting_sigma(rolling_mean_square), "eta": eta}
    )
