"""Timestamp parsing and markout calculation for the trade tape."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklens.functions.frames import (
    with_pushdown_barrier,
    first_failed_check,
    nullify_non_finite,
    with_horizons,
)
from desklens.functions.markouts import (
    LONGEST_HORIZON,
    is_adverse,
    future_mid,
    markout,
    pnl,
)
from desklens.functions.text import (
    read_date,
    parse_date_lenient,
    read_seconds,
    parse_seconds_lenient,
    build_timestamp_ntz,
)


def parse_timestamps(trades: DataFrame) -> DataFrame:
    """Add ``trade_day``, ``seconds`` since midnight and ``ts``; each is null if parsing fails.

    A tape that is already partitioned by date keeps its existing ``trade_day``, so that filters
    on it prune partitions.
    """
    if {"trade_day", "ts"} <= set(trades.columns):
        seconds = F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
        return trades.withColumn("seconds", seconds)
    parsed_trades = with_pushdown_barrier(
        trades,
        trade_day=read_date(F.col("trade_date")),
        seconds=read_seconds(F.col("trade_time")),
    )
    return parsed_trades.withColumn(
        "ts", build_timestamp_ntz(F.col("trade_day"), F.col("seconds"))
    )


def timing_status() -> Column:
    """Return ``ok``, ``bad_date`` or ``bad_time`` for a row from :func:`parse_timestamps`."""
    return (
        F.when(F.col("trade_day").isNull(), "bad_date")
        .when(F.col("seconds").isNull(), "bad_time")
        .otherwise("ok")
    )


def has_valid_timestamp() -> Column:
    return F.col("trade_day").isNotNull() & F.col("seconds").isNotNull()


def get_timestamped_trades(trades: DataFrame) -> DataFrame:
    """Return parsed trades with a valid date and time, replacing non-finite numbers with null."""
    return parse_timestamps(nullify_non_finite(trades)).where(has_valid_timestamp())


def untimed_trades(trades: DataFrame) -> DataFrame:
    """Return trades with an invalid date or time, with their original columns and a ``reason``."""
    return (
        parse_timestamps(trades)
        .where(~has_valid_timestamp())
        .select(*trades.columns, timing_status().alias("reason"))
    )


def parse_timestamps_leniently(trades: DataFrame) -> DataFrame:
    """Add a leniently parsed ``ts`` and a ``status`` of ``recovered`` or the failure reason."""
    day = parse_date_lenient(F.col("trade_date"))
    parsed_trades = with_pushdown_barrier(
        trades, _day=day, _seconds=parse_seconds_lenient(F.col("trade_time"))
    )
    failure_reason = first_failed_check(
        {"bad_date": "_day IS NULL", "bad_time": "_seconds IS NULL"}
    )
    result_columns = {
        "status": F.coalesce(failure_reason, F.lit("recovered")),
        "ts": build_timestamp_ntz(F.col("_day"), F.col("_seconds")),
    }
    return parsed_trades.withColumns(result_columns).drop("_day", "_seconds")


def with_recovered_timestamps(trades: DataFrame) -> DataFrame:
    """Add ``trade_day`` and ``ts``, falling back to lenient parsing where strict parsing fails.

    All jobs use these two columns when present. The raw date and time strings are preserved.
    """
    day = F.coalesce("trade_day", parse_date_lenient(F.col("trade_date")))
    recovered_ts = build_timestamp_ntz(
        F.col("trade_day"), parse_seconds_lenient(F.col("trade_time"))
    )
    parsed_trades = (
        parse_timestamps(trades).drop("seconds").withColumn("trade_day", day)
    )
    return parsed_trades.withColumn("ts", F.coalesce("ts", recovered_ts))


def compute_markouts(trades: DataFrame) -> DataFrame:
    """Return one row per trade and horizon, with its markout, PnL and adverse label."""
    return with_horizons(nullify_non_finite(trades)).select(
        "trade_id",
        "tau",
        "client",
        (F.col("tau") / LONGEST_HORIZON).alias("tau_scaled"),
        future_mid().alias("mid_tau"),
        markout().alias("markout"),
        pnl().alias("pnl"),
        is_adverse().alias("adverse"),
    )
