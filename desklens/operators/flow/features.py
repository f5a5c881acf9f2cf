"""Point-in-time trade features: calendar, price, volume and intraday history.

History windows are row-based rather than time-based, exclude the current trade, and are
partitioned by instrument and date.
"""

import math
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from desklens.functions.frames import explode_records, with_horizons
from desklens.functions.markouts import LONGEST_HORIZON
from desklens.operators.flow import history_batches
from desklens.operators.scale.series import (
    POSITION_COLUMNS,
    SERIES_KEYS,
    SERIES_ORDER,
    Series,
)

cloudpickle.register_pickle_by_value(history_batches)


def _feature_names(prefixes: Sequence[str], lengths: Iterable[int]) -> tuple[str, ...]:
    return tuple(f"{prefix}_{length}" for prefix in prefixes for length in lengths)


# Lags, in trades, for mid-price changes.
MOMENTUM_LAGS = (10, 20, 50)
# Rolling window sizes in trades, mapped to the minimum observations for a mean or standard deviation.
WINDOW_MIN_PERIODS = {20: 5, 50: 10}

MARKET_FEATURES = ("volume", "trade_price", "m0", "spread")
CALENDAR_FEATURES = ("hour", "minute", "second", "day_of_week", "seconds_from_midnight")
PRICE_VOLUME_FEATURES = (
    "price_vs_mid",
    "abs_price_vs_mid",
    "relative_spread",
    "price_vs_mid_in_spreads",
    "abs_price_vs_mid_in_spreads",
    "side_x_price_vs_mid",
    "side_x_price_vs_mid_in_spreads",
    "signed_volume",
    "log_volume",
    "side_x_volume",
)
MOMENTUM_FEATURES = _feature_names(["m0_change", "side_m0_change"], MOMENTUM_LAGS)
VOLATILITY_FEATURES = _feature_names(["m0_volatility"], WINDOW_MIN_PERIODS)
SIGNED_FLOW_FEATURES = _feature_names(
    ["signed_flow", "side_signed_flow"], WINDOW_MIN_PERIODS
)
ROLLING_SPREAD_FEATURES = _feature_names(
    ["spread_roll_mean", "spread_ratio"], WINDOW_MIN_PERIODS
)
HISTORY_FEATURES = (
    *MOMENTUM_FEATURES,
    *VOLATILITY_FEATURES,
    *SIGNED_FLOW_FEATURES,
    *ROLLING_SPREAD_FEATURES,
)

# SQL for history features derived from another history feature and the trade's own side or spread.
RELATIVE_HISTORY_FEATURES = {
    **{f"side_m0_change_{lag}": f"side * m0_change_{lag}" for lag in MOMENTUM_LAGS},
    **{f"side_signed_flow_{n}": f"side * signed_flow_{n}" for n in WINDOW_MIN_PERIODS},
    **{
        f"spread_ratio_{n}": f"try_divide(spread, spread_roll_mean_{n})"
        for n in WINDOW_MIN_PERIODS
    },
}

# Horizon-scaled features, each mapped to its base feature.
HORIZON_SCALED_FEATURES = {
    "volume_x_tau": "log_volume",
    "spread_x_tau": "relative_spread",
    "side_momentum_20_x_tau": "side_m0_change_20",
    "side_flow_50_x_tau": "side_signed_flow_50",
}

# Rolling windows are assembled from chunks of this many trades.
_CHUNK_SIZE = math.gcd(*WINDOW_MIN_PERIODS)
_CHUNK_AGGREGATES = {
    "flows": {"sum": "sum(side * log1p(volume))"},
    "spreads": {"count": "count(spread)", "sum": "sum(spread)"},
    "steps": {
        "count": "count(m0_change_1)",
        "mean": "avg(m0_change_1)",
        "variance": "var_pop(m0_change_1)",
    },
}

# The oldest mid-price change in the longest window needs one extra preceding trade.
_LOOKBACK_ROWS = max(*MOMENTUM_LAGS, max(WINDOW_MIN_PERIODS) + 1)


def with_calendar_features(timestamped_trades: DataFrame) -> DataFrame:
    """Add time-of-day and day-of-week features (Monday is 0)."""
    return timestamped_trades.selectExpr(
        "*",
        "int(seconds div 3600) AS hour",
        "int(seconds div 60 % 60) AS minute",
        "seconds % 60 AS second",
        "weekday(trade_day) AS day_of_week",
        "seconds AS seconds_from_midnight",
    )


def with_price_volume_features(trades: DataFrame) -> DataFrame:
    """Add the price's distance from the mid, the relative spread and signed volumes."""
    return trades.selectExpr(
        "*",
        "trade_price - m0 AS price_vs_mid",
        "try_divide(trade_price - m0, spread) AS price_vs_mid_in_spreads",
        "try_divide(spread, m0) AS relative_spread",
        "log1p(volume) AS log_volume",
    ).selectExpr(
        "*",
        "abs(price_vs_mid) AS abs_price_vs_mid",
        "abs(price_vs_mid_in_spreads) AS abs_price_vs_mid_in_spreads",
        "side * price_vs_mid AS side_x_price_vs_mid",
        "side * price_vs_mid_in_spreads AS side_x_price_vs_mid_in_spreads",
        "side * volume AS signed_volume",
        "side * log_volume AS side_x_volume",
    )


def select_history_inputs(timestamped_trades: DataFrame) -> DataFrame:
    """Select only the history inputs, since a long series is materialized with all its columns."""
    return timestamped_trades.select(
        *SERIES_KEYS, *SERIES_ORDER, "seconds", "side", *MARKET_FEATURES
    )


def with_history_features(
    timestamped_trades: DataFrame, all_needed: bool = False
) -> DataFrame:
    """Add momentum, volatility, signed flow and spread features over the series' preceding trades.

    All features share one shuffle and one sort, and Catalyst prunes those the caller doesn't select.
    With ``all_needed`` there is nothing to prune, so the same values are computed on Arrow batches,
    which avoids copying every wide row through three window operators.
    """
    compute_history = (
        _compute_history_with_arrow if all_needed else _compute_history_with_windows
    )
    return (
        Series.of(timestamped_trades)
        .look_back(_LOOKBACK_ROWS, compute_history)
        .trades()
    )


def with_relative_history_features(trades: DataFrame) -> DataFrame:
    """Add ``RELATIVE_HISTORY_FEATURES`` to trades that already have the other history features."""
    relative_exprs = (
        f"nanvl({sql}, null) AS {name}"
        for name, sql in RELATIVE_HISTORY_FEATURES.items()
    )
    base_columns = (name for name in trades.columns if name not in HISTORY_FEATURES)
    return trades.selectExpr("*", *relative_exprs).select(
        *base_columns, *HISTORY_FEATURES
    )


def with_null_history_features(trades: DataFrame) -> DataFrame:
    """Add the history features as null columns, for trades scored without history."""
    return trades.selectExpr(
        "*", *(f"double(null) AS {name}" for name in HISTORY_FEATURES)
    )


def horizon_scaling_sql(tau: int | None = None) -> dict[str, str]:
    """Build SQL for ``tau_scaled`` and the horizon-scaled features, defaulting to each row's ``tau``."""
    scale = f"({tau or 'tau'} / {LONGEST_HORIZON})"
    return {
        "tau_scaled": scale,
        **{name: f"{scale} * {base}" for name, base in HORIZON_SCALED_FEATURES.items()},
    }


def build_horizon_features(timestamped_trades: DataFrame) -> DataFrame:
    """Return one row per trade and horizon, with horizon-scaled volume, spread, momentum and flow."""
    exploded = with_horizons(
        with_price_volume_features(
            with_history_features(select_history_inputs(timestamped_trades))
        )
    )
    return exploded.withColumns(
        {name: F.expr(sql) for name, sql in horizon_scaling_sql().items()}
    )


def compute_approx_medians(
    rows: DataFrame, columns: Sequence[str], accuracy: int = 5000
) -> DataFrame:
    """Return one row per column with its counts and a one-pass median (rank error ``1 / accuracy``)."""
    summary = rows.agg(
        F.count("*").alias("rows"),
        *(F.count(name).alias(f"count_{name}") for name in columns),
        *(
            F.percentile_approx(name, 0.5, accuracy).alias(f"median_{name}")
            for name in columns
        ),
    )
    return summary.select(
        explode_records(
            {
                "feature": name,
                "value_count": F.col(f"count_{name}"),
                "missing_count": F.col("rows") - F.col(f"count_{name}"),
                "approx_median": F.col(f"median_{name}"),
            }
            for name in columns
        )
    )


def _compute_history_with_arrow(rows: DataFrame, series: WindowSpec) -> DataFrame:
    rows = rows.drop(*POSITION_COLUMNS)
    inputs = {
        "_nth": F.row_number().over(series),
        "_flow": F.expr("side * log1p(volume)"),
    }
    feature_names = [
        name for name in HISTORY_FEATURES if name not in RELATIVE_HISTORY_FEATURES
    ]
    add_history = partial(
        history_batches.add_history,
        MOMENTUM_LAGS,
        WINDOW_MIN_PERIODS,
        _LOOKBACK_ROWS,
        feature_names,
    )
    schema = StructType(
        [*rows.schema, *(StructField(name, DoubleType()) for name in feature_names)]
    )
    return with_relative_history_features(
        rows.withColumns(inputs).mapInArrow(add_history, schema)
    )


def _compute_history_with_windows(rows: DataFrame, series: WindowSpec) -> DataFrame:
    """Add ``HISTORY_FEATURES`` using window functions.

    Spark recomputes a sliding window aggregate for every row. To limit that cost, only one short
    chunk is aggregated per row, and longer windows merge it with lagged chunk aggregates.
    """
    mid = F.col("m0")
    chunk_window = series.rowsBetween(-_CHUNK_SIZE, -1)

    def aggregate_chunk(aggregate_sql: str) -> Column:
        return F.expr(aggregate_sql).over(chunk_window).cast("double")

    lags = (1, *MOMENTUM_LAGS)
    mid_changes = {
        f"m0_change_{lag}": mid - F.lag(mid, lag).over(series) for lag in lags
    }
    latest_chunks = {
        f"{name}_0": F.struct(
            *(aggregate_chunk(sql).alias(field) for field, sql in aggregates.items())
        )
        for name, aggregates in _CHUNK_AGGREGATES.items()
    }
    lagged_chunks = {
        f"{name}_{chunk_lag}": F.lag(f"{name}_0", chunk_lag * _CHUNK_SIZE).over(series)
        for name in _CHUNK_AGGREGATES
        for chunk_lag in range(1, max(WINDOW_MIN_PERIODS) // _CHUNK_SIZE)
    }
    feature_exprs = [
        f"side * m0_change_{lag} AS side_m0_change_{lag}" for lag in MOMENTUM_LAGS
    ]
    for length, min_periods in WINDOW_MIN_PERIODS.items():
        feature_exprs += (
            _volatility_sql(length, min_periods)
            + _signed_flow_sql(length)
            + _mean_spread_sql(length, min_periods)
        )
    chunk_stats = (
        rows.withColumns(mid_changes)
        .withColumns(latest_chunks)
        .withColumns(lagged_chunks)
    )
    return chunk_stats.selectExpr("*", *feature_exprs).select(
        *rows.columns, *HISTORY_FEATURES
    )


def _sum_chunks_sql(length: int, prefix: str, template: str) -> str:
    """Build SQL summing ``template`` over a window's chunks; ``chunk`` is the column placeholder."""
    chunks = (f"{prefix}_{chunk_lag}" for chunk_lag in range(length // _CHUNK_SIZE))
    return (
        "("
        + " + ".join(f"nvl({template.replace('chunk', chunk)}, 0)" for chunk in chunks)
        + ")"
    )


def _volatility_sql(length: int, min_periods: int) -> list[str]:
    """Build rolling volatility SQL, merging chunks' central moments to avoid catastrophic cancellation."""
    count = f"steps_in_{length}"
    mean = f"mean_step_{length}"
    total = _sum_chunks_sql(length, "steps", "chunk.count * chunk.mean")
    squared_deviations = f"chunk.count * (chunk.variance + pow(chunk.mean - {mean}, 2))"
    stddev = (
        f"sqrt({_sum_chunks_sql(length, 'steps', squared_deviations)} / ({count} - 1))"
    )
    return [
        f"{_sum_chunks_sql(length, 'steps', 'chunk.count')} AS {count}",
        f"try_divide({total}, {count}) AS {mean}",
        f"if({count} < {min_periods}, null, {stddev}) AS m0_volatility_{length}",
    ]


def _signed_flow_sql(length: int) -> list[str]:
    flow = f"signed_flow_{length}"
    total = _sum_chunks_sql(length, "flows", "chunk.sum")
    chunk_sums = ", ".join(
        f"flows_{chunk_lag}.sum" for chunk_lag in range(length // _CHUNK_SIZE)
    )
    return [
        f"if(coalesce({chunk_sums}) IS NULL, null, {total}) AS {flow}",
        f"side * {flow} AS side_{flow}",
    ]


def _mean_spread_sql(length: int, min_periods: int) -> list[str]:
    count = f"spreads_in_{length}"
    mean = f"spread_roll_mean_{length}"
    total = _sum_chunks_sql(length, "spreads", "chunk.sum")
    return [
        f"{_sum_chunks_sql(length, 'spreads', 'chunk.count')} AS {count}",
        f"if({count} < {min_periods}, null, {total} / {count}) AS {mean}",
        f"try_divide(spread, {mean}) AS spread_ratio_{length}",
    ]
