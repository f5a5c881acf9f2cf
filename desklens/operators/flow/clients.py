"""Client profitability and break-even spreads.

Every result is a single aggregation by client. Partial aggregation runs before the shuffle, so a
dominant client does not cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from desklens.functions.frames import by_horizon, nullify_non_finite, unpivot_horizons
from desklens.functions.markouts import HORIZONS, is_adverse, pnl, signed_volume
from desklens.functions.numbers import row_mean, rounded_sort_key
from desklens.functions.text import week_start
from desklens.operators.flow.splits import TEST, TRAIN, assign_trade_splits
from desklens.operators.flow.tape import get_timestamped_trades

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def clean_client_trades(trades: DataFrame) -> DataFrame:
    """Drop trades with a null client and replace non-finite numbers with null."""
    return nullify_non_finite(trades.where("client IS NOT NULL"))


def most_active_client(trades: DataFrame) -> str | None:
    """Return the client with the most trades, breaking ties by ascending code-point order."""
    counts = trades.where("client IS NOT NULL").groupBy("client").count()
    top_row = counts.orderBy(F.desc("count"), "client").first()
    return top_row.client if top_row else None


def adverse_percentage(tau: int) -> Column:
    """Return an aggregate expression for the percentage of adverse trades, unweighted by volume."""
    return 100.0 * F.sum(is_adverse(tau)) / F.count("*")


def adversity_profile(
    trades: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute each client's percentage of adverse trades, with one column per horizon."""
    percentages = by_horizon("tau", adverse_percentage, horizons)
    return clean_client_trades(trades).groupBy("client").agg(*percentages)


def expected_pnl(trades: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Compute each client's mean PnL per trade, by and across horizons, and ``delta_star``.

    ``delta_star`` is the smallest half-spread, in price units, at which the client's flow breaks
    even over these horizons.
    """
    means = by_horizon("tau", lambda tau: F.avg(pnl(tau)), horizons)
    pnl_at_mid = _mean_over_horizons(lambda tau: pnl(tau, "m0"), horizons)
    delta_star = _break_even_half_spread(pnl_at_mid, F.avg("volume")).alias(
        "delta_star"
    )
    horizon_columns = [f"tau_{tau}" for tau in horizons]
    client_stats = clean_client_trades(trades).groupBy("client").agg(*means, delta_star)
    return client_stats.select(
        "client",
        *horizon_columns,
        row_mean(map(F.col, horizon_columns)).alias("agg_pnl"),
        "delta_star",
    )


def is_profitable(agg_pnl: Column) -> Column:
    """Check whether the expected PnL is non-null and non-negative."""
    return F.coalesce(rounded_sort_key(agg_pnl, 9) >= 0, F.lit(False))


def classify_clients(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label each client as ``profitable`` or ``costly`` within each ``by`` group."""
    by_client = clean_client_trades(trades).groupBy("client", *by)
    client_stats = by_client.agg(
        F.count("*").alias("trades"), _mean_over_horizons(pnl).alias("agg_pnl")
    )
    label = F.when(is_profitable(F.col("agg_pnl")), "profitable").otherwise("costly")
    return client_stats.withColumn("client_class", label)


def weekly_classes(trades: DataFrame) -> DataFrame:
    """Classify each client by week and flag changes from its previous active week."""
    weekly_trades = get_timestamped_trades(trades).withColumn(
        "week_start", week_start(F.col("trade_day"))
    )
    previous_class = F.lag("client_class").over(
        Window.partitionBy("client").orderBy("week_start")
    )
    return (
        classify_clients(weekly_trades, ["week_start"])
        .withColumn("previous_class", previous_class)
        .withColumn(
            "flipped", F.expr("coalesce(previous_class <> client_class, false)")
        )
    )


def break_even_holdout(trades: DataFrame) -> DataFrame:
    """Reprice each client's test trades at the break-even half-spread of its training trades.

    PnL is linear in the half-spread, so both splits are handled in one aggregation and the fitted
    value never has to be joined back to the trades.
    """
    is_train = F.col("split") == TRAIN
    is_test = F.col("split") == TEST
    pnl_at_mid = {tau: pnl(tau, "m0") for tau in HORIZONS}
    pnl_per_half_spread = signed_volume() * F.col("side")
    train_pnl = _mean_over_horizons(lambda tau: F.when(is_train, pnl_at_mid[tau]))
    slope = _mean_over_horizons(
        lambda tau: F.when(is_test & pnl_at_mid[tau].isNotNull(), pnl_per_half_spread)
    )
    by_client = (
        assign_trade_splits(trades, TRAIN, TEST)
        .where("client IS NOT NULL")
        .groupBy("client")
    )
    client_stats = by_client.agg(
        F.count_if(is_train).alias("train_trades"),
        F.count_if(is_test).alias("test_trades"),
        _break_even_half_spread(
            train_pnl, F.avg(F.when(is_train, F.col("volume")))
        ).alias("delta_star"),
        _mean_over_horizons(lambda tau: F.when(is_test, pnl(tau))).alias("actual_pnl"),
        _mean_over_horizons(lambda tau: F.when(is_test, pnl_at_mid[tau])).alias(
            "pnl_at_mid"
        ),
        slope.alias("slope"),
    )
    return client_stats.where("train_trades > 0 AND test_trades > 0").selectExpr(
        "client",
        "delta_star",
        "test_trades",
        "actual_pnl",
        "pnl_at_mid + delta_star * slope AS repriced_pnl",
    )


def pnl_quantiles(trades: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of PnL per trade, by client and horizon.

    Uses mergeable sketches with a rank error of at most ``1 / accuracy``.
    """
    probabilities = list(_QUANTILES.values())
    by_client = (
        clean_client_trades(trades)
        .select("client", *by_horizon("pnl", pnl))
        .groupBy("client")
    )
    client_stats = by_client.agg(
        *by_horizon("value_count", lambda tau: F.count(f"pnl_{tau}")),
        *by_horizon(
            "points",
            lambda tau: F.percentile_approx(f"pnl_{tau}", probabilities, accuracy),
        ),
    )
    quantiles = [
        F.col("points")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    unpivoted = unpivot_horizons(client_stats, ["client"], "value_count", "points")
    return unpivoted.where("value_count > 0").select(
        "client", "tau", "value_count", *quantiles
    )


def _mean_over_horizons(
    value_fn: Callable[[int], Column], horizons: Sequence[int] = HORIZONS
) -> Column:
    """Aggregate to the mean of the per-horizon means; null if any horizon has no non-null values."""
    return row_mean(F.avg(value_fn(tau)) for tau in horizons)


def _break_even_half_spread(pnl_at_mid: Column, mean_volume: Column) -> Column:
    loss_per_unit = F.try_divide(-pnl_at_mid, mean_volume)
    return F.when(loss_per_unit <= 0, 0.0).otherwise(loss_per_unit)
