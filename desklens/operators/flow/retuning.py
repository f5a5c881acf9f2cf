"""Walk-forward threshold tuning, repeated daily using only data from prior dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from desklens.functions.frames import by_horizon, explode_by_horizon
from desklens.functions.markouts import HORIZONS
from desklens.functions.numbers import rounded_sort_key
from desklens.operators.flow.buckets import TIE_DECIMALS, Grid, bucket_trades
from desklens.operators.scale.balance import spread


def walk_forward_thresholds(
    timestamped_trades: DataFrame, grid: Grid = Grid()
) -> DataFrame:
    """Retune each client's threshold daily on prior dates and return it with that day's PnL.

    Each client's buckets form a date-by-step matrix, bounded by the calendar and the grid size.
    Cumulative sums over dates and then over steps give the full historical PnL curve for each day.
    """
    buckets = bucket_trades(
        timestamped_trades.where("client IS NOT NULL"), ["client", "trade_day"], grid
    )
    steps = _densify_steps(spread(buckets, "client"), grid)

    date_window = Window.partitionBy("client", "step").orderBy("trade_day")
    prior_dates = date_window.rowsBetween(Window.unboundedPreceding, -1)
    history = steps.select(
        "*", *by_horizon("past", lambda tau: F.sum(f"pnl_{tau}").over(prior_dates))
    )
    step_window = Window.partitionBy("client", "trade_day").orderBy("step")
    cumulative_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    curves = history.where(f"past_{HORIZONS[0]} IS NOT NULL").select(
        "client",
        "trade_day",
        "choice",
        *by_horizon("past", lambda tau: F.sum(f"past_{tau}").over(cumulative_window)),
        *by_horizon("today", lambda tau: F.sum(f"pnl_{tau}").over(cumulative_window)),
    )

    def select_best_candidate(tau: int) -> Column:
        past_pnl = rounded_sort_key(F.col(f"past_{tau}"), TIE_DECIMALS)
        day_pnl = F.col(f"today_{tau}").alias("pnl")
        return F.max(F.struct(past_pnl, "choice.merit", "choice.step", day_pnl))

    return explode_by_horizon(
        curves.groupBy("client", "trade_day").agg(
            *by_horizon("best", select_best_candidate)
        ),
        ["client", "trade_day"],
        lambda tau: {
            "theta": grid.theta_at(F.col(f"best_{tau}.step")),
            "day_pnl": F.col(f"best_{tau}.pnl"),
        },
    )


def _densify_steps(buckets: DataFrame, grid: Grid) -> DataFrame:
    """Return a row per client and date for step 0 and every step the client has on any date.

    ``choice`` is the preferred candidate from that step up to, but excluding, the next such step.
    """
    observed_steps = F.collect_set("step").over(Window.partitionBy("client"))
    edges = F.sort_array(F.array_union(observed_steps, F.lit([0, grid.steps])))
    profits = F.struct(*(f"pnl_{tau}" for tau in HORIZONS))
    client_days = (
        buckets.withColumn("edges", edges)
        .groupBy("client", "trade_day")
        .agg(
            F.first("edges").alias("edges"),
            F.map_from_entries(F.collect_list(F.struct("step", profits))).alias(
                "by_step"
            ),
        )
    )
    steps = client_days.select("*", F.posexplode("edges").alias("edge", "step"))
    return (
        steps.where(F.col("step") < grid.steps)
        .withColumn("profits", F.try_element_at("by_step", "step"))
        .select(
            "client",
            "trade_day",
            "step",
            grid.favourite(F.col("step"), F.expr("edges[edge + 1] - 1")).alias(
                "choice"
            ),
            *by_horizon("pnl", lambda tau: F.expr(f"coalesce(profits.pnl_{tau}, 0)")),
        )
    )
