"""Backtest quoting strategies on the trade tape and publish a CSV comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.operators.flow.splits import (
    CALENDAR_ORDER,
    TEST,
    DateSplit,
    parse_split_name,
)
from desklens.operators.flow.tape import get_timestamped_trades, untimed_trades
from desklens.operators.models.adversity import with_model_alpha
from desklens.operators.models.examples import TreeSettings
from desklens.operators.quoting.backtest import FIGURES, compare_strategies
from desklens.operators.scale.concurrency import run_concurrently
from desklens.plans.modelling import MODELS_SUBDIR, get_alpha_model
from desklens.sources.filesystem import join_path
from desklens.sources.publication import publishing
from desklens.sources.reports import write_report
from desklens.sources.tables import Source, write_table
from desklens.sources.tape import open_tape
from desklens.sources.workspace import materialize


def backtest_strategies(
    spark: SparkSession,
    tape: Source,
    output_dir: str,
    split: str = TEST,
    date_order: str = CALENDAR_ORDER,
) -> DataFrame:
    """Backtest all strategies and standard scenarios on one split; publish ``strategy_summary``.

    An unknown or empty split raises an error. Trades without a valid timestamp are written to
    ``untimed_trades``.
    """
    trades = open_tape(spark, tape)
    split = parse_split_name(split)
    _, split_trades = _get_split_dates_and_trades(trades, split, date_order)
    with publishing(spark, output_dir) as staging_dir:
        return _compare_strategies(trades, split_trades, split, staging_dir)


def backtest_with_model(
    spark: SparkSession,
    tape: Source,
    output_dir: str,
    split: str = TEST,
    models_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
    date_order: str = CALENDAR_ORDER,
) -> DataFrame:
    """Compare strategies with quotes widened by the predicted probability of an adverse trade.

    The backtested trades and their alpha scores are published as ``alphas``. The model is loaded
    or trained; if neither is possible, scoring falls back to the spread-based score.
    """
    trades = open_tape(spark, tape)
    split = parse_split_name(split)
    date_split, split_trades = _get_split_dates_and_trades(trades, split, date_order)
    models_dir = models_dir or join_path(output_dir, MODELS_SUBDIR)
    model = get_alpha_model(trades, models_dir, settings, date_order, date_split)
    with publishing(spark, output_dir) as staging_dir:
        scored_trades = write_table(
            with_model_alpha(split_trades, model), staging_dir, "alphas"
        )
        return _compare_strategies(trades, scored_trades, split, staging_dir)


def _get_split_dates_and_trades(
    trades: DataFrame, split: str, date_order: str
) -> tuple[DateSplit, DataFrame]:
    timestamped_trades = get_timestamped_trades(trades)
    date_split = DateSplit.of(timestamped_trades, date_order).require(split)
    return date_split, timestamped_trades.where(date_split.holds(split))


def _compare_strategies(
    trades: DataFrame, split_trades: DataFrame, split: str, staging_dir: str
) -> DataFrame:
    metrics, _ = run_concurrently(
        trades.sparkSession,
        lambda: materialize(compare_strategies(split_trades)),
        lambda: write_table(untimed_trades(trades), staging_dir, "untimed_trades"),
    )
    summary = metrics.select("strategy", F.lit(split).alias("split"), *FIGURES)
    write_report(summary, staging_dir, "strategy_summary", "strategy")
    return summary
