"""Queries for quoting strategies and their backtests on the historical trade tape."""

from pyspark.sql import DataFrame, SparkSession

from desklens.functions.frames import union_all
from desklens.functions.quotes import BASELINES, INVENTORY_SKEW
from desklens.operators.flow.tape import get_timestamped_trades
from desklens.operators.quoting import backtest, inputs, states
from desklens.operators.quoting.replay import RUN_KEYS, fill_probabilities, replay
from desklens.operators.quoting.scenarios import scenario_pages
from desklens.operators.scale.series import SERIES_KEYS, Series
from desklens.plans.backtesting import backtest_strategies
from desklens.sources.tables import read_table
from desklens.sources.workspace import new_scratch_path

SEARCHED_SKEWS = (0.3, 0.6, 0.9)
SEARCHED_DEAD_ZONES = (0, 75, 150)

_SETTLEMENT_COLUMNS = ("filled", "fill_price", "pnl", "inventory")


def inventory_skew_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bid and ask offsets per market state, skewed by inventory and time of day."""
    quotes = states.compute_skewed_quotes(read_table(spark, data_dir, "market_states"))
    return quotes.select("state_id", "delta_bid", "delta_ask")


def baseline_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fixed and volatility-scaled half-spreads for each market state."""
    quotes = states.compute_symmetric_quotes(
        read_table(spark, data_dir, "market_states")
    )
    return quotes.select("state_id", "strategy", "delta")


def quote_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, elapsed day fraction and adversity score per timestamped trade."""
    return _inputs(spark, data_dir).rows.select("trade_id", "sigma", "eta", "alpha")


def daily_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-day realized volatility per instrument and date."""
    return inputs.daily_sigma(_read_timestamped_trades(spark, data_dir))


def fill_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill probability at the volatility-scaled quote per trade and stored scenario."""
    trades = _inputs(spark, data_dir)
    pages = scenario_pages(read_table(spark, data_dir, "fill_scenarios"))
    return union_all(fill_probabilities(trades, page) for page in pages)


def baseline_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the two symmetric strategies and return the ledger of fills, PnL and inventory."""
    ledger = replay(_inputs(spark, data_dir), BASELINES)
    return ledger.selectExpr(
        *RUN_KEYS, "trade_id", "delta_bid AS delta", *_SETTLEMENT_COLUMNS
    )


def inventory_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the skewed strategy, where each fill updates the inventory for the next quote."""
    ledger = replay(_inputs(spark, data_dir), [INVENTORY_SKEW])
    return ledger.select(
        "scenario_id", "trade_id", "delta_bid", "delta_ask", *_SETTLEMENT_COLUMNS
    )


def daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily backtest PnL, gross and net of the closing inventory penalty."""
    metric_columns = (
        "trades",
        "fills",
        "gross_pnl",
        "closing_inventory",
        "penalty",
        "net_pnl",
    )
    return _compute_daily_results(spark, data_dir).select(
        *RUN_KEYS, *SERIES_KEYS, *metric_columns
    )


def pnl_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative net PnL, running peak and drawdown per run and date."""
    metric_columns = (
        "net_pnl",
        "cumulative_pnl",
        "peak_pnl",
        "drawdown",
        "max_drawdown",
    )
    curves = backtest.equity_curves(_compute_daily_results(spark, data_dir))
    return curves.select(*RUN_KEYS, "trade_day", *metric_columns)


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twelve PnL, risk, fill and inventory metrics per split, strategy and scenario."""
    return backtest.figures_by_split(_read_timestamped_trades(spark, data_dir))


def quote_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three strategies on the test split, averaging over the standard scenarios."""
    trades = read_table(spark, data_dir, "trades")
    return backtest_strategies(spark, trades, new_scratch_path(spark, "backtest"))


def quote_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search skew strength and dead zone, selecting on validation and scoring on test."""
    return backtest.search_skew(
        _read_timestamped_trades(spark, data_dir), SEARCHED_SKEWS, SEARCHED_DEAD_ZONES
    )


def scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three strategies over the full tape for each stored scenario."""
    scenarios = read_table(spark, data_dir, "fill_scenarios")
    metric_columns = (
        "total_net_pnl",
        "total_penalty",
        "sharpe_like_score",
        "max_drawdown",
        "fill_rate",
    )
    sweep_results = backtest.sweep_scenarios(
        _read_timestamped_trades(spark, data_dir), scenarios
    )
    return sweep_results.select(
        "scenario_id", "strategy", *metric_columns, "score_rank"
    )


def _read_timestamped_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_timestamped_trades(read_table(spark, data_dir, "trades"))


def _inputs(spark: SparkSession, data_dir: str) -> Series:
    return inputs.build_quote_inputs(_read_timestamped_trades(spark, data_dir))


def _compute_daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.close_days(replay(_inputs(spark, data_dir)))
