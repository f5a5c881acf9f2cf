"""Queries for tuning and evaluating externalization thresholds on the spread-based score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from desklens.operators.flow import retuning, thresholds
from desklens.operators.flow.buckets import Buckets, Grid
from desklens.operators.flow.splits import SPLITS, TEST, VALIDATION, assign_trade_splits
from desklens.operators.flow.tape import get_timestamped_trades
from desklens.sources.tables import read_table

FIXED_THETA = 0.5
DESK_CANDIDATE_THRESHOLDS = (0.5, 0.9, 0.35, 0.65, 1.0, 0.2, 0.0)


def threshold_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the desk's PnL per client when trades scoring above 0.5 are externalized."""
    buckets = _build_score_buckets(
        spark, data_dir, ["client"], SPLITS, Grid((FIXED_THETA,))
    )
    return thresholds.earnings_at(buckets, FIXED_THETA).where("client IS NOT NULL")


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation PnL per horizon over a grid of 101 thresholds."""
    return thresholds.validation_curve(
        _build_score_buckets(spark, data_dir, [], [VALIDATION])
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the desk candidate that maximizes validation PnL per instrument and horizon."""
    buckets = _build_score_buckets(
        spark, data_dir, ["instrument"], [VALIDATION], Grid(DESK_CANDIDATE_THRESHOLDS)
    )
    return thresholds.tune(buckets).select(
        "instrument", "tau", "theta", "validation_pnl"
    )


def optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune one threshold per horizon on the validation split and evaluate it on test."""
    tuned_thresholds = thresholds.tune(_build_score_buckets(spark, data_dir, []))
    return tuned_thresholds.select("tau", "theta", "validation_pnl", "test_pnl")


def client_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune one threshold per client and horizon on the validation split and evaluate it on test."""
    tuned_thresholds = thresholds.client_thresholds(
        _build_score_buckets(spark, data_dir, ["client"])
    )
    return tuned_thresholds.select(
        "client", "tau", "theta_star", "validation_pnl", "final_pnl"
    )


def threshold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mean client threshold and total test PnL per horizon, per client and overall."""
    return thresholds.summarize_thresholds(client_thresholds(spark, data_dir))


def externalization_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test PnL uplift of four externalization policies at each horizon."""
    return thresholds.compare_policies(
        _build_score_buckets(spark, data_dir, ["client"])
    )


def walk_forward_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retune each client's threshold at the start of each day and compute that day's PnL."""
    return retuning.walk_forward_thresholds(
        get_timestamped_trades(read_table(spark, data_dir, "trades"))
    )


def _build_score_buckets(
    spark: SparkSession,
    data_dir: str,
    group_keys: Sequence[str],
    splits: Sequence[str] = (VALIDATION, TEST),
    grid: Grid = Grid(),
) -> Buckets:
    trades = assign_trade_splits(read_table(spark, data_dir, "trades"), *splits)
    return Buckets.of_trades(trades, group_keys, grid)
