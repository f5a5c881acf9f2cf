"""Client adversity and profitability queries."""

from pyspark.sql import DataFrame, SparkSession

from desklens.operators.flow import clients
from desklens.plans.client_reports import report_adversity, report_client_pnl
from desklens.sources.tables import read_table
from desklens.sources.workspace import new_scratch_path


def adversity_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each client's trades that lose money at each horizon."""
    trades = read_table(spark, data_dir, "trades")
    return report_adversity(spark, trades, new_scratch_path(spark, "adversity"))


def client_pnl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's expected PnL per trade and break-even half-spread."""
    trades = read_table(spark, data_dir, "trades")
    return report_client_pnl(spark, trades, new_scratch_path(spark, "client-pnl"))


def client_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each client as profitable or costly."""
    return clients.classify_clients(read_table(spark, data_dir, "trades"))


def client_class_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each client by week and flag the weeks in which its class changes."""
    return clients.weekly_classes(read_table(spark, data_dir, "trades"))


def breakeven_spread_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each client's break-even half-spread from the training split on its test trades."""
    return clients.break_even_holdout(read_table(spark, data_dir, "trades"))


def approx_markout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of PnL per trade, by client and horizon."""
    return clients.pnl_quantiles(read_table(spark, data_dir, "trades"))
