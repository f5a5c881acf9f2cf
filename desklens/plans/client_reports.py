"""Generate sorted per-client CSV reports from the trade tape."""

from pyspark.sql import DataFrame, SparkSession

from desklens.functions.markouts import HORIZONS
from desklens.operators.flow.clients import adversity_profile, expected_pnl
from desklens.sources.reports import write_report
from desklens.sources.tables import Source
from desklens.sources.tape import open_tape
from desklens.sources.workspace import materialize


def report_adversity(spark: SparkSession, tape: Source, output_dir: str) -> DataFrame:
    """Publish ``adversity_profile``: the percentage of each client's trades that lose money."""
    return _publish(
        adversity_profile(open_tape(spark, tape)), output_dir, "adversity_profile"
    )


def report_client_pnl(spark: SparkSession, tape: Source, output_dir: str) -> DataFrame:
    """Publish ``client_pnl``: each client's expected PnL and break-even half-spread."""
    return _publish(expected_pnl(open_tape(spark, tape)), output_dir, "client_pnl")


def publish_client_reports(trades: DataFrame, output_dir: str) -> None:
    """Publish both reports from any trades DataFrame with client, size and price columns."""
    _publish(adversity_profile(trades), output_dir, "adversity_profile")
    _publish(expected_pnl(trades), output_dir, "client_pnl")


def _publish(client_metrics: DataFrame, output_dir: str, name: str) -> DataFrame:
    client_metrics = materialize(client_metrics)
    column_renames = {f"tau_{tau}": f"tau={tau}" for tau in HORIZONS}
    write_report(
        client_metrics.withColumnsRenamed(column_renames), output_dir, name, "client"
    )
    return client_metrics
