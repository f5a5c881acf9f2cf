"""Recalibrate bootstrapped swap curves as rate ticks arrive."""

from pyspark.sql import DataFrame, SparkSession

from desklens.operators.rates.bootstrap import bootstrap, get_swap_nodes
from desklens.operators.rates.curves import assemble_curves
from desklens.operators.scale.concurrency import run_concurrently
from desklens.plans.quote_ticks import CURVE_PARTITION_EXPR, QuoteStore
from desklens.sources.filesystem import join_path
from desklens.sources.versioned import KeyedTable
from desklens.streaming.runner import StreamingJob

_SCHEMA = (
    "curve_id bigint, status string, pillar_ids array<int>, days array<int>,"
    " swap_linear_log_df array<double>, swap_avgquad_log_df array<double>"
)


class CurveRecalibration(StreamingJob):
    """Publishes the opening curves, then recalibrates only those whose quotes change in a batch.

    Each curve is one row in ``curves``, so an upsert replaces it entirely. A curve that becomes
    invalid is withdrawn by upserting a row without discount factors.
    """

    def __init__(
        self, spark: SparkSession, folder: str, opening_quotes: DataFrame
    ) -> None:
        super().__init__(folder)
        self.quotes = QuoteStore(spark, folder)
        self.curves = KeyedTable(
            spark,
            join_path(folder, "curves"),
            _SCHEMA,
            ["curve_id"],
            CURVE_PARTITION_EXPR,
        )
        run_concurrently(
            spark,
            lambda: self.quotes.seed(opening_quotes),
            lambda: self.curves.commit(0, bootstrap(assemble_curves(opening_quotes))),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        self.quotes.apply(batch_df, version)
        quotes = self.quotes.table.matching(
            self.quotes.table.changes(version).select("curve_id")
        )
        self.curves.commit(version, bootstrap(assemble_curves(quotes)))

    def result(self) -> DataFrame:
        return get_swap_nodes(self.curves.read())
