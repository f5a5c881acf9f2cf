"""Streaming jobs that append one externalization decision or scoring response per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.functions.frames import nullify_non_finite
from desklens.functions.markouts import LONGEST_HORIZON, require_horizon, spread_score
from desklens.operators.flow.buckets import Buckets
from desklens.operators.flow.splits import VALIDATION, assign_trade_splits
from desklens.operators.flow.thresholds import tune
from desklens.operators.models.adversity import AdversityModels
from desklens.operators.scale.concurrency import run_concurrently
from desklens.operators.scale.lookup import Lookup
from desklens.sources.filesystem import (
    join_path,
    exists,
    read_json,
    unique_name,
    write_json,
)
from desklens.sources.versioned import (
    AppendOnlyTable,
    KeyedTable,
    partition_by_id_range,
)
from desklens.streaming.runner import StreamingJob

# Default shared threshold when there is no tuning data. No score exceeds it.
_INTERNALIZE_ALL_THRESHOLD = 1.0


class Externalization(StreamingJob):
    """Internalizes or externalizes each trade using its client's threshold or the shared fallback.

    Thresholds are tuned on the stored tape on the first run in an output folder. A restarted stream
    reloads them, so its decisions stay consistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tape: DataFrame,
        tau: int = LONGEST_HORIZON,
    ) -> None:
        super().__init__(folder)
        schema = "trade_id bigint, score double, theta double, rule string, externalized boolean"
        self.decisions = AppendOnlyTable(spark, join_path(folder, "decisions"), schema)
        manifest_path = join_path(folder, "thresholds.json")
        if not exists(spark, manifest_path):
            write_json(spark, manifest_path, self._tune(tape, require_horizon(tau)))
        manifest = read_json(spark, manifest_path)
        self.shared_theta = manifest["shared_theta"]
        self.client_thetas = Lookup.open(
            spark, join_path(folder, manifest["client_thetas"])
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return nullify_non_finite(stream).select(
            "trade_id", "client", spread_score().alias("score")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        theta = F.coalesce("theta", F.lit(self.shared_theta))
        decisions = self.client_thetas.attach(batch_df, ["client"], "trade_id").select(
            "trade_id",
            "score",
            theta.alias("theta"),
            F.expr("if(theta IS NULL, 'shared', 'client') AS rule"),
            (F.col("score") > theta).alias("externalized"),
        )
        self.decisions.append(batch_id, decisions)

    def result(self) -> DataFrame:
        return self.decisions.read()

    def _tune(self, tape: DataFrame, tau: int) -> dict:
        buckets = Buckets.of_trades(
            assign_trade_splits(tape, VALIDATION), ["client"]
        ).stored()
        horizon_filter = F.col("tau") == tau
        table_name = unique_name("thresholds")
        client_thresholds = tune(buckets).where(
            horizon_filter & F.col("client").isNotNull()
        )
        _, shared_row = run_concurrently(
            tape.sparkSession,
            lambda: Lookup.store(
                client_thresholds.select("client", "theta"),
                join_path(self.folder, table_name),
            ),
            lambda: tune(buckets.pooled()).where(horizon_filter).first(),
        )
        theta = shared_row.theta if shared_row else _INTERNALIZE_ALL_THRESHOLD
        return {"tau": tau, "shared_theta": theta, "client_thetas": table_name}


class RequestScoring(StreamingJob):
    """Scores each request exactly once, deduplicating across all batches."""

    def __init__(
        self, spark: SparkSession, folder: str, models: AdversityModels
    ) -> None:
        super().__init__(folder)
        self.models = models
        schema = "request_id bigint, tau int, status string, probability double"
        self.answers = KeyedTable(
            spark,
            join_path(folder, "answers"),
            schema,
            ["request_id"],
            partition_by_id_range("request_id"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_requests = self.answers.unseen(batch_df.distinct(), before=batch_id)
        self.answers.commit(batch_id, self.models.score_requests(new_requests))

    def result(self) -> DataFrame:
        return self.answers.read()
