"""Training examples, hyperparameters and cluster resource limits for the tree models."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desklens.functions.markouts import HORIZONS, FUTURE_MID_COLUMNS
from desklens.operators.models.inputs import Encoder
from desklens.operators.scale.concurrency import run_concurrently
from desklens.operators.scale.numbering import number_rows
from desklens.sources.workspace import materialize

# Memory budget for concurrent model fits, in bytes per cluster core.
FIT_BYTES_SETTING = "spark.desklens.fitBytesPerCore"
_DEFAULT_FIT_BYTES = 256 << 20

# Target number of cells (rows x features) per training task.
_TASK_CELLS = 1_000_000
_NOT_LEARNED = (
    "client",
    "instrument",
    *FUTURE_MID_COLUMNS,
    *(f"pnl_{tau}" for tau in HORIZONS),
)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the gradient-boosted and random forest models.

    ``max_train_rows`` only limits model fitting. Above it, both models train on the same sample,
    drawn across all training dates by hashing the trade ID. Rates, medians and the client
    vocabulary still use the full training set, and every trade is scored.

    Boosting selects the round with the lowest log loss on a ``holdout_share`` of the sample, and
    stops early after ``patience`` consecutive rounds without improvement. Split search is batched
    over ``rounds_per_pass`` rounds, each using a ``boosted_input_share`` of the features so that
    the trees differ. Setting both to 1 runs a full split search for every round.
    """

    max_train_rows: int = 50_000
    learning_rate: float = 0.025
    l2_penalty: float = 0.1
    max_rounds: int = 450
    patience: int = 30
    holdout_share: float = 0.15
    boosted_leaves: int = 31
    boosted_depth: int = 6
    boosted_leaf_rows: int = 120
    boosted_bins: int = 255
    rounds_per_pass: int = 15
    boosted_input_share: float = 0.3
    forest_trees: int = 250
    forest_depth: int = 14
    forest_leaf_rows: int = 150
    forest_bins: int = 32
    seed: int = 42

    @property
    def fewest_leaf_rows(self) -> int:
        return min(self.boosted_leaf_rows, self.forest_leaf_rows)


@dataclass(frozen=True)
class Examples:
    """Sampled training rows, with a ``held_out`` flag marking the boosting holdout set.

    Clients are one-hot encoded, and splitting on an indicator isolates that client's rows in one
    node. Indicators for clients with fewer examples than the minimum leaf size are therefore
    unusable, and are omitted because MLlib stores features densely. This caps the indicators at
    one per ``fewest_leaf_rows`` examples, regardless of client cardinality.
    """

    rows: DataFrame
    count: int
    held_out: int
    encoder: Encoder
    settings: TreeSettings

    @classmethod
    def draw(
        cls, train_df: DataFrame, folder: str, settings: TreeSettings
    ) -> "Examples":
        """Sample labelled training rows, and save an encoder fitted on all rows to a new ``folder``.

        Rows are sampled, partitioned and sorted by value, so fits are independent of the tape's
        storage layout. Sorting by client also lets consecutive rows follow the same tree paths.
        """
        (sample_df, sample_count, holdout_count, frequent_clients), encoder = (
            run_concurrently(
                train_df.sparkSession,
                lambda: _sample_examples(train_df, settings),
                lambda: Encoder.fit(train_df, folder),
            )
        )
        encoder = encoder.with_indicators_of(frequent_clients, folder)
        examples_df = (
            encoder.prepare(sample_df)
            .repartition(
                math.ceil(sample_count * len(encoder.input_names) / _TASK_CELLS),
                "trade_id",
            )
            .sortWithinPartitions("client", "side", "trade_id")
            .drop(*_NOT_LEARNED)
        )
        return cls(
            examples_df.checkpoint(), sample_count, holdout_count, encoder, settings
        )

    def tasks_for(self, cells_per_row: int) -> int:
        """Return the task count for a step that processes ``cells_per_row`` values per example."""
        return math.ceil(self.count * cells_per_row / _TASK_CELLS)

    @property
    def fit_bytes(self) -> int:
        """Bytes MLlib caches for a forest (the larger fit): per row, one value per feature and three per tree."""
        return (
            4
            * self.count
            * (len(self.encoder.input_names) + 3 * self.settings.forest_trees)
        )

    @property
    def fits_at_once(self) -> int:
        spark = self.rows.sparkSession
        bytes_per_core = int(spark.conf.get(FIT_BYTES_SETTING, str(_DEFAULT_FIT_BYTES)))
        return max(
            1, spark.sparkContext.defaultParallelism * bytes_per_core // self.fit_bytes
        )

    @property
    def forests_at_once(self) -> int:
        """Minimum number of concurrent forest fits needed to saturate all cores."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return math.ceil(cores / self.tasks_for(len(self.encoder.input_names)))


def _sample_examples(
    train_df: DataFrame, settings: TreeSettings
) -> tuple[DataFrame, int, int, list[str]]:
    """Return the sample, its size, the holdout size and the clients meeting the minimum leaf size."""
    total_count = train_df.count()
    sample_count = min(total_count, settings.max_train_rows)
    holdout_count = min(
        math.ceil(round(settings.holdout_share * sample_count, 6)), sample_count - 1
    )
    sample_key = (
        F.pmod(F.xxhash64("trade_id", F.lit(settings.seed)), F.lit(2**53)) / 2**53
    )
    # Rank only the lowest sample keys. Oversampling by 2x plus a margin leaves enough rows.
    candidates_df = train_df.withColumn("draw", sample_key).where(
        F.col("draw") * total_count < 2 * sample_count + 100
    )
    # Materialize the candidates first because ranking scans its input twice.
    ranked_df = number_rows(
        materialize(candidates_df), [], ["draw", "trade_id"], "rank"
    )
    sample_df = ranked_df.where(F.col("rank") <= sample_count)
    client_counts_df = sample_df.groupBy("client").count().dropna()
    frequent_clients = client_counts_df.where(
        F.col("count") >= settings.fewest_leaf_rows
    ).collect()
    flagged_df = sample_df.withColumn("held_out", F.col("rank") <= holdout_count)
    return (
        flagged_df,
        sample_count,
        holdout_count,
        sorted(row.client for row in frequent_clients),
    )
