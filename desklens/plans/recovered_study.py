"""Run the model and quoting studies on a tape that includes trades with recovered timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.functions.text import read_date, read_seconds
from desklens.operators.flow.splits import SPLITS, TEST, assign_trade_splits
from desklens.operators.flow.tape import get_timestamped_trades
from desklens.operators.models.adversity import AdversityModels, labelled_features
from desklens.operators.models.examples import TreeSettings
from desklens.operators.quoting.backtest import FIGURES, figures_by_split
from desklens.operators.scale.concurrency import run_concurrently
from desklens.plans.loading import TAPE, load_tape
from desklens.plans.modelling import publish_quality, publish_thresholds
from desklens.sources.filesystem import join_path
from desklens.sources.publication import publishing
from desklens.sources.reports import write_report
from desklens.sources.tables import Source
from desklens.sources.tape import open_tape
from desklens.sources.workspace import materialize

# Separate from ``models`` so that jobs on the strictly parsed and recovered tapes never share models.
RECOVERED_MODELS = "recovered_models"

_HEADLINES = ("total_net_pnl", "sharpe_like_score", "fill_rate", "average_delta_bid")


def study_recovered_tape(
    spark: SparkSession,
    tape: Source,
    output_dir: str,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Load the tape with lenient timestamp parsing, then train, tune and backtest on it.

    Recovered trades are ordered by timestamp, count towards the history of later trades, and may
    add dates that shift the split boundaries. The result, also published as ``study_summary``, has
    each split's size and log loss alongside each strategy's key metrics.

    Also publishes the date-partitioned ``tape``, which other jobs accept as input, the remaining
    ``untimed_trades``, and the reports of ``tune-externalization`` and ``backtest-strategies``.
    These are committed atomically at the end, so a failed run leaves the previous ones unchanged.
    """
    with publishing(spark, output_dir) as staging_dir:
        load_tape(spark, tape, staging_dir, recover=True)
        trades = open_tape(spark, join_path(staging_dir, TAPE))
        features_df = labelled_features(trades)
        losses, backtest_metrics = run_concurrently(
            spark,
            lambda: _train_and_tune(
                features_df,
                staging_dir,
                join_path(output_dir, RECOVERED_MODELS),
                settings,
            ),
            lambda: _run_backtest(trades, staging_dir),
        )
        split_stats = _compute_split_sizes(trades).join(losses, "split")
        columns = ("split", "strategy", *split_stats.drop("split").columns, *_HEADLINES)
        summary = materialize(
            split_stats.join(backtest_metrics, "split").select(*columns)
        )
        split_order = F.array_position(F.lit(list(SPLITS)), F.col("split"))
        write_report(summary, staging_dir, "study_summary", split_order, "strategy")
    return summary


def _train_and_tune(
    table: DataFrame, output_dir: str, models_dir: str, settings: TreeSettings
) -> DataFrame:
    models = AdversityModels.train(table, models_dir, settings=settings)
    scores = models.score_trades(table)
    metrics, _ = run_concurrently(
        table.sparkSession,
        lambda: publish_quality(models, scores, output_dir),
        lambda: publish_thresholds(scores, output_dir),
    )
    return metrics.select("split", "log_loss", "baseline_log_loss")


def _run_backtest(trades: DataFrame, output_dir: str) -> DataFrame:
    grouped_runs = figures_by_split(get_timestamped_trades(trades)).groupBy(
        "strategy", "split"
    )
    metrics = materialize(
        grouped_runs.agg(*(F.avg(name).alias(name) for name in FIGURES))
    )
    write_report(
        metrics.where(F.col("split") == TEST),
        output_dir,
        "strategy_summary",
        "strategy",
    )
    return metrics


def _compute_split_sizes(trades: DataFrame) -> DataFrame:
    day = read_date(F.col("trade_date"))
    seconds = read_seconds(F.col("trade_time"))
    return (
        assign_trade_splits(trades)
        .groupBy("split")
        .agg(
            F.count_distinct("trade_day").cast("int").alias("dates"),
            F.count("*").alias("trades"),
            F.count_if(day.isNull() | seconds.isNull()).alias("recovered_trades"),
        )
    )
