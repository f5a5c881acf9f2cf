"""Jobs that train and apply the adverse-trade classifiers."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.functions.markouts import HORIZONS
from desklens.operators.flow.buckets import Buckets
from desklens.operators.flow.splits import (
    CALENDAR_ORDER,
    SPLITS,
    TRAIN,
    VALIDATION,
    DateSplit,
)
from desklens.operators.flow.tape import get_timestamped_trades, untimed_trades
from desklens.operators.flow.thresholds import (
    client_thresholds,
    shared_thresholds,
    summarize_thresholds,
    validation_curve,
)
from desklens.operators.models.adversity import (
    ALPHA_HORIZON,
    AdversityModels,
    labelled_features,
)
from desklens.operators.models.examples import TreeSettings
from desklens.operators.models.metrics import with_horizon_means
from desklens.operators.scale.concurrency import run_concurrently
from desklens.sources.filesystem import join_path
from desklens.sources.publication import publishing, read_published
from desklens.sources.reports import write_report
from desklens.sources.tables import Source, open_table, write_table
from desklens.sources.tape import open_tape
from desklens.sources.workspace import materialize

MODELS_SUBDIR = "models"


def load_or_train(
    trades: DataFrame,
    models_dir: str,
    horizons: Sequence[int] = HORIZONS,
    settings: TreeSettings = TreeSettings(),
    date_order: str = CALENDAR_ORDER,
    features: Callable[[], DataFrame] | None = None,
) -> AdversityModels:
    """Load the saved models for the horizons, or train them on ``trades`` if none exist.

    Callers that also need :func:`labelled_features` can pass ``features`` to avoid recomputing them.
    """
    if saved_models := AdversityModels.load(
        trades.sparkSession, models_dir, horizons, date_order
    ):
        return saved_models
    features_df = (
        features()
        if features
        else labelled_features(trades, (TRAIN, VALIDATION), date_order)
    )
    return AdversityModels.train(
        features_df, models_dir, horizons, settings, date_order
    )


def get_alpha_model(
    trades: DataFrame,
    models_dir: str,
    settings: TreeSettings = TreeSettings(),
    date_order: str = CALENDAR_ORDER,
    date_split: DateSplit | None = None,
) -> AdversityModels | None:
    """Load or train the model that scores trades for quoting.

    Returns None if no model is saved and the tape is too short for train and validation splits.
    Pass a precomputed ``date_split`` to avoid an extra scan of the tape.
    """
    models = AdversityModels.load(
        trades.sparkSession, models_dir, [ALPHA_HORIZON], date_order
    )
    if models is None:
        date_split = date_split or DateSplit.of(get_timestamped_trades(trades))
        if {TRAIN, VALIDATION} <= set(date_split.periods):
            return load_or_train(
                trades, models_dir, [ALPHA_HORIZON], settings, date_order
            )
    return models


def train_models(
    spark: SparkSession,
    tape: Source,
    output_dir: str,
    models_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
    date_order: str = CALENDAR_ORDER,
    features: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Train, select and save a classifier per horizon, and return evaluation metrics per split.

    Publishes ``split_metrics``, ``horizon_metrics`` and ``model_selection``, and quarantines
    ``untimed_trades``. Models are saved to ``models_dir``, which defaults to ``<output_dir>/models``.
    See :func:`load_or_train` for ``features``.
    """
    trades = open_tape(spark, tape)
    models_dir = models_dir or join_path(output_dir, MODELS_SUBDIR)
    with publishing(spark, output_dir) as staging_dir:
        models, scores = _train(
            trades, staging_dir, models_dir, settings, date_order, features
        )
        return publish_quality(models, scores, staging_dir)


def tune_externalization(
    spark: SparkSession,
    tape: Source,
    output_dir: str,
    models_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
    date_order: str = CALENDAR_ORDER,
) -> DataFrame:
    """Train the classifiers and tune externalization thresholds on their scores.

    Publishes the reports of both :func:`train_models` and :func:`publish_thresholds`.
    """
    trades = open_tape(spark, tape)
    models_dir = models_dir or join_path(output_dir, MODELS_SUBDIR)
    with publishing(spark, output_dir) as staging_dir:
        models, scores = _train(trades, staging_dir, models_dir, settings, date_order)
        _, thresholds = run_concurrently(
            spark,
            lambda: publish_quality(models, scores, staging_dir),
            lambda: publish_thresholds(scores, staging_dir),
        )
    return thresholds


def publish_thresholds(scores: DataFrame, output_dir: str) -> DataFrame:
    """Tune externalization thresholds per client and horizon, and return each one's test PnL.

    Publishes the input ``probabilities`` and the reports derived from them: ``client_thresholds``,
    ``threshold_curve`` and ``threshold_summary``.
    """
    with publishing(scores.sparkSession, output_dir) as staging_dir:
        probabilities = write_table(
            scores.where(F.col("split") != TRAIN), staging_dir, "probabilities"
        )
        buckets = Buckets.of_scores(probabilities, ["client"]).stored()
        thresholds = materialize(client_thresholds(buckets))
        report = thresholds.select("client", "tau", "theta_star", "final_pnl")
        curve = validation_curve(buckets).select("tau", "theta", "validation_pnl")
        summary = summarize_thresholds(thresholds)
        run_concurrently(
            scores.sparkSession,
            lambda: write_report(
                report, staging_dir, "client_thresholds", "client", "tau"
            ),
            lambda: write_report(curve, staging_dir, "threshold_curve", "tau", "theta"),
            lambda: write_report(
                summary, staging_dir, "threshold_summary", "scope", "client", "tau"
            ),
        )
    return thresholds.select(*report.columns, "keep_all_pnl")


def tune_shared_threshold(
    spark: SparkSession,
    tape: Source,
    output_dir: str,
    models_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Tune one threshold per horizon for all clients on the classifiers' validation scores.

    Publishes the input ``probabilities`` and the ``shared_thresholds`` report, with the test PnL
    of each threshold. Models are trained on the tape first if none are saved.
    """
    trades = open_tape(spark, tape)
    models_dir = models_dir or join_path(output_dir, MODELS_SUBDIR)
    features_df = labelled_features(trades)
    held_out = features_df.where(F.col("split") != TRAIN)
    models = load_or_train(
        trades, models_dir, settings=settings, features=lambda: features_df
    )
    with publishing(spark, output_dir) as staging_dir:
        probabilities = write_table(
            models.score_trades(held_out), staging_dir, "probabilities"
        )
        thresholds = materialize(shared_thresholds(Buckets.of_scores(probabilities)))
        write_report(thresholds, staging_dir, "shared_thresholds", "tau")
    return thresholds


def score_requests(
    spark: SparkSession,
    requests: Source,
    tape: Source,
    output_dir: str,
    models_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Publish and return ``answers``: each prospective trade's probability of being adverse.

    Models are trained on the tape first if none are saved. Requests with an unknown horizon or an
    unparseable date or time are not scored, and are listed in ``rejected_requests``.
    """
    requests = open_table(spark, requests, "score_requests")
    models_dir = models_dir or join_path(output_dir, MODELS_SUBDIR)
    models = load_or_train(open_tape(spark, tape), models_dir, settings=settings)
    predictions = models.score_requests(requests)
    with publishing(spark, output_dir) as staging_dir:
        rejected = write_table(predictions, staging_dir, "answers").where(
            "status <> 'ok'"
        )
        write_table(rejected.drop("probability"), staging_dir, "rejected_requests")
    return read_published(spark, output_dir, "answers", predictions.schema)


def _train(
    trades: DataFrame,
    staging_dir: str,
    models_dir: str,
    settings: TreeSettings,
    date_order: str,
    features: Callable[[], DataFrame] | None = None,
) -> tuple[AdversityModels, DataFrame]:
    features_df, _ = run_concurrently(
        trades.sparkSession,
        features or (lambda: labelled_features(trades, SPLITS, date_order)),
        lambda: write_table(untimed_trades(trades), staging_dir, "untimed_trades"),
    )
    models = AdversityModels.train(
        features_df, models_dir, HORIZONS, settings, date_order
    )
    return models, models.score_trades(features_df)


def publish_quality(
    models: AdversityModels, scores: DataFrame, output_dir: str
) -> DataFrame:
    """Publish the three model evaluation reports and return the metrics per split."""
    spark = scores.sparkSession
    metrics = materialize(with_horizon_means(models.quality(scores), ["split"]))
    by_split = metrics.where("tau = 0").drop("tau")
    by_horizon = metrics.where("tau > 0")
    selection = models.selection(spark)
    split_order = F.array_position(F.lit(list(SPLITS)), F.col("split"))
    run_concurrently(
        spark,
        lambda: write_report(by_split, output_dir, "split_metrics", split_order),
        lambda: write_report(
            by_horizon, output_dir, "horizon_metrics", split_order, "tau"
        ),
        lambda: write_report(selection, output_dir, "model_selection", "tau", "model"),
    )
    return by_split
