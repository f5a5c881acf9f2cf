"""Run all five trade studies as a single resumable pipeline."""

from collections.abc import Callable
from dataclasses import asdict
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.functions.frames import union_all
from desklens.operators.flow.splits import TRAIN
from desklens.operators.models.adversity import labelled_features
from desklens.operators.models.examples import TreeSettings
from desklens.operators.scale.concurrency import map_concurrently
from desklens.plans.backtesting import backtest_strategies
from desklens.plans.client_reports import report_adversity, report_client_pnl
from desklens.plans.modelling import (
    MODELS_SUBDIR,
    load_or_train,
    publish_thresholds,
    train_models,
)
from desklens.plans.stages import StageLog
from desklens.sources.filesystem import join_path
from desklens.sources.reports import is_published, read_report
from desklens.sources.tables import Source
from desklens.sources.tape import compute_tape_fingerprint, open_tape


class _Stage(NamedTuple):
    run: Callable[[], object]
    reports: tuple[str, ...]


def run_study(
    spark: SparkSession,
    tape: Source,
    output_dir: str,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Run the five trade studies in order, and return each report's stage and row count.

    Each stage is logged in ``_stages`` as started, then as finished once all its reports are
    published. A rerun with the same tape and settings skips completed stages.
    """
    trades = open_tape(spark, tape)
    inputs = {"tape": compute_tape_fingerprint(trades), "settings": asdict(settings)}
    get_features = cache(lambda: labelled_features(trades))

    def tune_thresholds() -> None:
        models = load_or_train(
            trades,
            join_path(output_dir, MODELS_SUBDIR),
            settings=settings,
            features=get_features,
        )
        publish_thresholds(
            models.score_trades(get_features().where(F.col("split") != TRAIN)),
            output_dir,
        )

    stages = (
        _Stage(
            lambda: report_adversity(spark, trades, output_dir), ("adversity_profile",)
        ),
        _Stage(lambda: report_client_pnl(spark, trades, output_dir), ("client_pnl",)),
        _Stage(
            lambda: train_models(
                spark, trades, output_dir, settings=settings, features=get_features
            ),
            ("split_metrics", "horizon_metrics", "model_selection"),
        ),
        _Stage(tune_thresholds, ("client_thresholds", "threshold_curve")),
        _Stage(
            lambda: backtest_strategies(spark, trades, output_dir),
            ("strategy_summary",),
        ),
    )
    stage_by_report = {}
    for stage_number, stage in enumerate(stages, start=1):
        all_published = all(
            is_published(spark, output_dir, report) for report in stage.reports
        )
        StageLog(spark, output_dir).run(
            str(stage_number), inputs, stage.run, redo=not all_published
        )
        stage_by_report.update(dict.fromkeys(stage.reports, stage_number))

    def summarize_report(report: str) -> DataFrame:
        return read_report(spark, output_dir, report).select(
            F.lit(report).alias("report"),
            F.lit(stage_by_report[report]).alias("stage"),
            F.count("*").alias("row_count"),
        )

    return union_all(
        map_concurrently(spark, summarize_report, stage_by_report).values()
    )
