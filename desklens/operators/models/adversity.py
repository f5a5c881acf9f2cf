"""Train, select, save and apply one adverse-trade classifier per horizon."""

import math
import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from desklens.functions.frames import (
    create_literal_df,
    nullify_non_finite,
    explode_records,
    explode_by_horizon,
    union_all,
)
from desklens.functions.markouts import HORIZONS, require_horizon, spread_alpha
from desklens.functions.text import week_start
from desklens.operators.flow.splits import (
    CALENDAR_ORDER,
    SPLITS,
    TRAIN,
    VALIDATION,
    only,
)
from desklens.operators.flow.tape import (
    has_valid_timestamp,
    parse_timestamps,
    get_timestamped_trades,
)
from desklens.operators.models.examples import Examples, TreeSettings
from desklens.operators.models.inputs import (
    NUMERIC_FEATURES,
    Encoder,
    build_feature_table,
    build_split_features,
    build_standalone_features,
    with_outcomes,
)
from desklens.operators.models.metrics import (
    METRICS,
    compute_classification_metrics,
    log_loss,
)
from desklens.operators.models.requests import RequestDefaults
from desklens.operators.models.trees import (
    BOOSTED,
    KINDS,
    Classifier,
    apply_to,
    prepare_for_scoring,
    fit_classifiers,
    predict,
)
from desklens.operators.scale.balance import spread, get_parallelism
from desklens.operators.scale.concurrency import map_concurrently, run_concurrently
from desklens.sources.filesystem import (
    join_path,
    exists,
    list_names,
    read_json,
    write_json,
)
from desklens.sources.workspace import materialize, new_scratch_path

# The horizon whose classifier provides the adversity score for quoting.
ALPHA_HORIZON = 20

_MANIFEST = "manifest.json"
# Rows per task needed to amortize the cost of deserializing a model and traversing all its trees.
_TASK_REQUESTS = 30_000


def labelled_features(
    trades: DataFrame,
    required: Sequence[str] = SPLITS,
    date_order: str = CALENDAR_ORDER,
) -> DataFrame:
    """Build the feature table with splits and outcomes. Raise if a required split is empty."""
    return with_outcomes(build_split_features(trades, required, date_order))


def get_rounds_dir(models_dir: str, date_order: str = CALENDAR_ORDER) -> str:
    """Return the directory of saved boosting rounds, shared by jobs that use ``models_dir``."""
    return join_path(models_dir, "boosting", date_order)


@dataclass(frozen=True)
class AdversityModels:
    """The selected classifier for each horizon, with the artifacts needed for scoring.

    Each training run is saved as a new generation in the models directory. Its manifest is written
    last, so readers never load a partial generation, and running jobs keep the one they loaded.
    """

    home: str
    encoder: Encoder
    defaults: RequestDefaults
    classifiers: dict[int, Classifier]
    candidates: list[dict]

    @classmethod
    def train(
        cls,
        table: DataFrame,
        folder: str,
        horizons: Sequence[int] = HORIZONS,
        settings: TreeSettings = TreeSettings(),
        date_order: str = CALENDAR_ORDER,
    ) -> "AdversityModels":
        """Fit both model types per horizon on :func:`labelled_features` and save the better one.

        ``date_order`` records how the table was split. The models are loaded for that order only.
        Boosting resumes from any rounds that earlier runs on the same rows saved in ``folder``.
        """
        spark = table.sparkSession
        model_specs = list(product(map(require_horizon, horizons), KINDS))
        generation_dir = join_path(folder, f"generation-{time.time_ns()}")
        train_df = only(table, TRAIN)
        examples = Examples.draw(train_df, generation_dir, settings)
        encoder = examples.encoder
        classifiers, defaults = run_concurrently(
            spark,
            lambda: fit_classifiers(
                examples, model_specs, get_rounds_dir(folder, date_order)
            ),
            lambda: RequestDefaults.fit(train_df, encoder.filler.medians),
        )
        candidates = _compare_candidates(only(table, VALIDATION), encoder, classifiers)
        selected_kinds = _get_selected_models(candidates)
        selected = {
            clf.tau: clf for clf in classifiers if clf.kind == selected_kinds[clf.tau]
        }

        map_concurrently(
            spark,
            lambda tau: selected[tau].model.save(
                join_path(generation_dir, f"horizon-{tau}")
            ),
            selected,
        )
        manifest = {
            "settings": asdict(settings),
            "date_order": date_order,
            "defaults": defaults.values,
            "candidates": candidates,
        }
        write_json(spark, join_path(generation_dir, _MANIFEST), manifest)
        return cls(generation_dir, encoder, defaults, selected, candidates)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        horizons: Sequence[int] = HORIZONS,
        date_order: str = CALENDAR_ORDER,
    ) -> "AdversityModels | None":
        """Load the latest complete generation for the horizons and date order, or return None."""
        for name in reversed(list_names(spark, folder)):
            generation_dir = join_path(folder, name)
            if exists(spark, join_path(generation_dir, _MANIFEST)):
                manifest = read_json(spark, join_path(generation_dir, _MANIFEST))
                has_all_horizons = set(horizons) <= set(
                    _get_selected_models(manifest["candidates"])
                )
                if has_all_horizons and manifest.get("date_order") == date_order:
                    return cls._load_generation(
                        spark, generation_dir, manifest, horizons
                    )
        return None

    @classmethod
    def _load_generation(
        cls, spark: SparkSession, home: str, manifest: dict, horizons: Sequence[int]
    ) -> "AdversityModels":
        selected_kinds = _get_selected_models(manifest["candidates"])

        def load_classifier(tau: int) -> Classifier:
            return Classifier.load(
                tau, selected_kinds[tau], join_path(home, f"horizon-{tau}")
            )

        encoder, classifiers = run_concurrently(
            spark,
            lambda: Encoder.load(spark, home),
            lambda: map_concurrently(spark, load_classifier, horizons),
        )
        defaults = RequestDefaults(manifest["defaults"])
        return cls(home, encoder, defaults, classifiers, manifest["candidates"])

    def score_trades(
        self, table: DataFrame, keep: Sequence[str] = ("split",)
    ) -> DataFrame:
        """Return the outcome and score per trade and horizon for :func:`labelled_features` rows.

        All horizons are scored in one pass over the table. The scores are materialized before they
        are exploded by horizon, so inference runs only once however often the result is read.
        """
        horizons = list(self.classifiers)
        value_columns = ("adverse", "pnl", "probability")
        classifiers_by_column = {
            f"probability_{tau}": clf for tau, clf in self.classifiers.items()
        }
        outcome_columns = [
            f"{name}_{tau}" for name in value_columns[:-1] for tau in horizons
        ]
        id_columns = ["trade_id", *keep, "client"]
        scored = materialize(
            apply_to(
                prepare_for_scoring(table, self.encoder),
                classifiers_by_column,
                [*id_columns, *outcome_columns],
            )
        )
        horizon_scores = explode_by_horizon(
            scored,
            id_columns,
            lambda tau: {name: F.col(f"{name}_{tau}") for name in value_columns},
            horizons,
        )
        return horizon_scores.select("trade_id", "tau", *keep, "client", *value_columns)

    def score_requests(self, requests: DataFrame) -> DataFrame:
        """Fill defaults in prospective trades and score each valid one with its horizon's model."""
        passthrough_columns = ["request_id", "tau", "status"]
        filled_requests = materialize(
            self.defaults.complete(requests).sortWithinPartitions("tau")
        )
        valid_df = build_standalone_features(filled_requests.where("status = 'ok'"))
        request_counts = dict(valid_df.groupBy("tau").count().collect())
        max_partitions = get_parallelism(valid_df.sparkSession)

        def score_horizon(tau: int) -> DataFrame:
            num_partitions = min(
                math.ceil(request_counts.get(tau, 1) / _TASK_REQUESTS), max_partitions
            )
            horizon_requests = valid_df.where(F.col("tau") == tau).repartition(
                num_partitions, "request_id"
            )
            prepared = self.encoder.prepare(horizon_requests, "request_id")
            return apply_to(
                prepared, {"probability": self.classifiers[tau]}, passthrough_columns
            )

        rejected_df = filled_requests.where("status <> 'ok'").selectExpr(
            *passthrough_columns, "null AS probability"
        )
        return union_all(
            [
                *map_concurrently(
                    requests.sparkSession, score_horizon, HORIZONS
                ).values(),
                rejected_df,
            ]
        )

    def score_alone(self, trades: DataFrame, tau: int, output_column: str) -> DataFrame:
        """Score parsed trades without history, adding the probability as ``output_column``.

        The probability is null for trades without a valid timestamp.
        """
        features = build_standalone_features(
            trades.withColumn("original", F.struct(*trades.columns))
        )
        passthrough_columns = ["original", has_valid_timestamp().alias("timed")]
        prepared = self.encoder.prepare(spread(features, "trade_id"))
        scored = apply_to(
            prepared, {"probability": self.classifiers[tau]}, passthrough_columns
        )
        return scored.selectExpr(
            "original.*", f"if(timed, probability, null) AS {output_column}"
        )

    def quality(self, scores: DataFrame) -> DataFrame:
        """Compute metrics per split and horizon from the output of :meth:`score_trades`."""
        return compute_classification_metrics(
            scores, ["split", "tau"], _baseline_log_loss(self.encoder)
        )

    def selection(self, spark: SparkSession) -> DataFrame:
        """Return both candidates' validation metrics per horizon, flagging the selected one."""
        candidates_df = create_literal_df(spark, self.candidates)
        return candidates_df.withColumn(
            "val_trades", F.col("val_trades").cast("bigint")
        )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return ranked, impurity-based feature importances for each horizon's classifier.

        The one-hot client indicators are summed into a single feature.
        """
        num_numeric, records = len(NUMERIC_FEATURES), []
        for tau, kind, model in self.classifiers.values():
            importances = (
                model.featureImportances.toArray().tolist() + [0.0] * num_numeric
            )
            importances[num_numeric:] = [float(sum(importances[num_numeric:]))]
            records.append({"tau": tau, "model": kind, "shares": importances})
        importance_by_feature = F.map_from_arrays(
            F.lit([*NUMERIC_FEATURES, "client"]), "shares"
        )
        importance_df = create_literal_df(spark, records).select(
            "tau",
            "model",
            F.explode(importance_by_feature).alias("feature", "importance"),
        )
        rank_window = Window.partitionBy("tau").orderBy(F.desc("importance"), "feature")
        return importance_df.withColumn(
            "importance_rank", F.row_number().over(rank_window)
        )


def with_model_alpha(trades: DataFrame, models: AdversityModels | None) -> DataFrame:
    """Parse timestamps and add the quoting ``alpha``: the model score, else the spread proxy."""
    df = parse_timestamps(nullify_non_finite(trades)).withColumn(
        "proxy_alpha", spread_alpha()
    )
    if models is None:
        df = df.withColumn("model_probability", F.lit(None).cast("double"))
    else:
        df = models.score_alone(df, ALPHA_HORIZON, "model_probability")
    return df.withColumn("alpha", F.coalesce("model_probability", "proxy_alpha"))


def fit_and_score(
    train_df: DataFrame,
    rows: DataFrame,
    kind: str,
    tau: int,
    keep: Sequence[str],
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit a model on ``train_df`` and score ``rows``.

    The result has the ``keep`` columns, ``adverse`` and ``probability``.
    """
    label = F.col(f"adverse_{require_horizon(tau)}").alias("adverse")
    scratch_dir = new_scratch_path(train_df.sparkSession, "fit")
    examples = Examples.draw(train_df, scratch_dir, settings)
    classifier = Classifier.fit(examples, tau, kind, scratch_dir)
    return predict(rows, examples.encoder, {"probability": classifier}, [*keep, label])


def walk_forward_scores(
    trades: DataFrame, tau: int, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Score each week with boosted trees trained on an expanding window of prior weeks.

    The features are partitioned by week, so training and scoring read only the weeks they need.
    """
    spark = trades.sparkSession
    week = F.col("week_start")
    timestamped_trades = get_timestamped_trades(trades).withColumn(
        "week_start", week_start(F.col("trade_day"))
    )
    features = with_outcomes(build_feature_table(timestamped_trades, "week_start"))
    weekly_counts = dict(features.groupBy(week).count().collect())

    def select_output_columns(scored: DataFrame, train_count: int) -> DataFrame:
        count_column = F.lit(train_count).cast("bigint").alias("train_trades")
        return scored.select("trade_id", week, count_column, "adverse", "probability")

    def score_week(start_date: date) -> DataFrame:
        train_count = sum(
            count for start, count in weekly_counts.items() if start < start_date
        )
        train_df = features.where(week < start_date)
        test_df = features.where(week == start_date)
        scored = fit_and_score(
            train_df, test_df, BOOSTED, tau, ["trade_id", "week_start"], settings
        )
        return materialize(select_output_columns(scored, train_count))

    if len(weekly_counts) < 2:
        return select_output_columns(
            features.limit(0).selectExpr("*", "0 AS adverse", "0D AS probability"), 0
        )
    return union_all(
        map_concurrently(spark, score_week, sorted(weekly_counts)[1:]).values()
    )


def _baseline_log_loss(encoder: Encoder) -> Column:
    """Return the aggregate log loss of always predicting the horizon's training adverse rate."""
    base_rates = encoder.filler.rates.by_horizon
    base_rate = F.map_from_arrays(
        F.lit(list(base_rates)), F.lit(list(base_rates.values()))
    )[F.col("tau")]
    return log_loss(base_rate).alias("baseline_log_loss")


def _compare_candidates(
    validation: DataFrame, encoder: Encoder, classifiers: list[Classifier]
) -> list[dict]:
    """Return each candidate's validation metrics, flagging the lowest log loss per horizon.

    Ties are broken in favour of the boosted model.
    """
    classifiers_by_column = {f"{clf.kind}_{clf.tau}": clf for clf in classifiers}
    outcomes = explode_records(
        {
            "tau": tau,
            "model": kind,
            "adverse": F.col(f"adverse_{tau}"),
            "probability": F.col(name),
        }
        for name, (tau, kind, _) in classifiers_by_column.items()
    )
    labels = [f"adverse_{tau}" for tau in HORIZONS]
    scores = predict(validation, encoder, classifiers_by_column, labels).select(
        outcomes
    )
    rank_window = Window.partitionBy("tau").orderBy(
        "log_loss", F.col("model") != BOOSTED
    )
    candidates = compute_classification_metrics(
        scores, ["tau", "model"], _baseline_log_loss(encoder)
    ).select(
        "tau",
        "model",
        *(F.col(name).alias(f"val_{name}") for name in ("trades", *METRICS)),
        "baseline_log_loss",
        (F.row_number().over(rank_window) == 1).alias("chosen"),
    )
    return [row.asDict() for row in sorted(candidates.collect())]


def _get_selected_models(candidates: list[dict]) -> dict[int, str]:
    return {row["tau"]: row["model"] for row in candidates if row["chosen"]}
