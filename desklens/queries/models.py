"""Training and scoring queries for the adverse-trade classifiers.

Training queries always train, though boosting resumes from any rounds this application has already
checkpointed for the same tape. Scoring-only queries load the models it has saved for that tape,
training them first if none exist.
"""

from pyspark.sql import DataFrame, SparkSession

from desklens.functions.markouts import LONGEST_HORIZON
from desklens.operators.flow.splits import TRAIN, VALIDATION, only
from desklens.operators.models import adversity
from desklens.operators.models.adversity import AdversityModels, labelled_features
from desklens.operators.models.drift import feature_drift
from desklens.operators.models.inputs import build_split_features
from desklens.operators.models.metrics import build_decile_report
from desklens.operators.models.trees import BOOSTED, RANDOM
from desklens.plans import modelling
from desklens.plans.backtesting import backtest_with_model
from desklens.plans.boosted_models import export_boosted_models, trace_boosting
from desklens.plans.file_scoring import score_trade_files
from desklens.plans.model_audits import audit_date_splits
from desklens.plans.recovered_study import study_recovered_tape
from desklens.plans.study import run_study
from desklens.sources.filesystem import join_path
from desklens.sources.tables import read_table
from desklens.sources.tape import compute_tape_fingerprint
from desklens.sources.workspace import new_scratch_path, get_shared_folder


def tape_and_models_dir(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """Return the trade tape and its model directory, keyed by the tape's content fingerprint."""
    trades = read_table(spark, data_dir, "trades")
    return trades, join_path(
        get_shared_folder(spark), f"models-{compute_tape_fingerprint(trades)}"
    )


def boosted_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each timestamped trade's adverse probability at horizon 30 with gradient-boosted trees."""
    return _score_with_single_model(spark, data_dir, BOOSTED)


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log losses per boosting round and the selected round for each horizon."""
    trades, models_dir = tape_and_models_dir(spark, data_dir)
    return trace_boosting(
        spark, trades, new_scratch_path(spark, "boosting"), models_dir
    )


def boosted_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every node of each horizon's boosted trees, with the sums used to compute its value."""
    trades, models_dir = tape_and_models_dir(spark, data_dir)
    return export_boosted_models(
        spark, trades, new_scratch_path(spark, "boosted-export"), models_dir
    )


def random_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each timestamped trade's adverse probability at horizon 30 with randomized trees."""
    return _score_with_single_model(spark, data_dir, RANDOM)


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both candidates' validation metrics and the selected model for each horizon."""
    trades, models_dir = tape_and_models_dir(spark, data_dir)
    features_df = labelled_features(trades, (TRAIN, VALIDATION))
    return AdversityModels.train(features_df, models_dir).selection(spark)


def adversity_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifiers and evaluate them against a constant baseline on each split."""
    trades, models_dir = tape_and_models_dir(spark, data_dir)
    return modelling.train_models(
        spark, trades, new_scratch_path(spark, "training"), models_dir
    )


def externalization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifiers, tune each client's externalization threshold and report its test PnL."""
    trades, models_dir = tape_and_models_dir(spark, data_dir)
    output_dir = new_scratch_path(spark, "externalization")
    return modelling.tune_externalization(spark, trades, output_dir, models_dir)


def score_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamped trade's adverse probability and actual PnL at every horizon."""
    trades, models_dir = tape_and_models_dir(spark, data_dir)
    features_df = labelled_features(trades)
    return modelling.load_or_train(
        trades, models_dir, features=lambda: features_df
    ).score_trades(features_df)


def score_decile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report predicted versus observed adverse rates, and PnL, by score decile."""
    return build_decile_report(score_trades(spark, data_dir))


def shared_model_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune one model score threshold per horizon, shared by all clients, and report its test PnL."""
    trades, models_dir = tape_and_models_dir(spark, data_dir)
    return modelling.tune_shared_threshold(
        spark, trades, new_scratch_path(spark, "shared"), models_dir
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and quoting results per split under chronological and lexicographic date order."""
    trades, models_dir = tape_and_models_dir(spark, data_dir)
    return audit_date_splits(
        spark, trades, new_scratch_path(spark, "split-audit"), models_dir
    )


def trade_file_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide which trades in the incoming files to externalize, using the tape's models and thresholds."""
    trades, models_dir = tape_and_models_dir(spark, data_dir)
    files = read_table(spark, data_dir, "trade_files")
    output_dir = new_scratch_path(spark, "file-scoring")
    return score_trade_files(spark, files, trades, output_dir, models_dir).drop(
        "trade_day"
    )


def request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the adverse probability of each prospective trade."""
    trades, models_dir = tape_and_models_dir(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    output_dir = new_scratch_path(spark, "request-scoring")
    return modelling.score_requests(spark, requests, trades, output_dir, models_dir)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 48 features by importance for each horizon's selected classifier."""
    return modelling.load_or_train(*tape_and_models_dir(spark, data_dir)).importance(
        spark
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each of the 48 features from its training distribution on later dates."""
    return feature_drift(build_split_features(read_table(spark, data_dir, "trades")))


def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each week's trades at horizon 30 with a model retrained on all earlier weeks."""
    return adversity.walk_forward_scores(
        read_table(spark, data_dir, "trades"), LONGEST_HORIZON
    )


def model_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's model adversity score for quoting, falling back to the spread-based proxy."""
    trades, models_dir = tape_and_models_dir(spark, data_dir)
    scored_df = adversity.with_model_alpha(
        trades, modelling.get_alpha_model(trades, models_dir)
    )
    return scored_df.select("trade_id", "proxy_alpha", "model_probability", "alpha")


def model_alpha_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strategies on the test split, with quotes widened by the model's score."""
    trades, models_dir = tape_and_models_dir(spark, data_dir)
    output_dir = new_scratch_path(spark, "model-backtest")
    return backtest_with_model(spark, trades, output_dir, models_dir=models_dir)


def trade_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five trade studies and return the stage and row count of each of the eight reports."""
    return run_study(
        spark, read_table(spark, data_dir, "trades"), new_scratch_path(spark, "study")
    )


def recovered_tape_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model and quoting results per split, including trades with recovered timestamps."""
    trades = read_table(spark, data_dir, "trades")
    return study_recovered_tape(
        spark, trades, new_scratch_path(spark, "recovered-study")
    )


def _score_with_single_model(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    features_df = labelled_features(read_table(spark, data_dir, "trades"), [TRAIN])
    passthrough_cols = ["trade_id", "split"]
    return adversity.fit_and_score(
        only(features_df, TRAIN), features_df, kind, LONGEST_HORIZON, passthrough_cols
    )
