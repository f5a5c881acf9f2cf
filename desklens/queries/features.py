"""Feature engineering queries for adverse-trade prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.functions.frames import nullify_non_finite
from desklens.operators.flow import adverse_rates, features
from desklens.operators.flow.adverse_rates import RATE_FEATURES, AdverseRates
from desklens.operators.flow.splits import TRAIN, only, assign_trade_splits
from desklens.operators.flow.tape import get_timestamped_trades
from desklens.operators.models import metrics
from desklens.operators.models.inputs import (
    ClientVocabulary,
    FeatureFiller,
    build_split_features,
)
from desklens.operators.models.requests import RequestDefaults
from desklens.sources.tables import read_table
from desklens.sources.workspace import materialize, new_scratch_path


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the time of day and weekday of each timestamped trade."""
    return features.with_calendar_features(
        _read_timestamped_trades(spark, data_dir)
    ).select("trade_id", *features.CALENDAR_FEATURES)


def price_volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's price offset from the mid, relative spread and signed volume."""
    trades = nullify_non_finite(read_table(spark, data_dir, "trades"))
    return features.with_price_volume_features(trades).select(
        "trade_id", *features.PRICE_VOLUME_FEATURES
    )


def mid_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mid-price change over the last 10, 20 and 50 trades in the series."""
    return _select_history_features(spark, data_dir, features.MOMENTUM_FEATURES)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of mid-price changes over the previous 20 and 50 trades."""
    return _select_history_features(spark, data_dir, features.VOLATILITY_FEATURES)


def rolling_signed_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the signed log volume over the previous 20 and 50 trades."""
    return _select_history_features(spark, data_dir, features.SIGNED_FLOW_FEATURES)


def rolling_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's spread with the rolling mean over the previous 20 and 50 trades."""
    return _select_history_features(spark, data_dir, features.ROLLING_SPREAD_FEATURES)


def horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the volume, spread, momentum and flow features by each horizon."""
    features_df = features.build_horizon_features(
        _read_timestamped_trades(spark, data_dir)
    )
    return features_df.select("trade_id", "tau", *features.HORIZON_SCALED_FEATURES)


def adverse_rate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adverse rates on the training split at six aggregation levels."""
    train_df = assign_trade_splits(read_table(spark, data_dir, "trades"), TRAIN)
    return adverse_rates.rate_table(adverse_rates.adverse_counts(train_df))


def adverse_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the five training-split adverse rates for each trade and horizon."""
    trades = assign_trade_splits(read_table(spark, data_dir, "trades"))
    features_df = adverse_rates.rate_features(
        trades, AdverseRates.fit(only(trades, TRAIN))
    )
    return features_df.select("trade_id", "tau", "split", *RATE_FEATURES)


def prior_day_adverse_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's point-in-time adverse rate as of the start of each day."""
    return adverse_rates.prior_day_rates(_read_timestamped_trades(spark, data_dir))


def client_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each trade's client as its one-hot index in the training vocabulary."""
    trades = assign_trade_splits(read_table(spark, data_dir, "trades"))
    vocabulary = ClientVocabulary.fit(only(trades, TRAIN))
    width = F.lit(vocabulary.width).alias("width")
    return vocabulary.encode(trades).select("trade_id", width, "hot_index")


def imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature matrix per trade and horizon, imputing nulls with training medians."""
    features_df = build_split_features(read_table(spark, data_dir, "trades"))
    return FeatureFiller.fit(
        only(features_df, TRAIN), new_scratch_path(spark, "filler")
    ).matrix(features_df)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training medians of the market and history features in a single pass."""
    train_df = features.select_history_inputs(
        assign_trade_splits(read_table(spark, data_dir, "trades"), TRAIN)
    )
    feature_names = (*features.MARKET_FEATURES, *features.HISTORY_FEATURES)
    return features.compute_approx_medians(
        features.with_history_features(train_df), feature_names
    )


def complete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing fields in scoring requests with defaults from the training split."""
    train_df = assign_trade_splits(read_table(spark, data_dir, "trades"), TRAIN)
    materialized_df = materialize(
        train_df.select("trade_day", "client", *features.MARKET_FEATURES)
    )
    defaults = RequestDefaults.fit(materialized_df)
    filled_df = defaults.complete(read_table(spark, data_dir, "score_requests"))
    return filled_df.select(
        "request_id", "tau", "ts", "client", "side", *features.MARKET_FEATURES, "status"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the training adverse-rate and spread-only baselines per split and horizon."""
    trades = assign_trade_splits(read_table(spark, data_dir, "trades"))
    scores = metrics.compute_baseline_scores(
        trades, AdverseRates.fit(only(trades, TRAIN))
    )
    horizon_metrics = metrics.compute_classification_metrics(
        scores, ["scorer", "split", "tau"]
    )
    return metrics.with_horizon_means(horizon_metrics, ["scorer", "split"])


def _read_timestamped_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_timestamped_trades(read_table(spark, data_dir, "trades"))


def _select_history_features(
    spark: SparkSession, data_dir: str, feature_names: tuple[str, ...]
) -> DataFrame:
    trades = features.select_history_inputs(_read_timestamped_trades(spark, data_dir))
    return features.with_history_features(trades).select("trade_id", *feature_names)
