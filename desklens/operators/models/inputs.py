"""Classifier inputs: the client and 47 numeric features, imputed from training statistics."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.functions.frames import by_horizon, array_literal, with_horizons
from desklens.functions.markouts import (
    HORIZONS,
    LONGEST_HORIZON,
    horizon_column_sql,
    is_adverse,
    pnl,
)
from desklens.operators.flow import features
from desklens.operators.flow.adverse_rates import (
    HORIZON_RATES,
    RATE_FEATURES,
    AdverseRates,
)
from desklens.operators.flow.splits import CALENDAR_ORDER, DateSplit
from desklens.operators.flow.tape import get_timestamped_trades
from desklens.operators.scale.concurrency import run_concurrently
from desklens.operators.scale.lookup import Lookup
from desklens.operators.scale.medians import compute_exact_medians
from desklens.operators.scale.numbering import number_rows
from desklens.sources.filesystem import join_path, read_json, write_json
from desklens.sources.workspace import materialize

NUMERIC_FEATURES = (
    "tau",
    "side",
    *features.MARKET_FEATURES,
    *features.CALENDAR_FEATURES,
    "tau_scaled",
    *features.PRICE_VOLUME_FEATURES,
    *features.HISTORY_FEATURES,
    *features.HORIZON_SCALED_FEATURES,
    *RATE_FEATURES,
)

# Nullable features that need imputation. Calendar, horizon and rate features are never null.
_FILLED_FEATURES = (
    "side",
    *features.MARKET_FEATURES,
    *features.PRICE_VOLUME_FEATURES,
    *features.HISTORY_FEATURES,
)


def build_feature_table(timestamped_df: DataFrame, *partition_by: str) -> DataFrame:
    """Add all features that are independent of the horizon and of training to timestamped trades.

    History features are materialized, one row per trade, because median computation, fitting and
    scoring all scan them. Features derived from other columns of the same row are cheaper to
    recompute than to store.
    """
    pruned_df = timestamped_df.drop("trade_date", "trade_time", "received_at")
    history_df = features.with_history_features(pruned_df, all_needed=True).drop(
        "ts", *features.RELATIVE_HISTORY_FEATURES
    )
    double_columns = [name for name, dtype in history_df.dtypes if dtype == "double"]
    materialized_df = materialize(history_df, *partition_by, varied=double_columns)
    features_df = features.with_price_volume_features(
        features.with_relative_history_features(materialized_df)
    )
    return features.with_calendar_features(features_df)


def build_split_features(
    trades: DataFrame, required: Sequence[str] = (), date_order: str = CALENDAR_ORDER
) -> DataFrame:
    """Run :func:`build_feature_table` on a tape and add ``split``. Raise if a required split is empty."""
    features_df = build_feature_table(get_timestamped_trades(trades))
    return DateSplit.of(features_df, date_order).require(*required).assign(features_df)


def build_standalone_features(timestamped_df: DataFrame) -> DataFrame:
    """Build features like :func:`build_feature_table`, but with null history features."""
    return features.with_calendar_features(
        features.with_price_volume_features(
            features.with_null_history_features(timestamped_df)
        )
    )


def with_outcomes(trades: DataFrame) -> DataFrame:
    """Add ``adverse_<tau>`` and ``pnl_<tau>``. Must be called before imputation."""
    return trades.select(
        "*", *by_horizon("adverse", is_adverse), *by_horizon("pnl", pnl)
    )


@dataclass(frozen=True)
class FeatureFiller:
    """Applies adverse rates and median imputation fitted on the training set.

    All horizons share the same training trades, so a feature's median does not vary by horizon,
    and the median of a horizon-scaled feature is the scaled median. Imputing once, before
    exploding by horizon, is therefore equivalent to imputing each horizon with its own medians.
    """

    rates: AdverseRates
    medians: dict[str, float | None]

    @classmethod
    def fit(cls, train_df: DataFrame, folder: str) -> "FeatureFiller":
        """Fit on the training rows of a feature table and save to a new ``folder``."""
        spark = train_df.sparkSession
        rates, medians = run_concurrently(
            spark,
            lambda: AdverseRates.fit(train_df, join_path(folder, "adverse_rates")),
            lambda: compute_exact_medians(train_df, _FILLED_FEATURES),
        )
        filler = cls(rates, medians)
        medians_by_horizon = {str(tau): filler.medians_at(tau) for tau in HORIZONS}
        write_json(spark, join_path(folder, "medians.json"), medians_by_horizon)
        return filler

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureFiller":
        medians = read_json(spark, join_path(folder, "medians.json"))[
            str(LONGEST_HORIZON)
        ]
        rates = AdverseRates.load(spark, join_path(folder, "adverse_rates"))
        return cls(rates, {name: medians[name] for name in _FILLED_FEATURES})

    def medians_at(self, tau: int) -> dict[str, float | None]:
        """Return each feature's imputation value at horizon ``tau``."""
        medians = dict(self.medians)
        for name, base in features.HORIZON_SCALED_FEATURES.items():
            medians[name] = (
                None if medians[base] is None else tau / LONGEST_HORIZON * medians[base]
            )
        return medians

    def fill(self, trades: DataFrame, id_column: str = "trade_id") -> DataFrame:
        """Join adverse rates onto a feature table, then impute nulls with the training medians."""
        imputed_columns = {
            name: F.expr(f"coalesce({name}, double('{median!r}'))")
            for name, median in self.medians.items()
            if median is not None
        }
        return self.rates.attach(trades, id_column).withColumns(imputed_columns)

    def matrix(self, trades: DataFrame) -> DataFrame:
        """Return one row per trade and horizon, with its split, client and imputed numeric features."""
        feature_exprs = [
            f"{sql} AS {name}"
            for name, sql in numeric_features_sql(None).items()
            if name != "tau"
        ]
        exploded_df = with_horizons(self.fill(trades))
        return exploded_df.selectExpr(
            "trade_id", "tau", "split", "client", *feature_exprs
        )


@dataclass(frozen=True)
class ClientVocabulary:
    """Zero-based index of the clients seen in training, in code-point order."""

    indexes: Lookup
    width: int

    @classmethod
    def fit(cls, train_df: DataFrame, path: str | None = None) -> "ClientVocabulary":
        clients_df = train_df.select("client").dropna().distinct()
        numbered_df = number_rows(clients_df, [], ["client"], "number")
        indexes = Lookup.store(
            numbered_df.selectExpr("client", "int(number - 1) AS hot_index"), path
        )
        return cls(indexes, indexes.rows.count())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClientVocabulary":
        indexes = Lookup.open(spark, path)
        return cls(indexes, indexes.rows.count())

    def encode(self, trades: DataFrame, id_column: str = "trade_id") -> DataFrame:
        """Add ``hot_index``, the client's one-hot index. Unseen clients get null (all zeros)."""
        return self.indexes.attach(trades, ["client"], id_column)


@dataclass(frozen=True)
class Encoder:
    """Encodes trades as feature vectors using state fitted on the training set.

    Each vector holds the ``NUMERIC_FEATURES``, followed by a 0 or 1 per client in ``indicators``.
    """

    filler: FeatureFiller
    clients: ClientVocabulary
    indicators: Sequence[str] = ()

    @classmethod
    def fit(cls, train_df: DataFrame, folder: str) -> "Encoder":
        """Fit on the full training set and save to a new ``folder``."""
        filler, clients = run_concurrently(
            train_df.sparkSession,
            lambda: FeatureFiller.fit(train_df, folder),
            lambda: ClientVocabulary.fit(train_df, join_path(folder, "clients")),
        )
        return cls(filler, clients)

    def with_indicators_of(self, clients: Sequence[str], folder: str) -> "Encoder":
        """Return a copy that one-hot encodes ``clients``, and save the client list to ``folder``."""
        spark = self.clients.indexes.rows.sparkSession
        write_json(
            spark, join_path(folder, "indicators.json"), {"clients": list(clients)}
        )
        return replace(self, indicators=list(clients))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoder":
        clients = ClientVocabulary.load(spark, join_path(folder, "clients"))
        indicators = read_json(spark, join_path(folder, "indicators.json"))["clients"]
        return cls(FeatureFiller.load(spark, folder), clients, indicators)

    @property
    def input_names(self) -> list[str]:
        return [*NUMERIC_FEATURES, *(f"client={client}" for client in self.indicators)]

    def prepare(self, trades: DataFrame, id_column: str = "trade_id") -> DataFrame:
        """Impute a feature table and add ``hot_place``, the 1-based indicator position (0 if none)."""
        indicator_position = F.array_position(
            array_literal(self.indicators, "array<string>"), F.col("client")
        )
        imputed_df = self.filler.fill(trades, id_column)
        return imputed_df.withColumn(
            "hot_place", F.zeroifnull(indicator_position).cast("int")
        )

    def with_vectors(
        self, prepared_df: DataFrame, horizons: Sequence[int]
    ) -> DataFrame:
        """Add a ``features_<tau>`` vector column per horizon to prepared rows."""
        vectors = (
            self.vector(numeric_inputs(tau), f"features_{tau}") for tau in horizons
        )
        return prepared_df.select("*", *vectors)

    def vector(self, numeric: Column, name: str) -> Column:
        """Assemble a prepared row's feature vector from the ``numeric`` array and client indicators."""
        indicators = F.expr(
            "concat(array_repeat(0D, hot_place - 1), array_repeat(1D, least(hot_place, 1)),"
            f" array_repeat(0D, {len(self.indicators)} - hot_place))"
        )
        # Set the vector size in the metadata so MLlib does not run a job to infer it.
        size_metadata = {"ml_attr": {"num_attrs": len(self.input_names)}}
        return array_to_vector(F.concat(numeric, indicators)).alias(
            name, metadata=size_metadata
        )


def numeric_inputs(tau: int) -> Column:
    """Return a prepared row's ``NUMERIC_FEATURES`` as an array. Nulls with no median become 0."""
    elements_sql = ", ".join(
        f"coalesce({sql}, 0D)" for sql in numeric_features_sql(tau).values()
    )
    return F.expr(f"array({elements_sql})")


def numeric_features_sql(tau: int | None) -> dict[str, str]:
    """Return SQL for each numeric feature of an imputed trade. If ``tau`` is None, use the row's ``tau``."""
    derived_exprs = {
        "tau": tau or "tau",
        **features.horizon_scaling_sql(tau),
        **{name: horizon_column_sql(f"{name}_", tau) for name in HORIZON_RATES},
    }
    return {
        name: f"double({derived_exprs.get(name, name)})" for name in NUMERIC_FEATURES
    }
