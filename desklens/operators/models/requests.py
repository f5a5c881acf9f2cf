"""Fill missing fields in prospective trade requests with defaults from the training set."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desklens.functions.frames import nullify_non_finite
from desklens.functions.markouts import HORIZONS, LONGEST_HORIZON
from desklens.operators.flow.clients import most_active_client
from desklens.operators.flow.features import MARKET_FEATURES
from desklens.operators.flow.tape import parse_timestamps
from desklens.operators.scale.concurrency import run_concurrently
from desklens.operators.scale.medians import compute_exact_medians


@dataclass(frozen=True)
class RequestDefaults:
    """Default values for missing request fields, keyed by column name."""

    values: dict[str, str | float | None]

    @classmethod
    def fit(cls, train_df: DataFrame, medians: dict | None = None) -> "RequestDefaults":
        """Default to a buy by the most active client at midnight on the last training date, at median values."""
        last_day, client, medians = run_concurrently(
            train_df.sparkSession,
            lambda: train_df.agg(F.max("trade_day").cast("string")).first()[0],
            lambda: most_active_client(train_df),
            lambda precomputed=medians: precomputed
            or compute_exact_medians(train_df, MARKET_FEATURES),
        )
        base_defaults = {
            "trade_date": last_day,
            "trade_time": "00:00:00",
            "client": client,
            "side": 1,
        }
        return cls(
            {**base_defaults, **{name: medians[name] for name in MARKET_FEATURES}}
        )

    def complete(self, requests_df: DataFrame) -> DataFrame:
        """Deduplicate requests, apply defaults, parse timestamps and add a validation ``status``."""
        filled_columns = {
            name: F.coalesce(name, F.lit(value)) for name, value in self.values.items()
        }
        filled_columns["tau"] = F.coalesce("tau", "horizon", F.lit(LONGEST_HORIZON))
        status = (
            F.when(F.col("ts").isNull(), "bad_timestamp")
            .when(~F.col("tau").isin(*HORIZONS), "bad_horizon")
            .otherwise("ok")
        )
        deduplicated_df = nullify_non_finite(requests_df).distinct()
        return parse_timestamps(deduplicated_df.withColumns(filled_columns)).withColumn(
            "status", status
        )
