"""Evaluation metrics for predicted adverse-trade probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklens.functions.frames import explode_records, with_horizons
from desklens.functions.markouts import (
    horizon_column_sql,
    clip_probability,
    is_adverse,
    spread_alpha,
)
from desklens.functions.numbers import sum_or_zero
from desklens.operators.flow.adverse_rates import AdverseRates
from desklens.operators.scale.numbering import number_rows

METRICS = ("accuracy", "precision", "recall", "log_loss")


def log_loss(probability: Column) -> Column:
    """Return an aggregate for the mean log loss of the clipped probability against ``adverse``."""
    clipped = clip_probability(probability)
    return F.avg(-F.log(F.when(F.col("adverse") == 1, clipped).otherwise(1 - clipped)))


def compute_classification_metrics(
    scores_df: DataFrame,
    group_keys: Sequence[str],
    *extra_aggs: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Evaluate ``probability`` against ``adverse`` per group: ``trades``, ``METRICS`` and ``extra_aggs``.

    A trade is predicted adverse at or above ``threshold``. Undefined precision or recall is 0.
    """
    predicted = clip_probability(F.col("probability")) >= threshold
    actual = F.col("adverse") == 1

    def true_positive_fraction(condition: Column) -> Column:
        true_positives = F.count_if(predicted & actual)
        return F.coalesce(
            F.try_divide(true_positives, F.count_if(condition)), F.lit(0.0)
        )

    return scores_df.groupBy(*group_keys).agg(
        F.count("*").alias("trades"),
        (F.count_if(predicted == actual) / F.count("*")).alias("accuracy"),
        true_positive_fraction(predicted).alias("precision"),
        true_positive_fraction(actual).alias("recall"),
        log_loss(F.col("probability")).alias("log_loss"),
        *extra_aggs,
    )


def with_horizon_means(metrics_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return metrics per group and ``tau``, plus their unweighted mean across horizons as ``tau`` 0."""
    metric_columns = [
        name
        for name in metrics_df.columns
        if name not in (*group_keys, "tau", "trades")
    ]
    means_df = metrics_df.groupingSets(
        [[*group_keys, "tau"], list(group_keys)], *group_keys, "tau"
    ).agg(
        F.max("trades").alias("trades"),
        *(F.avg(name).alias(name) for name in metric_columns),
    )
    return means_df.withColumn("tau", F.coalesce("tau", F.lit(0)))


def build_decile_report(scores_df: DataFrame) -> DataFrame:
    """Compare predictions with outcomes by ascending probability decile, per split and horizon.

    Ranks are exact, with ties broken by ascending ``trade_id``. ``scores_df`` is scanned three
    times, so it should be materialized, as the output of ``score_trades`` is.
    """
    group_keys = ["split", "tau"]
    pruned_df = scores_df.select(
        *group_keys, "trade_id", "probability", "adverse", "pnl"
    )
    numbered_df = number_rows(
        pruned_df, group_keys, ["probability", "trade_id"], "rank"
    )
    ranked_df = numbered_df.join(
        F.broadcast(pruned_df.groupBy(*group_keys).count()), group_keys
    )
    return ranked_df.groupBy(
        *group_keys, F.expr("int(10 * (rank - 1) div count) + 1 AS decile")
    ).agg(
        F.count("*").alias("trades"),
        F.min("probability").alias("min_probability"),
        F.avg("probability").alias("mean_probability"),
        F.max("probability").alias("max_probability"),
        F.sum("adverse").alias("adverse_trades"),
        sum_or_zero("pnl").alias("total_pnl"),
    )


def compute_baseline_scores(trades_df: DataFrame, rates: AdverseRates) -> DataFrame:
    """Score trades with two non-tree baselines: the training adverse ``rate`` and the spread ``proxy``."""
    rate_feature = "client_side_tau_adverse_rate"
    enriched_df = rates.attach(trades_df).withColumn("alpha", spread_alpha())
    scorers = [
        {
            "scorer": "rate",
            "probability": F.expr(horizon_column_sql(f"{rate_feature}_")),
        },
        {"scorer": "proxy", "probability": F.col("alpha")},
    ]
    labelled_df = with_horizons(enriched_df).withColumn("adverse", is_adverse())
    return labelled_df.select("split", "tau", "adverse", explode_records(scorers))
