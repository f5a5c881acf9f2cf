"""Compute quotes for market states. Missing or out-of-range inputs still produce a safe, non-null quote."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklens.functions.frames import named, explode_records
from desklens.functions.numbers import clip, finite_or_null
from desklens.functions.quotes import (
    BASELINES,
    INVENTORY_SKEW,
    SIGMA_FLOOR,
    QuoteRule,
    bid_ask_deltas,
    clip_half_spread,
    inventory_pressure,
)


def compute_skewed_quotes(
    states_df: DataFrame, rule: QuoteRule = INVENTORY_SKEW
) -> DataFrame:
    """Add ``delta_bid`` and ``delta_ask`` from ``inventory``, ``sigma``, ``alpha`` and ``eta``."""
    sigma = F.greatest(finite_or_null(F.col("sigma")), F.lit(SIGMA_FLOOR))
    inventory = F.coalesce(finite_or_null(F.col("inventory")), F.lit(0.0))
    shift = rule.max_shift(sigma, _clip_to_unit_interval("eta")) * inventory_pressure(
        inventory, rule.dead_zone
    )
    half_spread = rule.half_spread(sigma, _clip_to_unit_interval("alpha"))
    return states_df.select("*", *named(bid_ask_deltas(half_spread, shift, sigma)))


def compute_symmetric_quotes(
    states_df: DataFrame, rules: Sequence[QuoteRule] = BASELINES
) -> DataFrame:
    """Return one row per state and ``strategy`` with its ``delta``. Infinite volatility yields the cap."""
    sigma = F.greatest(F.nanvl("sigma", F.lit(0.0)), F.lit(SIGMA_FLOOR))
    quotes = (
        {
            "strategy": rule.name,
            "delta": clip_half_spread(
                rule.half_spread(sigma, _clip_to_unit_interval("alpha")), sigma
            ),
        }
        for rule in rules
    )
    return states_df.select("*", explode_records(quotes))


def _clip_to_unit_interval(column_name: str) -> Column:
    return clip(F.nanvl(column_name, F.lit(0.0)), 0.0, 1.0)
