"""Bid and ask half-spreads, as fractions of the mid.

The base half-spread scales with volatility and widens for adverse flow. Inventory skew then widens
the bid and tightens the ask for a long position, and does the reverse for a short one. The skew
increases toward the close.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from desklens.functions.numbers import clip

# Quoting rule parameters.
SIGMA_FLOOR = 1e-6  # minimum assumed volatility
MIN_DELTA_IN_SIGMAS = 0.5
MAX_DELTA = 0.005
FIXED_DELTA = 0.0003
NEUTRAL_ALPHA = 0.5  # adversity above this widens the quote
SKEW = 0.6
DEAD_ZONE = 75.0  # positions up to this size don't skew the quote
INVENTORY_SCALE = 400.0
CLOSING_WEIGHT = 2.0  # additional skew weight at the close


@dataclass(frozen=True)
class QuoteRule:
    """A quoting strategy. Without ``skew`` it is symmetric and ignores the position."""

    name: str
    fixed_delta: float | None = None
    skew: float = 0.0
    dead_zone: float = DEAD_ZONE

    def half_spread(self, sigma: Column, alpha: Column) -> Column:
        """Return the base half-spread, before skew and clipping."""
        if self.fixed_delta is not None:
            return F.lit(float(self.fixed_delta))
        return sigma * (1 + F.greatest(alpha - NEUTRAL_ALPHA, F.lit(0.0)))

    def max_shift(self, sigma: Column, eta: Column) -> Column:
        """Return the maximum inventory-driven quote shift at elapsed day fraction ``eta``."""
        return self.skew * sigma * (1 + CLOSING_WEIGHT * eta * eta)


FIXED = QuoteRule("fixed", fixed_delta=FIXED_DELTA)
VOL_ALPHA = QuoteRule("vol_alpha")
INVENTORY_SKEW = QuoteRule("inventory_skew", skew=SKEW)
BASELINES = (FIXED, VOL_ALPHA)
STRATEGIES = (*BASELINES, INVENTORY_SKEW)


def clip_half_spread(delta: Column, sigma: Column) -> Column:
    """Clip a half-spread to its floor and cap. The cap takes precedence if they cross."""
    return clip(delta, MIN_DELTA_IN_SIGMAS * sigma, MAX_DELTA)


def inventory_pressure(inventory: Column, dead_zone: Column | float) -> Column:
    """Return the fraction of the maximum quote shift to apply for a position, from -1 to 1."""
    excess = F.greatest(F.abs(inventory) - dead_zone, F.lit(0.0))
    return F.tanh(F.signum(inventory) * excess / INVENTORY_SCALE)


def bid_ask_deltas(
    half_spread: Column, shift: Column, sigma: Column
) -> dict[str, Column]:
    return {
        "delta_bid": clip_half_spread(half_spread + shift, sigma),
        "delta_ask": clip_half_spread(half_spread - shift, sigma),
    }


def fill_probability(
    delta: Column, lam: Column | None = None, gamma: Column | None = None
) -> Column:
    """Return the unclipped fill probability, using the row's ``sigma``.

    ``lam`` and ``gamma`` default to the row's scenario columns.
    """
    lam = F.col("lam") if lam is None else lam
    gamma = F.col("gamma") if gamma is None else gamma
    probability = lam * F.exp(-gamma * delta / F.col("sigma"))
    return F.nanvl(probability, F.lit(0.0))


def fill_draw(scenario_id: Column) -> Column:
    """Return a deterministic uniform draw in [0, 1), hashed from the scenario id and ``trade_id``.

    All strategies therefore share common random numbers, regardless of partitioning or task
    retries.
    """
    key = F.concat(
        F.lit("fill"), scenario_id.cast("string"), F.expr("':' || string(trade_id)")
    )
    return F.conv(F.md5(key).substr(1, 8), 16, 10).cast("bigint") / 2**32
