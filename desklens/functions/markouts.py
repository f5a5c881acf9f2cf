"""Trade markouts and P&L at each horizon, from the liquidity provider's perspective.

``side`` is +1 when the provider buys and -1 when it sells. If the horizon is omitted, the row's
``tau`` column is used. NaN and infinite values must already have been replaced with null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from desklens.functions.numbers import clip

# Horizons at which the tape records a future mid price, in columns m5 to m30.
HORIZONS = (5, 10, 15, 20, 25, 30)
LONGEST_HORIZON = HORIZONS[-1]
FUTURE_MID_COLUMNS = tuple(f"m{tau}" for tau in HORIZONS)

# Probabilities are clipped to these bounds to keep log loss finite.
MIN_PROBABILITY = 0.001
MAX_PROBABILITY = 0.999


def require_horizon(tau: int) -> int:
    if tau not in HORIZONS:
        raise ValueError(f"unknown horizon {tau!r}; expected one of {HORIZONS}")
    return tau


def horizon_column_sql(prefix: str, tau: int | None = None) -> str:
    """Return a SQL expression that selects the column ``<prefix><tau>``."""
    if tau is not None:
        return f"{prefix}{require_horizon(tau)}"
    branches = " ".join(
        f"WHEN {horizon} THEN {prefix}{horizon}" for horizon in HORIZONS
    )
    return f"CASE tau {branches} END"


def future_mid(tau: int | None = None) -> Column:
    return F.expr(horizon_column_sql("m", tau))


def markout(tau: int | None = None) -> Column:
    """Return the per-unit P&L of executing at the trade price and marking to the future mid."""
    return F.expr(_markout_sql(tau, "trade_price"))


def pnl(tau: int | None = None, price: str = "trade_price") -> Column:
    """Return markout times volume, using ``price`` as the execution price."""
    return F.expr(f"volume * ({_markout_sql(tau, price)})")


def is_adverse(tau: int | None = None) -> Column:
    """Return 1 if the markout is negative, or 0 if it is non-negative or null."""
    return F.expr(f"if({_markout_sql(tau, 'trade_price')} < 0, 1, 0)")


def signed_volume() -> Column:
    """Return the change in the provider's position."""
    return F.expr("side * volume")


def spread_alpha() -> Column:
    """Return a model-free adversity score: logistic in the spread, 0.5 at three basis points."""
    return F.expr(
        "1 / (1 + exp(3 - 10000 * coalesce(if(m0 > 0, try_divide(spread, m0), 0), 0)))"
    )


def clip_probability(probability: Column) -> Column:
    return clip(probability, MIN_PROBABILITY, MAX_PROBABILITY)


def spread_score() -> Column:
    """Return :func:`spread_alpha` clipped to the probability bounds."""
    return clip_probability(spread_alpha())


def _markout_sql(tau: int | None, price: str) -> str:
    return f"side * ({horizon_column_sql('m', tau)} - {price})"
