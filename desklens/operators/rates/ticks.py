"""Apply rate ticks to curve quotes. A tick may update the cash rate, swap rate, both or neither."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desklens.functions.frames import nullify_non_finite

QUOTE_KEYS = ("curve_id", "pillar")

# Maps each rate column to the column that stores its latest tick. Comparing new ticks with the
# stored tick makes the result independent of arrival order.
_LATEST_TICK_COLUMNS = {"cash_rate_pct": "cash_tick", "swap_rate_pct": "swap_tick"}
_TICK_SCHEMA = "struct<quoted_at: timestamp_ntz, tick_id: bigint, rate: double>"
TICK_HISTORY_FIELDS = {
    "ticks": "bigint",
    "updated_at": "timestamp_ntz",
    **dict.fromkeys(_LATEST_TICK_COLUMNS.values(), _TICK_SCHEMA),
}


def initialize_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes and add empty tick history columns."""
    history = {
        name: F.lit(None).cast(data_type)
        for name, data_type in TICK_HISTORY_FIELDS.items()
    }
    return (
        nullify_non_finite(quotes)
        .distinct()
        .withColumns({**history, "ticks": F.expr("0L")})
    )


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    return nullify_non_finite(ticks).distinct()


def apply_ticks(quotes: DataFrame, ticks: DataFrame, how: str = "left") -> DataFrame:
    """Update quotes with new, deduplicated ticks. ``how="inner"`` returns only affected quotes.

    Each rate comes from its latest tick, with ties broken by the highest ``tick_id``. Ticks are
    aggregated to one row per quote before the join, so a frequently updated curve causes no skew.
    """
    latest_tick_aggs = []
    tick_updates = {}
    quote_updates = {}
    for rate_col, tick_col in _LATEST_TICK_COLUMNS.items():
        tick_sql = f"if({rate_col} IS NULL, null, struct(quoted_at, tick_id, {rate_col} AS rate))"
        latest_tick_aggs.append(F.expr(f"max({tick_sql}) AS new_{tick_col}"))
        tick_updates[tick_col] = F.greatest(tick_col, f"new_{tick_col}")
        quote_updates[rate_col] = F.coalesce(f"{tick_col}.rate", rate_col)
    quote_updates["ticks"] = F.expr("ticks + nvl(new_ticks, 0)")
    quote_updates["updated_at"] = F.greatest(
        "cash_tick.quoted_at", "swap_tick.quoted_at"
    )

    ticks_with_rates = ticks.where(F.coalesce(*_LATEST_TICK_COLUMNS).isNotNull())
    latest_ticks = ticks_with_rates.groupBy(*QUOTE_KEYS).agg(
        F.count("*").alias("new_ticks"), *latest_tick_aggs
    )
    joined = quotes.join(latest_ticks, list(QUOTE_KEYS), how)
    return (
        joined.withColumns(tick_updates)
        .withColumns(quote_updates)
        .select(*quotes.columns)
    )
