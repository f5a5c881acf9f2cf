"""Spot-starting fixed-for-floating swaps: terms, payment schedules and valuation.

Swaps are valued from the fixed payer's perspective. The floating leg is worth
``notional * (1 - DF(T))`` regardless of its frequency. Each swap is joined to its curve once and
then exploded into payments within the same task, so payments are never shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklens.functions.frames import (
    with_pushdown_barrier,
    nullify_non_finite,
    explode_records,
)
from desklens.functions.interpolation import (
    METHODS,
    Interpolants,
    segment_index,
    with_segment_parameters,
    with_interpolated_values,
)
from desklens.functions.text import DAYS_PER_YEAR, frequency_days, tenor_days
from desklens.operators.rates.bootstrap import VARIANTS
from desklens.operators.rates.discounting import (
    coverage_status,
    variant_discount_factors,
)
from desklens.operators.rates.par_equations import PERIOD_DAYS
from desklens.operators.scale.balance import get_parallelism
from desklens.operators.scale.lookup import Lookup, get_partition_columns

DEFAULT_NOTIONAL = 100.0
TERM_COLUMNS = ("notional", "fixed_rate", "maturity_days", "fixed_days", "float_days")

# SQL expressions for the day offsets of a swap's first and last payments.
PAYMENT_SPAN = ("least(fixed_days, maturity_days)", "maturity_days")

# Maximum allowed difference between the implied and quoted rates, in percentage points.
REPRICING_TOLERANCE_PCT = 1e-4

# Sized so that a task's aggregation state, held per swap and pillar, fits in memory.
_SWAPS_PER_TASK = 10_000

_HAS_TERMS = " AND ".join(f"{name} IS NOT NULL" for name in TERM_COLUMNS)
_PAYMENT_COUNT = "int((maturity_days - 1) div fixed_days) + 1"
# SQL expressions for the first and last payment numbers in a curve segment.
_SEGMENT_PAYMENT_RANGE = (
    "if(segment = 0, 1, int(days[segment] div fixed_days) + 1)",
    f"if(segment = last_segment, {_PAYMENT_COUNT}, int(days[segment + 1] div fixed_days))",
)


def swap_terms(swaps: DataFrame) -> DataFrame:
    """Parse swaps into ``TERM_COLUMNS``, in days and decimals. Unparseable values become null."""
    parsed = with_pushdown_barrier(
        nullify_non_finite(swaps),
        maturity_days=tenor_days(F.col("maturity")),
        fixed_days=frequency_days(F.col("fixed_freq")),
        float_days=frequency_days(F.col("float_freq")),
    )
    amounts = {
        "notional": F.coalesce("notional", F.lit(DEFAULT_NOTIONAL)),
        "fixed_rate": F.col("fixed_rate_pct") / 100,
    }
    return parsed.withColumns(amounts).select(
        "swap_id", "curve_id", "book", *TERM_COLUMNS
    )


def join_curves(terms: DataFrame, curves: Lookup) -> DataFrame:
    """Join swaps to their curves. ``status`` is ``ok`` or the reason a swap cannot be priced."""
    status = F.when(F.expr(_HAS_TERMS), coverage_status(*PAYMENT_SPAN)).otherwise(
        "bad_terms"
    )
    return curves.attach(terms, ["curve_id"], "swap_id").withColumn("status", status)


def get_pricing_task_count(terms: DataFrame) -> int:
    """Return a task count that scales with the swap count, at least :func:`get_parallelism`."""
    return max(
        get_parallelism(terms.sparkSession), math.ceil(terms.count() / _SWAPS_PER_TASK)
    )


def get_priceable_swaps(terms: DataFrame, curves: Lookup) -> DataFrame:
    """Return priceable swaps with their curves, pre-partitioned for :func:`get_swap_group_keys`."""
    curves = curves.balanced_for(terms, ["curve_id"])
    partitioned = curves.deal(
        terms, ["curve_id"], "swap_id", get_pricing_task_count(terms)
    )
    return join_curves(partitioned, curves).where("status = 'ok'")


def get_swap_group_keys(df: DataFrame, *extra_keys: str) -> list[str]:
    """Return grouping keys that aggregate :func:`get_priceable_swaps` rows without a shuffle."""
    return list(
        dict.fromkeys(
            ["swap_id", *get_partition_columns(df, ["curve_id"]), *extra_keys]
        )
    )


def build_payment_schedules(terms: DataFrame) -> DataFrame:
    """Return one row per fixed-leg payment of each valid swap. Any stub period comes last."""
    payments = _explode_payments(terms.where(_HAS_TERMS), "1", _PAYMENT_COUNT)
    amount = "notional * fixed_rate * accrual AS fixed_amount"
    return payments.selectExpr(
        "swap_id", "payment_no", "t AS t_days", "accrual", amount
    )


def interpolate_payments(swaps: DataFrame, interpolants: Interpolants) -> DataFrame:
    """Explode swaps joined to their curves into payments, and evaluate the interpolants at each.

    Payment numbers are computed from the segment boundaries, which avoids a search per payment.
    """
    return explode_segment_payments(explode_payment_segments(swaps), interpolants)


def explode_payment_segments(swaps: DataFrame) -> DataFrame:
    """Explode swaps joined to their curves into one row per curve ``segment`` with a payment."""
    return (
        swaps.withColumn("last_segment", segment_index("maturity_days"))
        .selectExpr("*", "explode(sequence(0, last_segment)) AS segment")
        .where(" <= ".join(_SEGMENT_PAYMENT_RANGE))
    )


def explode_segment_payments(
    segments: DataFrame, interpolants: Interpolants
) -> DataFrame:
    """Explode :func:`explode_payment_segments` rows into payments with interpolated values."""
    payments = _explode_payments(
        with_segment_parameters(segments, interpolants), *_SEGMENT_PAYMENT_RANGE
    )
    return with_interpolated_values(payments, interpolants)


def discount_payments(swaps: DataFrame) -> DataFrame:
    """Return one row per payment, with its discount factor for each curve variant."""
    return interpolate_payments(swaps, VARIANTS).withColumns(variant_discount_factors())


def cash_flow() -> Column:
    """Return the payment amount, defined so that PV is the notional plus the discounted amounts."""
    return F.expr("-notional * (fixed_rate * accrual + if(t = maturity_days, 1, 0))")


def sum_legs(swaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each swap's fixed-leg ``<variant>_annuity`` and maturity DF ``<variant>_final``."""
    aggregations = []
    for name in VARIANTS:
        aggregations.append(F.expr(f"sum(accrual * {name}) AS {name}_annuity"))
        aggregations.append(
            F.expr(f"sum(if(t = maturity_days, {name}, null)) AS {name}_final")
        )
    return discount_payments(swaps).groupBy(*keys).agg(*aggregations)


def present_value(name: str) -> Column:
    """Return the swap's present value on variant ``name``, from the :func:`sum_legs` columns."""
    return F.expr(f"notional * (1 - {name}_final - fixed_rate * {name}_annuity)")


def par_rate_pct(name: str) -> Column:
    """Return the fixed rate, in percent, at which the swap's present value is zero."""
    return F.expr(f"try_divide(100 * (1 - {name}_final), {name}_annuity)")


def sum_variant_legs(swaps: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`sum_legs` to :func:`get_priceable_swaps` rows, with columns for each variant."""
    return sum_legs(
        swaps, get_swap_group_keys(swaps, "notional", "fixed_rate", *extra_columns)
    )


def valuations(swaps: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return annuity, PV and par rate per :func:`get_priceable_swaps` row and solved variant."""
    variants = explode_records(
        {
            "variant": name,
            "annuity": F.col(f"{name}_annuity"),
            "pv": present_value(name),
            "par_rate_pct": par_rate_pct(name),
        }
        for name in VARIANTS
    )
    return (
        sum_variant_legs(swaps, extra_columns)
        .select("swap_id", *extra_columns, variants)
        .where("annuity IS NOT NULL")
    )


def unpriced(swaps: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return each unpriceable swap and variant in :func:`join_curves` output, with the reason."""
    variants = explode_records(
        {"variant": name, "solved": F.isnotnull(log_df)}
        for name, (log_df, _) in VARIANTS.items()
    )
    failures = swaps.select("swap_id", *extra_columns, "status", variants).where(
        "status <> 'ok' OR NOT solved"
    )
    reason = "if(status = 'ok', 'bootstrap_failed', status) AS reason"
    return failures.selectExpr("swap_id", *extra_columns, "variant", reason)


def build_quoted_swaps(curves: DataFrame) -> DataFrame:
    """Return one row per curve ``pillar``, with the terms of its quoted par swap."""
    pillars = curves.select("*", F.posexplode("days").alias("node", "maturity_days"))
    return pillars.selectExpr(
        "*", "pillar_ids[node] AS pillar", f"{PERIOD_DAYS} AS fixed_days"
    )


def reprice_quotes(calibrated_curves: DataFrame) -> DataFrame:
    """Reprice each quoted swap on its calibrated curves and compare the par rate with the quote."""
    quoted_swaps = build_quoted_swaps(calibrated_curves).where(
        F.col("maturity_days") >= PERIOD_DAYS
    )
    quoted_swaps = quoted_swaps.withColumn("quoted_rate_pct", F.expr("swap_pct[node]"))
    legs = sum_legs(quoted_swaps, ["curve_id", "pillar", "quoted_rate_pct"])
    methods = explode_records(
        {"method": method, "implied_rate_pct": par_rate_pct(f"swap_{method}")}
        for method in METHODS
    )
    off_quote = f"abs(implied_rate_pct - quoted_rate_pct) > {REPRICING_TOLERANCE_PCT} AS off_quote"
    repriced = legs.select("*", methods).where("implied_rate_pct IS NOT NULL")
    return repriced.selectExpr(
        "curve_id", "method", "pillar", "quoted_rate_pct", "implied_rate_pct", off_quote
    )


def _explode_payments(swaps: DataFrame, first: str, last: str) -> DataFrame:
    """Explode swaps into payments ``first`` to ``last``, with day offset ``t`` and ``accrual``."""
    day = "least(payment_no * fixed_days, maturity_days)"
    return swaps.selectExpr(
        "*", f"explode(sequence({first}, {last})) AS payment_no"
    ).selectExpr(
        "*",
        f"{day} AS t",
        f"({day} - (payment_no - 1) * fixed_days) / {DAYS_PER_YEAR} AS accrual",
    )
