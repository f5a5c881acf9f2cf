"""Project fixed and floating swap cash flows using the forward rates implied by each curve.

A floating payment is the notional times the return implied by two discount factors. Both legs use
periods of whole 30-day months and share a maturity, so a swap has at most one payment day per
month. Both legs of a payment day share one row, so a month's row count equals its swap count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklens.functions.frames import explode_records
from desklens.functions.interpolation import (
    is_outside_curve,
    segment_index,
    with_segment_parameters,
    with_interpolated_values,
)
from desklens.functions.numbers import sum_or_zero
from desklens.functions.text import DAYS_PER_YEAR, TENOR_UNIT_DAYS
from desklens.operators.rates.bootstrap import VARIANTS
from desklens.operators.rates.discounting import variant_discount_factors
from desklens.operators.rates.swaps import (
    join_curves,
    explode_payment_segments,
    get_pricing_task_count,
    explode_segment_payments,
    unpriced,
)
from desklens.operators.scale.lookup import Lookup

_DAYS_PER_MONTH = TENOR_UNIT_DAYS["M"]

# SQL expression for a period, in days, that evenly divides both legs' payment periods.
_COMMON_PERIOD = (
    "if(greatest(fixed_days, float_days) % least(fixed_days, float_days) = 0,"
    f" least(fixed_days, float_days), {_DAYS_PER_MONTH})"
)


def project_payments(terms: DataFrame, curves: Lookup) -> DataFrame:
    """Project payments per swap, variant and payment day. A leg with nothing due has a null amount.

    The discount factor at each payment's previous reset is interpolated from the curve, which
    avoids shuffling or sorting payments. The output is clustered by book, so downstream
    aggregations by book shuffle little data.
    """
    sort_keys = ("book", "curve_id", "fixed_days", "float_days", "swap_id")
    swaps = (
        _join_projection_curves(terms, curves).where("status = 'ok'").drop("pillar_ids")
    )
    swaps = swaps.repartitionByRange(
        get_pricing_task_count(terms), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    periods = {
        "fixed_period": F.col("fixed_days"),
        "fixed_days": F.expr(_COMMON_PERIOD),
    }
    segments = _with_opening_reset(explode_payment_segments(swaps.withColumns(periods)))

    candidate_days = explode_segment_payments(segments, VARIANTS).withColumns(
        variant_discount_factors()
    )
    accrual = f"((t - 1) % fixed_period + 1) / {DAYS_PER_YEAR}"
    fixed_amount = f"if({_is_payment_day_sql('fixed_period')}, notional * fixed_rate * ({accrual}), null)"
    payment_days = (
        candidate_days.withColumns(
            {
                "fixed_amount": F.expr(fixed_amount),
                "floats": F.expr(_is_payment_day_sql("float_days")),
            }
        )
        .where("floats OR fixed_amount IS NOT NULL")
        .withColumnsRenamed(
            {"t": "t_days", **{name: f"{name}_factor" for name in VARIANTS}}
        )
        .drop("u", "w_before", "w_after")
    )
    resets = with_interpolated_values(
        payment_days.withColumn("t", _last_reset("t_days - 1")), VARIANTS
    )

    def build_variant_record(name: str) -> dict:
        reset_factor = f"if(t > opening_reset, exp({name}), {name}_opening)"
        float_amount = f"if(floats, notional * (try_divide({reset_factor}, {name}_factor) - 1), null)"
        payment_factor = F.col(f"{name}_factor")
        return {
            "variant": name,
            "float_amount": F.expr(float_amount),
            "discount_factor": payment_factor,
        }

    variants = explode_records(map(build_variant_record, VARIANTS))
    payments = resets.select("swap_id", "book", "t_days", "fixed_amount", variants)
    return payments.where("discount_factor IS NOT NULL")


def find_projection_failures(terms: DataFrame, curves: Lookup) -> DataFrame:
    """Return each swap and variant omitted by :func:`project_payments`, with the ``reason``."""
    return unpriced(_join_projection_curves(terms, curves), ["book"])


def aggregate_monthly_cash_flows(payments: DataFrame) -> DataFrame:
    """Aggregate the paying swap count, leg amounts and net PV by book, variant and 30-day month."""
    net_pv = F.expr("(nvl(float_amount, 0) - nvl(fixed_amount, 0)) * discount_factor")
    month = F.expr(f"int((t_days - 1) div {_DAYS_PER_MONTH} + 1) AS month_no")
    return payments.groupBy("book", "variant", month).agg(
        F.count("*").alias("swap_count"),
        sum_or_zero("fixed_amount").alias("fixed_amount"),
        sum_or_zero("float_amount").alias("float_amount"),
        F.sum(net_pv).alias("net_pv"),
    )


def _join_projection_curves(terms: DataFrame, curves: Lookup) -> DataFrame:
    """Join curves and flag priceable swaps whose first floating payment precedes the first pillar."""
    status = F.col("status")
    is_before_curve = is_outside_curve("least(float_days, maturity_days)", "0")
    projection_status = F.when(
        (status == "ok") & is_before_curve, "float_out_of_range"
    ).otherwise(status)
    return join_curves(terms, curves).withColumn("status", projection_status)


def _with_opening_reset(segments: DataFrame) -> DataFrame:
    """Add the last reset day before each segment and its discount factors.

    Any later resets needed by the segment's payments fall within the segment.
    """
    resets = (
        segments.withColumn("t", _last_reset("if(segment = 0, 0, days[segment])"))
        .withColumnRenamed("segment", "own_segment")
        .withColumn("segment", segment_index("t"))
    )
    return with_interpolated_values(
        with_segment_parameters(resets, VARIANTS), VARIANTS
    ).selectExpr(
        *segments.drop("segment").columns,
        "own_segment AS segment",
        "t AS opening_reset",
        *(f"if(t = 0, 1D, exp({name})) AS {name}_opening" for name in VARIANTS),
    )


def _last_reset(day: str) -> Column:
    return F.expr(f"({day}) div float_days * float_days")


def _is_payment_day_sql(period: str) -> str:
    return f"(t % {period} = 0 OR t = maturity_days)"
