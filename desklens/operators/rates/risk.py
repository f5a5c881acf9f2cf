"""Compute swap PV sensitivities to the curve using the chain rule, without repricing.

Payments are first aggregated into exposures per curve node, so the curve's Jacobian is applied to
only a few rows per swap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desklens.functions.frames import explode_records
from desklens.functions.interpolation import explode_node_weights
from desklens.functions.text import DAYS_PER_YEAR
from desklens.operators.rates.bootstrap import VARIANTS, jacobian_entry
from desklens.operators.rates.swaps import (
    cash_flow,
    discount_payments,
    get_priceable_swaps,
    get_swap_group_keys,
)
from desklens.operators.scale.lookup import Lookup


def node_risks(terms: DataFrame, curves: Lookup) -> DataFrame:
    """Differentiate each swap's PV with respect to each pillar discount factor it depends on."""
    risk_exprs = (
        f"{name} / exp({log_df}[node]) AS {name}"
        for name, (log_df, _) in VARIANTS.items()
    )
    risks = _compute_exposures(terms, curves, ()).selectExpr(
        "swap_id", "pillar_ids[node] AS pillar", *risk_exprs
    )
    return unpivot_variants(risks, "node_risk").select(
        "swap_id", "variant", "pillar", "node_risk"
    )


def quote_risks(
    terms: DataFrame, curves: Lookup, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each swap's PV sensitivity to each of its curve's quotes, per percentage point.

    Returns one row per swap and pillar, including zero risks, and one column per variant, null where
    that variant has no solution. ``curves`` must have been bootstrapped with Jacobians.
    """
    # A node depends only on quotes up to its own. The final node also emits zeros for later quotes.
    quotes = (
        _compute_exposures(terms, curves, extra_cols)
        .selectExpr(
            "*", "explode(sequence(0, if(is_final, size(days) - 1, node))) AS quote"
        )
        .withColumn("t_days", F.expr("days[quote]"))
    )
    cash_derivative = (
        f"if(quote = node, -exp(cash_log_df[node]) * t_days / {DAYS_PER_YEAR}, 0)"
    )
    risk_exprs = []
    for name, (log_df, _) in VARIANTS.items():
        swap_derivative = f"if(quote <= node, {jacobian_entry(f'{name}_jacobian', 'node', 'quote')}, 0)"
        derivative = cash_derivative if log_df == "cash_log_df" else swap_derivative
        risk_exprs.append(F.expr(f"sum({name} * {derivative}) / 100 AS {name}"))
    pillar = F.expr("pillar_ids[quote] AS pillar")
    risks = quotes.groupBy(
        *get_swap_group_keys(quotes, *extra_cols), pillar, "t_days"
    ).agg(*risk_exprs)
    return risks.select("swap_id", *extra_cols, "pillar", "t_days", *VARIANTS)


def unpivot_variants(df: DataFrame, value_col: str) -> DataFrame:
    """Unpivot the variant columns into ``variant`` and ``value_col``, dropping null values."""
    variants = explode_records(
        {"variant": name, value_col: F.col(name)} for name in VARIANTS
    )
    return df.select("*", variants).where(F.col(value_col).isNotNull()).drop(*VARIANTS)


def _compute_exposures(
    terms: DataFrame, curves: Lookup, extra_cols: Sequence[str]
) -> DataFrame:
    """Compute swap PV sensitivities to node log discount factors per variant, and join the curve."""
    curves = curves.balanced_for(terms, ["curve_id"])
    amount = cash_flow()
    pv_cols = {name: amount * F.col(name) for name in VARIANTS}
    nodes = explode_node_weights(
        discount_payments(get_priceable_swaps(terms, curves)).withColumns(pv_cols)
    )
    agg_exprs = (
        F.expr(f"sum({name} * {method}) AS {name}")
        for name, (_, method) in VARIANTS.items()
    )
    is_final = F.expr("any(t = maturity_days AND node = segment + ceil(u)) AS is_final")
    exposures = nodes.groupBy(*get_swap_group_keys(nodes, *extra_cols, "node")).agg(
        *agg_exprs, is_final
    )
    return curves.attach(exposures, ["curve_id"], "swap_id", "inner")
