"""Book-level risk and P&L for swaps. Swaps with a null book are grouped together as one book."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from desklens.functions.frames import explode_records
from desklens.functions.interpolation import LINEAR
from desklens.functions.numbers import sum_or_zero, rounded_sort_key
from desklens.operators.rates.bootstrap import VARIANTS, calibrate
from desklens.operators.rates.curve_batches import Calibration
from desklens.operators.rates.curves import assemble_curves
from desklens.operators.rates.risk import quote_risks
from desklens.operators.rates.swaps import (
    cash_flow,
    interpolate_payments,
    present_value,
    get_priceable_swaps,
    build_quoted_swaps,
    sum_legs,
    sum_variant_legs,
)
from desklens.operators.scale.lookup import Lookup


def compute_risk_ladders(terms: DataFrame, curves: Lookup) -> DataFrame:
    """Aggregate net and gross quote risk across curves by book, variant and maturity."""
    variant_aggs = [
        F.struct(
            F.lit(name).alias("variant"),
            F.count(name).alias("swap_count"),
            F.sum(name).alias("net_risk"),
            F.sum(F.abs(name)).alias("gross_risk"),
        )
        for name in VARIANTS
    ]
    risks = quote_risks(terms, curves, ["book"])
    ladders = risks.groupBy("book", "t_days").agg(
        F.array(*variant_aggs).alias("variants")
    )
    unpivoted = ladders.select("book", "t_days", F.inline("variants")).where(
        "swap_count > 0"
    )
    return unpivoted.select(
        "book", "variant", "t_days", "swap_count", "net_risk", "gross_risk"
    )


def compute_hedge_notionals(terms: DataFrame, curves: Lookup) -> DataFrame:
    """Compute par swap notionals that hedge linear swap curve risk, by book, curve and pillar.

    A par swap is sensitive only to its own quote, in proportion to its annuity, so each pillar is
    hedged independently. A positive notional means paying fixed.
    """
    risks = quote_risks(terms, curves, ["book", "curve_id"]).where(
        "swap_linear IS NOT NULL"
    )
    group_keys = ["book", "curve_id", "pillar", "t_days"]
    net_risks = risks.groupBy(*group_keys).agg(F.sum("swap_linear").alias("net_risk"))
    hedges = build_quoted_swaps(curves.rows.where("swap_linear_log_df IS NOT NULL"))
    join_keys = ["curve_id", "pillar"]
    annuities = Lookup.store(
        sum_legs(hedges, join_keys).select(*join_keys, "swap_linear_annuity")
    )
    notional = "0 - 100 * net_risk / swap_linear_annuity AS hedge_notional"
    return annuities.attach(net_risks, join_keys, "book").selectExpr(
        *group_keys, "net_risk", notional
    )


def book_totals(
    valuations: DataFrame, risks: DataFrame, unpriced: DataFrame
) -> DataFrame:
    """Count swaps by pricing outcome and sum priced swaps' PV and net risk, per book and variant."""
    combined = valuations.unionByName(risks, True).unionByName(unpriced, True)
    return combined.groupBy("book", "variant").agg(
        F.expr("count(pv) + count(reason) AS swap_count"),
        F.expr("count_if(reason <> 'bootstrap_failed') AS rejected_swaps"),
        F.expr("count_if(reason = 'bootstrap_failed') AS unsolved_swaps"),
        F.count("pv").alias("priced_swaps"),
        sum_or_zero("pv").alias("pv"),
        sum_or_zero("risk").alias("net_risk"),
    )


def find_largest_valuation_gaps(
    terms: DataFrame, curves: Lookup, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` swaps in each book with the widest PV range across the four variants.

    Spark applies the rank limit in each task before the shuffle, so a large book is never shuffled
    to a single partition in full.
    """
    pv_cols = [present_value(name) for name in VARIANTS]
    legs = sum_variant_legs(get_priceable_swaps(terms, curves), ["book"])
    pv_ranges = legs.dropna(subset=[f"{name}_annuity" for name in VARIANTS]).select(
        "swap_id",
        "book",
        F.least(*pv_cols).alias("min_pv"),
        F.greatest(*pv_cols).alias("max_pv"),
    )
    gap = F.expr("max_pv - min_pv")
    window = Window.partitionBy("book").orderBy(
        rounded_sort_key(gap, 2).desc(), "swap_id"
    )
    rank = F.row_number().over(window).alias("gap_rank")
    ranked = pv_ranges.select(
        "swap_id", "book", rank, "min_pv", "max_pv", gap.alias("gap")
    )
    return ranked.where(F.col("gap_rank") <= top_n)


def calibrate_scenarios(curves: DataFrame, scenarios: Sequence[str]) -> DataFrame:
    """Calibrate the linear swap curve to the original quotes (``base``) and to each scenario.

    A scenario's quotes are read from the array column ``<scenario>_pct``. Its output also includes
    ``<scenario>_estimate``, the first-order change in the log discount factors computed from the
    base curve's Jacobian.
    """
    calibrated = calibrate(
        curves.where("status = 'ok'").drop("cash_pct", "cash_log_df"),
        Calibration("base", quadratic=False, moves=tuple(scenarios)),
        *(
            Calibration(name, quadratic=False, quotes=f"{name}_pct")
            for name in scenarios
        ),
    )
    output_cols = [
        f"{name}_{suffix}"
        for name in scenarios
        for suffix in ("log_df", "estimate", "failure")
    ]
    return calibrated.select("curve_id", "status", "days", "base_log_df", *output_cols)


def revalue_books(
    terms: DataFrame, curves: Lookup, scenarios: Sequence[str]
) -> DataFrame:
    """Revalue each book under each scenario from :func:`calibrate_scenarios`.

    Returns one row per book and scenario (``move``) with the base PV (``before``), the scenario PV
    (``after``) and the first-order P&L (``estimate``). Only swaps that can be priced on both curves
    are included. The estimate equals the sum of quote risks times quote changes, but takes one pass
    over the payments instead of one per quote.
    """
    log_dfs = {name: (f"{name}_log_df", LINEAR) for name in ("base", *scenarios)}
    changes = {
        f"{scenario}_change": (f"{scenario}_estimate", LINEAR) for scenario in scenarios
    }
    payments = (
        interpolate_payments(get_priceable_swaps(terms, curves), log_dfs | changes)
        .withColumns({"paid": cash_flow(), "last": F.expr("t = maturity_days")})
        .withColumns({name: F.expr(f"paid * exp({name})") for name in log_dfs})
    )
    solved_flags = (F.isnotnull(name).alias(f"{name}_solved") for name in log_dfs)
    subtotals = payments.groupBy("book", *solved_flags).agg(
        F.expr("count_if(last) AS swap_count"),
        *(F.expr(f"sum({name} + if(last, notional, 0)) AS {name}") for name in log_dfs),
        *(F.expr(f"sum(base * {name}) AS {name}") for name in changes),
    )
    valuations = explode_records(
        {
            "move": scenario,
            "before": F.col("base"),
            "after": F.col(scenario),
            "estimate": F.col(change),
        }
        for scenario, change in zip(scenarios, changes)
    )
    priced = subtotals.select("book", "swap_count", valuations).dropna(
        subset=["before", "after"]
    )
    agg_exprs = (
        F.sum(name).alias(name)
        for name in ("swap_count", "before", "after", "estimate")
    )
    return priced.groupBy("book", "move").agg(*agg_exprs)


def find_scenario_failures(curves: DataFrame, scenarios: Sequence[str]) -> DataFrame:
    """Return failures from :func:`calibrate_scenarios` for curves whose base calibration succeeded."""
    failures = explode_records(
        {"move": name, "failure": F.col(f"{name}_failure")} for name in scenarios
    )
    unpivoted = curves.where("base_log_df IS NOT NULL").select("curve_id", failures)
    return unpivoted.where("failure IS NOT NULL").select(
        "curve_id", "move", "failure.*"
    )


def explain_pnl(
    terms: DataFrame, opening_quotes: DataFrame, closing_quotes: DataFrame
) -> DataFrame:
    """Compute each book's opening PV, closing PV and the P&L explained by first-order risk.

    Both quote tables must have the same pillars and tenors.
    """
    closing = assemble_curves(closing_quotes).where("status = 'ok'")
    closing = closing.select("curve_id", F.col("swap_pct").alias("close_pct"))
    curves = calibrate_scenarios(
        assemble_curves(opening_quotes).join(closing, "curve_id"), ["close"]
    )
    pnl_exprs = (
        "before AS opening_pv",
        "after AS closing_pv",
        "estimate AS explained_pnl",
    )
    books = revalue_books(terms, Lookup.store(curves), ["close"])
    return books.selectExpr("book", "swap_count", *pnl_exprs)
