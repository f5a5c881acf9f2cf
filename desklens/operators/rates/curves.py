"""Aggregate market quotes into validated curves, one row per curve.

A curve row holds parallel arrays in pillar order: ``pillar_ids``, ``days``, ``cash_pct`` and
``swap_pct``. They are null unless its ``status`` is ``ok``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desklens.functions.frames import nullify_non_finite
from desklens.functions.text import DAYS_PER_YEAR, tenor_days

CURVE_ARRAYS = {
    "pillar_ids": "pillar",
    "days": "t_days",
    "cash_pct": "cash_rate_pct",
    "swap_pct": "swap_rate_pct",
}

# SQL expression for each pillar's accumulation factor, using simple interest at its cash rate.
_CASH_GROWTH = (
    f"zip_with(cash_pct, days, (pct, day) -> 1 + pct / 100 * day / {DAYS_PER_YEAR})"
)


def parse_quotes(quotes: DataFrame) -> DataFrame:
    """Parse tenors into ``t_days``. Unparseable tenors and non-finite values become null."""
    return nullify_non_finite(quotes).withColumn("t_days", tenor_days(F.col("tenor")))


def normalize_quotes(quotes: DataFrame) -> DataFrame:
    """Convert tenors to days and rates to decimals, then drop duplicate rows."""
    decimal_rates = (
        "cash_rate_pct / 100 AS cash_rate",
        "swap_rate_pct / 100 AS swap_rate",
    )
    return (
        parse_quotes(quotes)
        .selectExpr("curve_id", "pillar", "t_days", *decimal_rates)
        .distinct()
    )


def assemble_curves(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes into one validated row per curve, with its pillar count in ``pillars``.

    Quotes are first aggregated to one row per maturity. This collapses duplicate rows and
    unparseable tenors, so the list collected for each curve is bounded by the number of distinct
    tenors, regardless of how many quotes it has.
    """
    maturities = (
        parse_quotes(quotes)
        .groupBy("curve_id", "t_days")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("pillar", "cash_rate_pct", "swap_rate_pct")
            ),
            F.count_distinct("pillar").alias("pillars"),
            F.expr("min(pillar) < max(pillar) AS repeated"),
            F.expr("any(cash_rate_pct IS NULL OR swap_rate_pct IS NULL) AS lacks_rate"),
        )
    )
    curves = maturities.groupBy("curve_id").agg(
        F.sort_array(F.collect_list(F.struct(*CURVE_ARRAYS.values()))).alias("quotes"),
        F.expr("int(sum(pillars)) AS pillars"),
        F.expr(
            "CASE WHEN any(t_days IS NULL) THEN 'bad_tenor'"
            " WHEN any(lacks_rate) THEN 'missing_rate'"
            " WHEN any(repeated) THEN 'not_increasing' END AS fault"
        ),
    )
    array_exprs = (f"quotes.{field} AS {name}" for name, field in CURVE_ARRAYS.items())
    error_expr = "nvl(fault, if(quotes.t_days <> sort_array(quotes.t_days), 'not_increasing', null))"
    return finalize_curves(
        curves.selectExpr("curve_id", "pillars", f"{error_expr} AS fault", *array_exprs)
    )


def finalize_curves(curves: DataFrame) -> DataFrame:
    """Set ``status`` from ``fault`` and cash curve validation, then add ``cash_log_df``."""
    status = f"coalesce(fault, if(array_min({_CASH_GROWTH}) <= 0, 'bad_cash_df', 'ok'))"
    return (
        curves.withColumn("status", F.expr(status))
        .withColumns(
            {name: F.expr(f"if(status = 'ok', {name}, null)") for name in CURVE_ARRAYS}
        )
        .withColumn(
            "cash_log_df",
            F.expr(f"transform({_CASH_GROWTH}, growth -> ln(1 / growth))"),
        )
        .drop("fault")
    )


def get_curve_statuses(curves: DataFrame) -> DataFrame:
    """Return each curve's status and, for valid curves, the first and last pillar days."""
    day_bounds = ("days[0] AS first_day", "element_at(days, -1) AS last_day")
    return curves.selectExpr("curve_id", "pillars", "status", *day_bounds)


def get_cash_nodes(curves: DataFrame) -> DataFrame:
    """Return each cash curve pillar's discount factor and its sensitivity to the cash rate."""
    nodes = curves.select(
        "curve_id", F.inline(F.arrays_zip("pillar_ids", "days", "cash_log_df"))
    )
    return nodes.selectExpr(
        "curve_id",
        "pillar_ids AS pillar",
        "days AS t_days",
        "exp(cash_log_df) AS df",
        "cash_log_df AS log_df",
        f"-double(days) / {DAYS_PER_YEAR} * exp(2 * cash_log_df) AS ddf_drate",
    )
