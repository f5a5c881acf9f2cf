"""Bootstrap swap curve discount factors from par swap quotes.

Pillars within a curve depend on each other, but curves are independent. The shuffle that assembles
the curves also distributes them across partitions, and each task solves curves with identical
pillar times as a batch. All downstream pricing runs in the JVM.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklens.functions.frames import explode_records
from desklens.functions.interpolation import AVGQUAD, METHODS
from desklens.operators.rates import curve_batches, par_equations
from desklens.operators.rates.curve_batches import Calibration
from desklens.operators.rates.par_equations import PERIOD_DAYS
from desklens.sources.tables import columns_to_ddl

# Maps each of the four curve variants to its log discount factor column and interpolation method.
VARIANTS = {
    **{f"cash_{method}": ("cash_log_df", method) for method in METHODS},
    **{f"swap_{method}": (f"swap_{method}_log_df", method) for method in METHODS},
}

# Pickle these modules by value so executors need NumPy and Arrow installed, but not this library.
cloudpickle.register_pickle_by_value(par_equations)
cloudpickle.register_pickle_by_value(curve_batches)


def calibrate(curves: DataFrame, *calibrations: Calibration) -> DataFrame:
    """Run each calibration and append its array columns, which are null if there is no solution.

    For a valid curve that fails, ``<name>_failure`` holds the first failing pillar and the reason.
    """
    curves = curves.drop(
        "pillars"
    )  # Computing the pillar count would require an extra shuffle.
    output_ddls = (columns_to_ddl(calibration.outputs) for calibration in calibrations)
    calibrated = curves.sortWithinPartitions(F.xxhash64("days")).mapInArrow(
        partial(curve_batches.solve_batches, calibrations=calibrations),
        ", ".join([curves.schema.toDDL(), *output_ddls]),
    )
    return calibrated.select(
        "*", *(_failure(calibration.name) for calibration in calibrations)
    )


def bootstrap(curves: DataFrame, jacobian: bool = False) -> DataFrame:
    """Bootstrap swap curves with both interpolation methods, giving each row all four variants."""
    calibrations = (
        Calibration(f"swap_{m}", quadratic=m == AVGQUAD, jacobian=jacobian)
        for m in METHODS
    )
    return calibrate(curves, *calibrations)


def jacobian_entry(jacobian: str, node: str, quote: str) -> str:
    """Return SQL for the derivative of a node's log discount factor with respect to a quote.

    Requires ``quote <= node``.
    """
    return f"{jacobian}[int({node} * ({node} + 1L) div 2) + {quote}]"


def unpivot_methods(calibrated: DataFrame, *fields: str) -> DataFrame:
    """Unpivot the per-method ``fields`` to one row per bootstrapped curve and ``method``."""
    method_records = (
        {
            "method": method,
            **{field: F.col(f"swap_{method}_{field}") for field in fields},
        }
        for method in METHODS
    )
    return calibrated.select("*", explode_records(method_records))


def get_swap_nodes(calibrated: DataFrame) -> DataFrame:
    """Return the discount factor for each calibrated curve, method and pillar."""
    nodes = unpivot_methods(calibrated, "log_df").select(
        "*", F.posexplode("log_df").alias("node", "value")
    )
    return nodes.selectExpr(
        "curve_id",
        "method",
        "pillar_ids[node] AS pillar",
        "days[node] AS t_days",
        "exp(value) AS df",
    )


def get_swap_failures(calibrated: DataFrame) -> DataFrame:
    """Return the failing pillar and reason for each valid curve and method with no solution."""
    failures = unpivot_methods(calibrated, "failure").where("failure IS NOT NULL")
    return failures.select("curve_id", "method", "failure.*")


def get_variant_nodes(calibrated: DataFrame) -> DataFrame:
    """Return the discount factor for each curve, calibrated ``variant`` and pillar."""
    variants = (
        {"variant": name, "log_df": F.col(log_df)}
        for name, (log_df, _) in VARIANTS.items()
    )
    pillars = F.inline(F.arrays_zip("pillar_ids", "days", "log_df"))
    nodes = calibrated.select("*", explode_records(variants)).select(
        "curve_id", "variant", pillars
    )
    return nodes.selectExpr(
        "curve_id",
        "variant",
        "pillar_ids AS pillar",
        "days AS t_days",
        "exp(log_df) AS df",
    )


def get_curve_failures(calibrated: DataFrame) -> DataFrame:
    """Return the union of :func:`get_swap_failures` and the curves that failed quote validation."""
    invalid_curves = calibrated.where("status <> 'ok'").selectExpr(
        "curve_id", "status AS reason"
    )
    return get_swap_failures(calibrated).unionByName(
        invalid_curves, allowMissingColumns=True
    )


def get_swap_jacobians(calibrated: DataFrame) -> DataFrame:
    """Return each discount factor's sensitivity to each decimal swap rate up to its own pillar."""
    unpivoted = unpivot_methods(calibrated, "log_df", "jacobian")
    nodes = unpivoted.select("*", F.posexplode("log_df").alias("node", "value"))
    return nodes.withColumn(
        "quote", F.explode(F.sequence(F.lit(0), "node"))
    ).selectExpr(
        "curve_id",
        "method",
        "pillar_ids[node] AS pillar",
        "pillar_ids[quote] AS quote_pillar",
        f"exp(value) * {jacobian_entry('jacobian', 'node', 'quote')} + 0D AS derivative",
    )


def refit_nodes(curves: DataFrame) -> DataFrame:
    """Return bootstrapped and jointly refitted discount factors for each averaged-quadratic curve.

    Adding a pillar changes the curvature of the preceding segment, so the bootstrapped curve
    slightly misprices its interior quotes. The refit reprices all quotes; its ``df`` is null if it
    doesn't converge.
    """
    calibrated = calibrate(curves, Calibration("curve", quadratic=True, refit=True))
    return calibrated.select(
        "*", F.posexplode("curve_log_df").alias("node", "value")
    ).selectExpr(
        "curve_id",
        "pillar_ids[node] AS pillar",
        "days[node] AS t_days",
        "exp(value) AS bootstrap_df",
        "exp(curve_refit[node]) AS df",
    )


def _failure(name: str) -> Column:
    failed_node = f"{name}_failed_node"
    reason = (
        f"CASE WHEN days[{failed_node}] < {PERIOD_DAYS} THEN 'discount_factor_not_positive'"
        f" WHEN {failed_node} > 0 AND days[0] > {PERIOD_DAYS} THEN 'payment_before_first_pillar'"
        " ELSE 'no_root' END"
    )
    failure = f"struct(pillar_ids[{failed_node}] AS pillar, {reason} AS reason)"
    return F.expr(f"if({failed_node} IS NULL, null, {failure}) AS {name}_failure")
