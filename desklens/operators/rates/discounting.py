"""Interpolate discount factors at requested times and compute their pillar sensitivities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklens.functions.frames import explode_records
from desklens.functions.interpolation import (
    METHODS,
    Interpolants,
    is_outside_curve,
    segment_index,
    explode_node_weights,
    with_segment_parameters,
    with_interpolated_values,
)
from desklens.functions.numbers import finite_or_null
from desklens.operators.rates.bootstrap import VARIANTS, bootstrap
from desklens.operators.scale.lookup import Lookup

_SPAN_COLUMNS = ("curve_id", "status", "pillar_ids", "days")


def build_span_lookup(curves: DataFrame) -> Lookup:
    """Build a lookup table containing only each curve's status, pillar IDs and pillar times."""
    return Lookup.store(curves.select(*_SPAN_COLUMNS))


def build_pricing_lookup(
    curves: DataFrame, jacobian: bool = False, keep: Sequence[str] = ()
) -> Lookup:
    """Bootstrap the curves and build a lookup table containing all four variants."""
    return Lookup.store(
        bootstrap(curves, jacobian).select(*pricing_columns(jacobian), *keep)
    )


def pricing_columns(jacobian: bool) -> list[str]:
    """Return the bootstrapped curve columns required for pricing."""
    log_df_cols = sorted({log_df for log_df, _ in VARIANTS.values()})
    return [
        *_SPAN_COLUMNS,
        *log_df_cols,
        *(f"swap_{method}_jacobian" for method in METHODS if jacobian),
    ]


def coverage_status(first_time: str, last_time: str) -> Column:
    """Return ``ok`` if the joined curve is valid and covers the time range, else a failure reason."""
    return (
        F.when(F.col("status").isNull(), "unknown_curve")
        .when(F.col("status") != "ok", "bad_curve")
        .when(is_outside_curve(first_time, last_time), "out_of_range")
        .otherwise("ok")
    )


def variant_discount_factors() -> dict[str, Column]:
    """Return expressions that convert each variant's interpolated log column to a discount factor."""
    return {name: F.exp(name) for name in VARIANTS}


def locate_segments(requests: DataFrame, curves: Lookup) -> DataFrame:
    """Join deduplicated requests to curves, adding ``status`` and, when it is ``ok``, ``segment``."""
    deduped = requests.select(
        "request_id", "curve_id", finite_or_null(F.col("t_days")).alias("t")
    ).distinct()
    status = F.when(F.col("t").isNull(), "bad_time").otherwise(
        coverage_status("t", "t")
    )
    return (
        curves.attach(deduped, ["curve_id"], "request_id")
        .withColumn("status", status)
        .withColumn("segment", F.when(F.col("status") == "ok", segment_index("t")))
    )


def get_segment_pillars(request_segments: DataFrame) -> DataFrame:
    """Return the pillars bracketing each request; both are the same for a single-pillar curve."""
    return request_segments.selectExpr(
        "request_id",
        "status",
        "pillar_ids[segment] AS left_pillar",
        "nvl(get(pillar_ids, segment + 1), pillar_ids[segment]) AS right_pillar",
    )


def compute_pillar_weights(request_segments: DataFrame) -> DataFrame:
    """Compute the non-zero interpolation weights per valid request, method and pillar."""
    methods = explode_records(
        {"method": method, "weight": F.col(method)} for method in METHODS
    )
    nodes = explode_node_weights(
        _interpolate(request_segments.where("status = 'ok'"), {})
    ).select("*", methods)
    return nodes.where("weight IS NOT NULL").selectExpr(
        "request_id", "method", "pillar_ids[node] AS pillar", "weight"
    )


def discount_factors(request_segments: DataFrame) -> DataFrame:
    """Return each request's status and its discount factor for each of the four variants."""
    is_valid = F.col("status") == "ok"
    factor_cols = (
        F.when(is_valid, factor).alias(name)
        for name, factor in variant_discount_factors().items()
    )
    return _interpolate(request_segments, VARIANTS).select(
        "request_id", "status", *factor_cols
    )


def compute_discount_sensitivities(request_segments: DataFrame) -> DataFrame:
    """Differentiate each requested discount factor with respect to the pillar discount factors."""
    interpolated = _interpolate(request_segments.where("status = 'ok'"), VARIANTS)
    factors = interpolated.withColumns(variant_discount_factors())
    variants = explode_records(
        {
            "variant": name,
            "sensitivity": F.expr(f"{name} * {method} / exp({log_df}[node])"),
        }
        for name, (log_df, method) in VARIANTS.items()
    )
    sensitivities = (
        explode_node_weights(factors)
        .select("*", variants)
        .where("sensitivity IS NOT NULL")
    )
    return sensitivities.selectExpr(
        "request_id", "variant", "pillar_ids[node] AS pillar", "sensitivity"
    )


def _interpolate(request_segments: DataFrame, interpolants: Interpolants) -> DataFrame:
    return with_interpolated_values(
        with_segment_parameters(request_segments, interpolants), interpolants
    )
