"""Discount curve interpolation: segment lookup, interpolated values and pillar weights.

Each row has a time ``t`` and its curve's pillar times in the array ``days``. A ``node`` is a
pillar's index in that array, and ``segment`` i runs from node i to node i + 1. The log discount
factor is a weighted sum over at most four nodes.

Let ``u`` be the elapsed fraction of the segment. The linear method weights the endpoints by
``1 - u`` and ``u``. A quadratic through one more pillar adds a curvature term: the outer pillar's
deviation from the line, times ``u * (u - 1) / (gap * (gap + 1))``, where the outer pillar lies
``gap`` segment lengths away. The averaged-quadratic method blends from the left curvature term to
the right one. The first segment is linear, and the last uses only the left term.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINEAR, AVGQUAD = METHODS = ("linear", "avgquad")

# Tolerance, in days, for treating two times as equal.
TIME_TOLERANCE = 1e-9

# Maps each output column name to (array with one value per node, interpolation method).
Interpolants = Mapping[str, tuple[str, str]]

# Weight expressions for each method, keyed by node offset from the start of the segment.
_WEIGHTS = {
    LINEAR: {0: "1 - u", 1: "u"},
    AVGQUAD: {
        -1: "w_before",
        0: "1 - u - w_before * (1 + gap_before) + w_after * gap_after",
        1: "u + w_before * gap_before - w_after * (1 + gap_after)",
        2: "w_after",
    },
}


def is_outside_curve(start_time: str, end_time: str) -> Column:
    """Return whether a time range extends beyond the curve's pillars.

    Curves are not extrapolated, except that a single-pillar curve is treated as flat.
    """
    return F.expr(
        f"size(days) > 1 AND ({start_time} < days[0] - {TIME_TOLERANCE}"
        f" OR {end_time} > element_at(days, -1) + {TIME_TOLERANCE})"
    )


def segment_index(time: str) -> Column:
    """Return the index of the first segment that ends at or after a time within the curve."""
    return F.expr(
        f"greatest(size(filter(days, day -> day + {TIME_TOLERANCE} < {time})) - 1, 0)"
    )


def with_segment_parameters(df: DataFrame, interpolants: Interpolants) -> DataFrame:
    """Add the per-``segment`` constants required by :func:`with_interpolated_values`."""
    segment_exprs = {
        "start_day": "nvl(double(days[segment]), 0)",
        "span": "nvl(double(get(days, segment + 1) - days[segment]), double('inf'))",
        "gap_before": "nvl(double(days[segment] - get(days, segment - 1)), 0)",
        "gap_after": "nvl(sign(segment) * (get(days, segment + 2) - get(days, segment + 1)), 0)",
    }
    relative_gap_exprs = {
        gap: f"nvl({gap} / span, 0)" for gap in ("gap_before", "gap_after")
    }
    curvature_exprs = {
        f"reach_{side}": f"nvl(try_divide(1, gap_{side} * (gap_{side} + 1)), 0)"
        for side in ("before", "after")
    }
    for name, (values, method) in interpolants.items():
        start, rise = f"{name}_start", f"{name}_rise"
        segment_exprs[start] = f"get({values}, segment)"
        segment_exprs[rise] = (
            f"nvl(get({values}, segment + 1) - get({values}, segment), 0)"
        )
        if method == AVGQUAD:
            before, after = (
                f"get({values}, segment + {offset}) - {start}" for offset in (-1, 2)
            )
            curvature_exprs[f"{name}_before"] = (
                f"nvl({before} + {rise} * gap_before, 0)"
            )
            curvature_exprs[f"{name}_after"] = (
                f"nvl({after} - {rise} * (1 + gap_after), 0)"
            )
    for exprs in (segment_exprs, relative_gap_exprs, curvature_exprs):
        df = df.withColumns({name: F.expr(sql) for name, sql in exprs.items()})
    return df


def with_interpolated_values(df: DataFrame, interpolants: Interpolants) -> DataFrame:
    """Add each interpolant's value at ``t`` (null if its array is null) and the weights used."""
    fraction_expr = (
        f"CASE WHEN t - start_day <= {TIME_TOLERANCE} THEN 0"
        f" WHEN start_day + span - t <= {TIME_TOLERANCE} THEN 1"
        " ELSE nvl((t - start_day) / span, 0) END AS u"
    )
    outer_weights = (
        "(1 - sign(gap_after) * u) * u * (u - 1) * reach_before AS w_before",
        "u * u * (u - 1) * reach_after AS w_after",
    )
    value_exprs = []
    for name, (_, method) in interpolants.items():
        curvature = (
            f" + w_before * {name}_before + w_after * {name}_after"
            if method == AVGQUAD
            else ""
        )
        value_exprs.append(f"{name}_start + (u * {name}_rise{curvature}) AS {name}")
    return (
        df.selectExpr("*", fraction_expr)
        .selectExpr("*", *outer_weights)
        .selectExpr("*", *value_exprs)
    )


def explode_node_weights(interpolated_df: DataFrame) -> DataFrame:
    """Explode to one row per contributing ``node``, with each method's weight (null if zero)."""
    node_structs = ", ".join(
        f"struct(segment + {offset} AS node, "
        + ", ".join(
            f"{_WEIGHTS[method].get(offset, '0D')} AS {method}" for method in METHODS
        )
        + ")"
        for offset in _WEIGHTS[AVGQUAD]
    )
    return (
        interpolated_df.selectExpr("*", f"inline(array({node_structs}))")
        .where(f"{LINEAR} <> 0 OR {AVGQUAD} <> 0")
        .withColumns({method: F.expr(f"nullif({method}, 0)") for method in METHODS})
    )
