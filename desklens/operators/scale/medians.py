"""Compute exact medians without sorting or collecting the values.

Spark's ``median`` holds every distinct value of a column in one task. Here each pass builds a
histogram and narrows the search to the bin containing the median, until that bin has a single
distinct value. Only histograms are shuffled. Each pass resolves twelve more bits of the result,
so any column converges in a few passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

_NUM_BINS = 4096

# The range is unknown on the first pass, so bins are logarithmic: 32 per doubling, ordered by sign.
LOGARITHMIC_BIN = "nvl(signum(value) * floor(32 * (log2(abs(value)) + 1100)), 0)"
# Later passes use equal-width bins, or one bin per value once at most _NUM_BINS values remain.
_REFINEMENT_BIN = f"if(inside <= {_NUM_BINS}, value, floor((value - low) / (high - low) * {_NUM_BINS}))"


@dataclass(frozen=True)
class _MedianSearchRange:
    """The range containing a column's median, with value counts below, inside and above it."""

    column: str
    low: float = float("-inf")
    high: float = float("inf")
    below: int = 0
    inside: int = 0
    above: int = 0


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the median of each column's finite values, or None if it has none.

    For an even count, the two middle values are averaged. ``df`` is scanned once per pass.
    """
    medians = dict.fromkeys(columns)
    search_ranges = [_MedianSearchRange(column) for column in columns]
    bin_sql = LOGARITHMIC_BIN
    while search_ranges:
        median_bins = _find_median_bins(df, search_ranges, bin_sql)
        next_ranges = []
        for index, bins in groupby(median_bins, key=lambda row: row.search):
            column, (first_bin, *other_bins) = search_ranges[index].column, bins
            if other_bins:
                medians[column] = first_bin.high / 2 + other_bins[0].low / 2
            elif first_bin.low == first_bin.high:
                medians[column] = first_bin.low
            else:
                counts = first_bin.below, first_bin.size, first_bin.above
                next_ranges.append(
                    _MedianSearchRange(column, first_bin.low, first_bin.high, *counts)
                )
        search_ranges = next_ranges
        bin_sql = _REFINEMENT_BIN
    return medians


def _find_median_bins(
    df: DataFrame, search_ranges: list[_MedianSearchRange], bin_sql: str
) -> list[Row]:
    """Return the one or two bins containing the middle values for each search range, in order."""

    def range_field_sql(field: str, data_type: str) -> str:
        values = ", ".join(
            f"{data_type}('{getattr(search, field)!r}')" for search in search_ranges
        )
        return f"array({values})[search]"

    columns = ", ".join(f"double(`{search.column}`)" for search in search_ranges)
    range_columns = (
        f"{range_field_sql(field, 'double')} AS {field}"
        for field in ("low", "high", "inside")
    )
    histogram = (
        df.selectExpr(f"posexplode(array({columns})) AS (search, value)")
        .selectExpr("*", *range_columns)
        .where("value BETWEEN low AND high AND abs(value) < double('inf')")
        .groupBy("search", F.expr(bin_sql).alias("bin"))
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    bin_window = Window.partitionBy("search").orderBy("bin")
    unbounded_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_count = F.sum("size").over(bin_window)
    cumulative_histogram = histogram.withColumns(
        {
            "below": F.expr(range_field_sql("below", "bigint"))
            + cumulative_count
            - F.col("size"),
            "above": F.expr(range_field_sql("above", "bigint"))
            + F.sum("size").over(unbounded_window)
            - cumulative_count,
        }
    )
    median_bins = cumulative_histogram.where("abs(below - above) <= size").collect()
    return sorted(median_bins, key=lambda row: (row.search, row.bin))
