"""Queries for building discount curves and interpolating discount factors."""

from pyspark.sql import DataFrame, SparkSession

from desklens.operators.rates import curves, discounting
from desklens.operators.rates.bootstrap import (
    bootstrap,
    get_swap_failures,
    get_swap_jacobians,
)
from desklens.operators.rates.discounting import build_span_lookup, build_pricing_lookup
from desklens.operators.rates.swaps import reprice_quotes
from desklens.operators.scale.lookup import Lookup
from desklens.plans.curve_building import (
    build_swap_curves,
    check_curves,
    refit_swap_curves,
)
from desklens.plans.loading import ingest_rate_files
from desklens.plans.quote_ticks import upsert_ticks
from desklens.sources.tables import read_table
from desklens.sources.workspace import new_scratch_path


def read_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.assemble_curves(_read_quotes(spark, data_dir))


def rate_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest quotes from well-formed pricing files, with each file's query time and swap terms."""
    files = read_table(spark, data_dir, "rate_files")
    return ingest_rate_files(spark, files, new_scratch_path(spark, "rate-ingest"))


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each quote's tenor to days and its rates to decimals."""
    return curves.normalize_quotes(_read_quotes(spark, data_dir))


def validate_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each curve's quotes for pricing and report the reason for any failure."""
    return check_curves(
        spark, _read_quotes(spark, data_dir), new_scratch_path(spark, "curve-check")
    )


def quote_tick_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the day's ticks into the stored quotes and return the result."""
    ticks = read_table(spark, data_dir, "quote_ticks")
    return upsert_ticks(
        spark, _read_quotes(spark, data_dir), ticks, new_scratch_path(spark, "quotes")
    )


def cash_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discount factors from cash rates, with each factor's sensitivity to its own quote."""
    return curves.get_cash_nodes(read_curves(spark, data_dir))


def swap_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap discount factors from swap rates under both interpolation methods."""
    return build_swap_curves(
        spark, _read_quotes(spark, data_dir), new_scratch_path(spark, "swap-curves")
    )


def swap_curve_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid curves that fail to bootstrap, with the method, first failing pillar and reason."""
    return get_swap_failures(bootstrap(read_curves(spark, data_dir)))


def swap_jacobian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differentiate each bootstrapped discount factor with respect to its own and earlier quotes."""
    return get_swap_jacobians(bootstrap(read_curves(spark, data_dir), jacobian=True))


def curve_repricing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check how closely each bootstrapped swap curve reprices its input quotes."""
    return reprice_quotes(bootstrap(read_curves(spark, data_dir)))


def swap_curve_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit averaged-quadratic curves globally until they reprice every quote."""
    return refit_swap_curves(
        spark, _read_quotes(spark, data_dir), new_scratch_path(spark, "refit")
    )


def curve_segment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two pillars bracketing each requested time, or the reason the lookup failed."""
    span_lookup = build_span_lookup(read_curves(spark, data_dir))
    return discounting.get_segment_pillars(_locate(spark, data_dir, span_lookup))


def interpolation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pillar's weight in the log discount factor at each requested time."""
    span_lookup = build_span_lookup(read_curves(spark, data_dir))
    return discounting.compute_pillar_weights(_locate(spark, data_dir, span_lookup))


def discount_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount factor at each requested time for all four curve variants."""
    pricing_lookup = build_pricing_lookup(read_curves(spark, data_dir))
    return discounting.discount_factors(_locate(spark, data_dir, pricing_lookup))


def discount_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity of each requested discount factor to the pillar discount factors."""
    pricing_lookup = build_pricing_lookup(read_curves(spark, data_dir))
    return discounting.compute_discount_sensitivities(
        _locate(spark, data_dir, pricing_lookup)
    )


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "curve_quotes")


def _locate(spark: SparkSession, data_dir: str, curve_lookup: Lookup) -> DataFrame:
    return discounting.locate_segments(
        read_table(spark, data_dir, "discount_requests"), curve_lookup
    )
