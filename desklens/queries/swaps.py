"""Valuation and risk queries at swap and book level."""

from pyspark.sql import DataFrame, SparkSession

from desklens.operators.rates import books, risk, swaps
from desklens.operators.rates.discounting import build_pricing_lookup
from desklens.operators.rates.ticks import (
    apply_ticks,
    deduplicate_ticks,
    initialize_quotes,
)
from desklens.operators.scale.lookup import Lookup
from desklens.plans.book_pricing import (
    check_swaps,
    project_cash_flows,
    shock_books,
    value_swaps,
)
from desklens.plans.case_valuation import value_cases
from desklens.plans.desk_close import close_desk
from desklens.queries.curves import read_curves
from desklens.sources.tables import read_table, table_path
from desklens.sources.workspace import new_scratch_path


def validate_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each swap's terms to days and decimals and check that its curve can price it."""
    return check_swaps(
        spark, *_swap_and_quote_paths(data_dir), new_scratch_path(spark, "swap-check")
    )


def payment_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fixed-leg payment schedule for each swap."""
    return swaps.build_payment_schedules(_read_swap_terms(spark, data_dir))


def swap_book_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each swap's annuity, present value (PV) and par rate on the four curve variants."""
    return value_swaps(
        spark, *_swap_and_quote_paths(data_dir), new_scratch_path(spark, "valuation")
    )


def swap_node_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity of each swap's PV to the discount factor at each pillar."""
    return risk.node_risks(
        _read_swap_terms(spark, data_dir), _load_pricing_curves(spark, data_dir)
    )


def swap_quote_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each swap's PV change per percentage point move in each market quote."""
    risks = risk.quote_risks(
        _read_swap_terms(spark, data_dir),
        _load_pricing_curves(spark, data_dir, jacobian=True),
    )
    return risk.unpivot_variants(risks, "risk").select(
        "swap_id", "variant", "pillar", "t_days", "risk"
    )


def book_risk_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quote risk by book, curve variant and maturity."""
    return books.compute_risk_ladders(
        _read_swap_terms(spark, data_dir),
        _load_pricing_curves(spark, data_dir, jacobian=True),
    )


def book_hedge_notionals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the par swap notionals that hedge each book's quote risk, per curve and pillar."""
    return books.compute_hedge_notionals(
        _read_swap_terms(spark, data_dir),
        _load_pricing_curves(spark, data_dir, jacobian=True),
    )


def book_cashflow_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project monthly fixed and floating cash flows per book and curve variant."""
    return project_cash_flows(
        spark, *_swap_and_quote_paths(data_dir), new_scratch_path(spark, "cash-flows")
    )


def swap_desk_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's PV and risk on the closing quotes, accounting for every swap."""
    input_paths = (
        table_path(data_dir, table)
        for table in ("curve_quotes", "quote_ticks", "swaps")
    )
    return close_desk(spark, *input_paths, new_scratch_path(spark, "close"))


def valuation_method_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten swaps per book with the largest PV range across curve variants."""
    return books.find_largest_valuation_gaps(
        _read_swap_terms(spark, data_dir), _load_pricing_curves(spark, data_dir)
    )


def curve_shift_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare full revaluation with the first-order estimate per book for four parallel shocks."""
    return shock_books(
        spark, *_swap_and_quote_paths(data_dir), new_scratch_path(spark, "shocks")
    )


def book_pnl_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's opening and closing PV and the PnL explained by its opening risk."""
    opening_quotes = read_table(spark, data_dir, "curve_quotes")
    ticks = deduplicate_ticks(read_table(spark, data_dir, "quote_ticks"))
    closing_quotes = apply_ticks(initialize_quotes(opening_quotes), ticks)
    return books.explain_pnl(
        _read_swap_terms(spark, data_dir), opening_quotes, closing_quotes
    )


def swap_valuation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discount factor, PV, par rate and quote risks per pricing file and curve variant."""
    files = read_table(spark, data_dir, "rate_files")
    return value_cases(spark, files, new_scratch_path(spark, "case-valuation"))


def _swap_and_quote_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "swaps"), table_path(data_dir, "curve_quotes")


def _read_swap_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return swaps.swap_terms(read_table(spark, data_dir, "swaps"))


def _load_pricing_curves(
    spark: SparkSession, data_dir: str, jacobian: bool = False
) -> Lookup:
    return build_pricing_lookup(read_curves(spark, data_dir), jacobian)
