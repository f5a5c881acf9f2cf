"""Price swap books at quoted rates and under rate shocks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.operators.rates.books import (
    find_scenario_failures,
    calibrate_scenarios,
    revalue_books,
)
from desklens.operators.rates.cash_flows import (
    aggregate_monthly_cash_flows,
    project_payments,
    find_projection_failures,
)
from desklens.operators.rates.curves import assemble_curves
from desklens.operators.rates.discounting import build_span_lookup, build_pricing_lookup
from desklens.operators.rates.swaps import (
    TERM_COLUMNS,
    join_curves,
    get_priceable_swaps,
    swap_terms,
    unpriced,
    valuations,
)
from desklens.operators.scale.concurrency import run_concurrently
from desklens.operators.scale.lookup import Lookup
from desklens.sources.publication import publish_tables, publishing, read_published
from desklens.sources.reports import write_report
from desklens.sources.tables import Source, open_table, write_table
from desklens.sources.workspace import materialize

STANDARD_SHIFTS_BP = (-100, -25, 25, 100)


def check_swaps(
    spark: SparkSession, swaps: Source, quotes: Source, output_dir: str
) -> DataFrame:
    """Publish and return ``swap_terms`` with statuses; copy invalid swaps to ``rejected_swaps``."""
    terms, curves = _read_pricing_inputs(spark, swaps, quotes)
    validated = join_curves(terms, build_span_lookup(curves)).select(
        "swap_id", *TERM_COLUMNS, "status"
    )
    with publishing(spark, output_dir) as staging_dir:
        rejected = write_table(validated, staging_dir, "swap_terms").where(
            "status <> 'ok'"
        )
        write_table(
            rejected.withColumnRenamed("status", "reason"),
            staging_dir,
            "rejected_swaps",
        )
    return read_published(spark, output_dir, "swap_terms", validated.schema)


def value_swaps(
    spark: SparkSession, swaps: Source, quotes: Source, output_dir: str
) -> DataFrame:
    """Publish and return ``valuations`` of every swap on the four curve variants.

    Each swap and variant that can't be priced is written to ``unpriced_swaps``, with the reason.
    """
    terms, curves = _read_pricing_inputs(spark, swaps, quotes)
    curve_lookup = build_pricing_lookup(curves)
    priced_swaps = valuations(get_priceable_swaps(terms, curve_lookup))
    unpriced_swaps = unpriced(join_curves(terms, curve_lookup))
    return publish_tables(
        output_dir, valuations=priced_swaps, unpriced_swaps=unpriced_swaps
    )


def project_cash_flows(
    spark: SparkSession, swaps: Source, quotes: Source, output_dir: str
) -> DataFrame:
    """Publish and return ``book_cash_flows``: monthly payments and receipts for each book.

    Floating payments are projected from each of the four curve variants. Amounts are undiscounted
    to reflect funding needs, while ``net_pv`` summed over all months equals the swaps' present
    value. Swaps with a null book form their own group. ``payments`` holds the per-swap payments,
    and ``unprojected_swaps`` lists each excluded swap and variant with the reason. A rerun
    replaces all three outputs together.
    """
    terms, curves = _read_pricing_inputs(spark, swaps, quotes)
    curve_lookup = build_pricing_lookup(curves)
    with publishing(spark, output_dir) as staging_dir:
        payments, _ = run_concurrently(
            spark,
            lambda: write_table(
                project_payments(terms, curve_lookup), staging_dir, "payments"
            ),
            lambda: write_table(
                find_projection_failures(terms, curve_lookup),
                staging_dir,
                "unprojected_swaps",
            ),
        )
        monthly_flows = materialize(aggregate_monthly_cash_flows(payments))
        write_report(
            monthly_flows, staging_dir, "book_cash_flows", "book", "variant", "month_no"
        )
    return monthly_flows


def shock_books(
    spark: SparkSession,
    swaps: Source,
    quotes: Source,
    output_dir: str,
    shifts_bp: Sequence[int] = STANDARD_SHIFTS_BP,
) -> DataFrame:
    """Publish and return ``shocked_books``: each book revalued under parallel swap-rate shifts.

    ``predicted_change`` is the first-order estimate; the residual is convexity. Curves that fail
    only after a shift are listed in ``broken_curves``.
    """
    terms, curves = _read_pricing_inputs(spark, swaps, quotes)
    scenarios = [f"shift{index}" for index in range(len(shifts_bp))]
    shifted_rates = {
        f"{scenario}_pct": F.expr(f"transform(swap_pct, pct -> pct + {shift} / 100)")
        for scenario, shift in zip(scenarios, shifts_bp)
    }
    curve_lookup = Lookup.store(
        calibrate_scenarios(curves.withColumns(shifted_rates), scenarios)
    )

    shift_bp = F.map_from_arrays(F.lit(scenarios), F.lit(list(shifts_bp)))[
        F.col("move")
    ]
    books = revalue_books(terms, curve_lookup, scenarios).select(
        "book",
        shift_bp.alias("shift_bp"),
        "swap_count",
        F.col("before").alias("base_pv"),
        F.col("after").alias("shifted_pv"),
        F.col("estimate").alias("predicted_change"),
    )
    failed_curves = (
        find_scenario_failures(curve_lookup.rows, scenarios)
        .withColumn("shift_bp", shift_bp)
        .drop("move")
    )
    return publish_tables(output_dir, shocked_books=books, broken_curves=failed_curves)


def _read_pricing_inputs(
    spark: SparkSession, swaps: Source, quotes: Source
) -> tuple[DataFrame, DataFrame]:
    terms = swap_terms(open_table(spark, swaps, "swaps"))
    return terms, assemble_curves(open_table(spark, quotes, "curve_quotes"))
