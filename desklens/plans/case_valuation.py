"""Generate one valuation report per raw pricing file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.functions.frames import explode_records, union_all
from desklens.functions.interpolation import is_outside_curve
from desklens.functions.numbers import format_significant_digits
from desklens.operators.rates.bootstrap import VARIANTS
from desklens.operators.rates.curves import finalize_curves
from desklens.operators.rates.discounting import (
    discount_factors,
    locate_segments,
    build_pricing_lookup,
)
from desklens.operators.rates.risk import quote_risks
from desklens.operators.rates.swaps import (
    DEFAULT_NOTIONAL,
    PAYMENT_SPAN,
    par_rate_pct,
    present_value,
    get_priceable_swaps,
    sum_variant_legs,
)
from desklens.operators.scale.concurrency import run_concurrently
from desklens.operators.scale.lookup import Lookup
from desklens.sources.publication import publishing, read_published
from desklens.sources.rate_files import SWAP_TERMS, open_rate_files, parse_pricing_cases
from desklens.sources.tables import Source, write_table
from desklens.sources.text_files import is_table, write_text_files
from desklens.sources.workspace import materialize

_REPORT_DIGITS = 12
_CASE_COLUMNS = ("file_name", "query_days", *SWAP_TERMS)


def value_cases(spark: SparkSession, files: Source, output_dir: str) -> DataFrame:
    """Price each file's swap using that file's quotes, and return all report lines.

    Each report is a headerless CSV with one column per curve variant. Its lines are the discount
    factor at the query time, the present value, the par rate, and the sensitivity to each quote.
    The output format matches the input, to avoid turning a large table into many small files:
    directory input produces one CSV per file under ``reports/file_name=<name>``, and table input
    produces a ``reports`` table with the report text in ``body``.

    Files that can't be parsed or priced are listed in ``failed_files`` and don't affect the
    others. A rerun replaces reports and failures together, so each file appears in exactly one.
    """
    cases = materialize(parse_pricing_cases(open_rate_files(spark, files)))
    case_lookup = build_pricing_lookup(
        _build_case_curves(cases), jacobian=True, keep=_CASE_COLUMNS
    )
    curves = case_lookup.select(
        *(name for name in case_lookup.rows.columns if name not in _CASE_COLUMNS)
    )
    validated = case_lookup.rows.withColumnRenamed("curve_id", "file_id").withColumn(
        "reason", _pricing_failure_reason()
    )
    file_statuses = union_all(
        df.select("file_id", "file_name", "reason") for df in (cases, validated)
    )
    priceable_cases = validated.where("reason IS NULL")
    with publishing(spark, output_dir) as staging_dir:
        lines, _ = run_concurrently(
            spark,
            lambda: write_table(
                _build_report_lines(priceable_cases, curves),
                staging_dir,
                "report_lines",
            ),
            lambda: write_table(
                file_statuses.where("reason IS NOT NULL"), staging_dir, "failed_files"
            ),
        )
        reports = priceable_cases.select("file_id", "file_name").join(
            _render_reports(lines), "file_id"
        )
        write_reports = write_table if is_table(spark, files) else write_text_files
        write_reports(reports, staging_dir, "reports")
    return read_published(spark, output_dir, "report_lines", lines.schema)


def _build_case_curves(cases: DataFrame) -> DataFrame:
    """Build one curve row per successfully parsed case, using ``file_id`` as ``curve_id``."""
    return finalize_curves(
        cases.where("reason IS NULL").selectExpr(
            "file_id AS curve_id",
            "reason AS fault",
            "sequence(0, size(quotes) - 1) AS pillar_ids",
            "quotes.t_days AS days",
            "quotes.cash_rate_pct AS cash_pct",
            "quotes.swap_rate_pct AS swap_pct",
            *_CASE_COLUMNS,
        )
    )


def _pricing_failure_reason() -> Column:
    """Return a parsed case's failure reason, or null if it can be priced on all four variants."""
    bootstrap_failed = (
        F.col("swap_linear_log_df").isNull() | F.col("swap_avgquad_log_df").isNull()
    )
    return (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(bootstrap_failed, "bootstrap_failed")
        .when(is_outside_curve("query_days", "query_days"), "query_time_out_of_range")
        .when(is_outside_curve(*PAYMENT_SPAN), "swap_out_of_range")
    )


def _build_report_lines(cases: DataFrame, curves: Lookup) -> DataFrame:
    curve_id_sql = "file_id AS curve_id"
    requests = cases.selectExpr(
        "file_id AS request_id", curve_id_sql, "query_days AS t_days"
    )
    swaps = cases.selectExpr("file_id AS swap_id", curve_id_sql, *SWAP_TERMS)
    swaps = swaps.withColumn("notional", F.lit(DEFAULT_NOTIONAL))
    curves = curves.balanced_for(swaps, ["curve_id"])
    prices = explode_records(
        {
            "line_no": line_no,
            "item": item,
            **{name: metric_func(name) for name in VARIANTS},
        }
        for line_no, item, metric_func in (
            (2, "pv", present_value),
            (3, "par_rate_pct", par_rate_pct),
        )
    )
    discount_factor_lines = discount_factors(
        locate_segments(requests, curves)
    ).selectExpr("request_id AS file_id", "1 AS line_no", "'df' AS item", *VARIANTS)
    legs = sum_variant_legs(get_priceable_swaps(swaps, curves))
    price_lines = legs.select(F.expr("swap_id AS file_id"), prices)
    risk_lines = quote_risks(swaps, curves).selectExpr(
        "swap_id AS file_id", "pillar + 4 AS line_no", "'risk' AS item", *VARIANTS
    )
    return union_all([discount_factor_lines, price_lines, risk_lines])


def _render_reports(lines: DataFrame) -> DataFrame:
    cells = (
        format_significant_digits(F.col(name), _REPORT_DIGITS) for name in VARIANTS
    )
    numbered_line = F.struct("line_no", F.concat_ws(",", *cells).alias("text"))
    body = F.array_join(F.sort_array(F.collect_list(numbered_line))["text"], "\n")
    return lines.groupBy("file_id").agg(body.alias("body"))
