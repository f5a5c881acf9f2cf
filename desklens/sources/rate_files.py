"""Parsing of raw pricing files, each containing one curve, one query time and one swap.

Each file is comma-separated text with no header or quoting::

    <number of quotes>
    <tenor>,<cash rate in %>,<swap rate in %>          one line per quote
    <query time in days>
    <fixed rate in %>,<maturity>,<fixed frequency>,<floating frequency>

Blank and comma-only lines are skipped. Extra trailing fields and lines are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.functions.frames import with_pushdown_barrier, first_failed_check
from desklens.functions.text import (
    frequency_days,
    read_number,
    strip,
    tenor_days,
    strip_bom,
)
from desklens.operators.scale.balance import spread
from desklens.sources.tables import Source, open_table
from desklens.sources.text_files import is_table, read_file_bodies, rejection_reason

SWAP_TERMS = ("fixed_rate", "maturity_days", "fixed_days", "float_days")

# Evaluated in order; the first matching rule determines the file's rejection reason.
_REJECTION_RULES = {
    "empty": "lines IS NULL OR size(lines) = 0",
    "bad_count": "count IS NULL OR count = 0",
    "missing_lines": "NOT complete",
    "bad_tenor": "exists(quotes.t_days, days -> days IS NULL)",
    "bad_rate": "exists(quotes, quote -> quote.cash_rate_pct + quote.swap_rate_pct IS NULL)",
    "not_increasing": "quotes.t_days <> sort_array(array_distinct(quotes.t_days))",
    "bad_query_time": "query_days IS NULL",
    "bad_swap": " OR ".join(f"{term} IS NULL" for term in SWAP_TERMS),
}


def open_rate_files(spark: SparkSession, source: Source) -> DataFrame:
    """Load rate file contents from a table or a folder of raw files."""
    if is_table(spark, source):
        return open_table(spark, source, "rate_files")
    return read_file_bodies(spark, source)


def parse_pricing_cases(files_df: DataFrame) -> DataFrame:
    """Parse each file into a row of ``quotes``, query time, swap and any rejection ``reason``."""
    raw_lines = F.split(strip_bom(F.col("body")), "\n")
    lines = F.filter(raw_lines, lambda line: line.rlike(r"[^, \t\r]"))
    count_text = _extract_field(F.get("lines", 0), 1)
    quote_count = F.when(count_text.rlike(r"\A\d++\z"), count_text.try_cast("int"))
    lines_df = with_pushdown_barrier(
        spread(files_df, "file_id").select(
            "file_id", "file_name", lines.alias("lines")
        ),
        count=quote_count,
    ).withColumn("complete", F.expr("count <= size(lines) - 3"))

    quote_lines = F.expr("if(complete, slice(lines, 2, count), null)")
    query_line, swap_line = (
        F.expr(f"if(complete, lines[count + {n}], null)") for n in (1, 2)
    )
    cases_df = with_pushdown_barrier(
        lines_df,
        quotes=F.transform(quote_lines, _parse_quote),
        query_days=read_number(_extract_field(query_line, 1)),
        fixed_rate=read_number(_extract_field(swap_line, 1)) / 100,
        maturity_days=tenor_days(_extract_field(swap_line, 2)),
        fixed_days=frequency_days(_extract_field(swap_line, 3)),
        float_days=frequency_days(_extract_field(swap_line, 4)),
    )
    reason = rejection_reason(first_failed_check(_REJECTION_RULES)).alias("reason")
    return cases_df.select(
        "file_id", "file_name", "quotes", "query_days", *SWAP_TERMS, reason
    )


def explode_case_quotes(cases_df: DataFrame) -> DataFrame:
    """Explode valid cases into one row per quote, each with its query time and swap terms."""
    valid_df = cases_df.where("reason IS NULL")
    return valid_df.select(
        "*", F.posexplode("quotes").alias("pillar", "quote")
    ).selectExpr(
        "file_id",
        "pillar",
        "quote.t_days",
        "quote.cash_rate_pct / 100 AS cash_rate",
        "quote.swap_rate_pct / 100 AS swap_rate",
        "query_days",
        *SWAP_TERMS,
    )


def _extract_field(line: Column, position: int) -> Column:
    return strip(F.split_part(line, F.lit(","), F.lit(position)))


def _parse_quote(line: Column) -> Column:
    return F.struct(
        tenor_days(_extract_field(line, 1)).alias("t_days"),
        read_number(_extract_field(line, 2)).alias("cash_rate_pct"),
        read_number(_extract_field(line, 3)).alias("swap_rate_pct"),
    )
