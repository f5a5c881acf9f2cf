"""End-of-day pipeline for the swap desk: ticks, curves, valuations, risks and book totals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from desklens.functions.frames import find_missing_rows
from desklens.operators.rates.books import book_totals
from desklens.operators.rates.bootstrap import (
    bootstrap,
    get_curve_failures,
    get_variant_nodes,
)
from desklens.operators.rates.curves import assemble_curves
from desklens.operators.rates.discounting import pricing_columns
from desklens.operators.rates.risk import unpivot_variants, quote_risks
from desklens.operators.rates.swaps import (
    join_curves,
    get_priceable_swaps,
    swap_terms,
    unpriced,
    valuations,
)
from desklens.operators.rates.ticks import (
    QUOTE_KEYS,
    apply_ticks,
    deduplicate_ticks,
    initialize_quotes,
)
from desklens.operators.scale.lookup import Lookup
from desklens.plans.stages import StageLog
from desklens.sources.filesystem import join_path
from desklens.sources.publication import publish_tables, publishing
from desklens.sources.reports import write_report
from desklens.sources.tables import (
    SCHEMAS,
    Source,
    compute_content_digest,
    open_table,
    write_table,
    write_tables,
)

_STAGES = ("quotes", "curves", "swaps", "books")


def close_desk(
    spark: SparkSession, quotes: Source, ticks: Source, swaps: Source, output_dir: str
) -> DataFrame:
    """Compute valuations and risk from closing quotes, and return book totals covering every swap.

    Publishes ``closing_quotes``, ``curves``, ``valuations``, ``quote_risks`` and the ``book_totals``
    report. Rejected records go to ``unmatched_ticks``, ``failed_curves`` and ``unpriced_swaps``.
    A rerun with the same inputs skips completed stages; different inputs recompute every stage.
    """
    sources = {"curve_quotes": quotes, "quote_ticks": ticks, "swaps": swaps}
    tables = {name: open_table(spark, source, name) for name, source in sources.items()}
    input_digests = {
        name: compute_content_digest(df, SCHEMAS[name]) for name, df in tables.items()
    }
    steps = (
        partial(
            _publish_closing_quotes,
            tables["curve_quotes"],
            tables["quote_ticks"],
            output_dir,
        ),
        partial(_build_curves, spark, output_dir),
        partial(_price_swaps, tables["swaps"], output_dir),
        partial(_publish_book_totals, spark, output_dir),
    )
    for stage, step in zip(_STAGES, steps):
        StageLog(spark, output_dir).run(stage, input_digests, step)
    return read_close(spark, output_dir)


def read_close(spark: SparkSession, folder: str, table: str = "books") -> DataFrame:
    """Read an end-of-day output table. Raises unless all stages completed on the same inputs."""
    first_inputs, *other_inputs = map(StageLog(spark, folder).finished_on, _STAGES)
    if first_inputs is None or any(inputs != first_inputs for inputs in other_inputs):
        raise FileNotFoundError(f"there is no finished close in {folder}")
    return spark.read.parquet(join_path(folder, table))


def _publish_closing_quotes(quotes: DataFrame, ticks: DataFrame, folder: str) -> None:
    opening_quotes = initialize_quotes(quotes)
    ticks = deduplicate_ticks(ticks)
    closing_quotes = apply_ticks(opening_quotes, ticks).select(
        *SCHEMAS["curve_quotes"], "ticks", "updated_at"
    )
    unmatched_keys = Lookup.store(
        find_missing_rows(
            opening_quotes, ticks.select(*QUOTE_KEYS).distinct(), QUOTE_KEYS
        )
    )
    unmatched_ticks = unmatched_keys.attach(ticks, QUOTE_KEYS, "tick_id", "inner")
    unmatched_ticks = unmatched_ticks.selectExpr("*", "'unknown_quote' AS reason")
    publish_tables(
        folder, closing_quotes=closing_quotes, unmatched_ticks=unmatched_ticks
    )


def _build_curves(spark: SparkSession, folder: str) -> None:
    curves = assemble_curves(spark.read.parquet(join_path(folder, "closing_quotes")))
    with publishing(spark, folder) as staging_dir:
        solved = write_table(
            bootstrap(curves, jacobian=True), staging_dir, "solved_curves"
        )
        write_tables(
            staging_dir,
            curves=get_variant_nodes(solved),
            failed_curves=get_curve_failures(solved),
        )


def _price_swaps(swaps: DataFrame, folder: str) -> None:
    solved = swaps.sparkSession.read.parquet(join_path(folder, "solved_curves"))
    terms = swap_terms(swaps)
    curves = Lookup.store(solved.select(pricing_columns(jacobian=True)))
    publish_tables(
        folder,
        valuations=valuations(get_priceable_swaps(terms, curves), ["book"]),
        quote_risks=unpivot_variants(quote_risks(terms, curves, ["book"]), "risk"),
        unpriced_swaps=unpriced(join_curves(terms, curves), ["book"]),
    )


def _publish_book_totals(spark: SparkSession, folder: str) -> None:
    table_names = ("valuations", "quote_risks", "unpriced_swaps")
    totals = book_totals(
        *(spark.read.parquet(join_path(folder, name)) for name in table_names)
    )
    with publishing(spark, folder) as staging_dir:
        write_report(
            write_table(totals, staging_dir, "books"),
            staging_dir,
            "book_totals",
            "book",
            "variant",
        )
