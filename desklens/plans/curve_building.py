"""Validate quotes and build curves, quarantining any failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.operators.rates.bootstrap import (
    bootstrap,
    refit_nodes,
    get_swap_failures,
    get_swap_nodes,
)
from desklens.operators.rates.curves import assemble_curves, get_curve_statuses
from desklens.operators.scale.lookup import Lookup
from desklens.sources.publication import publish_tables, publishing, read_published
from desklens.sources.tables import Source, open_table, write_table
from desklens.sources.workspace import materialize


def check_curves(spark: SparkSession, quotes: Source, output_dir: str) -> DataFrame:
    """Return each curve's status and write the quotes of invalid curves to ``rejected_quotes``."""
    quotes = open_table(spark, quotes, "curve_quotes")
    statuses = Lookup.store(get_curve_statuses(assemble_curves(quotes)))
    reasons = statuses.where("status <> 'ok'").select(
        "curve_id", F.col("status").alias("reason")
    )
    rejected = reasons.attach(quotes.distinct(), ["curve_id"], "pillar", "inner")
    publish_tables(output_dir, rejected_quotes=rejected)
    return statuses.rows


def build_swap_curves(
    spark: SparkSession, quotes: Source, output_dir: str
) -> DataFrame:
    """Bootstrap every valid curve with both methods, then publish and return ``swap_curves``.

    Curve and method pairs with no solution go to ``failed_curves``, with the pillar and reason.
    """
    solved = materialize(
        bootstrap(assemble_curves(open_table(spark, quotes, "curve_quotes")))
    )
    nodes = get_swap_nodes(solved)
    failures = get_swap_failures(solved)
    return publish_tables(output_dir, swap_curves=nodes, failed_curves=failures)


def refit_swap_curves(
    spark: SparkSession, quotes: Source, output_dir: str
) -> DataFrame:
    """Publish and return ``refitted_curves``; those that fail go to ``unconverged_curves``."""
    nodes = refit_nodes(assemble_curves(open_table(spark, quotes, "curve_quotes")))
    with publishing(spark, output_dir) as staging_dir:
        unconverged = write_table(nodes, staging_dir, "refitted_curves").where(
            "df IS NULL"
        )
        write_table(
            unconverged.select("curve_id").distinct(), staging_dir, "unconverged_curves"
        )
    return read_published(spark, output_dir, "refitted_curves", nodes.schema)
