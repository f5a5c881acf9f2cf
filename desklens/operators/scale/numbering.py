"""Row numbering for groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from desklens.operators.scale.lookup import Lookup
from desklens.sources.workspace import materialize


def number_rows(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group, sorted by ``order``.

    Range partitioning distributes a large group across tasks, each of which sorts one partition.
    """
    sorted_rows = rows.repartitionByRange(*groups, *order).sortWithinPartitions(
        *groups, *order
    )
    with_partition_ids = sorted_rows.withColumn("_piece", F.spark_partition_id())
    return number_pieces(with_partition_ids, groups, ["_piece"], name).drop("_piece")


def number_pieces(
    rows: DataFrame, groups: Sequence[str], piece: Sequence[str], name: str
) -> DataFrame:
    """Number rows that are already sorted in contiguous chunks, such as file splits.

    The ``piece`` columns identify a chunk. A row's number is its position in the chunk plus the
    row count of the group's preceding chunks. Positions are materialized first, so task retries
    cannot change them.
    """
    indexed = materialize(rows.withColumn("_place", F.monotonically_increasing_id()))
    chunk_stats = indexed.groupBy(*groups, *piece).agg(
        F.count("*").alias("rows"), F.min("_place").alias("first_place")
    )
    cumulative_count = F.sum("rows").over(Window.partitionBy(*groups).orderBy(*piece))
    offset = cumulative_count - F.col("rows") - F.col("first_place") + 1
    offset_lookup = Lookup.store(
        chunk_stats.select(*groups, *piece, offset.alias("_shift"))
    )
    with_offsets = offset_lookup.attach(indexed, [*groups, *piece], "_place", "inner")
    return with_offsets.withColumn(name, F.col("_place") + F.col("_shift")).drop(
        "_place", "_shift"
    )
