"""Task sizing and hot key detection."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Groups with at most this many rows are never split, regardless of table size.
MIN_HOT_KEY_ROWS_SETTING = "spark.desklens.minHotGroupRows"
_DEFAULT_MIN_HOT_KEY_ROWS = 100_000


class HotKeys(NamedTuple):
    """Keys whose row count (``size``) exceeds ``limit``. ``rows`` is None if no key is hot."""

    limit: int
    rows: DataFrame | None


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: one per shuffle partition, and at least one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_min_hot_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_KEY_ROWS_SETTING, str(_DEFAULT_MIN_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str], *aggregations: Column) -> HotKeys:
    """Find keys with over half the average rows per task, and compute ``aggregations`` for each.

    There can be at most two hot keys per task, so they are safe to collect and broadcast.
    """
    spark = df.sparkSession
    max_hot_keys = 2 * get_parallelism(spark)
    group_stats = df.groupingSets([list(keys), []], *keys).agg(
        F.count("*").alias("size"),
        (F.grouping_id() > 0).alias("is_total"),
        *aggregations,
    )
    candidates = group_stats.where(F.col("size") > get_min_hot_key_rows(spark))
    top_groups = (
        candidates.orderBy(F.desc("is_total"), F.desc("size"))
        .limit(1 + max_hot_keys)
        .toArrow()
    )
    total_rows, *group_sizes = top_groups["size"].to_pylist() or [0]
    threshold = max(get_min_hot_key_rows(spark), total_rows // max_hot_keys)
    hot_keys = top_groups.slice(
        1, sum(size > threshold for size in group_sizes)
    ).drop_columns("is_total")
    return HotKeys(
        threshold,
        F.broadcast(spark.createDataFrame(hot_keys)) if len(hot_keys) else None,
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` at full parallelism before a compute-intensive step.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce these into a
    few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)
