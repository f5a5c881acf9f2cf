"""Skew-tolerant keys, joins and running totals that scale when one key has a third of all rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from desklens.operators.scale.balance import get_parallelism
from desklens.operators.scale.lookup import Lookup
from desklens.sources.workspace import materialize

_HOT_KEYS_PER_TASK = 4


def text_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256, enough to make collisions negligible."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a null-safe join key that sorts by id and distinguishes texts sharing an id."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("hash")
    )


def with_fields(df: DataFrame, struct_col: str, *col_names: str) -> DataFrame:
    """Flatten a struct of the caller's columns, adding or replacing the named columns."""
    row = F.col(struct_col)
    for name in col_names:
        row = row.withField(name, F.col(name))
    return df.select(row.alias(struct_col)).select(f"{struct_col}.*")


def attach(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str, salt_col: str
) -> DataFrame:
    """Left-join ``df`` to a materialized lookup table with one row per key, salting hot keys.

    ``count_col`` is the lookup column holding each key's row count in ``df``. A key is hot if it
    has over a quarter of one task's share of the rows, so there are at most four per task. Lookup
    rows for hot keys are broadcast, and the matching rows of ``df`` are salted with ``salt_col``
    for the shuffle. The most frequent key is always treated as hot, so the query plan is the same
    for uniform and skewed data.
    """
    total, top_key_hash = lookup_df.agg(
        F.sum(count_col), F.max_by(F.xxhash64(key), count_col)
    ).first()
    hot_threshold = (total or 0) // (
        _HOT_KEYS_PER_TASK * get_parallelism(df.sparkSession)
    )
    is_hot = (F.col(count_col) > hot_threshold) | (
        F.xxhash64(key) == F.lit(top_key_hash)
    )

    value_cols = lookup_df.drop(key).columns
    values = F.struct(*value_cols)
    hot_df = lookup_df.where(is_hot).select(key, values.alias("_hot"))
    cold_df = lookup_df.select(
        key, F.xxhash64(key).alias("_route"), values.alias("_cold")
    )
    salt = F.when(F.isnull("_hot"), F.xxhash64(key)).otherwise(
        F.xxhash64(key, salt_col)
    )
    salted_df = df.join(F.broadcast(hot_df), key, "left").withColumn("_route", salt)
    left_cols = df.drop(key).columns
    lookup_cols = [F.coalesce("_hot", "_cold")[name].alias(name) for name in value_cols]
    return salted_df.join(cold_df, [key, "_route"], "left").select(
        key, *left_cols, *lookup_cols
    )


def join_to_texts(
    texts_df: DataFrame, lookup_df: DataFrame, key: str, count_col: str, salt_col: str
) -> DataFrame:
    """Join like :func:`attach`, but broadcast a small lookup table to avoid shuffling wide rows."""
    lookup = Lookup.store(lookup_df)
    if lookup.fits_broadcast:
        return texts_df.join(F.broadcast(lookup.rows), key, "left")
    return attach(texts_df, lookup.rows, key, count_col, salt_col)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a table with no hot keys, and broadcast it only if its measured size is small."""
    lookup = Lookup.store(df)
    return F.broadcast(lookup.rows) if lookup.fits_broadcast else lookup.rows


def lower_bound(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    steps = [1 << power for power in range(length.bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def with_offsets(
    df: DataFrame, order_cols: Sequence[str], sizes: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum column to a materialized table for each entry of ``sizes``.

    Each range partition is summed in its own task and materialized, so a retry cannot move a row
    to another range. Only the per-range totals are combined across partitions.
    """
    num_tasks = get_parallelism(df.sparkSession)
    ranged_df = df.repartitionByRange(num_tasks, *order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {name: F.sum(size).over(window) for name, size in sizes.items()}
    summed_df = materialize(
        ranged_df.repartitionById(num_tasks, "_range").withColumns(running_sums)
    )

    totals_df = summed_df.groupBy("_range").agg(
        *(F.max(name).alias(name) for name in sizes)
    )
    prior_totals = [
        (F.sum(n).over(Window.orderBy("_range")) - F.col(n)).alias(n) for n in sizes
    ]
    prior_df = F.broadcast(
        totals_df.select("_range", F.struct(*prior_totals).alias("_before"))
    )
    offsets = {
        name: F.col("_before")[name] + F.col(name) - size
        for name, size in sizes.items()
    }
    return (
        summed_df.join(prior_df, "_range")
        .withColumns(offsets)
        .drop("_range", "_before")
    )
