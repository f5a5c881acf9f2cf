"""DataFrame helpers used across the library."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from desklens.functions.markouts import HORIZONS


def require_columns(
    available: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Raise a ValueError listing any required columns that are missing."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return rows.selectExpr(
        *(
            (
                f"if(abs(`{name}`) < double('inf'), `{name}`, null) AS `{name}`"
                if dtype == "double"
                else f"`{name}`"
            )
            for name, dtype in rows.dtypes
        )
    )


def first_failed_check(checks: Mapping[str, str]) -> Column:
    """Return the name of the first check whose SQL failure condition is true, or null if none."""
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in checks.items()
    )
    return F.expr(f"CASE {branches} END")


def named(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a Spark generator that emits one row per record of columns or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def array_literal(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists of finite numbers or strings.

    This avoids the JVM call that ``lit`` makes for each element.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literals that can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_records(records))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], columns: str
) -> DataFrame:
    """Create a single-partition DataFrame from driver-side rows, such as a model's nodes."""
    schema = StructType.fromDDL(columns)
    values = [[row[index] for row in rows] for index in range(len(schema))]
    table = pa.table(values, schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier.

    Catalyst inlines a projected expression into every filter it pushes below the projection. It
    cannot push a filter below the generator that produces its input, so these columns are
    evaluated only once per row.
    """
    return rows.select("*", explode_records([columns]))


def explode_by_horizon(
    rows: DataFrame,
    id_cols: Sequence[str | Column],
    columns: Callable[[int], Mapping[str, Column]],
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Return one row per input row and horizon, with ``id_cols``, ``tau`` and ``columns(tau)``."""
    return rows.select(
        *id_cols, explode_records({"tau": tau, **columns(tau)} for tau in horizons)
    )


def with_horizons(rows: DataFrame) -> DataFrame:
    """Repeat every row once per horizon, adding the horizon as column ``tau``."""
    return rows.withColumn("tau", F.explode(F.lit(list(HORIZONS))))


def by_horizon(
    name: str, expr_fn: Callable[[int], Column], horizons: Sequence[int] = HORIZONS
) -> list[Column]:
    """Return one ``<name>_<tau>`` column per horizon.

    Aggregating in wide format and unpivoting afterwards groups a sixth as many rows.
    """
    return [expr_fn(tau).alias(f"{name}_{tau}") for tau in horizons]


def unpivot_horizons(
    rows: DataFrame, id_cols: Sequence[str | Column], *names: str
) -> DataFrame:
    """Unpivot columns created by :func:`by_horizon` into one row per horizon."""
    return explode_by_horizon(
        rows, id_cols, lambda tau: {name: F.col(f"{name}_{tau}") for name in names}
    )


def find_missing_rows(
    existing_df: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter already deduplicated ``rows`` to those whose keys are not in ``existing_df``.

    Uses a left outer join because Catalyst would push an anti join below the deduplication,
    shuffling all duplicates of a key to a single task.
    """
    existing_keys = existing_df.select(*keys, F.lit(True).alias("_known"))
    return (
        rows.join(existing_keys, list(keys), "left")
        .where("_known IS NULL")
        .drop("_known")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
