"""Helpers for comparing results and building small test tables."""

import csv
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from desklens.functions.markouts import FUTURE_MID_COLUMNS
from desklens.sources.filesystem import write_json
from desklens.sources.tables import SCHEMAS, columns_to_ddl, table_path


def create_duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_same_rows(
    actual, expected, relative: float = 1e-9, absolute: float = 1e-9
) -> None:
    """Assert two DataFrames or Arrow tables match within a float tolerance, ignoring row order."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names, "the columns differ"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    float_columns = [field.name for field in schema if pa.types.is_floating(field.type)]
    exact_columns = [name for name in schema.names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in (*exact_columns, *float_columns)]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )

    for name in schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in float_columns:
            is_equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), relative, absolute, True
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal | pc.xor(actual_col.is_null(), expected_col.is_null()).to_numpy()
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first"
            f" {actual.take(mismatches[:1]).to_pylist()} against {expected.take(mismatches[:1]).to_pylist()}"
        )


def make_dataframe(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts. ``schema`` is DDL or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), _resolve_schema(schema)
    )


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    spark_schema = _resolve_schema(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema))


def records(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict keyed by the given columns."""
    if len(key_columns) == 1:
        return {row[key_columns[0]]: row for row in df.collect()}
    return {tuple(row[name] for name in key_columns): row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def report_lines(output_dir: str, report_name: str) -> list[list[str]]:
    """Read a CSV report's header and rows in part-file order."""
    lines = []
    for part_path in sorted(Path(output_dir, report_name).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        lines += rows if lines else [header, *rows]
    return lines


def write_files(root: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return str(root)


def make_trade(trade_id: int, later_mid: float | None = 100.0, **overrides) -> dict:
    """Build a trade record with default values and optional field overrides."""
    return {
        "trade_id": trade_id,
        "instrument": "X",
        "trade_date": "05-01-2026",
        "trade_time": "09:00:00",
        "client": "A",
        "side": 1,
        "volume": 10.0,
        "trade_price": 100.0,
        "m0": 100.0,
        "spread": 0.02,
        **dict.fromkeys(FUTURE_MID_COLUMNS, later_mid),
        "received_at": datetime(2026, 1, 5, 9),
        **overrides,
    }


class Stop(Exception):
    """Raised by tests to simulate a crash."""


def crash_before_commit(table_name: str):
    """Return a patch that crashes after a keyed table writes a version but before it commits."""

    def write_or_crash(spark: SparkSession, path: str, content: dict) -> None:
        if f"/{table_name}/_commits/" in path:
            raise Stop(path)
        write_json(spark, path, content)

    return patch("desklens.sources.versioned.write_json", write_or_crash)


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _resolve_schema(schema: str) -> StructType:
    return StructType.fromDDL(
        columns_to_ddl(SCHEMAS[schema]) if schema in SCHEMAS else schema
    )
