"""Input table schemas and helpers for reading and writing Parquet tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from desklens.functions.frames import require_columns
from desklens.functions.markouts import FUTURE_MID_COLUMNS
from desklens.operators.scale.concurrency import map_concurrently
from desklens.sources.filesystem import join_path, is_file

# A job input: either a DataFrame or a path to a table or raw files.
Source = DataFrame | str

# Trade attributes, excluding the trade ID and arrival timestamp.
TRADE_FIELDS = {
    "instrument": "string",
    "trade_date": "string",
    "trade_time": "string",
    "client": "string",
    "side": "int",
    **dict.fromkeys(
        ("volume", "trade_price", "m0", "spread", *FUTURE_MID_COLUMNS), "double"
    ),
}

SCHEMAS = {
    "trades": {"trade_id": "bigint", **TRADE_FIELDS, "received_at": "timestamp_ntz"},
    "trade_changes": {
        "change_id": "bigint",
        "trade_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_kind": "string",
        **TRADE_FIELDS,
    },
    "trade_files": {
        "file_id": "bigint",
        "instrument": "string",
        "file_name": "string",
        "body": "string",
        "received_at": "timestamp_ntz",
    },
    "score_requests": {
        "request_id": "bigint",
        "trade_date": "string",
        "trade_time": "string",
        "client": "string",
        "side": "int",
        **dict.fromkeys(("volume", "trade_price", "m0", "spread"), "double"),
        "tau": "int",
        "horizon": "int",
    },
    "market_states": {
        "state_id": "bigint",
        **dict.fromkeys(("inventory", "sigma", "alpha", "eta"), "double"),
    },
    "fill_scenarios": {
        "scenario_id": "bigint",
        **dict.fromkeys(("lam", "gamma", "phi"), "double"),
    },
    "curve_quotes": {
        "curve_id": "bigint",
        "pillar": "int",
        "tenor": "string",
        "cash_rate_pct": "double",
        "swap_rate_pct": "double",
    },
    "quote_ticks": {
        "tick_id": "bigint",
        "curve_id": "bigint",
        "pillar": "int",
        "quoted_at": "timestamp_ntz",
        "cash_rate_pct": "double",
        "swap_rate_pct": "double",
    },
    "swaps": {
        "swap_id": "bigint",
        "curve_id": "bigint",
        "book": "string",
        "notional": "double",
        "fixed_rate_pct": "double",
        "maturity": "string",
        "fixed_freq": "string",
        "float_freq": "string",
    },
    "discount_requests": {
        "request_id": "bigint",
        "curve_id": "bigint",
        "t_days": "double",
    },
    "rate_files": {"file_id": "bigint", "file_name": "string", "body": "string"},
}


def columns_to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def table_path(data_dir: str, table: str) -> str:
    return join_path(data_dir, f"{table}.parquet")


def conform_to_schema(
    rows: DataFrame, schema: dict[str, str], source_name: str
) -> DataFrame:
    """Validate required columns and cast them to their declared types, keeping extra columns."""
    actual_types = dict(rows.dtypes)
    require_columns(actual_types, schema, source_name)
    mismatched_columns = [
        name for name, dtype in schema.items() if actual_types[name] != dtype
    ]
    casts = {name: F.col(name).cast(schema[name]) for name in mismatched_columns}
    return rows.withColumns(casts) if casts else rows


def open_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Load a DataFrame or Parquet path and conform it to the schema of ``table``."""
    df = source if isinstance(source, DataFrame) else spark.read.parquet(str(source))
    return conform_to_schema(df, SCHEMAS[table], table)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from a folder of input tables."""
    return open_table(spark, table_path(data_dir, table), table)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files of any age.

    By default, Spark skips files more than a week older than the newest file.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def stream_table(
    spark: SparkSession, source: Source, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a stream with the schema of ``table`` from a streaming DataFrame or Parquet path."""
    if isinstance(source, DataFrame):
        return conform_to_schema(source, SCHEMAS[table], table)
    path = str(source)
    if is_file(spark, path):
        # The file source only accepts folders and globs, so match a single file with a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    reader = create_file_stream_reader(spark).schema(columns_to_ddl(SCHEMAS[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_table(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Write a table, usually to a staging folder, and read it back. Fails if it already exists."""
    path = join_path(folder, name)
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> None:
    """Write multiple tables, named by keyword, concurrently with :func:`write_table`."""
    spark = next(iter(tables.values())).sparkSession
    map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )


def compute_content_digest(rows: DataFrame, columns: Iterable[str]) -> str:
    """Compute a digest of the given columns, independent of row order and file layout."""
    row_hash = F.xxhash64(
        *(expr for name in columns for expr in (name, F.isnull(name)))
    )
    row_count, hash_sum = rows.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
