"""Load raw inputs into typed tables, quarantining invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.operators.flow.tape import (
    has_valid_timestamp,
    parse_timestamps,
    parse_timestamps_leniently,
    timing_status,
    untimed_trades,
    with_recovered_timestamps,
)
from desklens.operators.scale.concurrency import map_concurrently, run_concurrently
from desklens.operators.scale.series import Series
from desklens.sources.filesystem import join_path, exists, list_names
from desklens.sources.publication import (
    publish_tables,
    get_published_path,
    publishing,
    read_published,
)
from desklens.sources.rate_files import (
    SWAP_TERMS,
    explode_case_quotes,
    open_rate_files,
    parse_pricing_cases,
)
from desklens.sources.tables import Source, write_table
from desklens.sources.tape import TAPE_COLUMNS, open_tape
from desklens.sources.trade_files import TradeFiles
from desklens.sources.versioned import partition_by_id_range
from desklens.sources.workspace import materialize

TAPE, UNTIMED = "tape", "untimed_trades"

# Partition untimed trades by date, falling back to an id range when the date cannot be parsed.
_PARTITION_EXPR = f"nvl(string(trade_day), 'ids-' || {partition_by_id_range('trade_id', ids=1 << 28)})"


def load_tape(
    spark: SparkSession, tape: Source, output_dir: str, recover: bool = False
) -> DataFrame:
    """Load timestamped trades into ``tape``, partitioned by ``trade_day``, with ``ts`` and ``seq``.

    Trades with an unparseable date or time go to ``untimed_trades``. ``recover`` enables lenient
    parsing of nonstandard formats. Every date in the batch is fully overwritten, even if that leaves
    it with no timestamped trades. Since ``trade_id`` is unique, other dates change only when a
    reloaded trade moves out of them. Returns every stored trade with its ``status``.

    All partitions of both tables are committed atomically, so after a failure readers see either
    the old load or the new one, and never a duplicate trade.
    """
    trades = open_tape(spark, tape).drop("seq")
    parsed = parse_timestamps(with_recovered_timestamps(trades) if recover else trades)
    timed = parsed.where(has_valid_timestamp()).drop("seconds")
    quarantine_cols = timing_status().alias("reason"), F.expr(_PARTITION_EXPR).alias(
        "shelf"
    )
    untimed = parsed.where(~has_valid_timestamp()).select(
        *TAPE_COLUMNS, *quarantine_cols
    )

    def write_timed(staging_dir: str) -> None:
        merged, affected_partitions = _merge_affected_partitions(
            output_dir, TAPE, "trade_day", timed, parsed
        )
        ordered = (
            Series.of(parse_timestamps(merged)).numbered_by_date("seq").drop("seconds")
        )
        ordered.write.partitionBy("trade_day").parquet(join_path(staging_dir, TAPE))
        _write_empty_partitions(
            ordered, join_path(staging_dir, TAPE), "trade_day", affected_partitions
        )

    def write_untimed(staging_dir: str) -> None:
        merged, affected_partitions = _merge_affected_partitions(
            output_dir, UNTIMED, "shelf", untimed, parsed
        )
        write_table(merged, staging_dir, UNTIMED, "shelf")
        _write_empty_partitions(
            merged, join_path(staging_dir, UNTIMED), "shelf", affected_partitions
        )

    with publishing(spark, output_dir, by_partition=(TAPE, UNTIMED)) as staging_dir:
        run_concurrently(
            spark, lambda: write_timed(staging_dir), lambda: write_untimed(staging_dir)
        )

    tape_schema = timed.withColumn("seq", F.lit(None).cast("bigint")).schema
    loaded = read_published(spark, output_dir, TAPE, tape_schema).withColumn(
        "status", F.lit("ok")
    )
    rejected = read_published(spark, output_dir, UNTIMED, untimed.schema).drop("shelf")
    return loaded.unionByName(rejected.withColumnRenamed("reason", "status"), True)


def recover_trades(spark: SparkSession, tape: Source, output_dir: str) -> DataFrame:
    """Leniently reparse trades whose date or time fails strict parsing, and return all of them.

    Trades that parse go to ``recovered_trades`` with their original text and a ``ts``; that table
    is a valid tape input for other jobs. The rest go to ``unrecovered_trades`` with the reason.
    """
    reparsed = materialize(
        parse_timestamps_leniently(
            untimed_trades(open_tape(spark, tape)).drop("reason")
        )
    )
    unrecovered = (
        reparsed.where("ts IS NULL").withColumnRenamed("status", "reason").drop("ts")
    )
    recovered = reparsed.where("ts IS NOT NULL").drop("status")
    recovered = recovered.withColumn("trade_day", F.to_date("ts"))
    publish_tables(
        output_dir, recovered_trades=recovered, unrecovered_trades=unrecovered
    )
    return reparsed


def ingest_trade_files(
    spark: SparkSession, files: Source, output_dir: str
) -> DataFrame:
    """Ingest trade CSV files into ``trades``, partitioned by ``trade_day``, and return the table.

    Malformed input goes to ``rejected_files`` and ``rejected_lines``. A rerun overwrites all three.
    """
    trade_files = TradeFiles.open(spark, files).stored()
    accepted = trade_files.accepted_lines()
    with publishing(spark, output_dir) as staging_dir:
        run_concurrently(
            spark,
            lambda: write_table(accepted, staging_dir, "trades", "trade_day"),
            lambda: write_table(
                trade_files.rejected_lines(), staging_dir, "rejected_lines"
            ),
            lambda: write_table(
                trade_files.rejected_files(), staging_dir, "rejected_files"
            ),
        )
    return read_published(spark, output_dir, "trades", accepted.schema)


def ingest_rate_files(spark: SparkSession, files: Source, output_dir: str) -> DataFrame:
    """Ingest pricing files into the ``quotes``, ``query_times`` and ``swaps`` tables.

    Malformed files go to ``rejected_files``. A rerun overwrites all four. Returns one row per quote,
    with its file's query time and swap.
    """
    cases = materialize(parse_pricing_cases(open_rate_files(spark, files)))
    accepted = cases.where("reason IS NULL")
    rejected = cases.where("reason IS NOT NULL")
    quotes = explode_case_quotes(cases)
    publish_tables(
        output_dir,
        quotes=quotes.drop("query_days", *SWAP_TERMS),
        query_times=accepted.select("file_id", "file_name", "query_days"),
        swaps=accepted.select("file_id", *SWAP_TERMS),
        rejected_files=rejected.select("file_id", "file_name", "reason"),
    )
    return quotes


def _merge_affected_partitions(
    output_dir: str,
    table_name: str,
    partition_col: str,
    new_rows: DataFrame,
    batch: DataFrame,
) -> tuple[DataFrame, set[str]]:
    """Return the merged rows of the affected partitions, and the values of those already stored."""
    spark = new_rows.sparkSession
    if not exists(spark, get_published_path(spark, output_dir, table_name)):
        return new_rows, set()
    existing = read_published(spark, output_dir, table_name, new_rows.schema)
    trade_ids = batch.select("trade_id")
    overwrite_partitions = _collect_partition_values(batch, "trade_day")
    upsert_partitions = (
        _collect_partition_values(
            _filter_by_trade_ids(existing, trade_ids), partition_col
        )
        | _collect_partition_values(new_rows, partition_col)
    ) - overwrite_partitions

    def read_partitions(values: set[str]) -> DataFrame:
        return existing.where(F.col(partition_col).cast("string").isin(values))

    retained = read_partitions(upsert_partitions).join(trade_ids, "trade_id", "anti")
    return new_rows.unionByName(retained), _collect_partition_values(
        read_partitions(overwrite_partitions | upsert_partitions), partition_col
    )


def _write_empty_partitions(
    df: DataFrame, table_path: str, partition_col: str, affected_partitions: set[str]
) -> None:
    """Write an empty file to each affected partition with no rows, to overwrite its stale data."""
    spark = df.sparkSession
    empty_df = df.drop(partition_col).limit(0)
    empty_partitions = {
        f"{partition_col}={value}" for value in affected_partitions
    } - set(list_names(spark, table_path))
    map_concurrently(
        spark, lambda name: write_table(empty_df, table_path, name), empty_partitions
    )


def _collect_partition_values(df: DataFrame, partition_col: str) -> set[str]:
    values = df.select(F.col(partition_col).cast("string")).dropna().distinct()
    return {value for (value,) in values.collect()}


def _filter_by_trade_ids(trades: DataFrame, trade_ids: DataFrame) -> DataFrame:
    """Return trades with the given ids. The min/max filter lets the scan skip most older files."""
    in_range = F.col("trade_id").between(
        *trade_ids.agg(F.min("trade_id"), F.max("trade_id")).first()
    )
    return trades.where(in_range).join(trade_ids, "trade_id", "semi")
