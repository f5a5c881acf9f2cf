"""Readers that load the trade tape from a table or from CSV files with headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.functions.frames import require_columns
from desklens.operators.scale.numbering import number_pieces, number_rows
from desklens.sources.filesystem import qualified
from desklens.sources.publication import get_published_path, read_published
from desklens.sources.reports import CSV_DIALECT
from desklens.sources.tables import (
    TRADE_FIELDS,
    Source,
    conform_to_schema,
    compute_content_digest,
)
from desklens.sources.text_files import TextFolder, create_recursive_reader, is_table
from desklens.sources.trade_files import HEADER_NAMES, instrument_from_path

TAPE_COLUMNS = {"trade_id": "bigint", **TRADE_FIELDS}


def open_tape(spark: SparkSession, source: Source) -> DataFrame:
    """Load a trade tape from a DataFrame, a Parquet table, or a CSV file or folder.

    Also accepts the output table of the file ingestion job. Raises an error listing any missing
    required columns.
    """
    if not isinstance(source, DataFrame):
        folder, _, name = qualified(spark, source).rpartition("/")
        if not is_table(spark, get_published_path(spark, folder, name)):
            return read_csv_tape(spark, source)
        source = read_published(spark, folder, name)
    if "trade_id" not in source.columns and {"file_id", "line_no", "ts"} <= set(
        source.columns
    ):
        source = _ingested_lines_to_tape(source)
    return conform_to_schema(source, TAPE_COLUMNS, "the tape")


def read_csv_tape(spark: SparkSession, path: str) -> DataFrame:
    """Read a trade tape from CSV files with identical headers, resolving columns by name.

    If the columns are missing, ``instrument`` is derived from the file's subfolder and ``trade_id``
    is assigned sequentially in file order. Non-numeric text in a numeric field raises an error, so
    run files that may be malformed or have differing headers through file ingestion first.
    """
    reader = create_recursive_reader(spark).options(
        **CSV_DIALECT, enforceSchema=False, mode="FAILFAST"
    )
    text_folder = TextFolder.open(spark, path, by_line=True)
    raw_df = reader.csv(text_folder.with_content)
    if not set(HEADER_NAMES.values()) <= set(raw_df.columns):
        require_columns(raw_df.columns, HEADER_NAMES, f"the tape in {path}")
    split_columns = {
        "file_name": text_folder.file_name(),
        "offset": F.col("_metadata.file_block_start"),
    }
    df = raw_df.withColumns(split_columns).withColumnsRenamed(HEADER_NAMES)
    if "instrument" not in df.columns:
        df = df.withColumn("instrument", instrument_from_path())
    if "trade_id" not in df.columns:
        df = number_pieces(
            conform_to_schema(df, TRADE_FIELDS, "the tape"),
            [],
            list(split_columns),
            "trade_id",
        )
    return conform_to_schema(df, TAPE_COLUMNS, "the tape").select(*TAPE_COLUMNS)


def compute_tape_fingerprint(trades_df: DataFrame) -> str:
    """Compute a digest of the tape's content, independent of row order and file layout.

    Includes ``ts`` when present, since it may have been recovered from otherwise unparseable text.
    """
    return compute_content_digest(
        trades_df, [*TAPE_COLUMNS, *({"ts"} & set(trades_df.columns))]
    )


def _ingested_lines_to_tape(lines_df: DataFrame) -> DataFrame:
    ts_text = F.col("ts").cast("string")
    datetime_columns = {
        "trade_date": ts_text.substr(1, 10),
        "trade_time": ts_text.substr(12, 8),
    }
    return number_rows(lines_df, [], ["file_id", "line_no"], "trade_id").withColumns(
        datetime_columns
    )
