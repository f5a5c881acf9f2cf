"""Parse raw trade CSV files, resolving columns by header name.

Every file has its own header, and each invalid line must be reported with its line number and text.
Spark's CSV reader supports neither, so lines are parsed and validated with string functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from desklens.functions.frames import with_pushdown_barrier, first_failed_check
from desklens.functions.markouts import HORIZONS
from desklens.functions.text import (
    all_fields_numeric,
    csv_values,
    read_date,
    read_integer,
    read_seconds,
    build_timestamp_ntz,
    strip_bom,
)
from desklens.operators.scale.balance import spread
from desklens.operators.scale.lookup import Lookup
from desklens.sources.tables import TRADE_FIELDS, Source, open_table
from desklens.sources.text_files import is_table, read_lines, rejection_reason
from desklens.sources.workspace import materialize

# Maps each required CSV header name to its tape column.
HEADER_NAMES = {
    "Date": "trade_date",
    "time": "trade_time",
    "Name": "client",
    "Side": "side",
    "Volume": "volume",
    "Trade Price": "trade_price",
    "M0": "m0",
    "Spread": "spread",
    **{f"M{tau}": f"m{tau}" for tau in HORIZONS},
}

# Instrument assigned to files that are not in an instrument subfolder.
DEFAULT_INSTRUMENT = "default"

_NUMERIC_COLUMNS = [name for name, dtype in TRADE_FIELDS.items() if dtype == "double"]
_MAX_ABS_VALUE_SQL = (
    f"greatest({', '.join(f'abs({name})' for name in _NUMERIC_COLUMNS)})"
)

# Maps each rejection reason to its SQL condition. The first matching rule applies.
_LINE_REJECTION_RULES = {
    "broken_quoting": "fields IS NULL",
    "wrong_field_count": "size(fields) <> width",
    "bad_date": "trade_day IS NULL",
    "bad_time": "seconds IS NULL",
    "bad_side": "has_side AND side IS NULL",
    "bad_number": f"NOT well_spelt OR {_MAX_ABS_VALUE_SQL} = double('inf')",
}

ACCEPTED_SCHEMA = (
    "file_id bigint, line_no int, instrument string, ts timestamp_ntz, client string, side int, "
    f"{', '.join(f'{name} double' for name in _NUMERIC_COLUMNS)}, trade_day date"
)
REJECTED_LINES_SCHEMA = "file_id bigint, line_no int, line string, reason string"
REJECTED_FILES_SCHEMA = "file_id bigint, instrument string, file_name string, reason string, missing_columns string"


def instrument_from_path() -> Column:
    """Derive the instrument from the first subfolder in ``file_name``, or use the default."""
    subfolder = F.substring_index("file_name", "/", 1)
    return F.when(F.col("file_name").contains("/"), subfolder).otherwise(
        DEFAULT_INSTRUMENT
    )


def content_hash() -> Column:
    """Hash a file's instrument and body for duplicate detection."""
    return F.concat_ws(":", F.sha2("instrument", 256), F.sha2("body", 256))


def compute_file_hashes(lines: DataFrame) -> DataFrame:
    """Return each file's id, name and ``content``, a line-based analogue of :func:`content_hash`.

    Files that were not read get distinct hashes, so each is rejected rather than deduplicated.
    """
    numbered_line = F.concat_ws(":", "line_no", F.coalesce("line", "file_name"))
    line_hash = F.conv(F.sha2(numbered_line, 256).substr(1, 16), 16, 10).cast(
        "decimal(28)"
    )
    files = lines.groupBy("file_id", "file_name", "file_size").agg(
        F.sum(line_hash).alias("digest")
    )
    file_hash = F.concat_ws(
        ":", F.sha2(instrument_from_path(), 256), "file_size", "digest"
    )
    return files.select("file_id", "file_name", file_hash.alias("content"))


@dataclass(frozen=True)
class TradeFiles:
    """Parsed trade files and their validation results.

    ``files`` holds each file's ``status`` and ``missing_columns``. ``lines`` holds the parsed,
    non-empty data lines of the ``ok`` files, with a ``reason`` for each rejected line.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def open(
        cls, spark: SparkSession, source: Source, deduplicate: bool = False
    ) -> "TradeFiles":
        """Load from a table of file bodies, or a folder with one subfolder per instrument.

        With ``deduplicate``, keep only the smallest file id among an instrument's identical files.
        """
        if not is_table(spark, source):
            return cls.from_folder(spark, source, deduplicate)
        table = open_table(spark, source, "trade_files")
        if deduplicate:
            table = _deduplicate_files(table, table.groupBy(content_hash()), "file_id")
        return cls.from_table(table)

    @classmethod
    def from_table(cls, table: DataFrame) -> "TradeFiles":
        text = strip_bom(F.col("body"))
        first_line = F.when(text != "", F.split(text, r"\r?\n", 2)[0])
        files = _validate_headers(table, first_line)
        lines = (
            files.where("status = 'ok'")
            .select("*", F.posexplode(F.split("body", r"\r?\n")).alias("place", "line"))
            .where("place > 0 AND line <> ''")
            .selectExpr(
                "file_id",
                "place + 1 AS line_no",
                "line",
                "instrument",
                "places",
                "width",
            )
        )
        return cls(files, _validate_lines(spread(lines, "file_id", "line_no")))

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, deduplicate: bool
    ) -> "TradeFiles":
        lines = read_lines(spark, folder)
        if deduplicate:
            lines = _deduplicate_files(
                lines, compute_file_hashes(lines).groupBy("content"), "line_no"
            )
        return cls.from_lines(lines)

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "TradeFiles":
        header_lines = lines.where("line_no = 1").withColumn(
            "instrument", instrument_from_path()
        )
        files = Lookup.store(
            _validate_headers(header_lines, F.col("line")).drop("line", "line_no")
        )
        layouts = files.where("status = 'ok'").select(
            "file_id", "instrument", "places", "width"
        )
        data_lines = lines.where("line_no > 1 AND line <> ''")
        return cls(
            files.rows,
            _validate_lines(
                layouts.attach(data_lines, ["file_id"], "line_no", "inner")
            ),
        )

    def stored(self) -> "TradeFiles":
        """Return a copy with the lines materialized, so they are validated only once."""
        return TradeFiles(self.files, materialize(self.lines))

    def accepted_lines(self) -> DataFrame:
        accepted = self.lines.where("reason IS NULL")
        return accepted.select(
            "file_id",
            "line_no",
            "instrument",
            "ts",
            "client",
            "side",
            *_NUMERIC_COLUMNS,
            "trade_day",
        )

    def rejected_lines(self) -> DataFrame:
        return self.lines.where("reason IS NOT NULL").select(
            "file_id", "line_no", "line", "reason"
        )

    def rejected_files(self) -> DataFrame:
        reason = rejection_reason(F.col("status")).alias("reason")
        rejected = self.files.where("status <> 'ok'")
        return rejected.select(
            "file_id", "instrument", "file_name", reason, "missing_columns"
        )


def audit_trade_files(table: DataFrame) -> DataFrame:
    """Report each file's status, line counts and the first file id with the same content."""
    validated = TradeFiles.from_table(table)
    hashed_files = validated.files.withColumn("content", content_hash())
    hash_counts = hashed_files.groupBy("content").agg(
        F.count("*").alias("copies"), F.min("file_id").alias("first_copy")
    )
    duplicates = Lookup.store(hash_counts.where("copies > 1"))
    line_counts = validated.lines.groupBy("file_id").agg(
        F.count("*").alias("lines"), F.count("reason").alias("rejected")
    )
    return (
        duplicates.attach(hashed_files, ["content"], "file_id")
        .join(line_counts, "file_id", "left")
        .selectExpr(
            "file_id",
            "status",
            "missing_columns",
            "nvl(lines - rejected, 0) AS accepted_lines",
            "nvl(rejected, 0) AS rejected_lines",
            "nvl(first_copy, file_id) AS first_file_id",
        )
    )


def _deduplicate_files(
    df: DataFrame, files_by_hash: GroupedData, distribute_by: str
) -> DataFrame:
    first_file_ids = Lookup.store(
        files_by_hash.agg(F.min("file_id").alias("file_id")).select("file_id")
    )
    return first_file_ids.attach(df, ["file_id"], distribute_by, "inner")


def _validate_headers(files: DataFrame, first_line: Column) -> DataFrame:
    """Add each header's ``width``, required column positions (``places``) and validation status."""
    names = F.coalesce(csv_values(F.col("header")), F.array())
    positions = F.array(
        *(F.expr(f"int(array_position(names, '{name}'))") for name in HEADER_NAMES)
    )
    missing = (
        F.expr(f"if(places[{i}] = 0, '{name}', null)")
        for i, name in enumerate(HEADER_NAMES)
    )
    status = F.expr(
        "CASE WHEN header IS NULL THEN 'empty'"
        " WHEN array_contains(places, 0) THEN 'missing_columns' ELSE 'ok' END"
    )
    headers = with_pushdown_barrier(files.withColumn("header", first_line), names=names)
    return with_pushdown_barrier(headers, places=positions).withColumns(
        {
            "width": F.size("names"),
            "status": status,
            "missing_columns": F.when(
                status == "missing_columns", F.concat_ws(",", *missing)
            ),
        }
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    raw_fields = {
        name: F.expr(f"get(fields, places[{i}] - 1)")
        for i, name in enumerate(HEADER_NAMES.values())
    }
    parsed = with_pushdown_barrier(
        lines.withColumn("fields", csv_values(F.col("line"))),
        trade_day=read_date(raw_fields["trade_date"]),
        seconds=read_seconds(raw_fields["trade_time"]),
        client=F.nullif(raw_fields["client"], F.lit("")),
        side=read_integer(raw_fields["side"]),
        has_side=raw_fields["side"] != "",
        well_spelt=all_fields_numeric(*(raw_fields[name] for name in _NUMERIC_COLUMNS)),
    )
    typed = with_pushdown_barrier(
        parsed,
        **{name: raw_fields[name].try_cast("double") for name in _NUMERIC_COLUMNS},
    )
    derived_columns = {
        "reason": first_failed_check(_LINE_REJECTION_RULES),
        "ts": build_timestamp_ntz(F.col("trade_day"), F.col("seconds")),
    }
    return typed.withColumns(derived_columns).selectExpr(
        *(
            "file_id",
            "line_no",
            "instrument",
            "trade_day",
            "ts",
            "client",
            "side",
            *_NUMERIC_COLUMNS,
        ),
        "reason",
        "if(reason IS NULL, null, line) AS line",
    )
