"""Write WARC archives, make them seekable, and read selected records in parallel.

A WARC file compressed as a single gzip stream is not splittable: one task must read it from the
start. Normalisation decompresses it once, rewrites each record as a separate gzip member, and writes
an offset index. The result is still a valid ``.warc.gz`` and supports random access from any task.

Files are streamed through Arrow's file systems, so folders must be on storage shared by the
executors. Files are written atomically under deterministic names, so tasks are safe to retry.
"""

import posixpath
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.llm.kernels.archives import (
    INDEX_SUFFIX,
    resolve_uri,
    normalise_archive,
    read_batches,
    write_batches,
)
from desklens.llm.scale import join_to_texts, text_digest, text_or_empty
from desklens.operators.scale.balance import spread, get_parallelism
from desklens.sources.filesystem import exists, list_names, qualified
from desklens.sources.workspace import materialize

_INDEX_COLUMNS = "file string, offset long, length long, record_type string, record_id string, url string"
_RECORD_COLUMNS = "archive string, offset long, warc_headers string, http_headers string, payload binary"
_REPORT_COLUMNS = (
    "source string, archive string, records long, bytes long, error string"
)
_READ_SPAN_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: str = "1970-01-01T00:00:00Z",
    level: int = 1,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) and return the ``records`` count per ``archive``.

    Each partition becomes one single-stream gzip file in ``folder``, which must be empty. Payloads
    of at least ``min_revisit_bytes`` are deduplicated: pages with the smallest ID become response
    records, and the rest become revisit records that reference that ID and omit the payload.

    A null ``html`` is treated as empty, a null ``url`` as ``about:blank``, and null IDs sort last.
    Duplicate rows each get a record. Other columns are ignored, and empty input produces no
    archive. Each task holds a few hundred complete pages in memory at a time.
    """
    spark = pages.sparkSession
    output_dir = _resolve_arrow_path(spark, folder)
    require_empty(spark, folder)
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", text_digest(F.col("payload")))
    by_digest = payloads.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_counts = by_digest.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    )
    joined = join_to_texts(
        payloads, digest_counts.where("copies > 1"), "digest", "copies", "page_id"
    )
    records = joined.select(
        "page_id", "url", "payload", F.isnotnull("copies"), "first_id"
    )
    write_partition = partial(write_batches, output_dir, captured_at, level)
    return materialize(
        records.mapInArrow(write_partition, "archive string, records long")
    )


def require_empty(spark: SparkSession, folder: str) -> None:
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``archive`` path of each ``.warc.gz`` file in a folder without opening it."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return files.select(F.col("path").alias("archive"))


def normalise_archives(archives: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Rewrite each ``archive`` into ``folder`` with one gzip member per record, and index it.

    Returns each ``source`` with its new ``archive``, ``records``, ``bytes`` and ``error``. Record
    bytes and order are preserved. For a corrupt file, complete records before the corruption are
    kept and ``error`` describes the failure. Null paths are ignored and paths are deduplicated.
    Headers and blocks may be of any length; a task buffers one record's headers and compressed bytes.
    """
    spark = archives.sparkSession
    output_dir = _resolve_arrow_path(spark, folder)
    field_types = pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()
    report_schema = pa.schema(
        zip(("source", "archive", "records", "bytes", "error"), field_types)
    )

    def normalise_partition(batches):
        for batch in batches:
            for source, path_hash in zip(*batch.to_pydict().values()):
                target = f"{output_dir}/{path_hash}-{posixpath.basename(source)}"
                result = {
                    "source": source,
                    "archive": target,
                    **normalise_archive(source, target, level),
                }
                yield pa.RecordBatch.from_pylist([result], report_schema)

    # The path hash prevents collisions between files with the same name in different folders.
    sources = archives.select(
        "archive", F.substring(F.sha2("archive", 256), 1, 16).alias("tag")
    )
    repartitioned = sources.dropna().distinct().repartition(get_parallelism(spark))
    return materialize(repartitioned.mapInArrow(normalise_partition, _REPORT_COLUMNS))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the location, type, ID and URL of each record in a normalised folder."""
    if not exists(spark, folder):
        entries = spark.createDataFrame([], _INDEX_COLUMNS)
    else:
        reader = spark.read.schema(_INDEX_COLUMNS).option(
            "pathGlobFilter", f"*{INDEX_SUFFIX}"
        )
        entries = reader.option("maxStringLen", 2**31 - 1).json(folder, mode="FAILFAST")
    archive_path = F.concat_ws("/", F.lit(_resolve_arrow_path(spark, folder)), "file")
    return entries.select(archive_path.alias("archive"), "*").drop("file")


def read_records(index: DataFrame) -> DataFrame:
    """Read the ``warc_headers``, ``http_headers`` and ``payload`` of the records in ``index``.

    Filter the index first to read a subset. Large archives are split across tasks.
    """
    span = F.expr(f"offset DIV {_READ_SPAN_BYTES} AS span")
    spans = spread(index.select("archive", "offset", "length", span), "archive", "span")
    sorted_index = spans.sortWithinPartitions("archive", "offset").drop("span")
    return sorted_index.mapInArrow(read_batches, _RECORD_COLUMNS)


def header(headers: Column | str, name: str) -> Column:
    """Extract a field from a block of WARC or HTTP headers; null if it is missing or empty."""
    value = F.regexp_extract(headers, rf"\n(?i:\Q{name}\E):[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def _resolve_arrow_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path, failing before any task runs if Arrow cannot open its store."""
    path = qualified(spark, folder)
    resolve_uri(path)
    return path
