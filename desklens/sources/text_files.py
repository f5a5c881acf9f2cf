"""Read folders of text files into DataFrames, and write DataFrames as text files."""

import re
from codecs import BOM_UTF8
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from desklens.functions.frames import union_all
from desklens.operators.scale.balance import spread
from desklens.operators.scale.numbering import number_pieces
from desklens.sources import filesystem
from desklens.sources.filesystem import file_starts_with, join_path, qualified
from desklens.sources.folder_batches import (
    COPIES,
    STAND_IN_TEXT,
    STAND_INS,
    get_staged_file_name,
    write_counterparts,
)
from desklens.sources.listing import list_files, get_listing_root
from desklens.sources.tables import Source, create_file_stream_reader
from desklens.sources.workspace import new_scratch_path

# Metadata and temporary files written by Hadoop and Spark. Everything else is a data file.
_BOOKKEEPING = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc|.*\._COPYING_"
)
_HIDDEN = r"(^|/)\."
_UNDERSCORED = "(^|/)_[^/=]*(/|$)"
_PARQUET_MAGIC = b"PAR1"
_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def create_recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def is_table(spark: SparkSession, source: Source) -> bool:
    """Return whether a source is a table rather than text files.

    For a path, one file is checked for the Parquet magic bytes. If a folder mixes formats, files
    in the other format either fail the read or are rejected as malformed.
    """
    if isinstance(source, DataFrame):
        return True
    sample = (
        create_recursive_reader(spark)
        .format("binaryFile")
        .load(str(source))
        .select("path")
        .take(1)
    )
    return any(file_starts_with(spark, row.path, _PARQUET_MAGIC) for row in sample)


@dataclass(frozen=True)
class TextFolder:
    """Reader for all data files under a folder, including those that Spark silently skips.

    Spark skips empty files and paths with a component starting with ``_`` or ``.``. Each gets a
    readable substitute in ``staging``: underscore-prefixed paths are copied, and the rest get a
    placeholder that is read as null so that the file is rejected. Dotfiles are hidden by
    convention, often because they are still being written, so their content is never loaded.
    """

    spark: SparkSession
    folder: str
    staging: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str, by_line: bool) -> "TextFolder":
        text_folder = cls(spark, str(folder), new_scratch_path(spark, "staged-files"))
        text_folder.stage(by_line)
        return text_folder

    @property
    def with_content(self) -> list[str]:
        return [self.folder, join_path(self.staging, COPIES)]

    @property
    def paths(self) -> list[str]:
        return [*self.with_content, join_path(self.staging, STAND_INS)]

    def stage(self, by_line: bool) -> None:
        """Stage missing copies and placeholders. With ``by_line``, BOM-only files count as empty.

        Listing and staging run on executors, falling back to the driver for inaccessible paths.
        """
        spark = self.spark
        name = F.col("file_name")
        size = F.col("size")
        filesystem.make_folders(spark, *self.paths[1:])
        staging_flags = {
            "is_unread": (size == 0) | name.rlike(_HIDDEN),
            "is_skipped": name.rlike(_UNDERSCORED),
            "may_be_mark": (size == len(BOM_UTF8)) & by_line,
        }
        files_df = list_files(spark, self.folder, _BOOKKEEPING).withColumns(
            staging_flags
        )
        candidates_df = files_df.where(" OR ".join(staging_flags))
        if candidates_df.isEmpty():
            return
        root = get_listing_root(spark, self.folder)
        stage_partition = partial(
            write_counterparts, root, qualified(spark, self.staging)
        )
        for file in (
            spread(candidates_df, "file_name")
            .mapInArrow(stage_partition, candidates_df.schema)
            .collect()
        ):
            self._stage_through_hadoop(join_path(root, file.file_name), file.asDict())

    def file_name(self) -> Column:
        """Return each row's relative file path, mapping staged files back to their originals."""
        source_name, *staged_names = map(self._path_below, self.paths)
        unescaped_name = F.regexp_replace(F.coalesce(*staged_names), "(^|/)x", "$1")
        return F.coalesce(
            unescaped_name,
            source_name,
            F.substring_index(_decoded_file_path(), "/", -1),
        )

    def named(self, text_df: DataFrame, *extra_columns: Column) -> DataFrame:
        """Select ``file_name`` and ``value`` from a text scan. Placeholders get a null value."""
        value = F.when(self._path_below(self.paths[-1]).isNull(), F.col("value"))
        return text_df.select(
            self.file_name().alias("file_name"), value.alias("value"), *extra_columns
        )

    def lines(self, paths: Sequence[str]) -> DataFrame:
        """Read one row per line from the given paths, which must be in or under :attr:`paths`.

        The columns are ``file_id``, ``file_name``, ``file_size``, ``line_no`` and ``line``. Files
        are read in splits, so they can be of any size. Both LF and CRLF line endings are supported.
        An empty file produces a single null line.
        """
        text_df = create_recursive_reader(self.spark).text(list(paths), lineSep="\n")
        splits_df = self.named(
            text_df, F.col("_metadata.file_block_start"), F.col("_metadata.file_size")
        )
        numbered_df = number_pieces(
            splits_df, ["file_name"], ["file_block_start"], "line_no"
        )
        line = F.regexp_replace("value", r"\r\z", "").alias("line")
        return numbered_df.select(
            file_id().alias("file_id"), "file_name", "file_size", "line_no", line
        )

    def arrivals(self, files_per_batch: int) -> DataFrame:
        """Stream the ``path`` of each new or staged file without reading its content.

        Glob metacharacters are escaped so that Spark's readers treat the paths literally.
        """
        reader = (
            create_file_stream_reader(self.spark)
            .format("binaryFile")
            .schema(_BINARY_FILE)
        )
        reader = reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )
        escaped_path = F.regexp_replace("path", r"[\\*?\[\]{}]", r"\\$0").alias("path")
        return union_all(reader.load(path).select(escaped_path) for path in self.paths)

    def _path_below(self, folder: str) -> Column:
        root = join_path(qualified(self.spark, folder), "")
        path = _decoded_file_path()
        return F.when(path.startswith(root), F.substr(path, F.lit(len(root) + 1)))

    def _stage_through_hadoop(self, path: str, file: dict) -> None:
        spark = self.spark
        staged_name = get_staged_file_name(
            file, file["may_be_mark"] and file_starts_with(spark, path, BOM_UTF8)
        )
        if staged_name is None or filesystem.exists(
            spark, join_path(self.staging, staged_name)
        ):
            return
        if staged_name.startswith(STAND_INS):
            filesystem.write_bytes(
                spark, join_path(self.staging, staged_name), STAND_IN_TEXT
            )
        else:
            filesystem.copy_file(spark, path, join_path(self.staging, staged_name))


def file_id() -> Column:
    """Hash ``file_name`` into an ID that is stable when other files are added or removed."""
    return F.shiftrightunsigned(F.xxhash64("file_name"), 1)


def rejection_reason(reason: Column) -> Column:
    """Replace the reason ``empty`` with ``hidden`` for hidden files, which are never loaded."""
    is_hidden = F.col("file_name").rlike(_HIDDEN)
    return F.when((reason == "empty") & is_hidden, "hidden").otherwise(reason)


def read_file_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Read each small file into a single row with ``file_id``, ``file_name`` and ``body``."""
    text_folder = TextFolder.open(spark, folder, by_line=False)
    files_df = text_folder.named(
        create_recursive_reader(spark).text(text_folder.paths, wholetext=True)
    )
    return files_df.select(
        file_id().alias("file_id"), "file_name", F.col("value").alias("body")
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as one row per line. See :meth:`TextFolder.lines`."""
    text_folder = TextFolder.open(spark, folder, by_line=True)
    return text_folder.lines(text_folder.paths)


def write_text_files(files: DataFrame, folder: str, name: str) -> None:
    """Write each ``body`` as text to the new folder ``name``, partitioned by ``file_name``."""
    files.select("file_name", "body").write.partitionBy("file_name").text(
        join_path(folder, name)
    )


def _decoded_file_path() -> Column:
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
