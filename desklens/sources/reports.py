"""CSV reports.

A report is a folder of part files, each with a header, whose names sort in row order. Spark writes
a ``_SUCCESS`` marker once it is complete. A small report produces a single part file.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from desklens.sources.filesystem import join_path, exists
from desklens.sources.publication import get_published_path, publishing

# Use standard CSV quoting and preserve whitespace, which is significant in client names.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(
    df: DataFrame, folder: str, name: str, *order_by: str | Column
) -> None:
    """Write a report sorted by ``order_by``, replacing any previous version only on success."""
    writer = df.orderBy(*order_by).write.options(**CSV_DIALECT)
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    with publishing(df.sparkSession, folder) as staging_dir:
        writer.csv(join_path(staging_dir, name))


def is_published(spark: SparkSession, folder: str, name: str) -> bool:
    return exists(spark, join_path(get_published_path(spark, folder, name), "_SUCCESS"))


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a published report with all columns as strings."""
    if not is_published(spark, folder, name):
        raise FileNotFoundError(f"there is no finished report {name!r} in {folder}")
    reader = spark.read.options(**CSV_DIALECT, multiLine=True)
    return reader.csv(get_published_path(spark, folder, name))
