"""Commit protocol for atomically replacing multiple job outputs stored as plain folders.

A job writes its outputs to a staging folder, then commits by writing a manifest that lists them.
Each output is then renamed into place, and its previous version is archived. A failure before the
manifest is written leaves the existing outputs untouched. After a later failure, this module's
readers load any pending outputs from staging, and the next run completes the renames. In both
cases they see a consistent snapshot of a single run's outputs.

Each output supports one writer at a time. External readers see either a complete folder or none,
provided that the filesystem renames folders atomically.
"""

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from desklens.functions.frames import union_all
from desklens.sources import filesystem
from desklens.sources.filesystem import join_path, exists, list_names
from desklens.sources.tables import write_tables

_COMMIT_LOG_DIR = "_publications"


@contextmanager
def publishing(
    spark: SparkSession, folder: str, by_partition: Sequence[str] = ()
) -> Iterator[str]:
    """Yield a staging folder and, on success, publish its entries to ``folder`` in one commit.

    For tables in ``by_partition``, only the staged partitions are overwritten.
    DataFrames that read from staging are invalid after the commit; use :func:`read_published`.
    """
    commit_id = filesystem.unique_name(str(time.time_ns()))
    staging_dir = _Commit(spark, str(folder), commit_id, []).draft
    try:
        yield staging_dir
    except BaseException:
        filesystem.remove_folder(spark, join_path(folder, _COMMIT_LOG_DIR, commit_id))
        raise

    entries = []
    for output in _list_outputs(spark, staging_dir):
        for incomplete_commit in _find_incomplete_commits(spark, folder, output):
            incomplete_commit.finish()
        if output in by_partition and exists(spark, join_path(folder, output)):
            entries += [
                join_path(output, partition)
                for partition in _list_outputs(spark, join_path(staging_dir, output))
            ]
        else:
            entries.append(output)
    commit = _Commit(spark, str(folder), commit_id, entries)
    filesystem.write_json(spark, commit.record, {"entries": entries})
    commit.finish()
    filesystem.remove_folder(spark, staging_dir)


def publish_tables(folder: str, **tables: DataFrame) -> DataFrame:
    """Overwrite tables, named by keyword, in a single commit and read back the first one."""
    first_name, first_df = next(iter(tables.items()))
    with publishing(first_df.sparkSession, folder) as staging_dir:
        write_tables(staging_dir, **tables)
    return read_published(first_df.sparkSession, folder, first_name, first_df.schema)


def get_published_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return an output's current path, which may hold only a subset if published by partition."""
    for commit in _find_incomplete_commits(spark, folder, name):
        if commit.waiting(name):
            return join_path(commit.draft, name)
    return join_path(folder, name)


def read_published(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table as of its latest commit. With a ``schema``, a missing table reads as empty."""

    def read_parquet(base_path: str, paths: list[str]) -> DataFrame:
        reader = spark.read.schema(schema) if schema else spark.read
        return (
            reader if paths == [base_path] else reader.option("basePath", base_path)
        ).parquet(*paths)

    target_path = join_path(folder, name)
    for commit in _find_incomplete_commits(spark, folder, name):
        if pending := commit.waiting(name):
            staged_path = join_path(commit.draft, name)
            partitions = [] if pending == [name] else _list_outputs(spark, target_path)
            live_paths = [
                join_path(target_path, partition)
                for partition in partitions
                if join_path(name, partition) not in pending
            ]
            return union_all(
                [
                    read_parquet(staged_path, [staged_path]),
                    *([read_parquet(target_path, live_paths)] if live_paths else []),
                ]
            )
    if schema and not exists(spark, target_path):
        return spark.read.schema(schema).parquet()
    return read_parquet(target_path, [target_path])


@dataclass(frozen=True)
class _Commit:
    spark: SparkSession
    folder: str
    name: str
    entries: list[str]

    @property
    def draft(self) -> str:
        return join_path(self.folder, _COMMIT_LOG_DIR, self.name, "draft")

    @property
    def record(self) -> str:
        return join_path(self.folder, _COMMIT_LOG_DIR, "unfinished", self.name)

    def waiting(self, output: str) -> list[str]:
        """Return the entries of an output that are still in the staging folder."""
        output_entries = (
            entry for entry in self.entries if _get_output_name(entry) == output
        )
        return [
            entry
            for entry in output_entries
            if exists(self.spark, join_path(self.draft, entry))
        ]

    def finish(self) -> None:
        """Move the staged entries into place. Safe to retry after an interruption at any point."""
        spark = self.spark
        commit_dir = join_path(self.folder, _COMMIT_LOG_DIR, self.name)
        for entry in self.entries:
            staged_path = join_path(self.draft, entry)
            target_path = join_path(self.folder, entry)
            if exists(spark, staged_path):
                if exists(spark, target_path):
                    filesystem.move(
                        spark, target_path, join_path(commit_dir, "replaced", entry)
                    )
                filesystem.move(spark, staged_path, target_path)
        filesystem.move(spark, self.record, join_path(commit_dir, "published.json"))


def _find_incomplete_commits(
    spark: SparkSession, folder: str, output: str
) -> Iterator[_Commit]:
    """Yield any interrupted commit whose manifest includes ``output``."""
    manifest_dir = join_path(folder, _COMMIT_LOG_DIR, "unfinished")
    for commit_id in _list_outputs(spark, manifest_dir):
        try:
            entries = filesystem.read_json(spark, join_path(manifest_dir, commit_id))[
                "entries"
            ]
        except FileNotFoundError:
            # A concurrent writer of another output completed this commit after it was listed.
            continue
        if output in map(_get_output_name, entries):
            yield _Commit(spark, str(folder), commit_id, entries)


def _list_outputs(spark: SparkSession, folder: str) -> list[str]:
    return [
        name for name in list_names(spark, folder) if not name.startswith(("_", "."))
    ]


def _get_output_name(entry: str) -> str:
    return entry.partition("/")[0]
