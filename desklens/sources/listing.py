"""Distributed recursive file listing that avoids per-file calls on the driver."""

import re
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.functions.frames import create_literal_df, create_local_df, union_all
from desklens.operators.scale.balance import spread
from desklens.sources import filesystem, folder_batches
from desklens.sources.filesystem import join_path
from desklens.sources.folder_batches import FILE, FOLDER, UNREACHABLE
from desklens.sources.workspace import materialize

_LISTING_SCHEMA = "file_name string, size bigint"

cloudpickle.register_pickle_by_value(folder_batches)


def get_listing_root(spark: SparkSession, path: str) -> str:
    """Return the folder that listed names are relative to: ``path``, or its parent if a file."""
    qualified_path = filesystem.qualified(spark, path)
    return (
        qualified_path.rpartition("/")[0]
        if filesystem.is_file(spark, path)
        else qualified_path
    )


def list_files(spark: SparkSession, path: str, ignored: re.Pattern) -> DataFrame:
    """Recursively list each file's ``file_name`` and ``size``, skipping ``ignored`` entries.

    Unlike Spark's built-in listing, this includes empty files and names starting with ``_`` or
    ``.``. Each iteration distributes the pending folders across the cluster and materializes the
    result. Folders that executors cannot access fall back to a Hadoop listing on the driver.
    """
    root = get_listing_root(spark, path)
    if filesystem.is_file(spark, path) or not filesystem.exists(spark, path):
        return _walk_paths(spark, root, [path], ignored)

    list_partition = partial(folder_batches.list_folders, root, ignored)
    file_dfs = []
    folders_df = create_literal_df(spark, [{"file_name": ""}])
    while True:
        entries_df = materialize(
            folders_df.mapInArrow(list_partition, f"{_LISTING_SCHEMA}, kind string")
        )
        kinds = {kind for (kind,) in entries_df.select("kind").distinct().collect()}
        file_dfs.append(entries_df.where(F.col("kind") == FILE).drop("kind"))
        if UNREACHABLE in kinds:
            unreachable = entries_df.where(F.col("kind") == UNREACHABLE).collect()
            file_dfs.append(
                _walk_paths(
                    spark,
                    root,
                    [join_path(root, row[0]) for row in unreachable],
                    ignored,
                )
            )
        if FOLDER not in kinds:
            return union_all(file_dfs)
        folders_df = spread(entries_df.where(F.col("kind") == FOLDER), "file_name")


def _walk_paths(
    spark: SparkSession, root: str, paths: list[str], ignored: re.Pattern
) -> DataFrame:
    files = (file for path in paths for file in filesystem.walk(spark, path, ignored))
    rows = [(path.removeprefix(join_path(root, "")), size) for path, size in files]
    return create_local_df(spark, rows, _LISTING_SCHEMA)
