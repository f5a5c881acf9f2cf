"""Intermediate tables in scratch storage shared by all executors.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. These tables survive
executor loss and, unlike RDD checkpoints, preserve column pruning and accurate size statistics.
"""

import atexit
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from desklens.sources.filesystem import join_path, remove_folder, unique_name

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder until it exits.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if context.getCheckpointDir() is None:
        if not root and not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(root or _get_local_temp_folder())
    return join_path(
        root or context.getCheckpointDir(), f"desklens-{context.applicationId}"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    path = join_path(get_shared_folder(spark), unique_name(prefix))
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders allocated by :func:`new_scratch_path` within this scope.

    DataFrames built in the scope may read them, so write or collect results before exiting.
    """
    scratch_paths: list[str] = []
    token = _scoped_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scratch_paths:
            remove_folder(spark, path)


def materialize(
    rows: DataFrame, *partition_by: str, varied: Iterable[str] = ()
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back to avoid recomputation.

    ``varied`` lists high-cardinality columns for which dictionary encoding is not worth the cost.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    write_options = {f"parquet.enable.dictionary#{name}": "false" for name in varied}
    rows.write.options(**write_options).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def _get_local_temp_folder() -> str:
    folder = tempfile.TemporaryDirectory(prefix="desklens-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    return folder.name
