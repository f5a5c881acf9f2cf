"""Helpers for running a streaming job over several micro-batches with a simulated crash."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from desklens.sources.tables import stream_table, table_path
from desklens.streaming.runner import StreamingJob
from tests.support import Stop

# Backdate the last file to this time, since a copied file can keep its old modification time.
OLD_TIMESTAMP = 1_500_000_000


def run_with_simulated_crash(
    spark: SparkSession,
    make_job: Callable[[], StreamingJob],
    data_dir: str,
    table_name: str,
    input_dir: Path,
) -> DataFrame:
    """Stream a table as three files, crashing and restarting after the second batch is written.

    The crash occurs before that batch is committed.
    """
    source = pq.read_table(table_path(data_dir, table_name))
    input_dir.mkdir()

    def add_input_file(part: int) -> DataFrame:
        pq.write_table(
            source.take(list(range(part, len(source), 3))),
            input_dir / f"{part}.parquet",
        )
        return stream_table(spark, input_dir, table_name, files_per_batch=1)

    failing_job = make_job()
    write_batch = failing_job.write_batch

    def write_then_crash(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise Stop("lost after writing")

    failing_job.write_batch = write_then_crash
    add_input_file(2)
    with pytest.raises(StreamingQueryException, match="lost after writing"):
        failing_job.run(add_input_file(0))
    stream_df = add_input_file(1)
    os.utime(input_dir / "1.parquet", (OLD_TIMESTAMP, OLD_TIMESTAMP))
    return make_job().run(stream_df)
