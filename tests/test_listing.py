"""Tests for listing large directories and ingesting files of any size, using synthetic data."""

import re
from unittest.mock import patch

import pytest
from py4j.java_gateway import GatewayClient
from pyspark.sql import functions as F

from desklens.session import session_settings
from desklens.sources import folder_batches, text_files
from desklens.sources.listing import list_files
from desklens.sources.text_files import TextFolder, read_file_bodies
from desklens.sources.trade_files import HEADER_NAMES
from desklens.streaming.jobs import watch_drop_folder
from tests.support import write_files

IGNORE_NOTHING_PATTERN = re.compile("")


def test_listing_avoids_per_file_py4j_calls(spark, tmp_path):
    names = [f"d{n % 70}/e{n % 3}/{'_' * (n % 97 == 0)}{n}.csv" for n in range(20_000)]
    files = {name: "" if n % 101 == 0 else "text" for n, name in enumerate(names)}
    path = write_files(tmp_path, files)
    original_send = GatewayClient.send_command
    with patch.object(
        GatewayClient, "send_command", autospec=True, side_effect=original_send
    ) as send_spy:
        file_sizes = dict(list_files(spark, path, IGNORE_NOTHING_PATTERN).collect())
        staging_dir = TextFolder.open(spark, path, by_line=True).staging
    assert file_sizes == {name: len(content) for name, content in files.items()}
    assert send_spy.call_count < len(files) / 4
    skipped_files = [
        name for name, content in files.items() if "_" in name or not content
    ]
    assert list_files(spark, staging_dir, IGNORE_NOTHING_PATTERN).count() == len(
        skipped_files
    )


def test_listing_and_staging_fall_back_to_hadoop_when_tasks_cannot_access_storage(
    spark, tmp_path
):
    def raise_missing_credentials(uri: str):
        raise OSError(f"no credentials for {uri}")

    files = {"a/plain": "1", "a/_late": "2", "_b/c": "3", "empty": "", ".hidden": "4"}
    path = write_files(tmp_path, files)
    with patch.object(folder_batches, "_locate", raise_missing_credentials):
        contents = dict(
            read_file_bodies(spark, path).select("file_name", "body").collect()
        )
    assert contents == files | {"empty": None, ".hidden": None}


@pytest.mark.parametrize("name", ["plain.csv", "_late.csv"])
def test_listing_single_file_returns_its_basename(spark, tmp_path, name):
    path = write_files(tmp_path, {name: "text", "other.csv": "more"})
    assert list_files(spark, f"{path}/{name}", IGNORE_NOTHING_PATTERN).collect() == [
        (name, 4)
    ]


def test_large_file_is_ingested_in_splits_with_correct_line_numbers(
    spark, tmp_path, folder
):
    lines = [
        f"05-01-2026,09:00:00,A,1,{n},100,100,0.02" + ",99" * 6 for n in range(2, 402)
    ]
    lines[298] = "broken"
    content = "\r\n".join([",".join(HEADER_NAMES), *lines])
    path = write_files(
        tmp_path / "drop", {"X/big [1]*.csv": content, "X/big {again}.csv": content}
    )
    numbering_patch = patch.object(
        text_files, "number_pieces", wraps=text_files.number_pieces
    )
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "4000"}
    ), numbering_patch as numbering_spy:
        load_summary = watch_drop_folder(spark, path, folder, files_per_batch=1)
        assert (
            numbering_spy.call_args.args[0]
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 4
        )

    assert (
        load_summary.select("files", "trades").collect() == [(1, 399)]
        and numbering_spy.call_count == 2
    )
    assert spark.read.parquet(f"{folder}/trades").where("line_no <> volume").isEmpty()
    rejected_lines = spark.read.parquet(f"{folder}/rejected_lines").select(
        "line_no", "line"
    )
    assert rejected_lines.collect() == [(300, "broken")]
    assert spark.read.parquet(f"{folder}/resent_files").count() == 1
