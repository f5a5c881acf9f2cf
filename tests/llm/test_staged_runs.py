import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from desklens.llm.staged_runs import run_stages
from tests.support import make_arrow_table


def _write_documents(data_dir, texts) -> None:
    table = make_arrow_table("doc_id long, text string", list(enumerate(texts)))
    pq.write_table(table, data_dir / "documents.parquet")


def _drop_nulls_stage(spark, docs, data_dir):
    return docs.dropna()


def _text_length_stage(spark, docs, data_dir):
    return docs.select("doc_id", F.length("text").alias("length"))


def _failing_stage(spark, docs, data_dir):
    return docs.select(F.raise_error("stopped").cast("int").alias("length"))


def test_failed_run_resumes_and_changed_input_triggers_recompute(
    spark, tmp_path, folder
):
    def run_pipeline(last_stage) -> list:
        stages = [("with_text", _drop_nulls_stage), ("lengths", last_stage)]
        return run_stages(spark, stages, str(tmp_path), folder).collect()

    def read_output(entry) -> list:
        return sorted(spark.read.parquet(f"{folder}/{entry.table}").collect())

    _write_documents(tmp_path, ["é", None, "abc"])
    with pytest.raises(PySparkException, match="stopped"):
        run_pipeline(_failing_stage)
    resumed = run_pipeline(_text_length_stage)
    assert [entry[2:] for entry in resumed] == [(2, 5, True), (2, None, False)]
    assert [entry[:4] for entry in run_pipeline(_failing_stage)] == [
        entry[:4] for entry in resumed
    ]

    _write_documents(tmp_path, [None])
    recomputed = run_pipeline(_text_length_stage)
    assert [(entry.rows, entry.reused) for entry in recomputed] == [
        (0, False),
        (0, False),
    ]
    assert (read_output(resumed[-1]), read_output(recomputed[-1])) == (
        [(0, 1), (2, 3)],
        [],
    )
