"""Run corpus stages with checkpoints, so an interrupted run resumes after its last completed stage.

Each stage attempt writes a new table in the stage's directory, followed by a manifest recording
its input. A table without a manifest is never read, and nothing is overwritten or deleted. Changed
input files match no manifest, so all stages rerun. Changes to a stage's code are not detected and
require a new output directory.
"""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.llm.tables import read_corpus_table, write_new_table
from desklens.sources.filesystem import join_path, list_names, read_json, write_json
from desklens.sources.tables import compute_content_digest, table_path
from desklens.sources.text_files import create_recursive_reader

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_REPORT_SCHEMA = (
    "stage string, table string, rows long, text_bytes long, reused boolean"
)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run named stages in order on the ``documents`` table in ``data_dir`` and return a report.

    The report lists each ``stage`` with its ``table`` path relative to ``output_dir``, its ``rows``
    and ``text_bytes`` (null if it has no texts), and whether it was ``reused`` from an earlier run.
    """
    df = read_corpus_table(spark, data_dir, "documents")
    input_id = _fingerprint_files(spark, table_path(data_dir, "documents"))
    report = []
    for name, stage in stages:
        manifest = existing = _find_manifest(
            spark, join_path(output_dir, name), input_id
        )
        if existing is None:
            table = join_path(name, f"run-{time.time_ns()}")
            written_df = write_new_table(
                stage(spark, df, data_dir), join_path(output_dir, table)
            )
            manifest = {
                "made_from": input_id,
                "table": table,
                **_compute_table_stats(written_df),
            }
            write_json(spark, join_path(output_dir, f"{table}.json"), manifest)
        input_id = manifest["table"]
        df = spark.read.parquet(join_path(output_dir, input_id))
        report.append(
            (name, input_id, manifest["rows"], manifest["text_bytes"], bool(existing))
        )
    return spark.createDataFrame(report, _REPORT_SCHEMA)


def _fingerprint_files(spark: SparkSession, path: str) -> str:
    """Fingerprint a table by file paths, sizes and modification times, without opening files."""
    files_df = create_recursive_reader(spark).format("binaryFile").load(path)
    return compute_content_digest(files_df, ["path", "length", "modificationTime"])


def _find_manifest(spark: SparkSession, stage_dir: str, input_id: str) -> dict | None:
    names = (name for name in list_names(spark, stage_dir) if name.endswith(".json"))
    manifests = (read_json(spark, join_path(stage_dir, name)) for name in names)
    return next(
        (manifest for manifest in manifests if manifest["made_from"] == input_id), None
    )


def _compute_table_stats(df: DataFrame) -> dict:
    text_bytes = F.sum(F.octet_length("text")) if "text" in df.columns else F.lit(None)
    return (
        df.agg(F.count("*").alias("rows"), text_bytes.alias("text_bytes"))
        .first()
        .asDict()
    )
