"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns. Every stage handles null text and empty input.
The third stage removes duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.cli import main
from desklens.llm.bpe import DEFAULT_TOKENIZER, read_tokenizer, resolve_tokenizer_path
from desklens.llm.line_templates import drop_boilerplate
from desklens.llm.near_duplicates import drop_near_duplicates
from desklens.llm.packing import pack_documents
from desklens.llm.quality import filter_by_policy
from desklens.llm.secret_scan import SecretScanner
from desklens.llm.staged_runs import run_stages
from desklens.llm.tables import read_corpus_table
from desklens.sources.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the standard quality policy. Null and empty texts fail it."""
    return filter_by_policy(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, then drop blank documents and those reduced to under 50 words."""
    return _refresh_char_count(drop_boilerplate(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest document id in each cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return _refresh_char_count(SecretScanner.starter(spark).redact(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 2,048-token sequences. Return one row per chunk with its token ids."""
    return pack_documents(
        docs, read_tokenizer(resolve_tokenizer_path(DEFAULT_TOKENIZER))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared directory."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


def prepare(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Run or resume the pipeline, saving each stage's output and reporting what it retained."""
    return run_stages(spark, STAGES, data_dir, output_dir)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main(jobs=[prepare], program="corpus_pipeline.py")
