"""Required input schemas and table I/O for the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from desklens.sources.tables import Source, conform_to_schema, table_path

REQUIRED_COLUMNS = {
    "documents": {"doc_id": "bigint", "text": "string"},
    "sourced_documents": {"text": "string", "lang": "string", "source": "string"},
    "benchmark": {"text": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "page_urls": {"page_id": "bigint", "url": "string"},
    "url_rules": {"verdict": "string", "prefix": "string"},
    "labelled_urls": {"url": "string", "rejected": "boolean"},
    "findings": {
        "text": "string",
        "path": "string",
        "start": "bigint",
        "is_secret": "boolean",
    },
}


def open_corpus_table(
    spark: SparkSession, source: Source, table_name: str
) -> DataFrame:
    """Load all columns of a DataFrame or Parquet path; fail naming any missing required column."""
    df = source if isinstance(source, DataFrame) else spark.read.parquet(str(source))
    return conform_to_schema(df, REQUIRED_COLUMNS[table_name], table_name)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a directory of input tables."""
    return open_corpus_table(spark, table_path(data_dir, table_name), table_name)


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
