"""Queries that apply each corpus operator to a full table from the input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.llm import bpe, warc
from desklens.llm.best_fit import (
    DEFAULT_WORD_TOKENIZER,
    chunk_documents,
    bin_pack_chunks,
)
from desklens.llm.divergence import audit_sources
from desklens.llm.importance import ImportanceModel
from desklens.llm.line_templates import drop_recurring_lines
from desklens.llm.near_duplicates import cluster_near_duplicates
from desklens.llm.neighbours import GraphIndex
from desklens.llm.packing import pack_documents
from desklens.llm.quality import BASE_POLICY, apply_policy, quality_ledger
from desklens.llm.scale import text_digest, text_or_empty
from desklens.llm.secret_scan import SecretScanner
from desklens.llm.sharding import assign_shards, record_size
from desklens.llm.tables import read_corpus_table
from desklens.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from desklens.sources.workspace import new_scratch_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
NUM_SHARDS = 24
NUM_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id and size of its exact and near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to models fit on rule-labelled URLs."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate credentials in the documents and classify whether each is a secret."""
    return SecretScanner.starter(spark).scan(
        read_corpus_table(spark, data_dir, "documents")
    )


def template_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and count the lines removed."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return drop_recurring_lines(
        docs.select("doc_id", "text"), count_col="n_dropped_lines"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest embeddings by cosine similarity for each id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return GraphIndex.build(embeddings).search(queries, NUM_NEIGHBOURS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = bpe.vocabulary_from_ranks(
        bpe.read_ranks(bpe.resolve_tokenizer_path(bpe.DEFAULT_RANKS))
    )
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, vocabulary).withColumns(
        {
            "n_tokens": bpe.token_count("token_ids"),
            "ids_sha256": F.sha2("token_ids", 256),
        }
    )
    decoded = bpe.decode(encoded, vocabulary)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    vocabulary = bpe.read_tokenizer(bpe.resolve_tokenizer_path(bpe.DEFAULT_TOKENIZER))
    chunks = pack_documents(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes while co-locating identical texts.

    The sharding strategy (``law``) is ``bytes``, which makes no guarantee about assignments when a
    shard is added, so ``grown_shard`` is null.
    """
    text = text_or_empty("text")
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size(text).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        text_digest(text).alias("digest"),
    )
    sharded = assign_shards(
        manifest, NUM_SHARDS, group="digest", size="size", order="doc_id"
    )
    return sharded.drop("digest").withColumn("grown_shard", F.lit(None).cast("int"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, make the archives seekable, and read each record back.

    A response's size and digest are computed from its payload. A revisit record has no payload, so
    they come from its headers.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    seekable_path = new_scratch_path(spark, "seekable-archives")
    archives = warc.write_archives(pages, new_scratch_path(spark, "archives"))
    if (
        corrupt_archive := warc.normalise_archives(archives, seekable_path)
        .where("error IS NOT NULL")
        .first()
    ):
        raise OSError(f"{corrupt_archive.source} is damaged: {corrupt_archive.error}")

    def get_warc_header(name: str) -> Column:
        return warc.header("warc_headers", name)

    is_revisit = F.col("record_type") == "revisit"
    declared_size = warc.header("http_headers", "Content-Length").cast("long")
    declared_digest = F.substring_index(get_warc_header("WARC-Payload-Digest"), ":", -1)
    records = warc.read_records(warc.read_index(spark, seekable_path))
    return records.withColumn("record_type", get_warc_header("WARC-Type")).select(
        get_warc_header("Page-ID").cast("long").alias("page_id"),
        F.when(is_revisit, declared_size)
        .otherwise(F.octet_length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        get_warc_header("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failure bits and verdict under the standard policy."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_policy(quality_ledger(docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        BASE_POLICY.rejects().alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity to the benchmark texts and its rank in a 10% sample."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = ImportanceModel.fit(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return model.resample(docs, keep=[]).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def best_fit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into 4,096-token sequences, splitting them only when necessary."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = chunk_documents(docs, bpe.resolve_tokenizer_path(DEFAULT_WORD_TOKENIZER))
    return bin_pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term-frequency divergence between same-language sources and the terms driving it."""
    return audit_sources(read_corpus_table(spark, data_dir, "documents"))
