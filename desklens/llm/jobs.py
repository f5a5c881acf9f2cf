"""Corpus processing jobs that read Parquet paths or DataFrames and write to an output directory.

Jobs never overwrite a table: a job fails if any of its outputs already exists.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.llm import bpe, warc
from desklens.llm.best_fit import (
    DEFAULT_WORD_TOKENIZER,
    chunk_documents,
    bin_pack_chunks,
)
from desklens.llm.divergence import DivergenceSettings, audit_sources
from desklens.llm.importance import SamplingSettings, ImportanceModel
from desklens.llm.kernels.bags import NearDuplicateSettings
from desklens.llm.kernels.graphs import GraphSettings
from desklens.llm.kernels.ngrams import NgramSettings
from desklens.llm.kernels.windows import PackingSettings
from desklens.llm.kernels.word_tokens import ChunkSettings
from desklens.llm.line_templates import TemplateSettings, drop_recurring_lines
from desklens.llm.near_duplicates import cluster_near_duplicates
from desklens.llm.neighbours import GraphIndex
from desklens.llm.packing import assemble_sequences, pack_documents
from desklens.llm.quality import apply_policy, quality_ledger, rule_ablations
from desklens.llm.routing import RoutingSettings
from desklens.llm.secret_scan import SecretScanner, load_default_dictionary
from desklens.llm.sharding import write_shards
from desklens.llm.tables import open_corpus_table, write_new_table
from desklens.llm.url_filter import UrlModel, UrlRule, classify_urls
from desklens.llm.url_rules import ALLOW, BLOCK, RuleTable
from desklens.sources.filesystem import join_path
from desklens.sources.tables import Source


def audit_quality(spark: SparkSession, documents: Source, output_dir: str) -> DataFrame:
    """Write per-document metrics to ``quality_ledger`` and report what each rule filters out."""
    docs = open_corpus_table(spark, documents, "documents")
    metrics = apply_policy(quality_ledger(docs)).drop("text")
    return rule_ablations(
        write_new_table(metrics, join_path(output_dir, "quality_ledger"))
    )


def remove_boilerplate(
    spark: SparkSession,
    documents: Source,
    output_dir: str,
    min_documents: int = TemplateSettings.min_documents,
) -> DataFrame:
    """Drop lines whose template recurs across documents and write ``cleaned_documents``."""
    docs = open_corpus_table(spark, documents, "documents")
    cleaned = drop_recurring_lines(
        docs, TemplateSettings(min_documents), count_col="dropped_lines"
    )
    return write_new_table(cleaned, join_path(output_dir, "cleaned_documents"))


def find_near_duplicates(
    spark: SparkSession,
    documents: Source,
    output_dir: str,
    threshold: float = NearDuplicateSettings.threshold,
) -> DataFrame:
    """Write each document's cluster of exact and near duplicates to ``duplicate_classes``."""
    docs = open_corpus_table(spark, documents, "documents")
    clusters = cluster_near_duplicates(docs, NearDuplicateSettings(threshold=threshold))
    return write_new_table(clusters, join_path(output_dir, "duplicate_classes"))


def scan_secrets(
    spark: SparkSession, documents: Source, output_dir: str, findings: str | None = None
) -> DataFrame:
    """Write ``secret_candidates``, classified by a forest model trained on triaged ``findings``.

    If ``findings`` is omitted, the model is trained on the starter findings.
    """
    if findings is None:
        scanner = SecretScanner.starter(spark)
    else:
        triaged = open_corpus_table(spark, findings, "findings")
        scanner = SecretScanner.fit(triaged, load_default_dictionary())
    candidates = scanner.scan(open_corpus_table(spark, documents, "documents"))
    return write_new_table(candidates, join_path(output_dir, "secret_candidates"))


def filter_urls(
    spark: SparkSession,
    pages: Source,
    output_dir: str,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
    labelled_urls: str | None = None,
    rule_table: str | None = None,
) -> DataFrame:
    """Write ``url_verdicts``, by rules such as ``example.org/private/`` and else by the models.

    Those learn from ``labelled_urls``, or else from the URLs that the rules decide. What is both
    allowed and blocked is blocked. ``rule_table`` adds any number of ``verdict, prefix`` rows.
    """
    prefixes = {BLOCK: block, ALLOW: allow}
    rules = [
        UrlRule.parse(verdict, prefix)
        for verdict in prefixes
        for prefix in prefixes[verdict]
    ]
    if rule_table is not None:
        stored_df = open_corpus_table(spark, rule_table, "url_rules").select(
            "verdict", "prefix"
        )
        inline_rules = [[rule.verdict, rule.host + rule.path] for rule in rules]
        inline_df = spark.range(1).select(
            F.explode(F.lit(inline_rules).cast("array<array<string>>"))
        )
        rules = RuleTable.of(stored_df.union(inline_df.selectExpr("col[0]", "col[1]")))
    model = None
    if labelled_urls is not None:
        model = UrlModel.fit(open_corpus_table(spark, labelled_urls, "labelled_urls"))
    verdicts = classify_urls(open_corpus_table(spark, pages, "page_urls"), rules, model)
    return write_new_table(verdicts, join_path(output_dir, "url_verdicts"))


def index_embeddings(
    spark: SparkSession,
    embeddings: Source,
    output_dir: str,
    shard_rows: int = GraphSettings.shard_rows,
    sample_rows: int = RoutingSettings.sample_rows,
) -> DataFrame:
    """Write ``graph_index`` for later searches and report the node count per shard."""
    vectors = open_corpus_table(spark, embeddings, "embeddings")
    routing = RoutingSettings(sample_rows=sample_rows)
    index = GraphIndex.build(
        vectors, GraphSettings(shard_rows=shard_rows), routing=routing
    )
    return (
        write_new_table(index.nodes, join_path(output_dir, "graph_index"))
        .groupBy("shard")
        .count()
    )


def search_embeddings(
    spark: SparkSession,
    index: str,
    queries: Source,
    output_dir: str,
    neighbours: int = 5,
    beam: int = GraphSettings.search_beam,
    probes: int = RoutingSettings.probes,
) -> DataFrame:
    """Search a stored index and write each query's nearest embeddings to ``neighbours``.

    Each query searches its ``probes`` nearest cells. By default, a trial run picks that number.
    """
    graph_index = _open_index(spark, index, beam, probes)
    results = graph_index.search(
        open_corpus_table(spark, queries, "embeddings"), neighbours
    )
    return write_new_table(results, join_path(output_dir, "neighbours"))


def measure_recall(
    spark: SparkSession,
    index: str,
    queries: Source,
    neighbours: int = 5,
    beam: int = GraphSettings.search_beam,
    probes: int = RoutingSettings.probes,
) -> DataFrame:
    """Report a stored index's recall of the exact nearest neighbours at a given beam width."""
    graph_index = _open_index(spark, index, beam, probes)
    return graph_index.recall(
        open_corpus_table(spark, queries, "embeddings"), neighbours
    )


def _open_index(spark: SparkSession, path: str, beam: int, probes: int) -> GraphIndex:
    settings = GraphSettings(search_beam=beam)
    routing = RoutingSettings(probes=probes)
    return GraphIndex(spark.read.parquet(path), settings, routing)


def tokenize(
    spark: SparkSession, documents: Source, output_dir: str, ranks: str | None = None
) -> DataFrame:
    """Write ``tokenized_documents``, replacing text with token ids from a ``.tiktoken`` file."""
    path = ranks or bpe.resolve_tokenizer_path(bpe.DEFAULT_RANKS)
    vocabulary = bpe.vocabulary_from_ranks(bpe.read_ranks(path))
    encoded = bpe.encode(open_corpus_table(spark, documents, "documents"), vocabulary)
    return write_new_table(encoded, join_path(output_dir, "tokenized_documents"))


def pack_sequences(
    spark: SparkSession,
    documents: Source,
    output_dir: str,
    tokenizer: str | None = None,
    window: int = PackingSettings.window,
    end_id: int = PackingSettings.end_id,
) -> DataFrame:
    """Write ``pieces`` and the padded ``sequences`` built from them, and report the fill ratio."""
    vocabulary = bpe.read_tokenizer(
        tokenizer or bpe.resolve_tokenizer_path(bpe.DEFAULT_TOKENIZER)
    )
    docs = open_corpus_table(spark, documents, "documents")
    chunks = pack_documents(docs, vocabulary, PackingSettings(window, end_id))
    return _write_sequences(chunks, output_dir, window)


def pack_whole_documents(
    spark: SparkSession,
    documents: Source,
    output_dir: str,
    tokenizer: str | None = None,
    window: int = ChunkSettings.window,
    end_id: int = ChunkSettings.end_id,
) -> DataFrame:
    """As ``pack-sequences``, in any order and cutting only the documents that exceed a window."""
    docs = open_corpus_table(spark, documents, "documents")
    settings = ChunkSettings(window, end_id)
    chunks = chunk_documents(
        docs, tokenizer or bpe.resolve_tokenizer_path(DEFAULT_WORD_TOKENIZER), settings
    )
    return _write_sequences(bin_pack_chunks(chunks, settings), output_dir, window)


def resample_documents(
    spark: SparkSession,
    documents: Source,
    target: Source,
    output_dir: str,
    percent: int = SamplingSettings.percent,
    longest_ngram: int = NgramSettings.longest,
    seed: int = SamplingSettings.seed,
) -> DataFrame:
    """Write a sample of documents that resembles the target corpus to ``drawn_documents``."""
    docs = open_corpus_table(spark, documents, "documents")
    target_docs = open_corpus_table(spark, target, "benchmark")
    model = ImportanceModel.fit(docs, target_docs, NgramSettings(longest_ngram))
    sampled = model.resample(docs, SamplingSettings(percent, seed=seed)).dropna(
        subset="rank"
    )
    return write_new_table(sampled, join_path(output_dir, "drawn_documents"))


def compare_sources(
    spark: SparkSession,
    documents: Source,
    output_dir: str,
    min_documents: int = DivergenceSettings.min_documents,
    top_terms: int = DivergenceSettings.top_terms,
) -> DataFrame:
    """Write per-language source divergences and overrepresented terms to ``source_divergence``."""
    docs = open_corpus_table(spark, documents, "sourced_documents")
    audit = audit_sources(docs, DivergenceSettings(min_documents, top_terms))
    return write_new_table(audit, join_path(output_dir, "source_divergence"))


def shard_documents(
    spark: SparkSession, documents: Source, output_dir: str, shards: int
) -> DataFrame:
    """Write byte-balanced ``shards`` that co-locate identical texts, and report their sizes."""
    docs = open_corpus_table(spark, documents, "documents")
    return write_shards(docs, join_path(output_dir, "shards"), shards).orderBy("shard")


def normalise_archives(
    spark: SparkSession, archives: str, output_dir: str
) -> DataFrame:
    """Rewrite a directory's ``.warc.gz`` files into ``seekable`` and write ``archive_report``."""
    seekable_dir = join_path(output_dir, "seekable")
    warc.require_empty(spark, seekable_dir)
    report = warc.normalise_archives(warc.list_archives(spark, archives), seekable_dir)
    return write_new_table(report, join_path(output_dir, "archive_report"))


def _write_sequences(chunks: DataFrame, output_dir: str, window: int) -> DataFrame:
    chunks = write_new_table(chunks, join_path(output_dir, "pieces"))
    write_new_table(
        assemble_sequences(chunks, window), join_path(output_dir, "sequences")
    )
    num_sequences = F.count_distinct("sequence_id")
    num_tokens = F.sum("length")
    fill_ratio = F.try_divide(num_tokens, window * num_sequences).alias("filled")
    return chunks.agg(
        num_sequences.alias("sequences"), num_tokens.alias("tokens"), fill_ratio
    )


JOBS = (
    audit_quality,
    remove_boilerplate,
    find_near_duplicates,
    scan_secrets,
    filter_urls,
    index_embeddings,
    search_embeddings,
    measure_recall,
    tokenize,
    pack_sequences,
    pack_whole_documents,
    resample_documents,
    compare_sources,
    shard_documents,
    normalise_archives,
)
