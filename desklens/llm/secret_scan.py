"""Detect and redact credentials using broad patterns and a random forest to drop false positives.

The features are a candidate's length, its character classes and transitions, its dictionary word
coverage, the words in its document's path, and the surrounding words.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.llm.bpe import DEFAULT_RANKS, read_ranks, resolve_tokenizer_path
from desklens.llm.kernels.candidates import (
    FEATURES,
    SHORTEST_WORD,
    CandidateFeatureExtractor,
    mask_spans,
)
from desklens.llm.scale import broadcast_if_small, row_key, text_or_empty
from desklens.llm.starter_findings import generate_synthetic_findings
from desklens.sources.workspace import materialize

MASK = "<SECRET>"

_CANDIDATE_SCHEMA = (
    "kind string, start long, end long, numbers array<double>, words array<string>"
)


def extract_vocabulary_words(ranks: Mapping[bytes, int]) -> list[str]:
    """Build a dictionary from tokenizer tokens that consist of a space and a lowercase word."""
    words = (token[1:] for token in ranks if token.startswith(b" "))
    return [
        w.decode()
        for w in words
        if w.isalpha() and w.islower() and len(w) >= SHORTEST_WORD
    ]


def load_default_dictionary(tokenizer_dir: str | None = None) -> list[str]:
    return extract_vocabulary_words(
        read_ranks(resolve_tokenizer_path(DEFAULT_RANKS, tokenizer_dir))
    )


@dataclass(frozen=True)
class SecretScanner:
    """Classifies a candidate as a secret if its predicted probability is at least ``threshold``.

    A null text has no candidates, and a null or missing path has no words. Duplicate rows and null
    ids are scanned normally, and empty input returns no rows. Each text is scanned whole, using a
    few times its size in memory.
    """

    describer: CandidateFeatureExtractor
    model: PipelineModel
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        findings_df: DataFrame,
        dictionary: Iterable[str],
        max_findings: int = 200_000,
        trees: int = 40,
        max_depth: int = 10,
        min_leaf_size: int = 3,
        seed: int = 0,
    ) -> "SecretScanner":
        """Train on triaged findings with ``text``, ``path``, a ``start`` offset and ``is_secret``.

        A finding labels the candidate that covers its ``start``. Labelled candidates are sampled
        by hash down to at most ``max_findings``. Each leaf holds at least ``min_leaf_size``
        candidates, and every word that occurs in at least that many becomes a feature.
        """
        extractor = CandidateFeatureExtractor(dictionary)
        label = F.struct("start", "is_secret")
        candidates_df = _extract_candidates(
            findings_df, extractor, label, "text", "path"
        )
        labelled_df = candidates_df.where(
            "key.start >= start AND key.start < end"
        ).select(
            "numbers", "words", F.col("key.is_secret").cast("double").alias("label")
        )
        sample_hash = F.xxhash64(
            vector_to_array("numbers"), "words", "label", F.lit(seed)
        )
        sample_df = materialize(
            labelled_df.dropna().orderBy(sample_hash).limit(max_findings)
        )
        if sample_df.select("label").distinct().count() < 2:
            raise ValueError("the findings must include both secrets and false alarms")

        words_df = sample_df.select(F.explode(F.array_distinct("words")).alias("word"))
        frequent_words = (
            words_df.groupBy("word")
            .count()
            .where(F.col("count") >= min_leaf_size)
            .collect()
        )
        # MLlib rejects an empty vocabulary.
        vocabulary = sorted(row.word for row in frequent_words) or [""]
        feature_stages = [
            CountVectorizerModel.from_vocabulary(
                vocabulary, "words", "context", binary=True
            ),
            VectorAssembler(inputCols=["numbers", "context"], outputCol="features"),
        ]
        classifier = RandomForestClassifier(
            numTrees=trees,
            maxDepth=max_depth,
            minInstancesPerNode=min_leaf_size,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        forest = classifier.fit(PipelineModel(feature_stages).transform(sample_df))
        return cls(extractor, PipelineModel([*feature_stages, forest]))

    @classmethod
    def starter(
        cls, spark: SparkSession, tokenizer_dir: str | None = None
    ) -> "SecretScanner":
        """Train a scanner on synthetic findings, using a tokenizer's words as the dictionary."""
        dictionary = load_default_dictionary(tokenizer_dir)
        return cls.fit(generate_synthetic_findings(spark, dictionary), dictionary)

    def scan(
        self,
        docs_df: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        path_col: str = "source",
    ) -> DataFrame:
        """Return one scored row per candidate, without a shuffle.

        The columns are the id, ``kind``, ``start``, ``end``, ``probability`` and ``is_secret``.
        Spans are zero-based, end-exclusive character offsets. The matched strings are omitted so
        that reports do not leak them.
        """
        classified_df = self._judge(docs_df, F.col(id_col), text_col, path_col)
        return classified_df.withColumnRenamed("key", id_col)

    def redact(
        self,
        docs_df: DataFrame,
        mask: str = MASK,
        id_col: str = "doc_id",
        text_col: str = "text",
        path_col: str = "source",
    ) -> DataFrame:
        """Replace each secret with ``mask``, preserving all input rows and columns."""
        key = row_key(id_col, text_col)
        secrets_by_key = (
            self._judge(docs_df, key, text_col, path_col)
            .where("is_secret")
            .groupBy("key")
        )
        spans_df = secrets_by_key.agg(
            F.sort_array(F.collect_set(F.array("start", "end"))).alias("spans")
        )
        keyed_df = docs_df.select(F.struct("*").alias("row"), key.alias("key"))

        text = F.col("row")[text_col]
        apply_mask = F.udf(
            lambda text, spans: mask_spans(text, spans, mask), useArrow=True
        )
        # Only texts that contain a secret are sent to the Python UDF.
        masked = apply_mask(F.when(F.isnotnull("spans"), text), "spans")
        row = F.col("row").withField(text_col, F.coalesce(masked, text)).alias("row")
        return (
            keyed_df.join(broadcast_if_small(spans_df), "key", "left")
            .select(row)
            .select("row.*")
        )

    def _judge(
        self, docs_df: DataFrame, key: Column, text_col: str, path_col: str
    ) -> DataFrame:
        predictions_df = self.model.transform(
            _extract_candidates(docs_df, self.describer, key, text_col, path_col)
        )
        probability = vector_to_array("probability")[1].alias("probability")
        scored_df = predictions_df.select("key", "kind", "start", "end", probability)
        return scored_df.withColumn("is_secret", F.col("probability") >= self.threshold)


def _extract_candidates(
    docs_df: DataFrame,
    extractor: CandidateFeatureExtractor,
    key: Column,
    text_col: str,
    path_col: str,
) -> DataFrame:
    path = (F.col(path_col) if path_col in docs_df.columns else F.lit(None)).cast(
        "string"
    )
    df = docs_df.select(
        key.alias("key"), text_or_empty(text_col).alias("text"), path.alias("path")
    )
    schema = f"key {df.schema['key'].dataType.simpleString()}, {_CANDIDATE_SCHEMA}"
    size_metadata = {"ml_attr": {"num_attrs": len(FEATURES)}}
    numeric_features = array_to_vector(F.col("numbers")).alias(
        "numbers", metadata=size_metadata
    )
    return df.mapInArrow(extractor, schema).withColumn("numbers", numeric_features)
