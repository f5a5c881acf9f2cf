"""Test importance resampling on synthetic texts against a pure-Python reference implementation."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from desklens.llm import jobs, queries
from desklens.llm.importance import SamplingSettings, ImportanceModel
from desklens.llm.kernels.ngrams import NgramSettings
from desklens.session import session_settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def _reference_importance_scores(
    rows: list[tuple], target: list, ngrams: NgramSettings, sampling: SamplingSettings
) -> Counter:
    def tokenize(text: str | None) -> list[str]:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        return [
            zlib.crc32(" ".join(words[start : start + size]).encode()) % ngrams.buckets
            for size in range(1, ngrams.longest + 1)
            for start in range(len(words) - size + 1)
        ]

    raw_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    raw_total = raw_counts.total() + ngrams.buckets
    target_total = target_counts.total() + ngrams.buckets
    ratios = {
        b: (target_counts[b] + 1) * raw_total / ((raw_counts[b] + 1) * target_total)
        for b in raw_counts
    }
    scored = []
    for doc_id, text in rows:
        log_ratios = [
            math.floor(1000 * math.log(ratios[bucket])) for bucket in hash_ngrams(text)
        ]
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        hash_key = f"{sampling.seed}:{'' if doc_id is None else doc_id}"
        uniform = (int(sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append([doc_id, len(log_ratios), weight, score, None])
    eligible = [
        row
        for row, (_, text) in zip(scored, rows)
        if len(tokenize(text)) >= sampling.min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is not None, row[0] or 0))
    for rank, row in enumerate(eligible[: sampling.percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, scored))


def test_query_matches_reference(spark, tables):
    rows = (
        queries.read_corpus_table(spark, tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    target = [
        row.text
        for row in queries.read_corpus_table(spark, tables, "benchmark").collect()
    ]
    result_df = queries.importance_resampling(spark, tables)
    assert result_df.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    assert Counter(result_df.collect()) == _reference_importance_scores(
        rows, target, NgramSettings(), SamplingSettings()
    )


@pytest.mark.parametrize(
    "longest, batch_rows, target", [(3, 10_000, EDGE_CASE_TEXTS), (2, 3, [])]
)
def test_edge_cases_match_reference_and_ngrams_never_span_documents(
    spark, longest, batch_rows, target
):
    rng = random.Random(longest)
    texts = [
        *EDGE_CASE_TEXTS,
        "İ K Éa ÉA",
        *(generate_prose(rng, 2) for _ in range(30)),
        generate_prose(rng, 12_000),
    ]
    rows = [*enumerate(texts, -3), (None, texts[-2]), *[(500, "a a a a one")] * 40]
    ngrams = NgramSettings(longest, buckets=97)
    sampling = SamplingSettings(percent=45, min_words=4, seed=7)
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumnRenamed(
        "label", "rank"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        model = ImportanceModel.fit(
            docs_df, documents(spark, enumerate(target)), ngrams
        )
        result_df = model.resample(docs_df, sampling)
    assert Counter(
        result_df.select(*RESULT_COLUMNS).collect()
    ) == _reference_importance_scores(rows, target, ngrams, sampling)
    preserved_df = result_df.where("id = 'extra' AND row = 'extra'").select(
        "doc_id", "text"
    )
    assert Counter(preserved_df.collect()) == Counter(rows)


def test_samples_nothing_when_too_few_documents(spark):
    docs_df = documents(spark, [(1, "word " * 30), (2, "short")])
    ranks_df = ImportanceModel.fit(docs_df, docs_df).resample(docs_df).select("rank")
    assert ranks_df.collect() == [(None,), (None,)]
    with pytest.raises(ValueError, match="from 0 to 100"):
        SamplingSettings(percent=101)


def test_job_mostly_samples_documents_similar_to_target(spark, folder):
    rng = random.Random(3)
    law_terms = "court judge appeal statute".split()
    sport_terms = "goal match league coach".split()
    rows = [
        (n, " ".join(rng.choices(sport_terms if n % 5 else law_terms, k=30)))
        for n in range(300)
    ]
    target_df = documents(spark, [(0, " ".join(law_terms * 5000))])
    sampled_rows = jobs.resample_documents(
        spark, documents(spark, rows), target_df, folder
    ).collect()
    assert (
        len(sampled_rows) == 30
        and sum(row.doc_id % 5 == 0 for row in sampled_rows) >= 28
    )
