"""Test the source audit on synthetic texts against a dense reference using Python integers."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from desklens.llm import divergence, jobs, vocabulary
from desklens.llm.divergence import DivergenceSettings, audit_sources
from desklens.llm.kernels.transducers import Transducer
from desklens.session import session_settings
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_dataframe

DOCUMENT_SCHEMA = "text string, lang string, source string"
WORD_STRATEGY = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=5).map(bytes)


def _reference_divergence(rows: list[tuple], top_terms: int) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_scaled_probabilities(
        counts: Counter, vocab: list[str]
    ) -> dict[str, int]:
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    result = []
    for lang, counts_by_source in term_counts.items():
        vocab = [term for term, count in doc_freqs[lang].items() if count >= 3]
        probs_by_source = {
            source: compute_scaled_probabilities(counts, vocab)
            for source, counts in counts_by_source.items()
        }
        pooled = compute_scaled_probabilities(
            sum(counts_by_source.values(), Counter()), vocab
        )
        for source, p in probs_by_source.items():
            other_probs = {
                other: q for other, q in probs_by_source.items() if other != source
            }
            overrepresented_terms = [
                t for t in vocab if counts_by_source[source][t] and p[t] > pooled[t]
            ]
            scores_by_part = {
                "pair": {
                    o: sum((p[t] - q[t]) ** 2 // q[t] for t in p)
                    for o, q in other_probs.items()
                },
                "term": {
                    t: (p[t] - pooled[t]) ** 2 // pooled[t]
                    for t in overrepresented_terms
                },
            }
            for part, scores in scores_by_part.items():
                ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))
                for rank, item in enumerate(
                    ranked[: top_terms if part == "term" else None], 1
                ):
                    result.append((lang, source, part, item, scores[item], rank))
    return sorted(result)


def _make_edge_case_rows() -> list[tuple]:
    rng = random.Random(4)
    terms = [
        *"a ab abc B Éa éa ｚ 😀 zz".split(),
        *(f"w{'xyz'[n % 3] * n}" for n in range(30)),
    ]
    langs = ["en", "en", "en\x00a", None, ""]
    sources = ["hot"] * 4 + [None, "", "ｚ", "😀", "A"]

    def random_text() -> str:
        sampled_terms = rng.choices(
            terms, [1 / (1 + n) for n in range(len(terms))], k=12
        )
        return "".join(term + rng.choice(" 7_\n") for term in sampled_terms)

    rows = [(random_text(), rng.choice(langs), rng.choice(sources)) for _ in range(120)]
    rows += [(text, "en", "odd") for text in EDGE_CASE_TEXTS] * 3 + [
        (None, "en", "silent")
    ]
    rows += [("tie1 ｚｚ 😀😀 " + "q" * 3000, "en", "A")] * 3 + [
        ("ab a " * 1_000_000, "en", "hot")
    ]
    return rows + [
        ("too rare", "fr", "x"),
        ("12", "fr", "y"),
        *[("only one", "de", "x")] * 3,
    ]


@settings(deadline=None, database=None)
@given(st.sets(WORD_STRATEGY, min_size=1), st.lists(WORD_STRATEGY))
def test_transducer_is_minimal_and_maps_words_to_ordinals(vocabulary, extra_words):
    words = sorted(vocabulary)
    transducer = Transducer.from_bytes(Transducer.of_sorted(words).arcs.tobytes())
    ordinals = transducer.ordinals(pa.array(words + extra_words, pa.large_binary()))
    assert ordinals.tolist() == [
        words.index(w) if w in vocabulary else -1 for w in words + extra_words
    ]
    prefixes = {word[:size] for word in words for size in range(len(word) + 1)}
    suffix_sets = {
        tuple(w[len(prefix) :] for w in words if w.startswith(prefix))
        for prefix in prefixes
    }
    assert len(set(transducer.arcs["source"])) == len(suffix_sets)


@pytest.mark.parametrize("broadcast_bytes, tile_sources", [("10m", 128), ("-1", 3)])
def test_audit_matches_reference_on_edge_cases(
    spark, monkeypatch, broadcast_bytes, tile_sources
):
    monkeypatch.setattr(vocabulary, "_WORDS_PER_PART", 40)
    monkeypatch.setattr(vocabulary.tallies, "_HELD_COUNTS", 30)
    rows = _make_edge_case_rows()
    docs_df = with_conflicting_columns(make_dataframe(spark, DOCUMENT_SCHEMA, rows))
    audit_settings = DivergenceSettings(
        3, 3, shard_terms=25, block_terms=16, tile_sources=tile_sources
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        assert sorted(
            audit_sources(docs_df, audit_settings).collect()
        ) == _reference_divergence(rows, top_terms=3)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_pairwise_divergence_is_zero_for_empty_vocabulary(
    spark, folder, broadcast_bytes
):
    docs_df = make_dataframe(
        spark, DOCUMENT_SCHEMA, [("rare", "en", "a"), (None, "en", None)]
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        rows = sorted(jobs.compare_sources(spark, docs_df, folder).collect())
    assert rows == [("en", "", "pair", "a", 0, 1), ("en", "a", "pair", "", 0, 1)]


def test_scaled_probability_is_exact_for_large_counts(spark):
    count = 10**12 + 7
    total = 3 * 10**13
    num_terms = 10**9
    counts_df = make_dataframe(
        spark, "count long, total long, terms long", [(count, total, num_terms)]
    )
    (probability,) = counts_df.select(
        divergence._scaled_probability("count", "total")
    ).first()
    assert probability == 1 + 10**9 * (count + 1) // (total + num_terms)
