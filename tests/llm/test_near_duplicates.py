import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from pytest import approx

from desklens.llm import near_duplicates
from desklens.llm.kernels.bags import NearDuplicateSettings, bag_min_hash
from desklens.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from desklens.llm.prefix_filter import plan_prefix_comparisons
from desklens.session import session_settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import make_dataframe, get_physical_plan


def _find_similar_pairs(texts: list, threshold: float) -> list[tuple[int, int]]:
    bags, pairs = [], []
    for text in texts:
        tokens = (text or "").encode().split()
        bags.append(
            Counter(tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4)))
        )
    for (left, a), (right, b) in combinations(enumerate(bags), 2):
        overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
        if overlap / (a.total() + b.total() - overlap) >= threshold:
            pairs.append((left, right))
    return pairs


def _brute_force_clusters(texts: list, threshold: float) -> list[int]:
    labels = list(range(len(texts)))
    for left, right in _find_similar_pairs(texts, threshold):
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    return labels


def _make_templated_pages(count: int, values_per_field: int) -> list[str]:
    """Generate pages with four variable fields. Similarity is 0.64 when no field matches."""
    rng = random.Random(4)
    template = words(rng, 95)
    fields = {pos: words(rng, values_per_field) for pos in (10, 30, 50, 70)}
    return [
        " ".join(
            rng.choice(fields.get(pos, [word])) for pos, word in enumerate(template)
        )
        for _ in range(count)
    ]


def _make_edge_case_corpus() -> list:
    rng = random.Random(1)

    def replace_words(base: list[str], num_edits: int) -> list[str]:
        replacements = dict(
            zip(rng.sample(range(len(base)), num_edits), words(rng, num_edits))
        )
        return [replacements.get(pos, word) for pos, word in enumerate(base)]

    base, stream, passage, borderline, phrase = (
        words(rng, n) for n in (150, 400, 60, 104, 6)
    )
    texts = [
        *(replace_words(base, rng.randrange(7)) for _ in range(70)),
        *(stream[start : start + 100] for start in range(0, 300, 8)),
        *(passage + words(rng, rng.randrange(3, 30)) for _ in range(50)),
        *(words(rng, 40) for _ in range(20)),
        *(borderline, borderline[:84], borderline[21:]),
        *(phrase * count for count in (3, 10, 11, 30)),
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, "\n\t".join(base), "a a\na a"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "first, second",
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([3], [7]),
        ([5, 1, 100], [6, 0, 77]),
        ([1] * 900, [2] * 900),
    ],
)
def test_minhash_match_rate_estimates_weighted_jaccard_similarity(first, second):
    shingles = np.sort(
        np.random.default_rng(1).integers(0, 2**64, (40, len(first)), np.uint64)
    )
    left, right = (
        bag_min_hash(list(shingles.repeat(bag, axis=1)), 256) for bag in (first, second)
    )
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    match_rates = (left == right).mean(axis=1)
    assert match_rates.mean() == approx(similarity, abs=0.015)
    assert match_rates.var() == approx(similarity * (1 - similarity) / 256, rel=0.6)


def test_signatures_are_independent_of_batching():
    rng = np.random.default_rng(2)
    bags = [
        np.sort(rng.integers(0, 3000, size, np.uint64)) for size in (1, 2, 50, 40_000)
    ]
    assert (
        bag_min_hash(bags, 64) == [bag_min_hash([bag], 64)[0] for bag in bags]
    ).all()


def test_lower_threshold_uses_fewer_rows_per_band():
    configs = (
        NearDuplicateSettings(threshold=threshold) for threshold in (1, 0.8, 0.5)
    )
    assert [(config.bands, config.band_rows) for config in configs] == [
        (1, 160),
        (32, 5),
        (80, 2),
    ]
    for threshold in (0, 0.01, 1.1):
        with pytest.raises(ValueError, match="threshold"):
            NearDuplicateSettings(threshold=threshold)


@pytest.mark.parametrize("changes", [{}, {"tile_bytes": 12_000}, {"threshold": 0.3}])
def test_clusters_match_brute_force(spark, changes):
    texts = _make_edge_case_corpus()
    settings = NearDuplicateSettings(**changes)
    clusters = cluster_near_duplicates(documents(spark, enumerate(texts)), settings)
    labels = _brute_force_clusters(texts, settings.threshold)
    assert sorted(clusters.collect()) == [
        (n, c, labels.count(c)) for n, c in enumerate(labels)
    ]


def test_keeps_exactly_one_row_per_cluster(spark):
    rng = random.Random(3)
    long, a, b, c = (" ".join(words(rng, count)) for count in (200_000, 60, 60, 60))
    expected = [(1, a), (1, b), (4, long), (None, c), (6, None)]
    dropped = [
        (1, a),
        (2, a + " more"),
        (None, b),
        (5, "new start " + long),
        (None, c),
        (7, " "),
    ]
    docs = with_conflicting_columns(documents(spark, dropped + expected))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(expected)


def test_retained_rows_are_not_shuffled(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        deduplicated = drop_near_duplicates(
            documents(spark, [(1, "a"), (2, "b"), (3, "a")])
        )
        assert "hashpartitioning" not in get_physical_plan(deduplicated)
        assert sorted(deduplicated.collect()) == [(1, "a"), (2, "b")]


def test_routed_text_shares_a_comparison_group_with_every_similar_text(
    spark, as_if_large
):
    texts = [text or "" for text in _make_edge_case_corpus()] + _make_templated_pages(
        150, 6
    )
    # A third of the nodes have no tiles to compare against, so routing is never cheaper for them.
    rows = [
        (node, node, 1000, node % 3 * 10**6, text) for node, text in enumerate(texts)
    ]
    nodes = make_dataframe(
        spark, "node long, label long, cost long, tiles long, text string", rows
    )
    settings = NearDuplicateSettings(tile_bytes=8000)
    routes = plan_prefix_comparisons(
        nodes.drop("text"), nodes.select("node", "text"), settings
    )
    routed = {row.node for row in routes.nodes.collect()}
    assert routed == {node for node in range(len(texts)) if node % 3}

    groups = defaultdict(set)
    for assignment in routes.visits.collect():
        groups[assignment.node].add(assignment.meeting)
    pairs = [
        pair for pair in _find_similar_pairs(texts, 0.8) if routed.intersection(pair)
    ]
    assert len(pairs) > 500 and all(
        groups[left] & groups[right] for left, right in pairs
    )


def test_templated_pages_are_replicated_per_field_not_per_tile(spark):
    texts = _make_templated_pages(4000, 200)
    pages = documents(spark, enumerate(texts))
    with patch.object(
        near_duplicates, "_verify", wraps=near_duplicates._verify
    ) as verify:
        # The pages fill about forty tiles.
        clusters = cluster_near_duplicates(
            pages, NearDuplicateSettings(tile_bytes=160_000)
        )
    assert verify.call_args.args[0].count() < 5 * 4000

    # Each field appears in 5 of the 91 shingles, so pages are near duplicates if two fields match.
    labels, first_seen = np.arange(len(texts)), {}
    for page, text in enumerate(texts):
        for fields in combinations(enumerate(text.split()[10:71:20]), 2):
            low, high = sorted(labels[[page, first_seen.setdefault(fields, page)]])
            labels[labels == high] = low
    assert sorted(row[:2] for row in clusters.collect()) == list(enumerate(labels))
