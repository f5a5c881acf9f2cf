import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from desklens.llm import bpe, packing
from desklens.llm.kernels.windows import PackingSettings, find_optimal_cuts
from desklens.llm.packing import assemble_sequences, pack_documents
from desklens.session import session_settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_tokenizer(bpe.resolve_tokenizer_path(bpe.DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_file(
        str(bpe.resolve_tokenizer_path(bpe.DEFAULT_TOKENIZER))
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


def _collect_sorted(chunks) -> list:
    return sorted(chunks.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset))


def _ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 12), st.integers(0, 20)), min_size=1, max_size=40)
)
def test_optimal_cut_cost_matches_naive_dynamic_programming(steps):
    offsets = list(accumulate((gap for gap, _ in steps), initial=0))
    penalty = dict(zip(offsets, [0, *(cost for _, cost in steps)]))
    best = {0: 0}
    for end in offsets[1:]:
        best[end] = penalty[end] + min(
            best[i] + 12 - (end - i) for i in best if end - i <= 12
        )

    cuts = find_optimal_cuts(offsets, list(penalty.values()), 12)
    assert (cuts[0], cuts[-1]) == (0, offsets[-1]) and all(
        b - a <= 12 for a, b in pairwise(cuts)
    )
    assert (
        sum(penalty[b] + 12 - (b - a) for a, b in pairwise(cuts)) == best[offsets[-1]]
    )


def test_packs_each_token_once_in_order_regardless_of_partitioning(
    spark, vocabulary, tokenizer
):
    rng = random.Random(1)
    long_sentence = " ".join(words(rng, 9000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_sentence,
        *(generate_prose(rng, n % 40) for n in range(150)),
    ]
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        (-5, "other"),
        *enumerate(texts),
    ]
    docs = documents(spark, rows)
    config = PackingSettings(window=512, block_bytes=60_000)
    chunks = _collect_sorted(
        pack_documents(with_conflicting_columns(docs), vocabulary, config)
    )
    assert chunks == _collect_sorted(
        pack_documents(docs.repartition(5), vocabulary, config)
    )

    lengths, rebuilt = defaultdict(int), []
    for chunk in chunks:
        if chunk.start == 0:
            rebuilt.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.offset, chunk.start) == (
            lengths[chunk.sequence_id],
            len(rebuilt[-1][2]),
        )
        lengths[chunk.sequence_id] += chunk.length
        rebuilt[-1][2].extend(_ids(chunk.token_ids))
    encoded = [(id_, [*tokenizer.encode(text or "").ids, 1]) for id_, text in rows]
    assert [id_ for id_, _, _ in rebuilt] == [id_ for id_, _ in rows]
    assert Counter(map(repr, rebuilt)) == Counter(
        repr((n, len(ids), ids)) for n, ids in encoded
    )
    assert len({sequence_id >> 32 for sequence_id in lengths}) > 2
    assert max(lengths.values()) <= 512 and sum(lengths.values()) > 0.93 * 512 * len(
        lengths
    )


def test_cuts_are_independent_of_task_count_and_batch_size(
    spark, vocabulary, monkeypatch
):
    rng = random.Random(2)
    config = PackingSettings(window=128, block_bytes=5_000)
    rows = [(n, generate_prose(rng, n % 9)) for n in range(120)] + [
        (60, generate_prose(rng, 6))
    ] * 70
    docs = documents(spark, rows)
    chunks = _collect_sorted(pack_documents(docs, vocabulary, config))
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(chunks)
    assert len({chunk.sequence_id >> 32 for chunk in chunks if chunk.doc_id == 60}) > 4

    monkeypatch.setattr(packing, "_MOST_TASKS", 2)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert _collect_sorted(pack_documents(docs, vocabulary, config)) == chunks


def test_cuts_prefer_document_then_sentence_boundaries(spark, vocabulary, tokenizer):
    texts = [
        "A cat sat. It ran.",
        "We go. You stay.",
        "Pi is 3.14 or so. That is all we know.",
    ]
    docs = documents(spark, enumerate(texts))
    chunks = pack_documents(docs, vocabulary, PackingSettings(window=12))
    sequences = sorted(assemble_sequences(chunks, window=12, pad_id=2).collect())
    # Token ID 1 (end of document) decodes to '"' and ID 2 (padding) to '#'.
    assert [tokenizer.decode(_ids(row.token_ids)) for row in sequences] == [
        'A cat sat. It ran."####',
        'We go. You stay."#####',
        "Pi is 3.14 or so.####",
        ' That is all we know."#####',
    ]
