"""Test best-fit packing on synthetic texts against the tokenizers library and brute-force search."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from desklens.llm import bpe, jobs, queries
from desklens.llm.best_fit import (
    DEFAULT_WORD_TOKENIZER,
    chunk_documents,
    bin_pack_chunks,
)
from desklens.llm.kernels import word_tokens
from desklens.llm.kernels.arrays import as_bytes
from desklens.llm.kernels.gaps import OpenSequences
from desklens.llm.kernels.word_tokens import (
    ChunkSettings,
    WordEncoder,
    parse_end_of_word_merges,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_dataframe

# Text fragments that could change word boundaries during normalisation or pre-tokenization.
EDGE_CASE_FRAGMENTS = [*"aJsΣİß1²'.<=|_ \t\n\x0b\x1c\x85\xa0 ̸́̌가\x00", "'ll", "'RE"]


def _ids(tokenizer_name: str):
    tokenizer = Tokenizer.from_file(str(bpe.resolve_tokenizer_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _pieces(rows: list[tuple], tokenizer_name: str, window: int) -> Counter:
    reference_encode = _ids(tokenizer_name)
    chunks = Counter()
    for doc_id, text in rows:
        ids = np.array([*reference_encode(text), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), window)):
            chunk = ids[start : start + window]
            chunks[doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)] += 1
    return chunks


def _count_sequences(packed_rows: list, window: int) -> int:
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= window
    return len(end_offsets)


def test_cached_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(word_tokens, "_REMEMBERED_BYTES", 20_000)
    tokenizer_json = bpe.resolve_tokenizer_path(DEFAULT_WORD_TOKENIZER).read_text()
    encoder = WordEncoder(tokenizer_json, parse_end_of_word_merges(tokenizer_json))
    reference_encode = _ids(DEFAULT_WORD_TOKENIZER)
    assert encoder._by_word
    vocab_text = " ".join(Tokenizer.from_str(tokenizer_json).get_vocab()).replace(
        "</w>", ""
    )
    for text in (vocab_text, " ".join(f"{chr(n)} a{chr(n) * 5}" for n in range(0x250))):
        assert encoder.encode(as_bytes(pa.array([text])))[
            0
        ].tolist() == reference_encode(text)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_matches_reference(texts: list[str]) -> None:
        ids, offsets = encoder.encode(as_bytes(pa.array(texts)))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == list(map(reference_encode, texts))

    assert_matches_reference()


@pytest.mark.parametrize("shortest", [1, 4])
def test_chunk_placement_minimises_sum_of_squared_gap_counts(shortest):
    rng, window = random.Random(shortest), 20
    sequences = OpenSequences(window, shortest)
    gaps = []
    for length in (rng.randint(shortest, window) for _ in range(300)):
        candidates = {}
        for index, gap in enumerate([*gaps, window]):
            if gap >= length:
                gap_counts = Counter([*gaps[:index], gap - length, *gaps[index + 1 :]])
                candidates[index] = (
                    sum(
                        n * n
                        for gap_size, n in gap_counts.items()
                        if gap_size >= shortest
                    ),
                    gap,
                )
        index, offset = sequences.place(length)
        assert (
            candidates[index]
            == min(candidates.values())
            == (candidates[index][0], window - offset)
        )
        gaps[index : index + 1] = [window - offset - length]


def test_query_packs_each_token_once_with_near_optimal_sequence_count(spark, tables):
    rows = (
        queries.read_corpus_table(spark, tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = queries.best_fit_sequences(spark, tables).collect()
    assert Counter(row[:5] for row in packed_rows) == _pieces(
        rows, DEFAULT_WORD_TOKENIZER, 4096
    )
    assert (
        _count_sequences(packed_rows, 4096)
        <= 1.02 * sum(row.length for row in packed_rows) / 4096
    )


@pytest.mark.parametrize("name", [DEFAULT_WORD_TOKENIZER, bpe.DEFAULT_TOKENIZER])
def test_only_oversized_documents_are_split_and_packing_is_order_independent(
    spark, name
):
    rng = random.Random(5)
    chunk_settings = ChunkSettings(window=64, group_pieces=500)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "x" * 5000,
        generate_prose(rng, 2000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "one")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    chunks_df = chunk_documents(
        docs_df, bpe.resolve_tokenizer_path(name), chunk_settings
    )
    packed_rows = bin_pack_chunks(chunks_df, chunk_settings).collect()
    actual = Counter((*row[:4], zlib.crc32(row.token_ids)) for row in packed_rows)
    assert actual == _pieces(rows, name, 64) and _count_sequences(
        packed_rows, 64
    ) < len(packed_rows)
    assert Counter(
        bin_pack_chunks(chunks_df.repartition(5), chunk_settings).collect()
    ) == Counter(packed_rows)


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_rows_are_balanced_across_groups_and_packed_tightly(spark):
    chunks_df = with_conflicting_columns(
        make_dataframe(spark, "length long, offset string", [(1000, "x")] * 3000)
    )
    packed_rows = bin_pack_chunks(chunks_df, ChunkSettings(group_pieces=1000)).collect()
    assert max(Counter(row.sequence_id >> 32 for row in packed_rows).values()) < 1100
    assert (
        _count_sequences(packed_rows, 4096) <= 753 and packed_rows[0].group == "extra"
    )


@pytest.mark.parametrize("length", [None, 0, 4097])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 4096"):
        bin_pack_chunks(make_dataframe(spark, "length long", [(length,)]))


def test_job_writes_padded_sequences_of_whole_documents(spark, folder):
    docs_df = documents(spark, [(1, "a b c d e"), (2, "f g"), (3, "h")])
    assert jobs.pack_whole_documents(spark, docs_df, folder, window=8).first()[:2] == (
        2,
        11,
    )
    reference_encode = _ids(DEFAULT_WORD_TOKENIZER)
    sequences_df = spark.read.parquet(f"{folder}/sequences")
    assert sorted(
        np.frombuffer(row.token_ids, "<u4").tolist() for row in sequences_df.collect()
    ) == [
        [*reference_encode("a b c d e"), 1, *reference_encode("h"), 1],
        [*reference_encode("f g"), 1, *[0] * 5],
    ]
