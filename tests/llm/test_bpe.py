import random
from itertools import pairwise
from unittest.mock import patch

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from desklens.llm import bpe
from desklens.llm.kernels import tokens
from desklens.llm.kernels.arrays import (
    as_bytes,
    binary_array_from_offsets,
    flatten_bytes,
)
from desklens.llm.kernels.pieces import SPLIT_PATTERN, find_piece_offsets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def _encode(vocabulary: tokens.Vocabulary, texts: list) -> list[list[int]]:
    batches = tokens.Encoder(vocabulary).encode(pa.array(texts))
    return [
        ids[start:end].tolist()
        for ids, offsets in batches
        for start, end in pairwise(offsets)
    ]


def _encode_with_tiktoken(ranks: dict, texts: list) -> list[list[int]]:
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(bpe.resolve_tokenizer_path(bpe.DEFAULT_RANKS))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("''  \n\t\x1c\x85\xa0\u3000stremvldS1²é語😀.\u0301") | st.text())
)
def test_pre_tokenization_matches_split_pattern(texts):
    data, offsets = flatten_bytes(as_bytes(pa.array(texts, pa.string())))
    pieces = (
        binary_array_from_offsets(data, find_piece_offsets(data, offsets))
        .cast(pa.string())
        .to_pylist()
    )
    pre_tokenize = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
    assert pieces == [piece for text in texts for piece, _ in pre_tokenize(text)]


@pytest.mark.parametrize("name", [bpe.DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken(name):
    rng = random.Random(1)
    ranks = bpe.read_ranks(bpe.resolve_tokenizer_path(name))
    repeated_chars = [
        " ".join(letter * size for letter in "aeo=0é語") for size in range(1, 70)
    ]
    long_pieces = [
        "a" * 20_001,
        "".join(rng.choices("etaoin", k=20_000)),
        " " * 5000 + "x",
    ]
    unicode_texts = [
        "".join(map(chr, rng.choices(range(0x900), k=200))) for _ in range(50)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repeated_chars,
        *long_pieces,
        *unicode_texts,
        *(generate_prose(rng, 20) for _ in range(50)),
    ]
    with patch.multiple(tokens, _SLICE_BYTES=20_000, _REMEMBERED_BYTES=1_400_000):
        assert _encode(
            bpe.vocabulary_from_ranks(ranks), texts
        ) == _encode_with_tiktoken(ranks, texts)


def test_merges_leftmost_lowest_rank_pair_first_and_preserves_whole_tokens():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"aa": 257,
        b"ab": 258,
    }
    vocabulary = bpe.vocabulary_from_ranks(ranks | {b"xyz": 259})
    encoded = _encode(vocabulary, ["aaa", "abc", "xyz", "xyzx"])
    assert encoded == [[257, 97], [97, 256], [259], [120, 121, 122, 120]]


def test_arbitrary_bytes_round_trip(ranks):
    rng = random.Random(2)
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    random_bytes = [rng.randbytes(size) for size in range(200)]
    encoded = _encode(bpe.vocabulary_from_ranks(ranks), random_bytes)
    assert [b"".join(map(tokens_by_id.get, ids)) for ids in encoded] == random_bytes


def test_dataframe_round_trip_preserves_other_columns(spark, ranks):
    texts = [*EDGE_CASE_TEXTS, generate_prose(random.Random(3), 2000)]
    vocabulary = bpe.vocabulary_from_ranks(ranks)
    docs_df = with_conflicting_columns(
        documents(spark, zip([None, 1, 1, *range(2, 99)], texts))
    )
    encoded_df = bpe.encode(docs_df, vocabulary)
    rows = encoded_df.select(
        bpe.unpack_ids("token_ids"), bpe.token_count("token_ids")
    ).collect()
    assert rows == [(ids, len(ids)) for ids in _encode_with_tiktoken(ranks, texts)]
    decoded_rows = bpe.decode(encoded_df, vocabulary).collect()
    assert [row[:-1] for row in decoded_rows] == docs_df.drop("text").collect()
    assert [row.decoded.decode() for row in decoded_rows] == [
        text or "" for text in texts
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.read_tokenizer(bpe.resolve_tokenizer_path("word_bpe_49k.json"))
