"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Token ids are packed as little-endian unsigned 32-bit integers in a binary column, the layout that
training data loaders memory-map. :func:`unpack_ids` converts them to an array.
"""

import base64
import json
import os
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from desklens.llm.kernels.merges import MergeRules, pair_key
from desklens.llm.kernels.tokens import (
    TOKEN_ID,
    Vocabulary,
    decode_batches,
    encode_batches,
)

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a token-to-rank mapping."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def vocabulary_from_ranks(ranks: Mapping[bytes, int]) -> Vocabulary:
    """Build a ``tiktoken``-style vocabulary: two tokens merge if their concatenation is a token."""
    merges = (
        (token[:split_index], token[split_index:], rank)
        for token, rank in ranks.items()
        for split_index in range(1, len(token))
        if token[:split_index] in ranks and token[split_index:] in ranks
    )
    return _vocabulary(ranks, merges, whole_pieces=True)


def read_tokenizer(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE ``tokenizers`` file. Special tokens are treated as ordinary text."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores visible Latin-1 bytes as is and remaps the rest to code points from 256 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin = dict(enumerate(remapped_bytes, 256))
    token_bytes = {
        token: token.translate(to_latin).encode("latin-1") for token in model["vocab"]
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = (
        (token_bytes[left], token_bytes[right], rank)
        for rank, (left, right) in enumerate(pairs)
    )
    token_ids = {
        token_bytes[token]: token_id for token, token_id in model["vocab"].items()
    }
    return _vocabulary(token_ids, merges, model.get("ignore_merges", False))


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Replace ``text_col`` with packed token ids in ``ids_col``. Null or empty text yields no ids.

    No shuffle is required. Other columns are preserved, but an existing ``ids_col`` is overwritten.
    Duplicate rows are encoded separately, and empty input returns no rows. Each text is encoded
    whole, using tens of times its size in memory.
    """
    return _replace_column(df, text_col, ids_col, partial(encode_batches, vocabulary))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Invert :func:`encode`. Null ids decode to empty bytes, and an unknown id raises an error.

    The result is binary because a token sequence can end in the middle of a character.
    """
    return _replace_column(
        df, ids_col, bytes_col, partial(decode_batches, vocabulary.tokens)
    )


def token_count(packed_ids: Column | str) -> Column:
    return (F.octet_length(packed_ids) / TOKEN_ID.itemsize).cast("long")


def unpack_ids(packed_ids: Column | str) -> Column:
    """Convert packed token ids to an array of longs."""
    big_endian = F.regexp_replace(F.hex(packed_ids), "(..)(..)(..)(..)", "$4$3$2$1")
    hex_ids = F.regexp_extract_all(big_endian, F.lit(".{8}"), 0)
    return F.transform(hex_ids, lambda hex_id: F.conv(hex_id, 16, 10).cast("long"))


def _vocabulary(
    token_ids: Mapping[bytes, int],
    merges: Iterable[tuple[bytes, bytes, int]],
    whole_pieces: bool,
) -> Vocabulary:
    rows = [
        (pair_key(token_ids[a], token_ids[b]), rank, token_ids[a + b])
        for a, b, rank in merges
    ]
    pairs, ranks, result_ids = np.array(rows, np.int64).reshape(-1, 3).T.copy()
    merged_ids = np.zeros(ranks.max(initial=0) + 1, np.int64)
    merged_ids[ranks] = result_ids
    byte_ids = np.array([token_ids[bytes([byte])] for byte in range(256)], np.int32)
    id_to_token = {token_id: token for token, token_id in token_ids.items()}
    tokens = pa.array(
        [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)],
        "large_binary",
    )
    return Vocabulary(
        tokens, MergeRules(byte_ids, pairs, ranks, merged_ids), whole_pieces
    )


def _replace_column(
    df: DataFrame, input_col: str, output_col: str, map_fn: Callable
) -> DataFrame:
    passthrough_cols = [f"`{name}`" for name in df.drop(input_col, output_col).columns]
    # Add a placeholder field because Arrow cannot transfer an empty struct.
    row = F.struct(*passthrough_cols, F.lit(0).alias(output_col)).alias("row")
    nested_df = df.select(row, F.col(input_col).alias("value"))
    schema = StructType([nested_df.schema["row"]]).add("value", "binary")
    updated_row = F.col("row").withField(output_col, F.col("value")).alias("row")
    return nested_df.mapInArrow(map_fn, schema).select(updated_row).select("row.*")
