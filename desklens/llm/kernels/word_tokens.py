"""Tokenize texts with the ``tokenizers`` library and split the token ids into chunks."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from desklens.llm.kernels.arrays import (
    as_bytes,
    binary_array_from_offsets,
    flatten_bytes,
    lengths_to_offsets,
    positions_in_runs,
    slices_by_size,
    split_runs,
)
from desklens.llm.kernels.merges import MergeRules, merge_pieces, pair_key
from desklens.llm.kernels.tokens import TOKEN_ID

_SLICE_BYTES = 1 << 20
_REMEMBERED_BYTES = 96 << 20
# Python's memory overhead per cached word, excluding its bytes and token ids.
_ENTRY_BYTES = 120
_BYTES_PER_CALL = 1 << 13
_IS_VISIBLE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Matches UTF-8 words made up only of Latin-1 letters, which normalization just lowercases.
_PLAIN_WORD = r"^(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"
_PROBE = (
    " It's  two\twords,\r\nI'LL say:\x0bA1 b2-c_d\x0c(naïve)... Éa Straße camelCase "
)


@dataclass(frozen=True)
class ChunkSettings:
    """Chunking settings. Documents end with ``end_id``; chunks have at most ``window`` tokens."""

    window: int = 4096
    end_id: int = 1
    group_pieces: int = 100_000


class WordEncoder:
    """Produces the same ids as ``tokenizers``, treating special tokens as ordinary text.

    A vocabulary that marks word ends and drops whitespace encodes each word independently of its
    context. Given its merge ``rules``, a task caches each word's ids, applies vectorized merges to
    plain words and calls the library only for the rest, which is over ten times faster. Without
    rules, or if this fast path gives different ids on a probe text, the library encodes full texts.
    """

    def __init__(self, saved: str, rules: MergeRules | None):
        self._tokenizer = Tokenizer.from_str(saved)
        self._rules = rules
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known, self._known_bytes = {}, 0
        probe = as_bytes(pa.array([_PROBE]))
        self._by_word = bool(rules) and np.array_equal(
            self._words(probe)[0], self._whole(probe)[0]
        )

    def encode(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        return self._words(texts) if self._by_word else self._whole(texts)

    def _whole(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        id_lists = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        ids = np.concatenate([np.array(text_ids, TOKEN_ID) for text_ids in id_lists])
        return ids, lengths_to_offsets(list(map(len, id_lists)))

    def _words(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_letter = _IS_LETTER[data]
        is_word_end = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        words, first_word_idx = split_runs(
            data, offsets, _IS_VISIBLE[data], is_word_end
        )
        words = words.dictionary_encode()
        packed = self._packed_ids(words.dictionary.to_numpy(zero_copy_only=False))
        id_bytes, byte_offsets = flatten_bytes(
            pa.array(packed, pa.large_binary()).take(words.indices)
        )
        return (
            np.frombuffer(id_bytes, TOKEN_ID),
            byte_offsets[first_word_idx] // TOKEN_ID.itemsize,
        )

    def _packed_ids(self, words: np.ndarray) -> list[bytes]:
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        uncached = pa.array(
            [word for word in words if word not in self._known], pa.large_binary()
        )
        is_plain = pc.match_substring_regex(uncached, _PLAIN_WORD)
        self._learn(uncached.filter(is_plain), self._merge)
        for fallback_words in slices_by_size(
            uncached.filter(pc.invert(is_plain)), _BYTES_PER_CALL
        ):
            self._learn(fallback_words, self._ask_library)
        return list(map(self._known.get, words))

    def _learn(self, words: pa.LargeBinaryArray, encode: Callable) -> None:
        packed = binary_array_from_offsets(*encode(words))
        self._known.update(
            zip(*(arr.to_numpy(zero_copy_only=False) for arr in (words, packed)))
        )
        self._known_bytes += packed.nbytes + words.nbytes + _ENTRY_BYTES * len(words)

    def _merge(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(
            as_bytes(pc.utf8_lower(words.cast(pa.large_string())))
        )
        symbols = data.astype(np.int16)
        symbols[offsets[1:] - 1] += 256
        ids, token_offsets = merge_pieces(symbols, offsets, self._rules)
        return ids.astype(TOKEN_ID), token_offsets

    def _ask_library(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        decoded = [word.decode(errors="replace") for word in words.to_pylist()]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        token_offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return np.array(encoding.ids, TOKEN_ID), token_offsets


def parse_end_of_word_merges(saved: str) -> MergeRules | None:
    """Parse the merge rules of a byte-level BPE tokenizer with an end-of-word suffix.

    Returns None for any other tokenizer type. The rules have 512 base symbols: the 256
    word-internal bytes, followed by the 256 word-final bytes.
    """
    model = json.loads(saved)["model"]
    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix")
    # Visible Latin-1 bytes map to themselves; the rest map to code points starting at 256.
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    chars = [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]
    symbols = [char + end for end in ("", suffix or "") for char in chars]
    if (
        not suffix
        or model.get("ignore_merges")
        or not all(symbol in vocab for symbol in symbols)
    ):
        return None
    merges = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    pairs, merged_ids = np.array(
        [(pair_key(vocab[a], vocab[b]), vocab[a + b]) for a, b in merges]
    ).T.copy()
    symbol_ids = np.array([vocab[symbol] for symbol in symbols], np.int32)
    return MergeRules(symbol_ids, pairs, np.arange(len(pairs)), merged_ids)


def cut_batches(
    saved: str,
    rules: MergeRules | None,
    settings: ChunkSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize each ``id, text`` row and emit one row per chunk of the document."""
    encoder, window = None, settings.window
    for batch in batches:
        encoder = encoder or WordEncoder(saved, rules)
        row_offset = 0
        for texts in slices_by_size(as_bytes(batch["text"]), _SLICE_BYTES):
            ids, offsets = encoder.encode(texts)
            terminated_ids = np.insert(ids, offsets[1:], settings.end_id)
            doc_lengths = np.diff(offsets) + 1
            num_chunks = -(-doc_lengths // window)
            doc_idx = np.repeat(np.arange(len(texts)), num_chunks)
            chunk_idx = positions_in_runs(num_chunks)
            lengths = np.minimum(doc_lengths[doc_idx] - window * chunk_idx, window)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row_offset + doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": window * chunk_idx,
                    "length": lengths,
                    "token_ids": binary_array_from_offsets(
                        terminated_ids, lengths_to_offsets(lengths)
                    ).cast(pa.binary()),
                }
            )
            row_offset += len(texts)
