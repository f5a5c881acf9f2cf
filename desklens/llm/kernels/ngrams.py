"""Extract hashed word n-grams from a batch of texts in one pass over their concatenation."""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from desklens.llm.kernels.arrays import as_bytes, lengths_to_offsets, slices_by_size

# After lowercasing, a word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile(rb"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)")
_SENTINEL = b"\x00"
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class NgramSettings:
    """Feature hashing settings: space-joined n-grams up to ``longest`` words, hashed by CRC-32."""

    longest: int = 1
    buckets: int = 10_000


def extract_features(
    texts: pa.LargeBinaryArray, settings: NgramSettings
) -> tuple[np.ndarray, ...]:
    """Return the word count of each text, and the text index and hash bucket of each n-gram.

    The sentinel prevents a word from spanning two texts. N-grams are still generated across it,
    then filtered out if their first and last words belong to different texts.
    """
    parts = _WORD_PATTERN.split(
        _SENTINEL.join(texts.to_numpy(zero_copy_only=False)).lower()
    )
    words = parts[1::2]
    word_starts = lengths_to_offsets(np.fromiter(map(len, parts), np.int64))[1:-1:2]
    text_starts = lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + len(_SENTINEL)
    )
    word_to_text = np.searchsorted(text_starts, word_starts, "right") - 1

    text_idx, buckets = [], []
    for n in range(1, settings.longest + 1):
        ngrams = (
            words if n == 1 else map(b" ".join, zip(*(words[i:] for i in range(n))))
        )
        hashes = np.fromiter(map(zlib.crc32, ngrams), np.int64)
        first_text = word_to_text[: len(hashes)]
        last_text = word_to_text[n - 1 :]
        text_idx.append(first_text[first_text == last_text])
        buckets.append(hashes[first_text == last_text] % settings.buckets)
    word_counts = np.bincount(word_to_text, minlength=len(texts))
    return word_counts, np.concatenate(text_idx), np.concatenate(buckets)


def count_buckets(
    settings: NgramSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a task's n-gram ``features`` per ``bucket``, omitting empty buckets."""
    counts = np.zeros(settings.buckets, np.int64)
    for batch in batches:
        for texts in slices_by_size(as_bytes(batch["text"]), _SLICE_BYTES):
            counts += np.bincount(
                extract_features(texts, settings)[2], minlength=settings.buckets
            )
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
    )


def weigh_batches(
    settings: NgramSettings, gains: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its word count, feature count and ``weight`` (floored mean gain)."""
    for batch in batches:
        row_offset = 0
        for texts in slices_by_size(as_bytes(batch["text"]), _SLICE_BYTES):
            n_words, text_idx, buckets = extract_features(texts, settings)
            n_features = np.bincount(text_idx, minlength=len(texts))
            total_gains = np.bincount(text_idx, gains[buckets], len(texts)).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "row": batch["row"].slice(row_offset, len(texts)),
                    "n_words": n_words,
                    "n_features": n_features,
                    "weight": total_gains // np.maximum(n_features, 1),
                }
            )
            row_offset += len(texts)
