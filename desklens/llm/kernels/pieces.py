"""Pre-tokenise texts into pieces that are BPE-merged independently.

Public byte-level vocabularies define a piece as a match of ``SPLIT_PATTERN``. Match boundaries
depend only on the surrounding character classes, so they can all be found with vectorised
comparisons, which is many times faster than running the regex.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _WHITE, _LETTER, _NUMBER = range(4)


def find_piece_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all pieces in the UTF-8 texts delimited by ``offsets``."""
    classes = _classify_bytes(data)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; if it is a space, prefix the word with it.
    is_whitespace = classes == _WHITE
    before_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    is_boundary[1:-1] &= ~(before_word & (data[:-1] == ord(" ")))
    is_boundary[:-2] |= before_word & (data[:-1] < 0x80)
    multibyte_ends = np.flatnonzero(before_word & (data[:-1] >= 0x80))
    is_boundary[multibyte_ends - np.where(data[multibyte_ends - 1] >= 0xC0, 1, 2)] = (
        True
    )

    apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    remaining_bytes = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes > len(suffix)]
        for pos, letter in enumerate(suffix, 1):
            matches = matches[data[matches + pos] == letter]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_boundary)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points. Arrow treats 0x1C to 0x1F as whitespace, but the pattern does not."""
    is_other = (code_points >> 2 == 0x1C >> 2) | (code_points >> 8 == 0xDC)
    characters = pa.array(
        map(chr, np.where(is_other, 0, code_points).tolist()), pa.string()
    )
    predicates = (pc.utf8_is_space, pc.utf8_is_alpha, pc.utf8_is_numeric)
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    return np.select(masks, [_WHITE, _LETTER, _NUMBER], _OTHER).astype(np.uint8)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character containing each byte. Invalid UTF-8 is ``_OTHER``."""
    classes = np.frombuffer(
        bytearray(data).translate(_classify_code_points(np.arange(256))), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    characters = data[non_ascii].tobytes().decode(errors="surrogateescape")
    code_points = np.frombuffer(characters.encode("utf-32-le", "surrogatepass"), "<u4")
    byte_lengths = np.select(
        [code_points < 0x800, code_points >> 8 == 0xDC, code_points < 0x10000],
        [2, 1, 3],
        4,
    )
    distinct = np.unique(code_points)
    char_classes = _classify_code_points(distinct)[
        np.searchsorted(distinct, code_points)
    ]
    classes[non_ascii] = np.repeat(char_classes, byte_lengths)
    return classes
