"""Detect candidate secrets in text and extract their features for the classifier."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc

# Documented prefixes of common access token formats.
VENDOR_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "gho_",
    "ghp_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
FEATURES = (
    "kind",
    "length",
    "entropy",
    "digits",
    "capitals",
    "symbols",
    "class_changes",
    "stepwise",
    "rare_pairs",
    "dictionary_coverage",
    "is_hex",
    "has_vendor_prefix",
    "has_brackets",
)

_SECRET_NAME_PATTERN = (
    r"(?i:password|passwd|pwd|secret|token|key|credential|auth)[\w-]{0,32}+"
)
# A quoted value ends at its closing quote; an unquoted value ends at the next delimiter.
_VALUE_PATTERN = (
    r"""(?:"((?:[^"\\\n]|\\.){6,}+)"|'((?:[^'\\\n]|\\.){6,}+)'|["']?([^\s"',;]{6,}))"""
)
# Fallback for a key with no END line: match its header fields and Base64 lines.
_KEY_BODY_PATTERN = (
    r"(?:(?:\s|\\[nr])*+"
    r"(?:(?:Proc-Type|DEK-Info): .*+|[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?m:(?=\r?$))))++"
)

# Patterns by candidate kind; earlier ones win on overlap. The matched group is the candidate.
_PATTERNS = {
    "private_key": (
        r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,8}-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,40}-----|"
        + _KEY_BODY_PATTERN
        + "))"
    ),
    "url_password": r"://[^\s:/@]{0,64}:([^\s/@]{3,}+)@",
    "assignment": _SECRET_NAME_PATTERN
    + r"[\"']?[ \t]{0,8}(?::=|=>|[=:])[ \t]{0,8}"
    + _VALUE_PATTERN,
    "option": r"--[\w-]{0,32}?"
    + _SECRET_NAME_PATTERN
    + r"[ \t]{1,8}+(?!--)"
    + _VALUE_PATTERN,
    "element": r"<[\w:-]{0,32}?" + _SECRET_NAME_PATTERN + r">([^<\n]{6,}+)</",
    "opaque_token": r"([A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9_-]{10,}){0,2}={0,2})",
}
# A long token counts as opaque only if it mixes character classes or contains a vendor prefix.
_NON_WORD_PATTERN = "|".join(
    ["[0-9][A-Za-z]", "[A-Za-z][0-9]", "[a-z][A-Z]", *VENDOR_PREFIXES]
)
_PREFILTER_PATTERN = f"[=:]|--|</|PRIVATE KEY|{_NON_WORD_PATTERN}"
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CONTEXT_CHARACTERS = 80
SHORTEST_WORD, _LONGEST_WORD = 4, 16
_NUM_COMMON_BIGRAMS = 250


def find_candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield non-overlapping candidates as ``(kind, start, end)``, using character offsets."""
    occupied = bytearray(len(text))
    for kind, pattern in _PATTERNS.items():
        for match in re.finditer(pattern, text):
            start, end = match.span(match.lastindex)
            is_word = kind == "opaque_token" and not re.search(
                _NON_WORD_PATTERN, match[1]
            )
            if not is_word and occupied.find(1, start, end) < 0:
                occupied[start:end] = b"\x01" * (end - start)
                yield kind, start, end


class CandidateFeatureExtractor:
    """Maps rows of ``key``, ``text`` and ``path`` to one feature row per candidate."""

    def __init__(self, dictionary: Iterable[str]):
        self._words = frozenset(dictionary)
        bigrams = Counter(
            bigram for word in sorted(self._words) for bigram in pairwise(word)
        )
        self._common_pairs = frozenset(
            bigram for bigram, _ in bigrams.most_common(_NUM_COMMON_BIGRAMS)
        )

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matching_rows = pc.indices_nonzero(
                pc.match_substring_regex(batch["text"], _PREFILTER_PATTERN)
            )
            row_indices, candidates = [], []
            for row in matching_rows.to_pylist():
                text = (
                    batch["text"][row].as_buffer().to_pybytes().decode(errors="replace")
                )
                for candidate in self.describe(text, batch["path"][row].as_py() or ""):
                    row_indices.append(row)
                    candidates.append(candidate)
            if candidates:
                keys = batch["key"].take(row_indices)
                yield pa.RecordBatch.from_pylist(candidates).add_column(0, "key", keys)

    def describe(self, text: str, path: str) -> Iterator[dict]:
        path_words = _WORD_PATTERN.findall(path)
        for kind, start, end in find_candidates(text):
            before = _WORD_PATTERN.findall(
                text, max(0, start - _CONTEXT_CHARACTERS), start
            )[-3:]
            after = _WORD_PATTERN.findall(text, end, end + _CONTEXT_CHARACTERS)[:2]
            context = {
                "last": before[-1:] or [""],
                "near": before + after,
                "path": path_words,
            }
            words = [
                f"{prefix}:{word.lower()}"
                for prefix, group in context.items()
                for word in group
            ]
            features = self.measure(kind, text[start:end])
            yield {
                "kind": kind,
                "start": start,
                "end": end,
                "numbers": features,
                "words": words,
            }

    def measure(self, kind: str, value: str) -> list[float]:
        """Compute a candidate's numeric features, in ``FEATURES`` order."""
        length = len(value)
        bigrams = list(pairwise(value.lower()))
        char_classes = [c.isdigit() + 2 * c.isupper() + 3 * c.islower() for c in value]
        features = (
            list(_PATTERNS).index(kind),
            length,
            -sum(
                count / length * math.log2(count / length)
                for count in Counter(value).values()
            ),
            char_classes.count(1) / length,
            char_classes.count(2) / length,
            char_classes.count(0) / length,
            sum(a != b for a, b in pairwise(char_classes)) / len(bigrams),
            sum(ord(b) - ord(a) in (0, 1) for a, b in bigrams) / len(bigrams),
            sum(bigram not in self._common_pairs for bigram in bigrams) / len(bigrams),
            self._covered(value.lower()) / length,
            re.fullmatch("[0-9a-fA-F]+", value) is not None,
            value.startswith(VENDOR_PREFIXES),
            re.search(r"[<({\[]", value) is not None,
        )
        return list(map(float, features))

    def _covered(self, value: str) -> int:
        """Count the characters covered by dictionary words, using greedy longest match."""
        covered = pos = 0
        while pos < len(value):
            lengths = range(min(_LONGEST_WORD, len(value) - pos), SHORTEST_WORD - 1, -1)
            match_length = next(
                (n for n in lengths if value[pos : pos + n] in self._words), 0
            )
            covered, pos = covered + match_length, pos + max(match_length, 1)
        return covered


def mask_spans(text: str | None, spans: list | None, mask: str) -> str | None:
    """Replace each ``(start, end)`` span of the text with ``mask``. Spans must be sorted."""
    if text is None:
        return None
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return mask.join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
