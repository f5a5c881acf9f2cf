"""Minimal acyclic finite-state transducer (FST) mapping sorted vocabulary words to ordinals.

Words share the states of their common prefixes and suffixes (Daciuk et al., "Incremental
Construction of Minimal Acyclic Finite-State Automata", 2000). An arc's output is the number of
words that end at its source state or leave it on a smaller byte, so the outputs along a word's
path sum to its ordinal.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from desklens.llm.kernels.arrays import flatten_bytes

# Final states are marked by an arc with the reserved label ``_END``, whose target is unused.
# Byte ``b`` has the label ``b + 1``.
_END, _LABELS = 0, 257
_ARC_DTYPE = np.dtype(
    [("source", "<u4"), ("label", "<u2"), ("target", "<u4"), ("output", "<u4")]
)


@dataclass(frozen=True)
class Transducer:
    """An FST stored as arcs sorted by source and label. The last arc leaves the start state."""

    arcs: np.ndarray

    @classmethod
    def of_sorted(cls, words: Iterable[bytes]) -> "Transducer":
        """Build a transducer from one or more distinct words in ascending order.

        Only the states on the most recent word's path are mutable. A state that is not on the next
        word's path can gain no more arcs, so it is frozen, reusing an equivalent state if any.
        """
        registry, word_counts, arcs = {}, [], []

        def freeze_state(transitions: list[tuple[int, int]]) -> int:
            state = registry.setdefault(tuple(transitions), len(word_counts))
            if state == len(word_counts):
                word_count = 0
                for label, target in transitions:
                    arcs.append((state, label, target, word_count))
                    word_count += 1 if label == _END else word_counts[target]
                word_counts.append(word_count)
            return state

        def freeze_suffix(depth: int) -> None:
            for byte in prev_word[depth:][::-1]:
                state = freeze_state(path.pop())
                path[-1].append((byte + 1, state))

        path, prev_word = [[]], b""
        for word in words:
            mismatches = (
                i for i, (old, new) in enumerate(zip(prev_word, word)) if old != new
            )
            prefix_len = next(mismatches, len(prev_word))
            freeze_suffix(prefix_len)
            path += [[] for _ in word[prefix_len:]]
            path[-1].append((_END, 0))
            prev_word = word
        freeze_suffix(0)
        freeze_state(path.pop())
        return cls(np.array(arcs, _ARC_DTYPE))

    @classmethod
    def from_bytes(cls, data: bytes | pa.Buffer) -> "Transducer":
        return cls(np.frombuffer(data, _ARC_DTYPE))

    def ordinals(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """Return each word's ordinal, or -1 if out of vocabulary. Vectorized across words."""
        data, offsets = flatten_bytes(words)
        keys, targets, outputs = self._columns
        result = np.full(len(words), -1)
        word_idx = np.arange(len(words))
        pos = offsets[:-1]
        total = np.zeros(len(words), np.int64)
        state = np.full(len(words), self.arcs["source"][-1])
        labels = np.append(data.astype(np.int16) + 1, _END)
        while len(word_idx):
            has_ended = pos == offsets[word_idx + 1]
            lookup_keys = state.astype(np.int64) * _LABELS + np.where(
                has_ended, _END, labels[pos]
            )
            # Search in ascending key order to keep the arcs in the CPU cache.
            arc = np.empty(len(word_idx), np.int64)
            sort_order = np.argsort(lookup_keys)
            arc[sort_order] = np.searchsorted(keys[:-1], lookup_keys[sort_order])
            has_arc = keys[arc] == lookup_keys
            total = total + outputs[arc]
            result[word_idx[has_arc & has_ended]] = total[has_arc & has_ended]
            active = has_arc & ~has_ended
            word_idx = word_idx[active]
            pos = pos[active] + 1
            state = targets[arc[active]]
            total = total[active]
        return result

    @cached_property
    def _columns(self) -> tuple[np.ndarray, ...]:
        keys = self.arcs["source"].astype(np.int64) * _LABELS + self.arcs["label"]
        return keys, self.arcs["target"], self.arcs["output"]
