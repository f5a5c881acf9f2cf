"""Compute BagMinHash signatures and exact overlaps for bags (multisets) of word shingles."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from desklens.llm.kernels.arrays import (
    as_bytes,
    lengths_to_offsets,
    positions_in_runs,
    slices_by_size,
)

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_FACTOR, _SECOND_FACTOR = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_SLICE_BYTES = 1 << 20
_POINTS_PER_STEP = 1 << 15
# Fixed per-text overhead in bytes, so slices and tiles of very short texts also stay bounded.
TEXT_OVERHEAD = 1024


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their shingles is at least ``threshold``.

    A signature of ``components`` values is split into the longest LSH bands whose false negative
    rate at exactly the threshold is at most ``max_miss``. The defaults give 32 bands of 5 rows,
    with a false negative rate of 3e-6 at similarity 0.8 and 7e-9 at 0.85.

    ``tile_bytes`` limits how much text one task compares and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    components: int = 160
    max_miss: float = 1e-5
    tile_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if not self._finds_enough(1):
            raise ValueError(
                f"{self.components} components are too few for so low a threshold"
            )

    @property
    def band_rows(self) -> int:
        return max(filter(self._finds_enough, range(1, self.components + 1)))

    @property
    def bands(self) -> int:
        return self.components // self.band_rows

    def _finds_enough(self, band_rows: int) -> bool:
        return (1 - self.threshold**band_rows) ** (
            self.components // band_rows
        ) <= self.max_miss


def build_shingle_bags(texts: pa.LargeBinaryArray, width: int) -> list[np.ndarray]:
    """Return each text's sorted shingle hashes, including duplicates.

    A text with fewer than ``width`` words produces a single shingle.
    """
    tokens = pc.ascii_split_whitespace(texts.view(pa.large_string()))
    words = tokens.values.view(pa.large_binary()).dictionary_encode()
    vocab_hashes = [
        xxh3_64_intdigest(word) if word else 0
        for word in words.dictionary.to_numpy(False)
    ]
    hashes = np.array(vocab_hashes, np.uint64)[words.indices.to_numpy()]
    offsets = lengths_to_offsets(hashes != 0)[tokens.offsets.to_numpy()]

    padded = np.insert(hashes[hashes != 0], np.repeat(offsets[1:], width), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        shingles *= _STEP
        shingles += padded[position : position + len(shingles)]
    shingles = _mix_hash(shingles)
    starts = offsets[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(np.diff(offsets) - width + 1, 1)
    return [np.sort(shingles[start:end]) for start, end in zip(starts, ends)]


def bag_min_hash(bags: list[np.ndarray], size: int) -> np.ndarray:
    """Compute a BagMinHash signature of ``size`` components for each bag.

    Two signatures match in a component with probability equal to the weighted Jaccard similarity.

    Based on Ertl, "BagMinHash" (2018). Shingle weights are divided into the ranges (0, 1], (1, 2],
    (2, 4] and so on. Each range has its own Poisson process, seeded by the shingle, with the
    range's width as its rate. Each point is assigned a random weight in the range and a random
    component, and is accepted if the shingle's count in the bag is at least that weight. A
    component stores the earliest accepted arrival time. A process stops once its time passes all
    components of its bag, so a bag needs about ``shingles + size * log(size)`` points.
    """
    seeds, bag_ids, rates, coverage = _init_poisson_processes(bags)
    signatures = np.full((len(bags), size), np.inf)
    last_times, offset = np.zeros(len(seeds)), 0
    while len(seeds):
        num_points = min(max(1, _POINTS_PER_STEP // len(seeds)), size)
        bits = _mix_hash(
            seeds
            + _STEP * np.arange(offset, offset + num_points, dtype=np.uint64)[:, None]
        )
        bits32 = bits.view(np.uint32)
        times = np.log((bits32[:, ::2] + 0.5) * 2.0**-32) / -rates
        times[0] += last_times
        for point in range(1, num_points):
            times[point] += times[point - 1]
        position = bits32[:, 1::2] * (size * 2.0**-32)
        component = position.astype(np.int64)
        accepted = np.where(position - component < coverage, times, np.inf)
        np.minimum.at(
            signatures.ravel(), (bag_ids * size + component).ravel(), accepted.ravel()
        )

        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_ids])
        seeds, bag_ids, rates, coverage = (
            arr[active] for arr in (seeds, bag_ids, rates, coverage)
        )
        last_times = times[-1][active]
        offset = offset + num_points
    # Cast to float32 to drop the low-order bits, where logarithms can differ between processors.
    return signatures.astype(np.float32)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    components = signatures.view(np.uint32).reshape(len(signatures), bands, -1)
    keys = _STEP * np.arange(bands, dtype=np.uint64)
    for row in range(components.shape[2]):
        keys = _mix_hash(keys + components[:, :, row])
    return keys.view(np.int64)


def sign_batches(
    settings: NearDuplicateSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with ``buckets``, the LSH band keys of its signature."""
    for batch in batches:
        size = settings.bands * settings.band_rows
        signatures = [
            bag_min_hash(bags, size)
            for bags in _iter_bag_batches(batch["text"], settings)
        ]
        keys = band_keys(np.concatenate(signatures), settings.bands).ravel()
        buckets = pa.ListArray.from_arrays(
            np.arange(0, len(keys) + 1, settings.bands), keys
        )
        yield batch.drop_columns("text").append_column("buckets", buckets)


def shingle_batches(
    settings: NearDuplicateSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``shingles`` of each ``node``, giving repeated occurrences distinct hashes."""
    for batch in batches:
        start = 0
        for bags in _iter_bag_batches(batch["text"], settings):
            offsets = lengths_to_offsets([len(bag) for bag in bags])
            shingles = pa.ListArray.from_arrays(
                offsets, _bags_to_sets(bags).view(np.int64)
            )
            yield pa.record_batch(
                {"node": batch["node"][start:][: len(bags)], "shingles": shingles}
            )
            start += len(bags)


def cluster_tile(settings: NearDuplicateSettings, tile: pa.Table) -> pa.Table:
    """Merge the clusters of texts that share a bucket and meet the exact similarity threshold.

    Returns each ``label`` that was merged into another, with the ``root`` of its cluster. If the
    cluster contains the ``anchor`` row, that row's label is the root. Texts already in the same
    cluster are not compared, so a tile of near duplicates takes one comparison per text.
    """
    tile = tile.sort_by([("anchor", "descending"), ("label", "ascending")])
    labels = tile["label"].to_numpy()
    _, first_rows, inverse = np.unique(labels, return_index=True, return_inverse=True)
    roots = first_rows[inverse]
    buckets = pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(tile), -1)
    bags = [bag for batch in _iter_bag_batches(tile["text"], settings) for bag in batch]
    sizes = np.array([len(bag) for bag in bags])

    # Only shingles found in multiple texts can overlap, so their count is an upper bound.
    _, shingle_ids, doc_freqs = np.unique(
        _bags_to_sets(bags), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    offsets = lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)]
    shared = np.split(shingle_ids[is_shared], offsets[1:-1])
    counts = np.diff(offsets)

    def meets_threshold(
        overlap: np.ndarray, row: int, others: np.ndarray
    ) -> np.ndarray:
        return overlap / (sizes[row] + sizes[others] - overlap) >= settings.threshold

    candidates = np.flatnonzero(counts / sizes >= settings.threshold)
    shingle_mask = np.zeros(len(doc_freqs), np.int32)
    for start, row in enumerate(candidates, 1):
        others = candidates[start:][roots[candidates[start:]] != roots[row]]
        others = others[
            meets_threshold(np.minimum(counts[row], counts[others]), row, others)
        ]
        others = others[(buckets[others] == buckets[row]).any(axis=1)]
        if len(others):
            shingle_mask[shared[row]] = 1
            other_shingles = np.concatenate([shared[other] for other in others])
            overlap = np.add.reduceat(
                shingle_mask[other_shingles], lengths_to_offsets(counts[others])[:-1]
            )
            shingle_mask[shared[row]] = 0
            matched_roots = roots[
                np.append(others[meets_threshold(overlap, row, others)], row)
            ]
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    merged_rows = first_rows[roots[first_rows] != first_rows]
    return pa.table({"label": labels[merged_rows], "root": labels[roots[merged_rows]]})


def _iter_bag_batches(
    texts: pa.Array, settings: NearDuplicateSettings
) -> Iterator[list[np.ndarray]]:
    for text_slice in slices_by_size(as_bytes(texts), _SLICE_BYTES, TEXT_OVERHEAD):
        yield build_shingle_bags(text_slice, settings.shingle_words)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> 30)
    values *= _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


def _count_shingles(
    bags: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat arrays of each bag's distinct shingles, their counts and their bag indices."""
    shingles = np.concatenate(bags)
    sizes = [len(bag) for bag in bags]
    is_boundary = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_boundary[lengths_to_offsets(sizes)] = True
    offsets = np.flatnonzero(is_boundary)
    return (
        shingles[offsets[:-1]],
        np.diff(offsets),
        np.repeat(np.arange(len(bags)), sizes)[offsets[:-1]],
    )


def _bags_to_sets(bags: list[np.ndarray]) -> np.ndarray:
    """Concatenate the bags and number repeated shingles, so overlap becomes set intersection."""
    shingles, weights, _ = _count_shingles(bags)
    return np.repeat(shingles, weights) + positions_in_runs(weights).astype(np.uint64)


def _init_poisson_processes(bags: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Return the seed, bag index, rate and coverage ratio of each shingle's weight ranges."""
    shingles, weights, bag_ids = _count_shingles(bags)
    num_levels = 1 + np.frexp(weights - 1)[1]
    levels = positions_in_runs(num_levels)
    indices = np.repeat(np.arange(len(shingles)), num_levels)
    lower_bounds = (1 << levels) >> 1
    rates = np.maximum(lower_bounds, 1.0)
    seeds = _mix_hash(shingles[indices] + levels.astype(np.uint64))
    return seeds, bag_ids[indices], rates, (weights[indices] - lower_bounds) / rates
