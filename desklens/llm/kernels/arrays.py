"""Convert between Arrow string or list columns and flat NumPy arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Cast texts to a single array of UTF-8 bytes, replacing nulls with empty values."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def flatten_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and the value offsets into it."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array_from_offsets(
    data: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array from the slices of ``data`` between consecutive element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. n - 1`` for each length ``n``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def slices_by_size(
    values: pa.LargeBinaryArray, target_bytes: int, overhead: int = 0
) -> Iterator[pa.LargeBinaryArray]:
    """Return consecutive slices of about ``target_bytes``, adding ``overhead`` bytes per value."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy() + overhead)[:-1]
    _, starts, counts = np.unique(
        offsets // target_bytes, return_index=True, return_counts=True
    )
    return map(values.slice, starts, counts)


def split_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    mask: np.ndarray,
    boundaries: np.ndarray | bool = False,
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return the contiguous byte runs selected by ``mask``, and each text's offset into them.

    Runs are also split at the end of each text and between adjacent bytes marked in ``boundaries``.
    """
    is_start = mask.copy()
    text_starts = offsets[offsets < len(data)]
    is_start[1:] &= ~mask[:-1] | boundaries
    is_start[text_starts] = mask[text_starts]
    selected = data[mask]
    runs = binary_array_from_offsets(
        selected, np.append(np.flatnonzero(is_start[mask]), len(selected))
    )
    return runs, np.searchsorted(np.flatnonzero(is_start), offsets)
