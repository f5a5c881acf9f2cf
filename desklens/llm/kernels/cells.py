"""Cluster vectors into cells: fit the centroids and rank cells by cosine similarity."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from desklens.llm.kernels.graphs import as_list_array, as_matrix, normalise_and_pad

_ITERATIONS = 8
_BATCH_SIZE = 1024
# Weight of the previous centroid in each update, so an empty cell's centroid stays unchanged.
_INERTIA = 1e-3


def fit_centroids(points_per_cell: float, sample: pa.Table) -> pa.Table:
    """Fit spherical k-means with one ``centre`` per ``points_per_cell`` distinct unit vectors."""
    points = np.unique(_unit_vectors(sample), axis=0)
    num_cells = math.ceil(len(points) / points_per_cell)
    centroids = np.random.default_rng(0).choice(points, num_cells, replace=False)
    for _ in range(_ITERATIONS):
        sums = _INERTIA * centroids
        np.add.at(sums, _nearest(centroids, points, 1)[:, 0], points)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return pa.table(
        {
            "dimension": sample["dimension"][:num_cells],
            "cell": np.arange(num_cells, dtype=np.int32),
            "centre": _matrix_to_list_array(centroids),
        }
    )


def rank_cells(
    centroids: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each vector's ``k`` nearest ``cells``, or cell 0 if its dimension has no centroids."""
    for batch in batches:
        for dimension in pc.unique(batch["dimension"]):
            rows = batch.filter(pc.equal(batch["dimension"], dimension))
            dim_centroids = centroids.filter(
                pc.equal(centroids["dimension"], dimension)
            )
            cells = np.zeros((len(rows), 1), np.int32)
            if len(dim_centroids):
                ranked = _nearest(
                    as_matrix(dim_centroids["centre"]), _unit_vectors(rows), k
                )
                cells = dim_centroids["cell"].to_numpy()[ranked]
            yield rows.append_column("cells", _matrix_to_list_array(cells))


def _nearest(centroids: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    def rank_batch(start: int) -> np.ndarray:
        similarities = points[start : start + _BATCH_SIZE] @ centroids.T
        if k == 1:
            return similarities.argmax(axis=1, keepdims=True)
        return np.argsort(-similarities, kind="stable")[:, :k].copy()

    return np.vstack(
        [rank_batch(start) for start in range(0, len(points), _BATCH_SIZE)]
    )


def _unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return normalise_and_pad(as_matrix(rows["vector"]))[:-1]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return as_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
