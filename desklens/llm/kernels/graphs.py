"""Build and search one shard's nearest-neighbour graph using batched beam search.

Points are unit vectors, so cosine distance is one minus the dot product. The point matrix ends
with an all-zero sentinel row, whose index pads the unused slots in every node list.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from desklens.llm.kernels.arrays import lengths_to_offsets, positions_in_runs

_BATCH_SIZE = 256
_NUM_ENTRY_POINTS = 16
# Number of reverse edges a node may accumulate beyond its degree before it is pruned again.
_SLACK = 8
# A beam entry packs a distance, a node index and an expanded flag into one sortable integer.
_NODE_BITS = (1 << 31) - 1
_EMPTY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphSettings:
    """Parameters for graph construction and search.

    Pruning keeps up to ``degree`` edges per node, dropping candidates that are ``alpha`` times
    closer to a selected neighbour than to the node. Each task holds one shard of about
    ``shard_rows`` vectors and a block of about ``block_queries`` queries.
    """

    degree: int = 32
    alpha: float = 1.2
    build_beam: int = 48
    search_beam: int = 96
    shard_rows: int = 8192
    block_queries: int = 16384


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``width`` nearest nodes found and all expanded nodes for each query."""
    sentinel = len(points) - 1
    num_queries = len(queries)
    visited = np.zeros((num_queries, sentinel + 1), bool)
    visited[:, sentinel] = visited[:, entry_points] = True
    seeds = _pack_candidates(1 - queries @ points[entry_points].T, entry_points)
    beams = np.sort(np.pad(seeds, ((0, 0), (0, width)), constant_values=_EMPTY))[
        :, :width
    ].copy()
    expanded = []
    while len(active := np.flatnonzero((unexpanded := beams & 1 == 0).any(axis=1))):
        slot = unexpanded[active].argmax(axis=1)
        beams[active, slot] |= 1
        expanded.append(np.full(num_queries, sentinel))
        expanded[-1][active] = _unpack_nodes(beams[active, slot], sentinel)

        neighbours = edges[expanded[-1][active]]
        candidates = _pack_candidates(
            _cosine_distances(points[neighbours], queries[active]), neighbours
        )
        candidates[visited[active[:, None], neighbours]] = _EMPTY
        visited[active[:, None], neighbours] = True
        beams[active] = np.sort(np.hstack([beams[active], candidates]))[:, :width]
    return _unpack_nodes(beams, sentinel), np.column_stack(expanded)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's edges from its distinct candidates, nearest first.

    Candidates closer to the node than to any selected neighbour take priority, because they cover
    new directions. Remaining slots go to those that pass the same test relaxed by ``alpha``.
    """
    sentinel = len(points) - 1
    rows = np.arange(len(nodes))
    order = np.argsort(
        _cosine_distances(points[candidates], points[nodes]), kind="stable"
    )
    candidates = np.take_along_axis(candidates, order, axis=1)
    vectors = points[candidates]
    node_dist = _cosine_distances(vectors, points[nodes])
    pairwise_dist = 1 - vectors @ vectors.transpose(0, 2, 1)

    priority = np.where(candidates == sentinel, 0, 2).astype(np.int8)
    selected = np.full((len(nodes), settings.degree + _SLACK), sentinel)
    for slot in range(settings.degree):
        best = priority.argmax(axis=1)
        selected[:, slot] = np.where(
            priority[rows, best], candidates[rows, best], sentinel
        )
        neighbour_dist = pairwise_dist[rows, best]
        tests_passed = (neighbour_dist > node_dist).view(np.int8) + (
            settings.alpha * neighbour_dist > node_dist
        )
        priority = np.minimum(priority, tests_passed)
        priority[rows, best] = 0
    return selected


def build_graph(
    points: np.ndarray, settings: GraphSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's edges and entry-point flag. Every node is reachable from an entry point.

    Points are inserted in random order, in batches that grow with the graph.
    """
    sentinel = len(points) - 1
    order = np.random.default_rng(0).permutation(sentinel)
    edges = np.full((sentinel + 1, settings.degree + _SLACK), sentinel)
    start = 1
    while start < sentinel:
        nodes = order[start : start + min(1 + start // 8, _BATCH_SIZE)]
        entry_points = order[:start][:_NUM_ENTRY_POINTS]
        _, candidates = beam_search(
            points, edges, entry_points, points[nodes], settings.build_beam
        )
        edges[nodes] = robust_prune(points, nodes, candidates, settings)
        _add_reverse_edges(points, edges, nodes, settings)
        start += len(nodes)

    is_entry = np.ones(sentinel + 1, bool)
    frontier = order[:_NUM_ENTRY_POINTS]
    while len(frontier):
        is_entry[frontier] = False
        frontier = np.unique(edges[frontier][is_entry[edges[frontier]]])
    is_entry[order[:_NUM_ENTRY_POINTS]] = True
    return edges[:sentinel], is_entry[:sentinel]


def index_shard(settings: GraphSettings, rows: pa.Table) -> pa.Table:
    """Build a shard's index, one row per node. Duplicate vectors share a node with sorted ids."""
    ids = rows["id"].to_numpy()
    vectors, node_idx = np.unique(
        as_matrix(rows["vector"]), axis=0, return_inverse=True
    )
    node_idx, ids = np.unique(np.column_stack([node_idx, ids]), axis=0).T
    edges, is_entry = build_graph(normalise_and_pad(vectors), settings)
    num_nodes = len(vectors)
    edge_mask = edges != len(vectors)
    return pa.table(
        {
            "shard": rows["shard"][:num_nodes],
            "dimension": rows["dimension"][:num_nodes],
            "cell": rows["cell"][:num_nodes],
            "node": np.arange(num_nodes),
            "is_entry": is_entry,
            "ids": as_list_array(ids, np.bincount(node_idx)),
            "vector": as_list_array(
                vectors.ravel(), np.full(num_nodes, vectors.shape[1])
            ),
            "edges": as_list_array(
                edges[edge_mask].astype(np.int32), edge_mask.sum(axis=1)
            ),
        }
    )


def search_shard(
    settings: GraphSettings,
    k: int,
    exhaustive: bool,
    index: pa.Table,
    queries: pa.Table,
) -> pa.Table:
    """Return each query's ``k`` nearest ids, with double-precision scores and its ``place``.

    An ``exhaustive`` search ignores the graph and compares each query with every node.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(index) and len(queries):
        shard = _Shard(index.sort_by("node"))
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries.slice(start, _BATCH_SIZE)
            query_idx, *top_k = shard.nearest(
                batch, k, max(settings.search_beam, k), exhaustive
            )
            results.append((start + query_idx, *top_k))
    query_idx, ids, scores = map(np.concatenate, zip(*results))
    query_rows = queries.select(["id", "place"]).take(query_idx)
    return pa.table(
        [*query_rows.columns, ids, scores], ["query_id", "place", "id", "score"]
    )


class _Shard:
    def __init__(self, index: pa.Table):
        self.vectors = _rescale_vectors(as_matrix(index["vector"]))
        self.points = normalise_and_pad(self.vectors)
        self.entries = np.flatnonzero(index["is_entry"].to_numpy())
        self.ids = pc.list_flatten(index["ids"]).to_numpy()
        self.id_offsets = lengths_to_offsets(
            pc.list_value_length(index["ids"]).to_numpy()
        )
        degrees = pc.list_value_length(index["edges"]).to_numpy()
        edge_mask = np.arange(max(degrees.max(), 1)) < degrees[:, None]
        self.edges = np.full(edge_mask.shape, len(index))
        self.edges[edge_mask] = pc.list_flatten(index["edges"]).to_numpy()

    def nearest(
        self, queries: pa.Table, k: int, width: int, exhaustive: bool
    ) -> tuple[np.ndarray, ...]:
        query_vectors = _rescale_vectors(as_matrix(queries["vector"]))
        beams = (
            self._scan(query_vectors, width)
            if exhaustive
            else self._walk(query_vectors, width)
        )
        query_idx, slot = np.nonzero(beams != len(self.vectors))
        nodes = beams[query_idx, slot]
        left = query_vectors[query_idx]
        right = self.vectors[nodes]
        norms = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        scores = (left * right).sum(axis=1) / norms

        # Ties are broken by ascending id, so only a node's first k ids can reach the top k.
        id_counts = np.minimum(np.diff(self.id_offsets)[nodes], k)
        ids = self.ids[
            np.repeat(self.id_offsets[nodes], id_counts) + positions_in_runs(id_counts)
        ]
        query_idx = np.repeat(query_idx, id_counts)
        scores = np.repeat(scores, id_counts)
        order = np.lexsort((ids, -scores, query_idx))
        _, unique_idx = np.unique(
            np.column_stack([query_idx, ids])[order], axis=0, return_index=True
        )
        order = order[np.sort(unique_idx)]
        top_k = order[positions_in_runs(np.bincount(query_idx[order])) < k]
        return query_idx[top_k], ids[top_k], scores[top_k]

    def _walk(self, queries: np.ndarray, width: int) -> np.ndarray:
        return beam_search(
            self.points,
            self.edges,
            self.entries,
            normalise_and_pad(queries)[:-1],
            width,
        )[0]

    def _scan(self, queries: np.ndarray, width: int) -> np.ndarray:
        similarities = queries @ self.vectors.T / np.linalg.norm(self.vectors, axis=1)
        return np.argpartition(-similarities, min(width, len(self.vectors)) - 1)[
            :, :width
        ]


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, settings: GraphSettings
) -> None:
    """Add reverse edges to the new nodes, pruning any neighbour whose adjacency list overflows."""
    sentinel = len(points) - 1
    capacity = edges.shape[1]
    row, slot = np.nonzero(edges[nodes] != sentinel)
    order = np.argsort(edges[nodes[row], slot], kind="stable")
    targets, counts = np.unique(edges[nodes[row], slot], return_counts=True)
    incoming = np.full((len(targets), counts.max()), sentinel)
    incoming[np.arange(counts.max()) < counts[:, None]] = nodes[row[order]]

    merged = np.sort(np.hstack([edges[targets], incoming]))
    edges[targets] = merged[:, :capacity]
    overflow_rows = np.flatnonzero(merged[:, capacity] != sentinel)
    for start in range(0, len(overflow_rows), _BATCH_SIZE):
        rows = overflow_rows[start : start + _BATCH_SIZE]
        edges[targets[rows]] = robust_prune(
            points, targets[rows], merged[rows], settings
        )


def _cosine_distances(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return 1 - (vectors @ queries[:, :, None])[:, :, 0]


def _pack_candidates(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return np.maximum(distances, 0).view(np.int32).astype(np.int64) << 32 | nodes << 1


def _unpack_nodes(packed: np.ndarray, sentinel: int) -> np.ndarray:
    return np.minimum(packed >> 1 & _NODE_BITS, sentinel)


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by powers of two to avoid overflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalise_and_pad(vectors: np.ndarray) -> np.ndarray:
    """Return the L2-normalised vectors as float32, with an all-zero sentinel row appended."""
    scaled = _rescale_vectors(vectors)
    normalised = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    return np.pad(normalised, ((0, 1), (0, 0))).astype(np.float32)


def as_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), np.ascontiguousarray(values)
    )
