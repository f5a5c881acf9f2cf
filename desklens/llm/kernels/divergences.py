"""Compute partial divergences between two tiles of a language's sources for one term block."""

import numpy as np
import pyarrow as pa


def term_divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def compare_tiles(key: tuple, sources: pa.Table, shares: pa.Table) -> pa.Table:
    """Return a partial divergence ``value`` per first-tile ``group`` and second-tile ``other``.

    Terms missing from a source default to its ``unseen`` share. Block 0 adds each pair's baseline:
    the divergence if every term were missing from both. Each block then corrects the baseline for
    terms present in either source, so cost scales with the non-zero counts, not vocabulary size.
    """
    *_, block, left_tile, right_tile = (part.as_py() for part in key)
    sources = sources.sort_by("group")
    groups, unseen, tiles = (
        sources[name].to_numpy() for name in ("group", "unseen", "tile")
    )
    terms, term_idx = np.unique(shares["ordinal"].to_numpy(), return_inverse=True)
    matrix = np.tile(unseen, (len(terms), 1))
    matrix[term_idx, np.searchsorted(groups, shares["group"].to_numpy())] = shares[
        "share"
    ].to_numpy()

    left = np.flatnonzero(tiles == left_tile)
    right = np.flatnonzero(tiles == right_tile)
    p = matrix[:, left]
    q = matrix[:, right]
    unseen_p = unseen[left]
    unseen_q = unseen[right]
    baseline = term_divergence(unseen_p[:, None], unseen_q)
    values = baseline * (sources["terms"][0].as_py() if block == 0 else 0)
    for i in range(len(left)):
        seen = p[:, i] != unseen_p[i]
        values[i] += (term_divergence(p[seen, i, None], q[seen]) - baseline[i]).sum(
            axis=0
        )
    for j in range(len(right)):
        seen = q[:, j] != unseen_q[j]
        correction = term_divergence(unseen_p, q[seen, j, None]) - baseline[:, j]
        values[:, j] += correction.sum(axis=0, where=p[seen] == unseen_p)

    i, j = np.nonzero(left[:, None] != right)
    return pa.table(
        {"group": groups[left[i]], "other": groups[right[j]], "value": values[i, j]}
    )
