"""Cluster vectors into cells by direction so that a search can skip distant cells."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desklens.llm.kernels.cells import fit_centroids, rank_cells
from desklens.sources.workspace import materialize

ALL_CELLS = 2**31 - 1

# An average cell fills this fraction of a shard, so that most cells fit in a single shard.
_FILL_FACTOR = 0.75
_MIN_SAMPLES_PER_CENTROID = 8


@dataclass(frozen=True)
class RoutingSettings:
    """Settings for fitting cell centroids and routing queries to cells.

    Centroids are fitted on a hash-based sample of at most ``sample_rows`` distinct vectors. There
    is at most about one centroid per eight sampled vectors, which bounds the broadcast size. A cell
    that exceeds the shard capacity is split across several shards.

    Each query searches its ``probes`` nearest cells; use ``ALL_CELLS`` to search them all. If
    ``probes`` is 0, it is tuned per search: ``trial_queries`` queries are run by brute force to
    find the fewest cells that contain a ``coverage`` fraction of their true neighbours. Clustered
    vectors then need few probes, while unclustered ones use more instead of losing recall.
    """

    sample_rows: int = 32_768
    probes: int = 0
    trial_queries: int = 256
    coverage: float = 0.98


def fit_cells(
    vectors: DataFrame, shard_rows: int, settings: RoutingSettings
) -> DataFrame:
    """Fit and materialize a centroid (``centre``) per ``cell`` for each sampled ``dimension``."""
    total = max(vectors.count(), settings.sample_rows)
    hash_bucket = F.pmod(F.xxhash64("vector"), F.lit(total))
    sampled_vectors = (
        vectors.where(hash_bucket < settings.sample_rows)
        .select("dimension", "vector")
        .distinct()
    )
    by_dimension = (
        sampled_vectors.orderBy(hash_bucket)
        .limit(settings.sample_rows)
        .groupBy("dimension")
    )
    samples_per_cell = max(
        _MIN_SAMPLES_PER_CENTROID,
        _FILL_FACTOR * shard_rows * settings.sample_rows / total,
    )
    schema = "dimension int, cell int, centre array<float>"
    return materialize(
        by_dimension.applyInArrow(
            lambda table: fit_centroids(samples_per_cell, table), schema
        )
    )


def with_nearest_cells(
    vectors: DataFrame, centroids: DataFrame, num_cells: int
) -> DataFrame:
    """Return a row per vector and ``cell`` for its ``num_cells`` nearest, ranked by ``place``.

    The ranking is materialized so that floating-point differences between executors cannot change
    it on a task retry.
    """
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(
        centroids.toArrow().sort_by("cell")
    )
    ranked = vectors.mapInArrow(
        lambda batches: rank_cells(broadcast_centroids.value, num_cells, batches),
        f"{vectors.schema.toDDL()}, cells array<int>",
    )
    exploded_cells = F.posexplode("cells").alias("place", "cell")
    return materialize(ranked).select(*vectors.columns, exploded_cells)
