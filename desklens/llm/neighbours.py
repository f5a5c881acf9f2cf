"""Approximate nearest neighbour search by cosine similarity, using sharded Vamana graphs.

Vectors are clustered into cells by direction. A cell too large for one shard, such as that of a
heavily duplicated vector, is hash-partitioned by id into several shards. Each shard gets a Vamana
graph (Subramanya et al., "DiskANN", 2019): greedy search finds a node's candidate neighbours, and
robust pruning keeps those that point in different directions. Each distinct query runs a beam
search in the shards of its nearest cells, and the per-shard results are merged into a top-k list.
"""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from desklens.llm.kernels.graphs import GraphSettings, index_shard, search_shard
from desklens.llm.routing import (
    ALL_CELLS,
    RoutingSettings,
    fit_cells,
    with_nearest_cells,
)
from desklens.llm.scale import attach, broadcast_if_small, text_digest
from desklens.operators.scale.balance import spread
from desklens.sources.workspace import materialize

_CELL_KEYS = ["dimension", "cell"]
_NODE_SCHEMA = (
    "shard int, dimension int, cell int, node long, is_entry boolean, ids array<long>, "
    "vector array<double>, edges array<int>"
)
# Cosine similarities within this tolerance count as equal, to allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class GraphIndex:
    """A vector index backed by a plain DataFrame of graph nodes that can be saved and reloaded.

    Rows with a null id, and vectors that are null, zero, or contain a null or non-finite component,
    are excluded from both indexing and querying. Only vectors of the same dimension are compared.
    Duplicate ids are deduplicated: a candidate keeps its best score, and a query keeps the vector
    that sorts first. Other columns are ignored, and empty input yields no nodes and no neighbours.
    The first node of each shard stores its cell's centroid in ``centre``.
    """

    nodes: DataFrame
    settings: GraphSettings = GraphSettings()
    routing: RoutingSettings = RoutingSettings()

    @classmethod
    def build(
        cls,
        df: DataFrame,
        settings: GraphSettings = GraphSettings(),
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        routing: RoutingSettings = RoutingSettings(),
    ) -> "GraphIndex":
        """Build an index from all rows with a valid id and vector."""
        vectors = _filter_valid_vectors(df, id_col, vector_col)
        centroids = fit_cells(vectors, settings.shard_rows, routing)
        shards = _partition_into_shards(
            with_nearest_cells(vectors, centroids, 1), settings.shard_rows
        ).groupBy("shard")
        nodes = shards.applyInArrow(
            lambda shard: index_shard(settings, shard), _NODE_SCHEMA
        )
        centroid_lookup = F.broadcast(centroids.withColumn("node", F.lit(0)))
        return cls(
            materialize(nodes.join(centroid_lookup, [*_CELL_KEYS, "node"], "left")),
            settings,
            routing,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return the top ``k`` matches per query: ``query_id``, 1-based ``rank``, id and ``score``.

        A query's own id is excluded, and ties are broken by the smaller id. The score is the cosine
        similarity of the original vectors in double precision.
        """
        query_set = _Queries.of(queries, id_col, vector_col)
        return self._nearest(
            query_set, k, self._probes(query_set, k)
        ).withColumnRenamed("id", id_col)

    def probes(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> int:
        """Return the maximum number of cells :meth:`search` probes for each of these queries."""
        return self._probes(_Queries.of(queries, id_col, vector_col), k)

    def recall(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return one row with ``recall`` and the ``queries``, ``neighbours`` and ``found`` counts.

        ``neighbours`` counts the ground truth, computed by comparing each query block with every
        node. A result that ties with the last true neighbour counts as found. Recall is null if
        there are no true neighbours.
        """
        query_set = _Queries.of(queries, id_col, vector_col)
        ground_truth = self._nearest(query_set, k, ALL_CELLS, exhaustive=True).groupBy(
            "query_id"
        )
        ground_truth = ground_truth.agg(
            F.count("*").alias("neighbours"), F.min("score").alias("least")
        )
        joined = ground_truth.join(
            self._nearest(query_set, k, self._probes(query_set, k)), "query_id", "left"
        )
        hits = F.count_if(F.col("score") >= F.col("least") - _ROUNDING_TOLERANCE).alias(
            "found"
        )
        per_query = joined.groupBy("query_id", "neighbours").agg(hits)
        sums = (
            F.zeroifnull(F.sum(name)).alias(name) for name in ("neighbours", "found")
        )
        totals = per_query.agg(F.count("*").alias("queries"), *sums)
        return totals.withColumn("recall", F.try_divide("found", "neighbours"))

    @cached_property
    def _cells(self) -> DataFrame:
        """Each cell's centroid (``centre``) and shard id range (``first`` to ``last``)."""
        shard_bounds = F.min("shard").alias("first"), F.max("shard").alias("last")
        cells = self.nodes.where("node = 0").groupBy(_CELL_KEYS)
        return materialize(cells.agg(F.first("centre").alias("centre"), *shard_bounds))

    def _probes(self, query_set: "_Queries", k: int) -> int:
        if self.routing.probes:
            return self.routing.probes
        sample = query_set.distinct.orderBy(F.xxhash64("id")).limit(
            self.routing.trial_queries
        )
        ground_truth = self._best(
            spread(sample, "id"), k + 1, ALL_CELLS, exhaustive=True
        )
        cell_rank_cutoff = F.expr(
            f"percentile_disc({self.routing.coverage}) WITHIN GROUP (ORDER BY place)"
        )
        return 1 + int(
            ground_truth.where("id != query_id").agg(cell_rank_cutoff).first()[0] or 0
        )

    def _nearest(
        self, query_set: "_Queries", k: int, probes: int, exhaustive: bool = False
    ) -> DataFrame:
        """Search once per distinct vector, fetching ``k + 1`` so each query can drop its own id."""
        candidates = self._best(query_set.distinct, k + 1, probes, exhaustive)
        sorted_matches = F.sort_array(
            F.collect_list(F.struct("rank", "id", "score"))
        ).alias("found")
        digests = query_set.distinct.select(
            F.col("id").alias("query_id"), "digest", "copies"
        )
        digest_matches = (
            candidates.groupBy("query_id")
            .agg(sorted_matches)
            .join(digests, "query_id")
            .drop("query_id")
        )
        query_matches = attach(
            query_set.ids, materialize(digest_matches), "digest", "copies", "query_id"
        )
        neighbours = F.slice(
            F.filter("found", lambda x: x.id != F.col("query_id")), 1, k
        )
        ranked = query_matches.select(
            "query_id", F.posexplode(neighbours).alias("place", "near")
        )
        return ranked.selectExpr(
            "query_id", "place + 1 AS rank", "near.id", "near.score"
        )

    def _best(
        self, queries: DataFrame, k: int, probes: int, exhaustive: bool
    ) -> DataFrame:
        """Return each query's top ``k`` ids, with the probe rank of each id's cell as ``place``.

        A shard is replicated once per query block routed to it, so unprobed shards are skipped.
        """
        settings = self.settings
        centroids = self._cells.where("centre IS NOT NULL")
        query_cells = with_nearest_cells(
            queries.select("id", "vector", "dimension"), centroids, probes
        )
        block_counts = query_cells.groupBy(_CELL_KEYS).agg(
            _num_partitions(settings.block_queries).alias("blocks")
        )
        block_counts = broadcast_if_small(
            block_counts.join(self._cells.drop("centre"), _CELL_KEYS)
        )
        shard = F.explode(F.sequence("first", "last")).alias("shard")
        routed_queries = query_cells.join(block_counts, _CELL_KEYS).select(
            "*", _hash_partition_id("blocks").alias("block"), shard
        )
        block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
        nodes = (
            self.nodes.drop("centre").join(block_counts, _CELL_KEYS).select("*", block)
        )

        candidates = nodes.groupBy("shard", "block").cogroup(
            routed_queries.select("shard", "block", "id", "place", "vector").groupBy(
                "shard", "block"
            )
        )
        candidates = candidates.applyInArrow(
            lambda graph, query_block: search_shard(
                settings, k, exhaustive, graph, query_block
            ),
            "query_id long, place int, id long, score double",
        )
        by_id = candidates.repartition("query_id").groupBy("query_id", "id")
        best_scores = by_id.agg(
            F.max("score").alias("score"), F.max_by("place", "score").alias("place")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        return best_scores.withColumn("rank", rank).where(F.col("rank") <= k)


@dataclass(frozen=True)
class _Queries:
    """A ``query_id`` to vector ``digest`` mapping, and the distinct vectors keyed by minimum id."""

    ids: DataFrame
    distinct: DataFrame

    @classmethod
    def of(cls, df: DataFrame, id_col: str, vector_col: str) -> "_Queries":
        queries = (
            _filter_valid_vectors(df, id_col, vector_col)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        queries = materialize(
            queries.withColumn("digest", text_digest(F.col("vector").cast("string")))
        )
        distinct = queries.groupBy("digest").agg(
            F.min("id").alias("id"),
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
        )
        distinct = materialize(distinct.withColumn("dimension", F.size("vector")))
        return cls(queries.select(F.col("id").alias("query_id"), "digest"), distinct)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>").alias("vector")
    vectors = df.select(F.col(id_col).cast("long").alias("id"), vector).dropna()
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    return vectors.where(is_finite & is_nonzero).withColumn(
        "dimension", F.size("vector")
    )


def _partition_into_shards(vectors: DataFrame, shard_rows: int) -> DataFrame:
    """Add ``shard`` ids, consecutive within a cell, and repartition to one partition per shard."""
    cells = vectors.groupBy(_CELL_KEYS).agg(_num_partitions(shard_rows).alias("shards"))
    first_shard = F.sum("shards").over(Window.orderBy(*_CELL_KEYS)) - F.col("shards")
    cells = broadcast_if_small(cells.withColumn("first", first_shard.cast("int")))
    sharded = vectors.join(cells, _CELL_KEYS).withColumn(
        "shard", F.col("first") + _hash_partition_id("shards")
    )
    num_shards = cells.agg(F.sum("shards")).first()[0] or 1
    return sharded.select("shard", *_CELL_KEYS, "id", "vector").repartitionById(
        num_shards, "shard"
    )


def _num_partitions(rows_per_partition: int) -> Column:
    return F.ceil(F.count("*") / rows_per_partition).cast("int")


def _hash_partition_id(num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), num_partitions_col).cast("int")
