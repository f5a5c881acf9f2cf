"""Connected components of a graph stored as an edge list."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklens.llm.scale import attach
from desklens.sources.workspace import materialize


def connected_components(
    edges: DataFrame, task_links: int = 200_000, seed: int = 0
) -> DataFrame:
    """Return the ``component`` of each ``node`` in a two-column edge list, ignoring self-loops.

    A component is identified by one of its nodes. While there are more than ``task_links`` edges,
    each node is contracted into the lowest-hash node among itself and its neighbours (Bögeholz
    et al., "In-database connected component analysis", 2020). Each round removes a fraction of the
    nodes regardless of graph topology. The remaining edges go through union-find in a single task.
    """
    edges = materialize(edges.toDF("a", "b").where("a != b").distinct())
    if edges.count() <= task_links:
        return _local_union_find(edges)

    def hash_sort_key(node: str) -> Column:
        return F.struct(
            F.xxhash64(node, F.lit(seed)).alias("hash"), F.col(node).alias("node")
        )

    leader_col = F.min(F.least(hash_sort_key("a"), hash_sort_key("b"))).node.alias(
        "leader"
    )
    endpoints = edges.select("*", F.explode(F.array("a", "b")).alias("node"))
    leaders = materialize(
        endpoints.groupBy("node").agg(leader_col, F.count("*").alias("degree"))
    )
    for _ in edges.columns:
        edges = attach(edges.toDF("node", "other"), leaders, "node", "degree", "other")
        edges = edges.select("other", "leader")

    leader_components = connected_components(
        edges, task_links, seed + 1
    ).withColumnRenamed("node", "leader")
    leader_components = materialize(
        leaders.groupBy("leader").count().join(leader_components, "leader")
    )
    node_components = attach(leaders, leader_components, "leader", "count", "node")
    return node_components.select(
        "node", F.coalesce("component", "leader").alias("component")
    )


def _local_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches):
        parent = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for endpoints in zip(*batch.to_pydict().values()):
                min_root, max_root = sorted(map(find_root, endpoints))
                parent[max_root] = min_root
        if parent:
            yield pa.record_batch(
                {"node": list(parent), "component": list(map(find_root, parent))}
            )

    return edges.coalesce(1).mapInArrow(union_find, "node long, component long")
