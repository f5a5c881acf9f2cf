"""Exact prefix filtering for texts that share oversized LSH buckets but are not near duplicates.

Pages built from one template share most of their shingles, so LSH banding cannot separate them,
but their rare shingles can. With shingles sorted by ascending frequency, two texts can reach the
similarity threshold only if their *prefixes* share a shingle (Bayardo et al., 2007; Xiao et al.,
2008). A text can therefore skip its oversized buckets and be compared only within *groups* of texts
that share a prefix shingle. It is *routed* this way if that replicates fewer texts than comparing
it against every tile. The resulting edges are the same regardless of which texts are routed.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from desklens.llm.kernels.bags import NearDuplicateSettings, shingle_batches
from desklens.llm.scale import attach, join_to_texts
from desklens.sources.workspace import materialize


class ComparisonPlan(NamedTuple):
    """Routed nodes (``node, routed``) and comparison assignments (``meeting, node, label``)."""

    nodes: DataFrame
    visits: DataFrame


def plan_prefix_comparisons(
    candidates: DataFrame, contents: DataFrame, settings: NearDuplicateSettings
) -> ComparisonPlan:
    """Plan the comparisons that find every edge between a routed node and any other candidate.

    ``candidates`` is a materialized table of each ``node``, its ``label``, its ``cost`` in bytes
    and the number of ``tiles`` it would otherwise be compared against. ``contents`` holds each
    node's ``text``.
    """
    texts = contents.join(candidates, "node", "left_semi").select("node", "text")
    prefixes = materialize(
        _extract_shared_prefixes(texts, settings).join(candidates.drop("tiles"), "node")
    )
    groups = materialize(_find_candidate_groups(prefixes, settings))
    members = materialize(
        attach(prefixes, groups, "shingle", "nodes", "node").where("nodes > 1")
    )

    routing_costs = members.groupBy("node").agg(F.sum("price").alias("price"))
    nodes_to_route = candidates.join(routing_costs, "node", "left").where(
        F.zeroifnull("price") < F.col("tiles")
    )
    routed = materialize(nodes_to_route.select("node", F.lit(True).alias("routed")))
    return ComparisonPlan(
        routed, _assign_comparisons(members.join(routed, "node", "left"), settings)
    )


def _extract_shared_prefixes(
    texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return each node's prefix shingles that also occur in another node, and the node's ``size``.

    A shingle is ``early`` if it can be the first one shared with a text of equal or greater size. A
    rare word yields several shingles that occur in the same set of nodes; these are deduplicated.
    """
    shingler = partial(shingle_batches, settings)
    bags = materialize(texts.mapInArrow(shingler, "node long, shingles array<long>"))
    shingles = bags.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("count"), _node_set_hash(0).alias("kin")
    )
    frequencies = frequencies.where("count > 1")
    shared = join_to_texts(shingles, frequencies, "shingle", "count", "node").where(
        "count > 1"
    )

    # An overlap starting at a shingle can include at most that shingle and the more frequent ones.
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("count"), "kin", "shingle"
    )
    ranked = shared.withColumn("overlap", F.row_number().over(frequency_window))
    overlap = F.col("overlap")
    size = F.col("size").cast("long")
    is_early = overlap / (2 * size - overlap) >= settings.threshold
    prefixes = ranked.where(overlap / size >= settings.threshold)
    deduplicated = prefixes.groupBy("node", "size", "kin").agg(
        F.bool_or(is_early).alias("early")
    )
    return deduplicated.withColumnRenamed("kin", "shingle")


def _find_candidate_groups(
    prefixes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return distinct groups that may add an edge. ``price`` is the replication cost per label."""
    groups = prefixes.groupBy("shingle").agg(
        F.count("*").alias("nodes"),
        F.count_distinct("label").alias("labels"),
        F.bool_or("early").alias("early"),
        _num_partitions(F.col("cost"), settings).alias("parts"),
        F.struct(_node_set_hash(0), _node_set_hash(1)).alias("roster"),
    )
    distinct = groups.where("labels > 1 AND early").dropDuplicates(["roster"])
    return distinct.selectExpr("shingle", "nodes", "parts * nodes / labels AS price")


def _assign_comparisons(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Hash each group into bounded partitions and pair each routed partition with all the others.

    A length filter drops texts that are too short or too long for every routed text in the group.
    """
    is_routed = F.isnotnull("routed")
    cost = F.col("cost")
    size = F.col("size")
    groups = members.groupBy("shingle", "nodes").agg(
        _num_partitions(F.when(is_routed, cost), settings).alias("own"),
        _num_partitions(F.when(~is_routed, cost), settings).alias("others"),
        F.min(F.when(is_routed, size)).alias("shortest"),
        F.max(F.when(is_routed, size)).alias("longest"),
    )
    routed_groups = materialize(groups.where("own > 0"))
    candidates = attach(
        members.drop("nodes"), routed_groups, "shingle", "nodes", "node"
    ).where(
        F.least(size / F.col("shortest"), F.col("longest") / size) >= settings.threshold
    )

    num_routed_parts = F.col("own")
    num_parts = F.col("own") + F.col("others")
    node_hash = F.xxhash64("node")
    part_id = F.when(is_routed, F.pmod(node_hash, num_routed_parts)).otherwise(
        num_routed_parts + F.pmod(node_hash, "others")
    )
    paired_part_ids = F.sequence(
        F.lit(0), F.when(is_routed, num_parts).otherwise(num_routed_parts) - 1
    )
    assignments = candidates.select(
        "*", part_id.alias("part"), F.explode(paired_part_ids).alias("partner")
    )
    assignments = assignments.where(
        (F.col("part") != F.col("partner")) | (num_parts == 1)
    )
    comparison_key = F.xxhash64("shingle", F.sort_array(F.array("part", "partner")))
    return assignments.select(comparison_key.alias("meeting"), "node", "label")


def _node_set_hash(seed: int) -> Column:
    """Return an aggregate expression for an order-independent 64-bit hash of a set of nodes."""
    return F.bit_xor(F.xxhash64("node", F.lit(seed)))


def _num_partitions(cost: Column, settings: NearDuplicateSettings) -> Column:
    return F.ceil(F.zeroifnull(F.sum(cost)) / settings.tile_bytes)
