"""Cluster near-duplicate documents using BagMinHash, LSH banding and exact multiset overlap.

Two texts are linked if their signatures share a band and the weighted Jaccard similarity of their
word shingles reaches the threshold. A cluster is a connected component of those links. Candidate
pairs are never materialized as rows, and bucket sizes are not capped:

1. Identical texts are deduplicated into one *node*.
2. A node's *hub* is the most central node that it shares a bucket with. A hub's nodes are
   hash-partitioned into bounded *tiles*, each verified in one task together with the hub. This
   merges a group of near duplicates of any size in linear time.
3. A bucket is *unresolved* if it spans tiles and its nodes have not all been merged. Its tiles
   with unmatched nodes are then compared pairwise with its other tiles.
4. In an *oversized* bucket, such as one of templated pages, that would take quadratic work. Its
   nodes are grouped by their rarest shingles instead (prefix filtering), wherever that is cheaper.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from desklens.llm.components import connected_components
from desklens.llm.kernels.bags import (
    TEXT_OVERHEAD,
    NearDuplicateSettings,
    cluster_tile,
    sign_batches,
)
from desklens.llm.prefix_filter import plan_prefix_comparisons
from desklens.llm.scale import attach, broadcast_if_small, text_digest, text_or_empty
from desklens.operators.scale.balance import spread
from desklens.sources.workspace import materialize

# A bucket is oversized if it has more nodes than fit in a tile, or extends past this many tiles
# of a hub.
_FEW_TILES = 4


def cluster_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``class_id`` (the smallest id in its cluster) and ``class_size``.

    Words are split on ASCII whitespace and compared exactly. A text with too few words for a
    shingle matches only texts with the same words, so null, empty and blank texts form one cluster.
    Repeated rows are ordinary duplicates, and rows that share an id are clustered by their own
    texts. ``class_id`` is null only if every id in the cluster is null. Other columns are ignored,
    and empty input returns no rows. Each text is shingled in memory, using tens of times its size.
    """
    return _assign_clusters(docs, settings, id_col, text_col).select(
        F.col("key.id").alias(id_col), F.col("first.id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the smallest id and preserving all columns.

    Retained rows are not shuffled as long as the keys to drop are small enough to broadcast.
    """
    clustered = _assign_clusters(docs, settings, id_col, text_col).where(
        "class_size > 1"
    )
    key_counts = clustered.groupBy("key", F.expr("key = first AS stays")).count()
    duplicate_keys = materialize(key_counts.where("NOT stays OR count > 1"))
    rows = docs.select(F.struct("*").alias("row"), _key(id_col, text_col).alias("key"))
    deduplicated = rows.join(
        broadcast_if_small(duplicate_keys.select("key")), "key", "left_anti"
    )
    repeated_keys = duplicate_keys.where("stays").select("key")
    if not repeated_keys.isEmpty():
        representatives = rows.join(
            broadcast_if_small(repeated_keys), "key", "left_semi"
        ).dropDuplicates(["key"])
        deduplicated = deduplicated.unionByName(representatives)
    return deduplicated.select("row.*")


def _key(id_col: str, text_col: str) -> Column:
    return F.struct(
        F.col(id_col).alias("id"), text_digest(text_or_empty(text_col)).alias("digest")
    )


def _cluster_aggregates(key: str, rows: Column | str) -> tuple[Column, Column]:
    """Return aggregates for a group's ``first`` key (null ids last) and its ``class_size``."""
    first_key = F.min_by(key, F.struct(F.col(key).id.isNull(), key))
    return first_key.alias("first"), F.sum(rows).alias("class_size")


def _assign_clusters(
    docs: DataFrame, settings: NearDuplicateSettings, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key`` with the ``first`` key and the size of its cluster."""
    texts = docs.select(
        _key(id_col, text_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    with_cost = texts.withColumn(
        "cost", F.octet_length("text").cast("long") + TEXT_OVERHEAD
    )
    schema = f"{with_cost.drop('text').schema.toDDL()}, buckets array<long>"
    rows = materialize(with_cost.mapInArrow(partial(sign_batches, settings), schema))
    rows = rows.withColumn("digest", F.col("key.digest"))
    first_values = (F.first(name).alias(name) for name in ("cost", "buckets"))
    nodes = rows.groupBy("digest").agg(
        *_cluster_aggregates("key", F.lit(1)), *first_values
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    singleton_cluster = F.struct("first", "class_size")
    clusters = nodes.join(
        _cluster_candidates(nodes, texts, settings), "node", "left"
    ).select(
        "digest",
        F.coalesce("class", singleton_cluster).alias("class"),
        F.col("class_size").alias("copies"),
    )
    duplicates = materialize(clusters.where("class.class_size > 1"))
    return attach(
        rows.select("key", "digest"), duplicates, "digest", "copies", "key"
    ).select(
        "key",
        F.coalesce("class.first", "key").alias("first"),
        F.coalesce("class.class_size", F.lit(1)).alias("class_size"),
    )


def _cluster_candidates(
    nodes: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the cluster (``class``) of each node that shares a bucket with another node."""
    members = _find_shared_buckets(nodes)
    candidates = _assign_tiles(
        materialize(nodes.join(_select_hubs(members), "node")), F.col("hub"), settings
    )
    candidate_keys = broadcast_if_small(
        candidates.select(F.xxhash64("first").alias("wanted"))
    )
    candidate_texts = texts.join(
        candidate_keys, F.xxhash64("key") == F.col("wanted"), "left_semi"
    )
    candidate_texts = candidate_texts.select("key.digest", "text").dropDuplicates(
        ["digest"]
    )
    contents = materialize(
        candidates.join(candidate_texts, "digest").select("node", "buckets", "text")
    )

    labelled = materialize(_verify_against_hubs(candidates, contents, settings))
    labels = materialize(
        labelled.groupBy("label").agg(*_cluster_aggregates("first", "class_size"))
    )
    # A hub propagates its label to other nodes, but may itself have been merged with another hub.
    relabelled = labelled.join(
        labels.select(F.col("label").alias("node")), "node", "left_semi"
    )
    links = _verify_unresolved_buckets(members, labelled, contents, settings)
    components = connected_components(links.union(relabelled.select("node", "label")))

    labels = labels.join(components.withColumnRenamed("node", "label"), "label", "left")
    labels = materialize(
        labels.withColumn("component", F.coalesce("component", "label"))
    )
    clusters = labels.groupBy("component").agg(
        F.struct(*_cluster_aggregates("first", "class_size")).alias("class"),
        F.count("*").alias("labels"),
    )
    labels = materialize(
        attach(labels, materialize(clusters), "component", "labels", "label")
    )
    clustered = attach(
        labelled.select("node", "label"), labels, "label", "class_size", "node"
    )
    return clustered.select("node", "class")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets. ``rank`` grows with a node's total bucket size."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = materialize(members.groupBy("bucket").count().where("count > 1"))
    shared = attach(members, sizes, "bucket", "count", "node").where("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    return materialize(
        shared.select("bucket", "node", F.struct(centrality, "node").alias("rank"))
    )


def _select_hubs(members: DataFrame) -> DataFrame:
    max_ranks = members.groupBy("bucket").agg(
        F.max("rank").alias("best"), F.count("*").alias("count")
    )
    with_max_rank = attach(members, materialize(max_ranks), "bucket", "count", "node")
    return with_max_rank.groupBy("node").agg(F.max("best").node.alias("hub"))


def _assign_tiles(
    nodes: DataFrame, group: Column, settings: NearDuplicateSettings
) -> DataFrame:
    """Add ``tile`` to materialized nodes, hashing each group into parts of about ``tile_bytes``."""
    nodes = nodes.withColumn("group", group)
    part_counts = nodes.groupBy("group").agg(
        F.ceil(F.sum("cost") / settings.tile_bytes).alias("parts")
    )
    with_counts = attach(
        nodes, materialize(part_counts.where("parts > 1")), "group", "parts", "node"
    )
    part = F.zeroifnull(F.pmod(F.xxhash64("node"), "parts")).alias("part")
    return with_counts.withColumn("tile", F.struct("group", part)).drop(
        "group", "parts"
    )


def _verify(
    visits: DataFrame, contents: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compare the texts in each comparison group (``meeting``) and return ``label, root`` links."""
    grouped = spread(visits.join(contents, "node"), "meeting").groupBy("meeting")
    return grouped.applyInArrow(
        lambda tile: cluster_tile(settings, tile), "label long, root long"
    )


def _verify_against_hubs(
    candidates: DataFrame, contents: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Add ``label``, a node that the candidate is known to be connected to, preferably its hub."""
    assignments = candidates.select(
        "tile", "hub", F.explode(F.array("node", "hub")).alias("node")
    )
    assignments = assignments.distinct().selectExpr(
        "xxhash64(tile) AS meeting", "node", "node AS label", "node = hub AS anchor"
    )
    links = _verify(assignments, contents, settings).withColumnRenamed("label", "node")
    labelled = candidates.drop("buckets", "digest").join(links, "node", "left")
    return labelled.withColumn("label", F.coalesce("root", "node")).drop("root")


def _verify_unresolved_buckets(
    members: DataFrame,
    labelled: DataFrame,
    contents: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Return the cross-tile links between labels that per-tile verification missed.

    A bucket's main label is that of its most central node; nodes with other labels are unmatched.
    Every missing link involves an unmatched node. Nodes that were not merged with their hub get
    separate tiles, so that a few unmatched nodes do not trigger an all-pairs comparison of a large
    cluster's tiles.
    """
    tiled_members = members.join(labelled.select("node", "label", "tile"), "node")
    buckets = tiled_members.groupBy("bucket").agg(
        ((F.min("label") < F.max("label")) & (F.min("tile") < F.max("tile"))).alias(
            "open"
        ),
        F.count("*").alias("count"),
        F.max("tile.part").alias("last_part"),
    )
    buckets = materialize(buckets.where("open"))
    if buckets.isEmpty():
        return labelled.select("label", F.col("label").alias("root")).limit(0)
    members = attach(members, buckets, "bucket", "count", "node").where("open")
    is_oversized = F.col("count") > settings.tile_bytes // TEXT_OVERHEAD
    is_oversized |= F.col("last_part") >= _FEW_TILES
    if buckets.where(is_oversized).isEmpty():
        assignments = _assign_nodes_to_tile_pairs(members, labelled, settings)
    else:
        members = materialize(members)
        prefix_plan = plan_prefix_comparisons(
            _get_bucket_nodes(members.where(is_oversized), labelled), contents, settings
        )
        remaining = members.join(prefix_plan.nodes, "node", "left").where(
            ~is_oversized | F.isnull("routed")
        )
        assignments = _assign_nodes_to_tile_pairs(remaining, labelled, settings).union(
            prefix_plan.visits
        )
    return _verify(assignments.withColumn("anchor", F.lit(False)), contents, settings)


def _get_bucket_nodes(members: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return each member node with the maximum number of ``tiles`` any of its buckets spans."""
    nodes = labelled.select("node", "label", "cost", "tile")
    tiled_members = members.select("bucket", "node").join(nodes, "node")
    bucket_stats = tiled_members.groupBy("bucket").agg(
        F.count("*").alias("count"), F.count_distinct("tile").alias("tiles")
    )
    with_stats = attach(
        tiled_members, materialize(bucket_stats), "bucket", "count", "node"
    )
    return materialize(
        with_stats.groupBy("node", "label", "cost").agg(F.max("tiles").alias("tiles"))
    )


def _assign_nodes_to_tile_pairs(
    members: DataFrame, labelled: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Assign each ``node`` and its ``label`` to the tile pairs (``meeting``) it is compared in."""
    matches_hub = (F.col("label") == F.col("hub")).alias("settled")
    tiled_nodes = _assign_tiles(
        labelled, F.struct("hub", matches_hub), settings
    ).select("node", "label", "tile")
    members = materialize(
        members.select("bucket", "node", "rank").join(tiled_nodes, "node")
    )
    assignments = members.join(_plan_tile_pairs(members), ["bucket", "tile"])
    return assignments.select("meeting", "node", "label").distinct()


def _plan_tile_pairs(members: DataFrame) -> DataFrame:
    """Map each ``bucket`` and ``tile`` to the tile pairs (``meeting``) that need its nodes."""
    tiles = members.groupBy("bucket", "tile").agg(
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("only"),
        F.max(F.struct("rank", "label")).alias("best"),
    )
    tiles = materialize(
        tiles.withColumn("best", F.max("best").over(Window.partitionBy("bucket")))
    )
    unmatched = tiles.where("NOT `only` <=> best.label")
    unmatched = unmatched.selectExpr("bucket", "tile AS guest", "`only` AS guest_only")
    unresolved_pairs = tiles.join(unmatched, "bucket").where(
        "(`only` = guest_only) IS NOT TRUE"
    )
    tile_pair = F.sort_array(F.array("tile", "guest"))
    return unresolved_pairs.select(
        "bucket",
        F.xxhash64(tile_pair).alias("meeting"),
        F.explode(tile_pair).alias("tile"),
    )
