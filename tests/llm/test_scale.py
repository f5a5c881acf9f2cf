import random
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from desklens.llm.components import connected_components
from desklens.llm.scale import attach, with_offsets
from desklens.session import session_settings
from desklens.sources.workspace import materialize
from tests.support import make_dataframe


def test_attach_distributes_skewed_key_and_preserves_all_rows(spark):
    facts = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 500, 7)) AS key"
    )
    lookup = materialize(facts.where("key != 8").groupBy("key").count())
    expected = Counter(facts.join(lookup, "key", "left").collect())
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "10",
    }
    with session_settings(spark, shuffle_conf):
        joined = attach(facts, lookup, "key", "count", "id")
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:3] for row in rows) == expected
    assert (
        max(sum(row.task == partition_id for row in rows) for partition_id in range(10))
        < 500
    )


def test_offsets_are_exclusive_prefix_sums(spark):
    df = materialize(spark.range(500).selectExpr("id", "id % 7 AS size").repartition(4))
    result = with_offsets(df, ["id"], {"start": F.col("size"), "place": F.lit(1)})
    starts = accumulate((n % 7 for n in range(499)), initial=0)
    assert sorted(result.collect()) == [
        (n, n % 7, start, n) for n, start in enumerate(starts)
    ]


def test_contraction_finds_connected_components_of_chain_star_and_ring(spark):
    nodes = random.Random(1).sample(range(10_000), 100)
    chain = nodes[:40]
    star = nodes[40:90]
    ring = nodes[90:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], dst) for dst in star),
        *zip(ring, ring[1:] + ring),
    ]
    result = connected_components(
        make_dataframe(spark, "x long, y long", edges * 2), task_links=15
    )
    groups = (
        result.groupBy("component").agg(F.sort_array(F.collect_list("node"))).collect()
    )
    assert sorted(members for _, members in groups) == sorted(
        map(sorted, (chain, star, ring))
    )
