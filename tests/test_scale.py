"""Tests for the skew-handling operators that spread hot keys across tasks."""

import math
import random
import statistics
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from desklens.operators.flow.tape import get_timestamped_trades
from desklens.operators.scale.concurrency import run_concurrently
from desklens.operators.scale.lookup import Lookup
from desklens.operators.scale.medians import compute_exact_medians
from desklens.operators.scale.numbering import number_rows
from desklens.operators.scale.series import Series
from desklens.session import session_settings
from desklens.sources.workspace import materialize, scratch_scope, get_shared_folder
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    make_trade,
)

UNCOALESCED_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_small_lookup_is_broadcast(spark):
    lookup = Lookup.store(spark.range(10).selectExpr("id AS key", "id * 2 AS value"))
    joined = lookup.attach(
        spark.range(100).selectExpr("id", "id % 20 AS key"), ["key"], "id"
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_salts_hot_and_null_keys(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN null ELSE id % 500 END AS key"
    facts = spark.range(6000).selectExpr("id", key_expr)
    lookup = Lookup.store(spark.range(400).selectExpr("id AS key", "id * 2 AS value"))
    with session_settings(spark, UNCOALESCED_SHUFFLE_CONFIG):
        joined = lookup.attach(facts, ["key"], "id", how)
        assert _largest_task_share(joined) < 0.3
    assert_same_rows(joined, facts.join(lookup.rows, "key", how))


def test_distributed_row_numbering_matches_window_row_number(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, id % 7, -1) AS group", "-id AS value"
    )
    with session_settings(spark, UNCOALESCED_SHUFFLE_CONFIG):
        numbered = number_rows(df, ["group"], ["value"], "number")
    row_number_expr = "row_number() OVER (PARTITION BY group ORDER BY value) AS number"
    assert_same_rows(numbered, df.selectExpr("*", row_number_expr))


@pytest.mark.usefixtures("as_if_large")
def test_series_with_identical_timestamps_is_split_into_blocks(spark):
    trades = [
        make_trade(id_, instrument="X" if id_ % 2 else f"quiet {id_ % 40}")
        for id_ in range(1200)
    ]
    series = Series.of(get_timestamped_trades(make_dataframe(spark, "trades", trades)))
    block_sizes = series.rows.groupBy(*series.block_keys).count()
    assert series.is_cut
    assert tuple(
        block_sizes.agg(F.max("count") <= 1200 / 16, F.sum("count")).first()
    ) == (True, 1200)


def test_exact_medians_match_sort_based_reference(spark):
    rng = random.Random(5)
    generators = {
        "normal": lambda: rng.gauss(0, 1),
        "ties": lambda: float(rng.randrange(3)),
        "two_values": lambda: rng.choice([-1.0, 1.0]),
        "every_magnitude": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300),
        "last_bits": lambda: 1 + rng.randrange(50) * 2**-52,
        "tight_cluster": lambda: rng.choice([100 + rng.random() * 1e-9, 100.5, 99.9]),
        "tiniest": lambda: rng.randrange(-3, 90) * 2 * 5e-324,
        "zeros": lambda: rng.choice([0.0, -0.0, 1.0, -1.0]),
        "with_gaps": lambda: rng.choice(
            [None, math.nan, math.inf, rng.random(), rng.random()]
        ),
        "nothing": lambda: None,
    }
    rows = [
        {name: generate() for name, generate in generators.items()}
        for _ in range(20_000)
    ]
    df = make_dataframe(spark, ", ".join(f"{name} double" for name in generators), rows)

    def compute_reference_median(name: str) -> float | None:
        values = [
            row[name]
            for row in rows
            if row[name] is not None and math.isfinite(row[name])
        ]
        return statistics.median(values) if values else None

    assert compute_exact_medians(df, list(generators)) == {
        name: compute_reference_median(name) for name in generators
    }


def test_median_averages_middle_two_values_for_even_count(spark):
    df = make_dataframe(
        spark, "even int, odd int", [(1, 1), (2, 2), (3, 10), (10, None)]
    )
    assert compute_exact_medians(df, ["even", "odd"]) == {"even": 2.5, "odd": 2.0}


def test_intermediate_tables_use_shared_folder_and_scratch_scope_removes_only_its_own(
    spark,
):
    assert get_shared_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(spark.range(3))
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    with scratch_scope(spark):
        run_concurrently(
            spark,
            lambda: materialize(spark.range(1)),
            lambda: Lookup.store(spark.range(1)),
        )
        assert len(set(Path(get_shared_folder(spark)).iterdir()) - paths_before) == 2
    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before
    assert unscoped_df.count() == 3
