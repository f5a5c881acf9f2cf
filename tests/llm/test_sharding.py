import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from unittest.mock import patch

import pytest

from desklens.llm import queries, sharding
from tests.llm.samples import with_conflicting_columns
from tests.support import make_dataframe


def _minimax_shard_size(sizes: list[int], num_shards: int) -> int:
    totals = list(accumulate(sizes, initial=0))

    @cache
    def solve(count: int, parts: int) -> int:
        if parts == 1:
            return totals[count]
        cuts = range(count + 1)
        return min(
            max(solve(cut, parts - 1), totals[count] - totals[cut]) for cut in cuts
        )

    return solve(len(sizes), num_shards)


def _maximin_shard_size(sizes: list[int], num_shards: int, capacity: int) -> int:
    totals = list(accumulate(sizes, initial=0))

    @cache
    def solve(count: int, parts: int) -> int:
        if parts == 0:
            return 0 if count else totals[-1]
        tail_sizes = {cut: totals[count] - totals[cut] for cut in range(count)}
        valid_cuts = (
            cut
            for cut, size in tail_sizes.items()
            if size <= capacity or cut == count - 1
        )
        return max(
            (min(solve(cut, parts - 1), tail_sizes[cut]) for cut in valid_cuts),
            default=0,
        )

    return solve(len(sizes), num_shards)


def _collect_shard_assignments(spark, rows: list, num_shards: int) -> list:
    df = with_conflicting_columns(
        make_dataframe(spark, "doc_id long, kind string, bytes long", rows)
    )
    assigned = sharding.assign_shards(df, num_shards, "kind", "bytes").collect()
    assert Counter(row[:3] for row in assigned) == Counter(rows)
    assert len({(row.kind, row.shard) for row in assigned}) == len(
        {row.kind for row in assigned}
    )
    counts = Counter(row.shard for row in assigned)
    slots = [
        (shard, slot) for shard in range(len(counts)) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in assigned) == slots
    return sorted(assigned, key=lambda row: (row.shard, row.slot))


def _sum_by_key(rows: list, key: str) -> list[int]:
    totals = defaultdict(int)
    for row in rows:
        totals[row[key]] += row.bytes
    return list(totals.values())


@pytest.mark.parametrize("seed, probes", [(1, 3), (2, 128)])
def test_minimizes_largest_shard_and_maximizes_smallest_shard(spark, seed, probes):
    rng = random.Random(seed)
    rows = [
        (n, str(rng.randrange(300)), int(9 * rng.paretovariate(1.3)))
        for n in range(400)
    ]
    with patch.object(sharding, "_PROBES_PER_SHARD", probes):
        assigned = _collect_shard_assignments(spark, rows, 7)
    assert list({row.kind: 0 for row in assigned}) == list(
        {kind: 0 for _, kind, _ in rows}
    )
    assert len(_sum_by_key(assigned, "shard")) == 7
    assert max(_sum_by_key(assigned, "shard")) == _minimax_shard_size(
        _sum_by_key(assigned, "kind"), 7
    )
    group_counts = Counter(
        shard for shard, _ in {(row.shard, row.kind) for row in assigned}
    )
    sizes = _sum_by_key(assigned, "shard")
    capacity = max(size for shard, size in enumerate(sizes) if group_counts[shard] > 1)
    assert min(sizes) == _maximin_shard_size(_sum_by_key(assigned, "kind"), 7, capacity)


def test_sample_documents_produce_balanced_shards(spark, tables):
    shards = (
        queries.minimax_shards(spark, tables).groupBy("shard").sum("size").collect()
    )
    sizes = [size for _, size in shards]
    assert len(sizes) == 24 and min(sizes) > 0.85 * max(sizes)


def test_skewed_group_gets_own_shard_and_other_shards_are_balanced(spark):
    rows = [(n, "hot" if n % 3 == 0 else str(n), 10) for n in range(600)]
    assert (
        _sum_by_key(_collect_shard_assignments(spark, rows, 9), "shard")
        == [2000] + [500] * 8
    )


def test_no_shard_is_left_empty_while_another_has_two_groups(spark):
    assigned = _collect_shard_assignments(spark, [(n, str(n), 10) for n in range(7)], 6)
    assert sorted(_sum_by_key(assigned, "shard")) == [10, 10, 10, 10, 10, 20]


def test_assigns_slots_to_duplicate_rows_and_rows_with_nulls(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (2, None, None),
        (3, None, 0),
        (None, "b", 4),
        (None, "a", 1),
    ]
    assert [
        (row.kind, row.shard) for row in _collect_shard_assignments(spark, rows, 5)
    ] == ([("b", 0)] + [("a", 1)] * 3 + [(None, 2)] * 2)
