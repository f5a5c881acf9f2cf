"""Partition an ordered table into contiguous shards, minimizing the largest shard size."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklens.llm.scale import (
    attach,
    join_to_texts,
    lower_bound,
    text_digest,
    text_or_empty,
    with_offsets,
)
from desklens.sources.workspace import materialize

# One scan collects at most twice this many groups per shard, regardless of table size.
_PROBES_PER_SHARD = 128
_RECORD_HEADER_BYTES = 8


class _Span(NamedTuple):
    """A half-open range of consecutive rows, as cumulative size offsets and row indices."""

    start: int
    end: int
    first_row: int
    end_row: int


def assign_shards(
    rows: DataFrame, shards: int, group: str, size: str, order: str = "doc_id"
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's gapless zero-based index in its shard.

    Rows with the same ``group`` stay in the same shard. Groups are sorted by their minimum
    ``order``, and each shard is a contiguous range of groups. The partitioning minimizes the
    largest shard, then maximizes the smallest shard within that capacity. An oversized group gets
    its own shard, and the remaining shards are still balanced. A shard is empty only if there are
    fewer groups than shards.

    Null group keys form one group, null orders sort first, and a size that is null or below 1
    counts as 1. Duplicate rows each get a slot, and empty input returns no rows. Existing ``shard``
    or ``slot`` columns are replaced. All columns are shuffled by the sort, so pass a manifest
    rather than the texts to keep the cost independent of text length.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    offsets_df = _compute_row_offsets(rows, group, size, order)
    groups_df = offsets_df.groupBy("group").agg(
        F.min("start").alias("start"),
        F.max(F.col("start") + F.col("size")).alias("end"),
        F.min("place").alias("first_row"),
        (F.max("place") + 1).alias("end_row"),
    )
    first_rows = F.lit(
        _find_shard_boundaries(materialize(groups_df.drop("group")), shards)
    )
    shard = lower_bound(first_rows, shards, F.col("place") + 1) - 1
    slot = F.col("place") - first_rows[shard]
    row = F.col("row").withField("shard", shard).withField("slot", slot)
    return offsets_df.select(row.alias("row")).select("row.*")


def record_size(text: Column) -> Column:
    """Return a text's size in a shard: its UTF-8 bytes plus a length prefix."""
    return F.octet_length(text).cast("long") + _RECORD_HEADER_BYTES


def write_shards(
    docs_df: DataFrame,
    output_dir: str,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write ``shard=N`` partitions to a new directory; return ``documents`` and ``size`` per shard.

    Identical texts form the groups for :func:`assign_shards`, and a null text is treated as empty.
    Boundaries are computed from a manifest without the texts. Each shard is written by multiple
    tasks, as Parquet part files whose names sort in row order. Other columns pass through, except
    an existing ``shard`` column.
    """
    text = text_or_empty(text_col)
    keys = F.col(id_col).alias("id"), text_digest(text).alias("digest")
    manifest_df = docs_df.select(*keys, record_size(text).alias("size"))
    assigned_df = assign_shards(
        manifest_df, shards, group="digest", size="size", order="id"
    )
    groups_df = assigned_df.groupBy("digest", "shard").agg(
        F.min("slot").alias("slot"), F.count("*").alias("copies")
    )
    keyed_df = docs_df.select(F.struct("*").alias("row"), *keys)
    keyed_df = join_to_texts(keyed_df, groups_df, "digest", "copies", "id")
    order_cols = ("shard", "slot", "id")
    sorted_df = keyed_df.repartitionByRange(*order_cols).sortWithinPartitions(
        *order_cols
    )
    input_cols = (
        F.col("row")[name].alias(name) for name in docs_df.drop("shard").columns
    )
    sorted_df.select(*input_cols, "shard").write.partitionBy("shard").parquet(
        output_dir
    )
    return assigned_df.groupBy("shard").agg(
        F.count("*").alias("documents"), F.sum("size").alias("size")
    )


def _compute_row_offsets(
    rows: DataFrame, group: str, size: str, order: str
) -> DataFrame:
    """Add each row's size offset and index, in group order. Hot groups are summed across tasks."""
    items_df = materialize(
        rows.select(
            F.struct("*").alias("row"),
            F.struct(group).alias("group"),
            F.greatest(F.col(size).cast("long"), F.lit(1)).alias("size"),
            F.col(order).alias("order"),
        )
    )
    groups_df = items_df.groupBy("group").agg(
        F.min("order").alias("head"), F.count("*").alias("rows")
    )
    joined_df = attach(
        items_df, materialize(groups_df.where("rows > 1")), "group", "rows", "order"
    )
    joined_df = joined_df.withColumn("head", F.coalesce("head", "order")).drop("rows")
    sizes = {"start": F.col("size"), "place": F.lit(1)}
    return with_offsets(joined_df, ["head", "group", "order"], sizes)


def _find_shard_boundaries(groups_df: DataFrame, shards: int) -> list[int]:
    """Return each shard's first row index, collecting only a small sample of groups per shard.

    Unsampled spans are assumed to be splittable anywhere, so the capacity found by binary search
    is a lower bound. That bound is attained once every split falls on a known group boundary.
    Until then, spans containing a split are probed more finely. Greedy splitting leaves all slack
    in the last shard, so the splits are then rebalanced using the same refinement.
    """
    last_groups = [
        _Span(*row)
        for row in groups_df.orderBy(F.desc("start")).limit(shards).collect()
    ]
    if not last_groups:
        return [0]
    full_span = _Span(0, last_groups[0].end, 0, last_groups[0].end_row)
    known_groups, unresolved = last_groups, {full_span}
    while unresolved:
        probes = _PROBES_PER_SHARD * shards // len(unresolved)
        probed_df = groups_df.where(
            " OR ".join(_covers_probe_sql(span, probes) for span in sorted(unresolved))
        )
        known_groups = sorted(
            {*known_groups, *(_Span(*row) for row in probed_df.collect())}
        )
        capacity = 1 + bisect_left(
            range(1, full_span.end + 1),
            True,
            key=lambda candidate: len(_greedy_starts(known_groups, candidate, shards))
            <= shards,
        )
        starts = _greedy_starts(known_groups, capacity, shards)
        if not any(_find_unresolved_spans(known_groups, starts)):
            starts = _balanced_starts(known_groups, capacity, len(last_groups))
        unresolved = set(_find_unresolved_spans(known_groups, starts))

    row_by_offset = {g.start: g.first_row for g in known_groups} | {
        g.end: g.end_row for g in known_groups[:-1]
    }
    return [row_by_offset[start] for start in starts]


def _covers_probe_sql(span: _Span, probes: int) -> str:
    """Build a SQL predicate for groups covering any evenly spaced byte or row probe in a span."""

    def covers(start_col: str, end_col: str, low: int, high: int) -> str:
        return f"pmod({low} - `{start_col}`, {-((low - high) // probes)}) < `{end_col}` - `{start_col}`"

    by_size = covers("start", "end", span.start, span.end)
    by_rows = covers("first_row", "end_row", span.first_row, span.end_row)
    return f"start >= {span.start} AND start < {span.end} AND ({by_size} OR {by_rows})"


def _find_group_index(known_groups: list[_Span], offset: int) -> int:
    return bisect_right(known_groups, offset, key=lambda group: group.start) - 1


def _greedy_starts(known_groups: list[_Span], capacity: int, shards: int) -> list[int]:
    """Return start offsets of greedily filled shards, stopping once ``shards`` is exceeded."""
    starts, position = [], 0
    while position < known_groups[-1].end and len(starts) <= shards:
        starts.append(position)
        position = _max_shard_end(known_groups, position, capacity)
    return starts


def _floor_to_boundary(known_groups: list[_Span], offset: int) -> int:
    group = known_groups[_find_group_index(known_groups, offset)]
    return offset if offset >= group.end else group.start


def _max_shard_end(known_groups: list[_Span], start: int, capacity: int) -> int:
    """Return a shard's maximum end offset, including at least one group even if over capacity."""
    end = _floor_to_boundary(known_groups, start + capacity)
    return (
        end if end > start else known_groups[_find_group_index(known_groups, start)].end
    )


def _balanced_starts(
    known_groups: list[_Span], capacity: int, shards: int
) -> list[int]:
    """Return start offsets of exactly ``shards`` shards within capacity, maximizing the smallest."""

    def find_latest_starts(min_size: int) -> list[int] | None:
        """Move splits backward only as far as adjacent shards require; return None if infeasible."""
        splits = [0, *[known_groups[-1].end] * shards]
        previous_splits = None
        while splits != previous_splits:
            previous_splits = list(splits)
            for i in range(shards):
                splits[i + 1] = min(
                    splits[i + 1], _max_shard_end(known_groups, splits[i], capacity)
                )
            for i in reversed(range(shards)):
                if splits[-1] < known_groups[-1].end or splits[i + 1] < min_size:
                    return None
                splits[i] = min(
                    splits[i],
                    _floor_to_boundary(known_groups, splits[i + 1] - min_size),
                )
        return splits[:-1]

    sizes = range(1, capacity + 1)
    return find_latest_starts(
        bisect_left(sizes, True, key=lambda size: not find_latest_starts(size))
    )


def _find_unresolved_spans(
    known_groups: list[_Span], starts: list[int]
) -> Iterable[_Span]:
    for start in starts:
        index = _find_group_index(known_groups, start)
        if start > known_groups[index].end:
            prev_group = known_groups[index]
            next_group = known_groups[index + 1]
            yield _Span(
                prev_group.end,
                next_group.start,
                prev_group.end_row,
                next_group.first_row,
            )
