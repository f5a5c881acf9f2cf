"""Versioned Parquet tables for incremental writes, such as streaming micro-batches.

Each version is written to its own subfolder, so retries are idempotent. Output left by a failed
attempt is moved to ``_superseded``.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desklens.functions.frames import find_missing_rows
from desklens.operators.scale.lookup import Lookup
from desklens.sources import filesystem
from desklens.sources.filesystem import (
    join_path,
    exists,
    list_names,
    read_json,
    write_json,
)
from desklens.sources.tables import write_table

# Maps each partition folder name to the versions that contain its rows, oldest first.
_Layers = dict[str, list[str]]


def partition_by_id_range(column: str, ids: int = 1 << 20) -> str:
    """Return SQL that partitions by id range, so updates to recent ids scan few old rows."""
    return f"pmod({column} div {ids}, 4096)"


def partition_by_hash(column: str, num_partitions: int = 16) -> str:
    return f"pmod(xxhash64({column}), {num_partitions})"


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table partitioned by ``batch`` and the ``partition_by`` columns."""

    spark: SparkSession
    folder: str
    schema: str
    partition_by: Sequence[str] = ()

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one batch, replacing any earlier attempt, and return the written rows."""
        return _write_step(df, self.folder, f"batch={batch_id}", *self.partition_by)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch id less than ``before``."""
        paths = [self.folder] if exists(self.spark, self.folder) else []
        df = self.spark.read.schema(f"{self.schema}, batch bigint").parquet(*paths)
        return (df if before is None else df.where(F.col("batch") < before)).drop(
            "batch"
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key. Upserts access only affected partitions.

    ``partition`` is a SQL expression over the keys with at most a few thousand distinct values.
    Versions start at 0. Each stores its upserted rows and becomes visible once its commit marker
    exists. Reads merge a partition's changes into its latest snapshot, and a partition is compacted
    once it has more than ``compact_every`` layers. Null is a valid key. A row matching the SQL
    predicate ``removed`` is a tombstone that deletes its key.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    partition: str
    removed: str = "false"
    compact_every: int = 32

    def has(self, version: int) -> bool:
        return exists(self.spark, self._marker(version))

    def next_version(self) -> int:
        """Find the next version by binary search, since listing slows as commits accumulate."""
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda version: not self.has(version)
        )

    def commit(self, version: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key, unless already committed."""
        if self.has(version):
            return
        if version and not self.has(version - 1):
            raise ValueError(f"{self.folder} lacks the version before {version}")
        layers = self._layers(version)
        changes = _format_version_name("changes", version)
        snapshot = _format_version_name("snapshot", version)
        for part in self._publish(changes, df):
            layers.setdefault(part, []).append(changes)
        if to_compact := {
            part: versions
            for part, versions in layers.items()
            if len(versions) > self.compact_every
        }:
            layers = {
                part: versions
                for part, versions in layers.items()
                if part not in to_compact
            }
            layers |= {
                part: [snapshot]
                for part in self._publish(snapshot, self._current(to_compact))
            }
        write_json(self.spark, self._marker(version), layers)

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by the given version."""
        return self._scan([_format_version_name("changes", version)])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table as of the version preceding ``before``."""
        return self._current(self._layers(before))

    def matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but return only rows matching ``keys_df``, with partition pruning.

        ``keys_df`` needs only the key columns that determine the partition. Null keys never match.
        """
        layers = self._layers(before)
        if not layers:
            return self._scan([])
        key_lookup = Lookup.store(keys_df.distinct())
        partition_ids = key_lookup.rows.select(self._part()).distinct().collect()
        partitions = {f"part={partition_id}" for (partition_id,) in partition_ids}
        df = self._current(
            {part: versions for part, versions in layers.items() if part in partitions}
        )
        return key_lookup.attach(df, keys_df.columns, self.keys[-1], "inner").select(
            df.columns
        )

    def unseen(self, df: DataFrame, before: int) -> DataFrame:
        """Return the rows of ``df`` (one per key) whose keys were absent ``before`` a version."""
        return find_missing_rows(
            self.matching(df.select(*self.keys), before), df, self.keys
        )

    def _layers(self, before: int | None) -> _Layers:
        end_version = self.next_version() if before is None else before
        return (
            read_json(self.spark, self._marker(end_version - 1)) if end_version else {}
        )

    def _current(self, layers: _Layers) -> DataFrame:
        df = self._scan(
            [join_path(versions[0], part) for part, versions in layers.items()]
        )
        if change_paths := [
            join_path(name, part)
            for part, versions in layers.items()
            for name in versions[1:]
        ]:
            changes = self._scan(change_paths)
            join_condition = [df[key].eqNullSafe(changes[key]) for key in self.keys]
            latest_changes = (
                self._newest(changes) if max(map(len, layers.values())) > 2 else changes
            )
            df = latest_changes.unionByName(df.join(changes, join_condition, "anti"))
        return df.where(f"NOT ({self.removed})")

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*changes.columns), "_metadata.file_path").alias(
            "row"
        )
        return changes.groupBy(*self.keys).agg(latest_row).select("row.*")

    def _publish(self, name: str, df: DataFrame) -> list[str]:
        """Write rows by partition and return the folder names of the non-empty partitions."""
        casts = (
            f"cast({column} AS {dtype}) AS {column}"
            for column, dtype in self._scan([]).dtypes
        )
        typed = df.selectExpr(*casts).withColumn("part", self._part())
        _write_step(typed, self.folder, name, "part")
        entries = list_names(self.spark, join_path(self.folder, name))
        return [entry for entry in entries if entry.startswith("part=")]

    def _part(self) -> Column:
        return F.expr(f"nvl(bigint({self.partition}), 0)")

    def _marker(self, version: int) -> str:
        return join_path(
            self.folder, "_commits", f"{_format_version_name('version', version)}.json"
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(join_path(self.folder, folder) for folder in folders))


def _write_step(df: DataFrame, folder: str, name: str, *partition_by: str) -> DataFrame:
    spark = df.sparkSession
    path = join_path(folder, name)
    if exists(spark, path):
        filesystem.move(
            spark,
            path,
            join_path(folder, "_superseded", filesystem.unique_name("step")),
        )
    return write_table(df, folder, name, *partition_by)


def _format_version_name(prefix: str, version: int) -> str:
    """Return a name with a zero-padded version number, so paths sort by version."""
    return f"{prefix}-{version:012d}"
