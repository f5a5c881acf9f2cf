"""Join a large fact table to a lookup table whose size grows with the data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from desklens.operators.scale.balance import HotKeys, find_hot_keys
from desklens.sources.filesystem import size_in_bytes
from desklens.sources.workspace import new_scratch_path

# Maximum table size to broadcast. It may exceed Spark's own threshold because the size is
# measured rather than estimated. Disabling Spark's automatic broadcasts also disables these.
BROADCAST_BYTES_SETTING = "spark.desklens.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_SALTS_PER_TASK = 4
_SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of known size.

    A table within the broadcast threshold is broadcast to avoid shuffling the fact table.
    Otherwise it uses a shuffle join, with hot keys salted.
    """

    rows: DataFrame
    stored_bytes: int
    hot_keys: HotKeys | None = None

    @classmethod
    def store(cls, df: DataFrame, path: str | None = None) -> "Lookup":
        """Write ``df`` as uncompressed Parquet, so the size on disk reflects the data size."""
        spark = df.sparkSession
        path = path or new_scratch_path(spark, "lookup")
        df.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="none"
        )
        return cls.open(spark, path, df.schema)

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> "Lookup":
        """Load a table written by :meth:`store`."""
        reader = spark.read.schema(schema) if schema else spark.read
        return cls(reader.parquet(path), size_in_bytes(spark, path))

    @property
    def fits_broadcast(self) -> bool:
        conf = self.rows.sparkSession.conf
        threshold = int(
            conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
        )
        broadcast_disabled = conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        return self.stored_bytes <= threshold and not broadcast_disabled

    def where(self, condition: Column | str) -> "Lookup":
        return replace(self, rows=self.rows.where(condition))

    def select(self, *columns: Column | str) -> "Lookup":
        return replace(self, rows=self.rows.select(*columns))

    def balanced_for(self, facts: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Detect hot keys once, for reuse across joins to ``facts`` or rows derived from it."""
        if self.fits_broadcast or self.hot_keys is not None:
            return self
        return replace(
            self, hot_keys=find_hot_keys(_with_key_hash(facts, keys), ["_key"])
        )

    def deal(
        self, facts: DataFrame, keys: Sequence[str], id_column: str, num_partitions: int
    ) -> DataFrame:
        """Repartition ``facts`` once for all joins to this table and all per-fact aggregations.

        Aggregations need no further shuffle if their keys include ``id_column`` and
        :func:`get_partition_columns`. Call this on the result of :meth:`balanced_for` for the
        same facts, so that every join uses the same salts.
        """
        if self.fits_broadcast:
            return facts.repartition(num_partitions, id_column)
        if self.hot_keys.rows is not None:
            facts = self._salted(facts, keys, F.pmod(F.xxhash64(id_column), _salts()))
        return facts.repartition(num_partitions, *get_partition_columns(facts, keys))

    def attach(
        self, facts: DataFrame, keys: Sequence[str], id_column: str, how: str = "left"
    ) -> DataFrame:
        """Join ``facts`` to this table. ``id_column`` distinguishes rows with the same join key.

        In a shuffle join, each hot key is salted in proportion to its row count, and only the
        lookup rows for hot keys are replicated. A null key can also be hot.
        """
        keys = list(keys)
        if self.fits_broadcast:
            return facts.join(F.broadcast(self.rows), keys, how)
        balanced = self.balanced_for(facts, keys)
        if balanced.hot_keys.rows is None:
            return facts.join(self.rows, keys, how)

        replicated_lookup = balanced._salted(
            self.rows, keys, F.explode(F.sequence(F.lit(0), _salts() - 1))
        )
        if _SALT_COLUMN in facts.columns:
            return facts.join(replicated_lookup, [*keys, _SALT_COLUMN], how)
        salted_facts = balanced._salted(
            facts, keys, F.pmod(F.xxhash64(id_column), _salts())
        )
        return salted_facts.join(replicated_lookup, [*keys, _SALT_COLUMN], how).drop(
            _SALT_COLUMN
        )

    def _salted(self, df: DataFrame, keys: Sequence[str], salt: Column) -> DataFrame:
        threshold, hot_keys = self.hot_keys
        hot_keys = hot_keys.select(
            "_key", F.ceil(_SALTS_PER_TASK * F.col("size") / threshold).alias("_salts")
        )
        with_salt_counts = _with_key_hash(df, keys).join(hot_keys, "_key", "left")
        return with_salt_counts.withColumn(_SALT_COLUMN, salt).drop("_key", "_salts")


def get_partition_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the extra grouping columns that preserve the partitioning from :meth:`Lookup.deal`."""
    return [*keys, _SALT_COLUMN] if _SALT_COLUMN in df.columns else list(keys)


def _salts() -> Column:
    return F.coalesce("_salts", F.lit(1))


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn("_key", F.xxhash64(*keys))
