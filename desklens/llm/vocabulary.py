"""Per-language term vocabularies, and term counts by vocabulary ordinal.

Spark sorts the retained terms and assigns their ordinals. Each term range is compiled into a minimal
acyclic finite-state transducer (FST) in a separate task, so no step holds the whole vocabulary
unless its measured size is small.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from desklens.llm.kernels import tallies
from desklens.llm.kernels import terms as kernel
from desklens.llm.scale import broadcast_if_small, with_offsets
from desklens.operators.scale.balance import get_parallelism
from desklens.operators.scale.lookup import Lookup
from desklens.sources.workspace import materialize

_TERM_KEYS = "group long, ordinal long"
_WORD_KEYS = "first_ordinal long, group long, key binary"
_WORDS_PER_PART = 1_000_000


@dataclass(frozen=True)
class TermVocabulary:
    """A vocabulary of ``terms`` (``lang``, ``term``, ``ordinal``) and its FST ``shards``.

    A term is a run of lower-cased ASCII letters and non-ASCII characters. Within a language,
    ordinals follow UTF-8 byte order.
    """

    terms: DataFrame
    shards: Lookup

    @classmethod
    def build(
        cls, texts: DataFrame, min_documents: int, shard_terms: int
    ) -> "TermVocabulary":
        """Build a vocabulary of terms in the ``text`` of at least ``min_documents`` rows per ``lang``."""
        document_counts = _aggregate_counts(
            texts.select("lang", "text"), kernel.count_documents, "key binary"
        )
        frequent_terms = materialize(
            document_counts.where(F.col("count") >= min_documents).select("key")
        )
        indexed_terms = materialize(
            with_offsets(frequent_terms, ["key"], {"ordinal": F.lit(1)})
        )
        shards = indexed_terms.groupBy(
            F.expr(f"ordinal div {shard_terms}")
        ).applyInArrow(
            kernel.build_shard, "first_ordinal long, first_key binary, arcs binary"
        )
        terms = indexed_terms.selectExpr(
            "substring_index(string(key), char(0), -1) AS term",
            "string(substring(key, 1, length(key) - octet_length(term) - 1)) AS lang",
            "ordinal",
        )
        return cls(terms, Lookup.store(shards))

    def recount(self, texts: DataFrame) -> DataFrame:
        """Return the nonzero ``count`` of each vocabulary term by ``group`` and ``ordinal``.

        Group IDs must be below 2 ** 31. Small FSTs are broadcast and applied map-side. Otherwise
        each task counts its distinct words, which are shuffled to the shard covering their key
        range. In that case only the first key of each range is sent to every task.
        """
        count_terms = (
            self._count_in_place
            if self.shards.fits_broadcast
            else self._count_at_shards
        )
        return count_terms(texts.select("group", "lang", "text"))

    def _count_in_place(self, texts: DataFrame) -> DataFrame:
        sorted_shards = self.shards.rows.toArrow().sort_by("first_ordinal")
        broadcast_shards = texts.sparkSession.sparkContext.broadcast(sorted_shards)
        count_ordinals = kernel.count_ordinals
        return _aggregate_counts(
            texts,
            lambda batches: count_ordinals(broadcast_shards.value, batches),
            _TERM_KEYS,
        )

    def _count_at_shards(self, texts: DataFrame) -> DataFrame:
        shards = self.shards.rows
        shard_bounds = shards.drop("arcs").toArrow().sort_by("first_ordinal")
        word_counts = materialize(
            _aggregate_counts(
                texts, partial(kernel.count_keys, shard_bounds), _WORD_KEYS
            )
        )

        # Salt skewed key ranges, replicating the shard's FST for each salt value.
        num_salts = F.ceil(F.count("*") / _WORDS_PER_PART).alias("parts")
        salt_counts = broadcast_if_small(
            word_counts.groupBy("first_ordinal").agg(num_salts)
        )

        def group_by_salted_key(df: DataFrame, salt_sql: str) -> GroupedData:
            salted = df.join(salt_counts, "first_ordinal").selectExpr(
                *df.columns, f"{salt_sql} AS part"
            )
            return salted.groupBy("first_ordinal", "part")

        replicated_shards = group_by_salted_key(
            shards, "explode(sequence(0L, parts - 1))"
        )
        cogrouped = replicated_shards.cogroup(
            group_by_salted_key(word_counts, "pmod(xxhash64(group, key), parts)")
        )
        return cogrouped.applyInArrow(
            kernel.translate_keys, f"{_TERM_KEYS}, count long"
        )


def _aggregate_counts(texts: DataFrame, count: Callable, keys: str) -> DataFrame:
    """Apply ``count`` to each partition and sum the partial counts by ``keys``.

    Most words are rare, so a task emits nearly half as many counts as it reads words. The counts
    are shuffled and merged as arrays, leaving far fewer rows for Spark's final aggregation.
    """
    num_buckets = get_parallelism(texts.sparkSession)
    schema = f"{keys}, count long"
    bundle = tallies.bundle
    partial_counts = texts.mapInArrow(
        lambda batches: bundle(num_buckets, count(batches)),
        f"bucket int, entries array<struct<{schema}>>",
    )
    merged = partial_counts.repartitionById(num_buckets, "bucket").mapInArrow(
        tallies.merge, schema
    )
    return merged.groupBy(*merged.columns[:-1]).agg(F.sum("count").alias("count"))
