"""Measure how term distributions differ between corpus sources within each language.

A source that diverges from all others may be spam or mislabelled, and two nearly identical sources
may be mirrors. The metric is Pearson's chi-squared divergence between smoothed term frequencies.
Frequencies are scaled by 10 ** 9 and use integer arithmetic, so results are exact and reproducible.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from desklens.llm.kernels.divergences import compare_tiles
from desklens.llm.scale import broadcast_if_small, text_or_empty, with_offsets
from desklens.llm.vocabulary import TermVocabulary
from desklens.operators.scale.concurrency import run_concurrently
from desklens.operators.scale.lookup import Lookup
from desklens.sources.workspace import materialize

_PROBABILITY_SCALE = 1_000_000_000


@dataclass(frozen=True)
class DivergenceSettings:
    """Settings for the source divergence audit.

    A language's vocabulary holds the terms found in at least ``min_documents`` of its documents.

    The last three settings limit per-task memory and do not affect results. Each transducer holds
    ``shard_terms`` terms, and sources are compared in tiles of ``tile_sources`` by
    ``tile_sources``, ``block_terms`` terms at a time.
    """

    min_documents: int = 3
    top_terms: int = 200
    shard_terms: int = 100_000
    block_terms: int = 8192
    tile_sources: int = 128


def audit_sources(
    docs: DataFrame,
    settings: DivergenceSettings = DivergenceSettings(),
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Compute pairwise source divergences and each source's most overrepresented terms.

    Returns the columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Within a source or language, a vocabulary term has the scaled probability ``p = 1 + 10 ** 9 *
    (count + 1) // (occurrences + terms)``. It contributes ``(p - q) ** 2 // q`` against a reference
    probability ``q``. Where ``part`` is ``pair``, the items are the other sources in the language,
    and the value is summed over the vocabulary. Where it is ``term``, the items are the top
    ``top_terms`` terms that occur in the source and are more frequent there than in the language
    overall. Rows are ranked by descending value, with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as an empty string. A source with no terms still gets
    pair rows, and their value is 0 if the language's vocabulary is empty. Duplicate rows are all
    counted, other columns are ignored, and empty input returns no rows. Texts are scanned twice and
    are not shuffled unless the source list is too large to broadcast. Each text is tokenized in
    full, which takes about 15 times its size in memory.
    """
    columns = {"lang": lang_col, "source": source_col, "text": text_col}
    texts = docs.select(
        *(text_or_empty(column).alias(name) for name, column in columns.items())
    )
    vocabulary, group_ids = run_concurrently(
        docs.sparkSession,
        lambda: TermVocabulary.build(
            texts, settings.min_documents, settings.shard_terms
        ),
        lambda: _assign_group_ids(texts),
    )
    counts = materialize(
        vocabulary.recount(group_ids.attach(texts, ["lang", "source"], "text"))
    )
    group_stats = _compute_group_stats(group_ids, counts, vocabulary, settings)
    term_probs = group_stats.attach(counts, ["group"], "ordinal").withColumn(
        "share", _scaled_probability("count", "occurrences")
    )
    other_sources = group_ids.select(
        F.col("group").alias("other"), F.col("source").alias("item")
    )
    pairs = other_sources.attach(
        _compare_sources(group_stats.rows, term_probs), ["other"], "group"
    )
    top_terms = broadcast_if_small(
        _top_overrepresented_terms(term_probs, settings.top_terms)
    )
    terms = vocabulary.terms.withColumnRenamed("term", "item").join(
        top_terms, "ordinal"
    )

    def tag_part(name: str, df: DataFrame) -> DataFrame:
        return df.select("group", F.lit(name).alias("part"), "item", "value", "rank")

    report = group_ids.attach(
        tag_part("pair", pairs).union(tag_part("term", terms)), ["group"], "item"
    )
    return report.select("lang", "source", "part", "item", "value", "rank")


def _scaled_probability(count_expr: str, total_expr: str) -> Column:
    """Compute the smoothed probability in decimals, as scaled counts can overflow 64 bits."""
    scaled = f"cast({count_expr} + 1 AS decimal(19)) * {_PROBABILITY_SCALE}"
    return F.expr(f"1 + {scaled} div greatest({total_expr} + terms, 1)")


def _assign_group_ids(texts: DataFrame) -> Lookup:
    """Assign a sequential ``group`` id to each (language, source) pair, in sorted order."""
    sources = materialize(texts.select("lang", "source").distinct())
    return Lookup.store(with_offsets(sources, ["lang", "source"], {"group": F.lit(1)}))


def _compute_group_stats(
    group_ids: Lookup,
    counts: DataFrame,
    vocabulary: TermVocabulary,
    settings: DivergenceSettings,
) -> Lookup:
    """Compute per-group and per-language totals, and each language's tile and block layout."""
    occurrences = counts.groupBy("group").agg(F.sum("count").alias("occurrences"))
    vocab_sizes = vocabulary.terms.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = (
        group_ids.rows.join(occurrences, "group", "left")
        .join(vocab_sizes, "lang", "left")
        .fillna(0)
    )
    lang_window = Window.partitionBy("lang")
    first_group = F.min("group").over(lang_window)
    num_sources = F.count("*").over(lang_window)
    return Lookup.store(
        totals.select(
            *("group", "occurrences", "terms"),
            _scaled_probability("0", "occurrences").alias("unseen"),
            first_group.alias("language"),
            F.sum("occurrences").over(lang_window).alias("lang_occurrences"),
            F.floor((F.col("group") - first_group) / settings.tile_sources).alias(
                "tile"
            ),
            F.ceil(num_sources / settings.tile_sources).alias("tiles"),
            F.greatest(F.ceil(F.col("terms") / settings.block_terms), F.lit(1)).alias(
                "blocks"
            ),
        )
    )


def _compare_sources(group_stats: DataFrame, term_probs: DataFrame) -> DataFrame:
    """Compute pairwise divergences on in-task arrays, avoiding a row per term and source pair."""

    def group_by_tile_pair(
        df: DataFrame, block_expr: str, *columns: str
    ) -> GroupedData:
        both_orders = "array_distinct(array(array(tile, other), array(other, tile)))"
        tile_pairs = f"explode(flatten(transform(sequence(0, tiles - 1), other -> {both_orders})))"
        exploded = df.withColumn("block", F.expr(block_expr)).withColumn(
            "met", F.expr(tile_pairs)
        )
        key_cols = ("language", "block", "ours", "theirs")
        value_cols = ("group", *columns)
        keyed = exploded.selectExpr(
            "language", "block", "met[0]", "met[1]", *value_cols
        )
        return keyed.toDF(*key_cols, *value_cols).groupBy(*key_cols)

    sources = group_by_tile_pair(
        group_stats, "explode(sequence(0, blocks - 1))", "tile", "unseen", "terms"
    )
    cogrouped = sources.cogroup(
        group_by_tile_pair(term_probs, "ordinal % blocks", "ordinal", "share")
    )
    partials = cogrouped.applyInArrow(
        compare_tiles, "group long, other long, value long"
    )
    return _with_rank(
        partials.groupBy("group", "other").agg(F.sum("value").alias("value")), "other"
    )


def _top_overrepresented_terms(term_probs: DataFrame, top_terms: int) -> DataFrame:
    """Return the ``top_terms`` most overrepresented terms for each source.

    A term's window partition has one row per source. Tasks apply a local top-k before the shuffle.
    """
    pooled = term_probs.withColumn(
        "pooled", F.sum("count").over(Window.partitionBy("ordinal"))
    )
    overrepresented = pooled.withColumn(
        "q", _scaled_probability("pooled", "lang_occurrences")
    ).where("share > q")
    scored = overrepresented.selectExpr(
        "group", "ordinal", "(share - q) * (share - q) div q AS value"
    )
    return _with_rank(scored, "ordinal").where(F.col("rank") <= top_terms)


def _with_rank(df: DataFrame, tiebreak_col: str) -> DataFrame:
    rank_window = Window.partitionBy("group").orderBy(F.desc("value"), tiebreak_col)
    return df.withColumn("rank", F.row_number().over(rank_window))
