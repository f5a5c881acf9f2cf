"""Sample the documents of a raw corpus that resemble a target corpus.

Both corpora are modelled as bags of hashed word n-grams (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023). A document's weight is the mean log-ratio of its features
under the two models. Adding Gumbel noise and taking the top scores samples without replacement, in
proportion to the exponential of the weight. Weights and scores are integer millinats, and the noise
is derived from a hash of the id, so the sample is unaffected by partitioning or retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from desklens.llm.kernels.ngrams import NgramSettings, count_buckets, weigh_batches
from desklens.llm.scale import with_fields, with_offsets
from desklens.sources.workspace import materialize

_MILLINATS_PER_NAT = 1000
_METRIC_COLUMNS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class SamplingSettings:
    """Sample ``percent`` of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("the percentage to draw must be from 0 to 100")


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-ratios (``gains``) of target to raw frequency, with add-one smoothing."""

    gains: np.ndarray
    settings: NgramSettings = NgramSettings()

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        target: DataFrame,
        settings: NgramSettings = NgramSettings(),
        text_col: str = "text",
    ) -> "ImportanceModel":
        """Fit the model by counting every feature in the raw and target corpora.

        Each task emits one count per bucket, so no text is shuffled. A null text has no features,
        duplicate rows are all counted, and an empty table gives a uniform distribution.
        """
        raw_counts, target_counts = (
            1.0 + _bucket_counts(df, text_col, settings) for df in (raw, target)
        )
        ratios = target_counts * raw_counts.sum() / (raw_counts * target_counts.sum())
        return cls(
            np.floor(_MILLINATS_PER_NAT * np.log(ratios)).astype(np.int64), settings
        )

    def resample(
        self,
        docs: DataFrame,
        sampling: SamplingSettings = SamplingSettings(),
        keep: Sequence[str] | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return all rows with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

        Sampled rows are ranked from 1 by descending score, then ascending id; other rows have a
        null ``rank``. The id and the columns in ``keep`` (all by default) are passed through unless
        their names collide with those five columns.

        A null text or one with no words has weight 0. A null id gets the same noise as an empty id
        and sorts first in ties. Duplicate rows share a score but get distinct ranks, so the cutoff
        may fall between them. Empty input returns no rows. Each text is tokenized in full, which
        takes about 25 times its size in memory. Only rows that reach the cutoff score are shuffled.
        """
        columns = docs.columns if keep is None else dict.fromkeys([id_col, *keep])
        row = F.struct(*(f"`{name}`" for name in columns)).alias("row")
        texts = docs.select(row, F.col(text_col).alias("text"))
        schema = StructType([texts.schema["row"]])
        for name in _METRIC_COLUMNS:
            schema.add(name, "long")
        weighted = texts.mapInArrow(
            partial(weigh_batches, self.settings, self.gains), schema
        )
        with_id = weighted.withColumn("id", F.col("row")[id_col])
        scored = materialize(
            with_id.withColumn("score", F.col("weight") + _gumbel_noise(sampling.seed))
        )
        return with_fields(
            _rank_top_scores(scored, sampling), "row", *_METRIC_COLUMNS, "score", "rank"
        )


def _bucket_counts(
    docs: DataFrame, text_col: str, settings: NgramSettings
) -> np.ndarray:
    texts = docs.select(F.col(text_col).alias("text"))
    partials = texts.mapInArrow(
        partial(count_buckets, settings), "bucket long, features long"
    )
    buckets, feature_counts = (
        partials.groupBy("bucket").sum("features").toArrow().columns
    )
    counts = np.zeros(settings.buckets, np.int64)
    counts[buckets.to_numpy()] = feature_counts.to_numpy()
    return counts


def _gumbel_noise(seed: int) -> Column:
    hash_key = F.concat_ws("", F.lit(f"{seed}:"), F.col("id").cast("string"))
    uniform = (
        F.conv(F.sha2(hash_key, 256).substr(1, 8), 16, 10).cast("double") + 0.5
    ) / 2**32
    return F.floor(-_MILLINATS_PER_NAT * F.log(-F.log(uniform)))


def _rank_top_scores(scored: DataFrame, sampling: SamplingSettings) -> DataFrame:
    """Rank the sampled rows, sorting only those that reach a cutoff found from a score histogram.

    Scores are integer millinats, so there are roughly ten thousand distinct values at any scale.
    """
    is_eligible = F.col("n_words") >= sampling.min_words
    score_window = Window.orderBy(F.desc("score"))
    full_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = scored.where(is_eligible).groupBy("score").count()
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(score_window),
            "eligible": F.sum("count").over(full_window),
        }
    )
    with_sample_size = cumulative.selectExpr(
        "*", f"{sampling.percent} * eligible div 100 AS drawn"
    )
    cutoff, sample_size = (
        with_sample_size.where("so_far >= drawn")
        .agg(F.max("score"), F.max("drawn"))
        .first()
    )

    is_candidate = F.coalesce(
        is_eligible & (F.col("score") >= F.lit(cutoff)), F.lit(False)
    )
    ordered = with_offsets(
        scored.where(is_candidate).withColumn("deficit", -F.col("score")),
        ["deficit", "id"],
        {"ahead": F.lit(1)},
    )
    rank = F.when(F.col("ahead") < F.lit(sample_size), F.col("ahead") + 1).alias("rank")
    return ordered.select(*scored.columns, rank).unionByName(
        scored.where(~is_candidate), True
    )
