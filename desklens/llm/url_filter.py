"""Filter URLs by rules, falling back to a character n-gram classifier when no rule matches.

One character model is fitted to accepted URLs and one to rejected URLs. Each is a variable-order
Markov model: Witten-Bell smoothing weights a long context by how often it was observed, and backs
off to shorter ones. A URL's score is its log-likelihood ratio per character, which isotonic
regression on held-out URLs calibrates into a rejection probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklens.llm.scale import attach, lower_bound, text_or_empty
from desklens.llm.url_rules import ALLOW, BLOCK, RuleTable, with_host_and_path
from desklens.operators.scale.balance import spread
from desklens.sources.workspace import materialize

_CLASSES = ("accepted", "rejected")
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
# A context outweighs its backoff after this many occurrences per distinct successor. Standard
# Witten-Bell uses 1, which overfits to the random parts of URLs, such as ids.
_BACKOFF_WEIGHT_PER_SUCCESSOR = 16
# Calibration clips scores to this magnitude in bins of 0.01, so it collects at most 4,001 rows.
_MAX_SCORE = 20.0


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, verdict: str, prefix: str) -> "UrlRule":
        """The rule for a host and an optional path, as in ``example.org/private/``."""
        host, slash, path = prefix.partition("/")
        if not host or host.endswith(":"):
            raise ValueError(f"a rule begins with a host, without a scheme: {prefix!r}")
        return cls(verdict, host.encode().lower().decode(), slash + path)


class _CalibrationBin(NamedTuple):
    """A score range with its rejected and total counts of held-out URLs."""

    low: float
    high: float
    rejected: int
    urls: int


@dataclass(frozen=True)
class UrlModel:
    """The accepted and rejected character models, as materialized count tables, with calibration.

    The rejection probability is a step function of the score, with thresholds ``edges`` and values
    ``probabilities``.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame
    edges: Sequence[float] = ()
    probabilities: Sequence[float] = (0.5,)

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, order: int = 4, holdout_share: float = 0.2
    ) -> "UrlModel":
        """Train on all rows of ``url`` and boolean ``rejected``, with contexts up to ``order``.

        Rows are deduplicated and those with a null are dropped. A calibration holdout is selected
        by URL hash. If the training split lacks either class, every probability is 0.5.
        """
        examples_df = materialize(
            labelled_df.select("url", "rejected").dropna().distinct()
        )
        is_holdout = F.pmod(F.xxhash64("url"), F.lit(1000)) < 1000 * holdout_share
        train_df = examples_df.where(~is_holdout)
        holdout_df = examples_df.where(is_holdout)
        model = cls(order, *_count_ngrams(spread(train_df, "url"), order))
        if train_df.select("rejected").distinct().count() < len(_CLASSES):
            return model

        clipped = F.greatest(F.least("score", F.lit(_MAX_SCORE)), F.lit(-_MAX_SCORE))
        scored_df = holdout_df.join(model.score(holdout_df), "url")
        bins_df = scored_df.groupBy(F.round(clipped, 2)).agg(*_class_counts())
        edges, probabilities = _fit_isotonic_calibration(sorted(bins_df.collect()))
        return replace(model, edges=edges, probabilities=probabilities)

    def score(self, urls_df: DataFrame) -> DataFrame:
        """Return ``score``, ``block_probability`` and the ``rows`` count per distinct ``url``.

        A null URL is scored as an empty string. Each distinct n-gram is smoothed only once.
        """
        distinct_df = urls_df.groupBy(text_or_empty("url").alias("url")).agg(
            F.count("*").alias("rows")
        )
        distinct_df = materialize(
            distinct_df.withColumn("url_number", F.monotonically_increasing_id())
        )
        ngrams_df = spread(distinct_df, "url_number").select(
            "url_number", _char_ngrams(self.order)
        )
        ratios_df = materialize(self._log_ratios(ngrams_df.groupBy("gram").count()))
        # Decimal sums are exact, so scores do not depend on summation order.
        total = F.sum(F.col("log_ratio").cast("decimal(8, 5)")).cast("double")
        scores = attach(ngrams_df, ratios_df, "gram", "count", "url_number").groupBy(
            "url_number"
        )
        scores = scores.agg((total / F.count("*")).alias("score"))
        edges = F.lit(list(self.edges)).cast("array<double>")
        bin_index = lower_bound(edges, len(self.edges), F.col("score"))
        probability = F.lit(list(self.probabilities))[bin_index]
        scored_df = distinct_df.join(scores, "url_number")
        return scored_df.select(
            "url", "score", probability.alias("block_probability"), "rows"
        )

    def _log_ratios(self, ngrams_df: DataFrame) -> DataFrame:
        """Compute the rejected-to-accepted log-likelihood ratio of each n-gram's last character."""
        levels_df = ngrams_df.select("*", _explode_suffixes(self.order)).withColumn(
            "context", _ngram_context()
        )
        levels_df = attach(levels_df, self.grams, "suffix", "seen", "gram").drop("seen")
        levels_df = attach(levels_df, self.contexts, "context", "seen", "gram")
        count_cols = [
            f"{name}{suffix}"
            for name in _CLASSES
            for suffix in ("", "_total", "_kinds")
        ]
        level = F.struct(
            F.length("context"),
            *(F.zeroifnull(name).alias(name) for name in count_cols),
        )
        sorted_levels = F.sort_array(F.collect_list(level)).alias("levels")
        by_ngram_df = levels_df.groupBy("gram", "count").agg(sorted_levels)

        def compute_likelihood(label: str) -> Column:
            def interpolate(backoff_prob: Column, level: Column) -> Column:
                weight = _BACKOFF_WEIGHT_PER_SUCCESSOR * level[f"{label}_kinds"]
                smoothed = F.try_divide(
                    level[label] + weight * backoff_prob,
                    level[f"{label}_total"] + weight,
                )
                return F.coalesce(smoothed, backoff_prob)

            return F.aggregate("levels", F.lit(_UNSEEN_CHAR_PROBABILITY), interpolate)

        log_ratio = F.log(
            compute_likelihood("rejected") / compute_likelihood("accepted")
        )
        return by_ngram_df.select("gram", "count", log_ratio.alias("log_ratio"))


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] | RuleTable,
    model: UrlModel | None = None,
    threshold: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict`` and model scores.

    The longest matching rule applies, with ties going to the first. Unmatched URLs are blocked if
    their ``block_probability`` exceeds ``threshold``. If no ``model`` is given, one is fitted to
    the URLs that match a rule. A URL that is null or lacks ``://`` has an empty host and path.
    Duplicate rows and null ids each produce a row, other columns are ignored, and empty input
    returns no rows. Each URL is scored in full, exploding to one row per character.

    A list of rules is inlined in the query plan. Use a :class:`RuleTable` for more than a few dozen.
    """
    urls_df = pages_df.select(
        F.col(id_col).alias("id"), text_or_empty(url_col).alias("url")
    )
    with_rule_df = _with_matching_rule(with_host_and_path(urls_df), rules)
    if model is None:
        model = UrlModel.fit(
            with_rule_df.withColumn("rejected", F.col("rule.verdict") == BLOCK)
        )

    predicted_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return attach(
        with_rule_df, materialize(model.score(urls_df)), "url", "rows", "id"
    ).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", predicted_verdict).alias("verdict"),
        "score",
        "block_probability",
    )


def _with_matching_rule(
    urls_df: DataFrame, rules: Sequence[UrlRule] | RuleTable
) -> DataFrame:
    if isinstance(rules, RuleTable):
        return attach(
            urls_df, materialize(rules.match(urls_df)), "url", "rows", "id"
        ).drop("rows")
    return urls_df.withColumn("rule", _longest_matching_rule(rules))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{host}")
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _count_ngrams(examples_df: DataFrame, order: int) -> tuple[DataFrame, DataFrame]:
    """Return per-class n-gram counts and each context's total and distinct successor counts.

    Only the longest n-grams are counted from the URLs. Shorter ones are derived as their suffixes.
    """
    longest_df = (
        examples_df.select("rejected", _char_ngrams(order))
        .groupBy("gram")
        .agg(*_class_counts())
    )
    by_suffix = longest_df.select(*_CLASSES, _explode_suffixes(order)).groupBy("suffix")
    ngrams_df = by_suffix.agg(*(F.sum(name).alias(name) for name in _CLASSES))
    ngrams_df = materialize(
        ngrams_df.withColumn("seen", F.col("accepted") + F.col("rejected"))
    )
    contexts_df = ngrams_df.groupBy(_ngram_context().alias("context")).agg(
        F.sum("seen").alias("seen"),
        *(F.sum(name).alias(f"{name}_total") for name in _CLASSES),
        *(F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in _CLASSES),
    )
    return ngrams_df, materialize(contexts_df)


def _class_counts() -> tuple[Column, Column]:
    rejected = F.col("rejected")
    return F.count_if(~rejected).alias("accepted"), F.count_if(rejected).alias(
        "rejected"
    )


def _char_ngrams(order: int) -> Column:
    """Explode a URL into n-grams: each character or end marker plus the ``order`` preceding ones."""
    padded = F.concat(F.lit(_START * order), F.lower("url"), F.lit(_END))
    ngram_pattern = rf"(?s)\G(?=(.{{{order + 1}}}))."
    return F.explode(F.regexp_extract_all(padded, F.lit(ngram_pattern), 1)).alias(
        "gram"
    )


def _explode_suffixes(order: int) -> Column:
    suffixes = [F.right("gram", F.lit(length + 1)) for length in range(order + 1)]
    return F.explode(F.array(*suffixes)).alias("suffix")


def _ngram_context() -> Column:
    return F.left("suffix", F.length("suffix") - 1)


def _fit_isotonic_calibration(
    bins: Sequence[tuple[float, int, int]],
) -> tuple[list[float], list[float]]:
    """Fit an increasing step function to sorted ``(score, accepted, rejected)`` counts.

    Uses the pool-adjacent-violators algorithm. Platt's smoothed targets keep probabilities strictly
    between 0 and 1. If the holdout lacks either class, the sign of the score decides.
    """
    accepted = sum(row[1] for row in bins)
    rejected = sum(row[2] for row in bins)
    if not accepted or not rejected:
        return _fit_isotonic_calibration([(-1.0, 1, 0), (1.0, 0, 1)])
    steps: list[_CalibrationBin] = []
    for score, bin_accepted, bin_rejected in bins:
        step = _CalibrationBin(score, score, bin_rejected, bin_accepted + bin_rejected)
        while (
            steps and steps[-1].rejected * step.urls >= step.rejected * steps[-1].urls
        ):
            last = steps.pop()
            step = _CalibrationBin(
                last.low, score, last.rejected + step.rejected, last.urls + step.urls
            )
        steps.append(step)
    min_prob = 1 / (accepted + 2)
    max_prob = (rejected + 1) / (rejected + 2)
    edges = [(lower.high + upper.low) / 2 for lower, upper in pairwise(steps)]
    return edges, [
        min_prob + (max_prob - min_prob) * step.rejected / step.urls for step in steps
    ]
