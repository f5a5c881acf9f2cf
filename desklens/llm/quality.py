"""Rule-based quality filtering: compute text metrics once, then filter and ablate on a bitmask.

The ledger holds each document's metrics and one failure bit per rule. A policy is a versioned set
of rules, so changing a policy, comparing two, or ablating a rule never rescans the text.

A word is a run of characters other than ASCII whitespace, and a line is a newline-delimited segment
with at least one word. Null text is treated as empty: its metrics are zero and it fails only
``too_short``. Rows are evaluated independently, so duplicate rows and null ids are preserved.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklens.llm.scale import text_or_empty

# Failure condition for each rule. A rule's position determines its bit, so append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
    "too_long": "n_words > 100000",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """The ``rules`` a document must pass to be kept. Publish any change as a new version."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def rejects(self) -> Column:
        return F.col("failure_bits").bitwiseAND(self.mask) != 0


BASE_POLICY = Policy(1, ("too_short", "repeated_phrases"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "many_symbols",
        "repeated_lines",
        "few_letters",
        "mostly_capitals",
        "mostly_bullets",
        "many_ellipses",
    ),
)
STRICT_POLICY = Policy(3, (*STANDARD_POLICY.rules, "unfinished_lines", "too_long"))


def quality_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the metric columns and ``failure_bits``, replacing any columns with the same names.

    Rows are evaluated independently, including duplicates, and empty input yields no rows. Null
    text is treated as empty. Each text is processed whole, using tens of times its size in memory.
    """
    text = text_or_empty(text_col)
    words = F.array_remove(F.split(text, r"\s+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    parts = F.array(F.struct(words.alias("words"), lines.alias("lines")))
    # Binding the splits to a lambda variable evaluates each once. The generator also blocks
    # predicate pushdown, which would recompute the metrics for every rule.
    metrics = F.inline(
        F.transform(
            parts, lambda part: _compute_text_metrics(text, part.words, part.lines)
        )
    )
    metric_names = docs.select(metrics).columns
    metrics_df = docs.select(
        *(docs[f"`{name}`"] for name in docs.drop(*metric_names).columns), metrics
    )
    failure_bits = sum(
        F.expr(condition).cast("long") * RULE_BITS[name]
        for name, condition in RULES.items()
    )
    return metrics_df.withColumn("failure_bits", failure_bits)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` used to compute it."""
    return ledger.withColumns(
        {"kept": ~policy.rejects(), "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: Policy = STANDARD_POLICY, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, with exactly the input columns."""
    wrapped = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return quality_ledger(wrapped).where(~policy.rejects()).select("row.*")


def rule_ablations(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY, by: Sequence[str] = ()
) -> DataFrame:
    """Report each rule's impact under a policy, overall or grouped by the ``by`` columns.

    ``failing_documents`` counts the documents that fail the rule. ``decided_documents`` and
    ``decided_words`` cover those that fail no other rule in the policy, so removing the rule keeps
    them and adding it drops them. ``always_with_bits`` is the bitmask of the other rules that fail
    whenever this one does.
    """
    bitmask_counts = ledger.groupBy(*by, "failure_bits").agg(
        F.count("*").alias("_documents"), F.sum("n_words").alias("_words")
    )
    rules = [
        F.struct(F.lit(n).alias("rule"), F.lit(b).alias("bit"))
        for n, b in RULE_BITS.items()
    ]
    failure_bits = F.col("failure_bits")
    rule_bit = F.col("bit")
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0
    other_failures = failure_bits.bitwiseAND(F.bitwise_not(rule_bit))
    is_sole_failure = fails_rule & (other_failures.bitwiseAND(policy.mask) == 0)
    return (
        bitmask_counts.select("*", F.inline(F.array(*rules)))
        .groupBy(
            *by, "rule", (rule_bit.bitwiseAND(policy.mask) != 0).alias("in_policy")
        )
        .agg(
            F.sum(fails_rule.cast("long") * F.col("_documents")).alias(
                "failing_documents"
            ),
            F.sum(is_sole_failure.cast("long") * F.col("_documents")).alias(
                "decided_documents"
            ),
            F.sum(is_sole_failure.cast("long") * F.col("_words")).alias(
                "decided_words"
            ),
            F.bit_and(F.when(fails_rule, other_failures)).alias("always_with_bits"),
        )
    )


def compare_policies(
    ledger: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Aggregate document counts, word counts and failure bits by old and new policy verdict."""
    verdicts = (~old_policy.rejects()).alias("kept_before"), (
        ~new_policy.rejects()
    ).alias("kept_after")
    return ledger.groupBy(*verdicts).agg(
        F.count("*").alias("documents"),
        F.sum("n_words").alias("words"),
        F.bit_or("failure_bits").alias("failure_bits"),
    )


def _compute_text_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def count_lines_ending_with(pattern: str) -> Column:
        return count_matching_lines(rf"(?s)\A(?>.*\S)(?<={pattern})")

    word_chars = F.length(F.array_join(words, ""))
    counts = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_letters": word_chars - count_matches(r"[^\p{L}\s\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_matching_lines(r"\A\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": count_lines_ending_with(r"\.\.\.|…"),
        "n_finished_lines": count_lines_ending_with("[.!?\"'”»。！？]"),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words in repeated trigrams, sorting by 64-bit hash so duplicates are adjacent."""
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(
        starts, lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def get_word_positions(i: Column) -> Column:
            return F.array(
                *(
                    sorted_trigrams[i - lag].start + k
                    for lag in (0, 1)
                    for k in range(3)
                )
            )

        indices = F.sequence(F.lit(1), F.size(sorted_trigrams) - 1)
        duplicate_indices = F.filter(
            indices, lambda i: sorted_trigrams[i].hash == sorted_trigrams[i - 1].hash
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    trigrams = F.arrays_zip(hashes.alias("hash"), starts.alias("start"))
    count = F.transform(F.array(F.sort_array(trigrams)), count_covered_words)[0]
    return F.when(F.size(words) > 3, count).otherwise(0)
