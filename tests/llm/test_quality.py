import random
import re
from collections import Counter

from pyspark.sql import functions as F

from desklens.llm import quality, queries
from desklens.llm.quality import BASE_POLICY, RULE_BITS, STANDARD_POLICY, STRICT_POLICY
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import make_dataframe, get_physical_plan, records

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _reference_metrics(text: str) -> tuple:
    tokens = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    covered = {
        i + k for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for k in range(3)
    }
    symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    tokens = ["a", "b", "ab", "#", "é", " ", " ", "\n", "\t", "\r"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(tokens, k=size)) for size in range(120)),
    ]
    texts.append(" ".join(rng.choices(words(rng, 60), k=100_000)))
    metrics = quality.quality_ledger(documents(spark, enumerate(texts)))
    actual = sorted(metrics.select("doc_id", *BASE_METRICS).collect())
    assert [row[1:] for row in actual] == [
        _reference_metrics(text or "") for text in texts
    ]


def test_each_rule_violation_sets_only_its_own_failure_bit(spark):
    rng = random.Random(2)
    lines = [generate_prose(rng, 1) for _ in range(12)]
    clean = "\n".join(lines)
    # Synthetic texts, each deliberately corrupted to violate one rule.
    violations = {
        "too_short": lines[0],
        "repeated_phrases": " ".join(lines[:2] * 6),
        "odd_word_length": " ".join(word * 5 for word in words(rng, 60)) + ".",
        "many_symbols": clean.replace(" ", "# ", 30),
        "repeated_lines": clean
        + "".join(f"\nyes.\n{w}." * 2 + "\nyes." for w in words(rng, 12)),
        "few_letters": clean.replace(" ", "1234567 ", 70),
        "mostly_capitals": clean.upper(),
        "mostly_bullets": "\n".join(f" • {line}" for line in lines),
        "many_ellipses": clean.replace(".\n", "... \n", 5),
        "unfinished_lines": clean.replace(".", ""),
        "too_long": " ".join(words(rng, 100_001)) + ".",
    }
    texts = [clean, None, *violations.values()]
    metrics = quality.quality_ledger(documents(spark, enumerate(texts)))
    results = quality.apply_policy(metrics).select("doc_id", "failure_bits", "kept")
    expected = [
        (RULE_BITS[name], name not in STANDARD_POLICY.rules) for name in violations
    ]
    assert list(violations) == list(RULE_BITS)
    assert [row[1:] for row in sorted(results.collect())] == [
        (0, True),
        (1, False),
        *expected,
    ]


def test_ablations_and_policy_comparisons_are_computed_from_failure_bits(spark):
    short, symbols, long = (
        RULE_BITS[name] for name in ("too_short", "many_symbols", "too_long")
    )
    rows = [(0, 100), (short, 10), (short, 20), (short | symbols, 5)]
    rows += [(long, 7), (long | symbols, 9)]
    metrics = make_dataframe(spark, "failure_bits long, n_words long", rows)
    rules = records(quality.rule_ablations(metrics), "rule")
    assert rules["too_short"][1:] == (True, 3, 2, 30, 0)
    assert rules["many_symbols"][1:] == (True, 2, 1, 9, 0)
    assert rules["too_long"][1:] == (False, 2, 1, 7, 0)
    assert rules["few_letters"][1:] == (True, 0, 0, 0, None)
    assert sorted(
        quality.compare_policies(metrics, BASE_POLICY, STRICT_POLICY).collect()
    ) == [
        (False, False, 3, 35, short | symbols),
        (True, False, 2, 16, long | symbols),
        (True, True, 1, 100, 0),
    ]


def test_filter_preserves_all_columns_and_tokenizes_each_text_once(spark):
    clean = generate_prose(random.Random(3), 12)
    docs = with_conflicting_columns(
        documents(spark, [(1, clean), (1, clean), (None, clean), (2, None)])
    )
    docs = docs.withColumn("n_words", F.lit("extra")).repartition(2)
    filtered = quality.filter_by_policy(docs)
    assert get_physical_plan(filtered).count("array_remove") == 1
    assert Counter(filtered.collect()) == Counter(
        docs.where("text IS NOT NULL").collect()
    )


def test_filter_decisions_match_quality_labels(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    results = (
        queries.quality_verdicts(spark, tables)
        .where("n_words >= 50")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        results.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
