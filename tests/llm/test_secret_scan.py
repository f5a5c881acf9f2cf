import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from desklens.llm.kernels.candidates import FEATURES, CandidateFeatureExtractor
from desklens.llm.secret_scan import MASK, SecretScanner
from desklens.llm.starter_findings import generate_synthetic_findings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import make_dataframe

DICTIONARY = (
    "account before change garden network people service simple water window".split()
)


def _make_fake_credential(
    seed: int, size: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    """Generate a credential from random characters. All credentials in this file are fake."""
    return "".join(random.Random(seed).choices(alphabet, k=size))


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.starter(spark)


def test_high_precision_and_recall_on_held_out_findings(spark, scanner):
    findings = generate_synthetic_findings(spark, DICTIONARY, count=1500, seed=99)
    docs = findings.select(
        F.struct("start", "is_secret").alias("finding"), "text", "path"
    )
    results = scanner.scan(docs, id_col="finding", path_col="path")
    label = F.expr(
        "finding.is_secret AND finding.start >= start AND finding.start < end"
    )
    confusion_matrix = Counter(results.select(label, "is_secret").collect())
    true_pos = confusion_matrix[True, True]
    false_neg = confusion_matrix[True, False]
    false_pos = confusion_matrix[False, True]
    assert (
        true_pos > 0.95 * 750
        and false_neg < 0.03 * true_pos
        and false_pos < 0.04 * true_pos
    )
    assert confusion_matrix[False, False] > 600


def test_redacts_secrets_and_preserves_similar_non_secrets(spark, scanner):
    checksum = _make_fake_credential(1, 40, "0123456789abcdef")
    key_name = "RSA PRIVATE KEY"
    secrets = {
        '😀 é token = "{}" then': checksum,
        "DB_PASSWORD={}": _make_fake_credential(2, 14),
        "see {} here": "ghp_" + _make_fake_credential(3, 36),
        "mysql://root:{}@db.example.com/x": _make_fake_credential(4, 12),
        "{}\n": f"-----BEGIN {key_name}-----\n{_make_fake_credential(5, 400)}\n-----END {key_name}-----",
        "{}\n[the page was cut here]": f"-----BEGIN {key_name}-----\n{_make_fake_credential(6, 64)}\nQz9",
        'password = "{}"': "Xk3!pq9Tz;Zr8#Lm2Qw",
        "passwd = '{}'": "Xk3!,pq9TzZr8#Lm2Qw",
        '"secret": "{}",': "Xk3!pq9Tz Zr8#Lm2Qw",
        "login --password {} --verbose": _make_fake_credential(7, 15),
        "<password>{}</password>": _make_fake_credential(8, 15),
    }
    non_secrets = [
        *EDGE_CASE_TEXTS,
        f"fixed in commit {checksum} last week",
        'api_key = "your_api_key_here"',
        "password: ${DB_PASSWORD}",
        "call AbstractWindowServiceFactory2 first",
        "key" * 100_000,
        'password: "Please choose something longer"',
        "use the --token option instead",
        generate_prose(random.Random(1), 20),
    ]
    leaks = [template.format(value) for template, value in secrets.items()]
    masked = [template.format(MASK) for template in secrets]
    texts = [*leaks, *leaks, "\n".join(leaks), *non_secrets]
    docs = with_conflicting_columns(documents(spark, ((None, text) for text in texts)))
    redacted = scanner.redact(docs)
    assert redacted.columns == docs.columns
    expected = Counter([*masked, *masked, "\n".join(masked), *non_secrets])
    assert Counter(row.text for row in redacted.collect()) == expected


def test_fit_learns_benign_paths_and_context_words_from_findings(spark):
    def make_finding(seed: int) -> tuple:
        path = ("fixtures/a", "live/a")[seed % 2]
        word = ("sandbox", "billing")[seed // 2 % 2]
        return (
            f"{word} token={_make_fake_credential(seed, 30)}",
            path,
            14,
            seed % 4 == 3,
        )

    schema = "text string, path string, start long, is_secret boolean"
    rows = [*map(make_finding, range(200)), (None, None, None, None)]
    scanner = SecretScanner.fit(
        make_dataframe(spark, schema, rows), DICTIONARY, max_findings=150, trees=15
    )
    unseen = make_dataframe(spark, schema, list(map(make_finding, range(200, 260))))
    results = scanner.scan(
        unseen.withColumnRenamed("is_secret", "truth"), "truth", path_col="path"
    )
    assert [row.truth == row.is_secret for row in results.collect()] == [True] * 60
    with pytest.raises(ValueError, match="both secrets and false alarms"):
        SecretScanner.fit(unseen.where("is_secret"), DICTIONARY)


def test_fit_learns_rare_path_word_among_500_more_frequent_words(spark):
    rng = random.Random(9)
    paths = [*words(rng, 500) * 9, *["fixtures"] * 8]
    rows = [
        (f"token={_make_fake_credential(n, 30)}", path, 6, path != "fixtures")
        for n, path in enumerate(paths)
    ]
    schema = "text string, path string, start long, is_secret boolean"
    scanner = SecretScanner.fit(make_dataframe(spark, schema, rows), DICTIONARY)
    unseen = [
        (f"token={_make_fake_credential(9000, 30)}", path, 6, None)
        for path in ("fixtures", paths[0])
    ]
    results = scanner.scan(
        make_dataframe(spark, schema, unseen), "path", path_col="path"
    )
    assert dict(results.select("path", "is_secret").collect()) == {
        "fixtures": False,
        paths[0]: True,
    }


def test_candidate_span_and_features_match_hand_computed_values():
    text = 'é old apiKey = "water12AB;" is set now'
    (match,) = CandidateFeatureExtractor(["water"]).describe(text, "src/MainApp.py")
    assert (match["kind"], text[match["start"] : match["end"]]) == (
        "assignment",
        "water12AB;",
    )
    context = [f"near:{word}" for word in ("old", "api", "key", "is", "set")]
    assert match["words"] == [
        "last:key",
        *context,
        "path:src",
        "path:main",
        "path:app",
        "path:py",
    ]
    ratios = [0.2, 0.2, 0.1, 3 / 9, 2 / 9, 5 / 9, 0.5]
    assert match["numbers"] == pytest.approx([2, 10, math.log2(10), *ratios, 0, 0, 0])


def _reference_features(value: str, dictionary: list[str]) -> dict[str, float]:
    """Compute reference features for an ASCII value using regexes and arrays instead of loops."""
    shape = value
    for pattern, marker in (
        ("[^0-9A-Za-z]", "#"),
        ("[0-9]", "9"),
        ("[A-Z]", "A"),
        ("[a-z]", "a"),
    ):
        shape = re.sub(pattern, marker, shape)
    size, lower = len(value), value.lower()
    char_probs = np.unique(list(value), return_counts=True)[1] / size
    word_pattern = "|".join(sorted(dictionary, key=len, reverse=True))
    is_rare = [
        all(lower[n : n + 2] not in word for word in dictionary)
        for n in range(size - 1)
    ]
    return {
        "length": size,
        "entropy": -char_probs @ np.log2(char_probs),
        "digits": shape.count("9") / size,
        "capitals": shape.count("A") / size,
        "symbols": shape.count("#") / size,
        "class_changes": (len(re.findall(r"(.)\1*", shape)) - 1) / (size - 1),
        "stepwise": np.isin(np.diff(list(lower.encode())), (0, 1)).mean(),
        "rare_pairs": np.mean(is_rare),
        "dictionary_coverage": len("".join(re.findall(word_pattern, lower))) / size,
        "is_hex": set(value) <= set(string.hexdigits),
        "has_vendor_prefix": value[:4] == "ghp_",
        "has_brackets": bool(set(value) & set("<({[")),
    }


def test_spans_and_features_of_injected_values_match_reference():
    rng = random.Random(5)
    extractor = CandidateFeatureExtractor(DICTIONARY)
    fragments = [
        *DICTIONARY,
        "Window",
        "ghp_",
        "abc",
        "123",
        "fF",
        "00",
        "Zq",
        "(x",
        "; ",
        ",!",
    ]
    templates = {
        'password = "{}"': "assignment",
        "--token '{}'": "option",
        "<key>{}</key>": "element",
    }
    for _ in range(500):
        # Fake values assembled from random fragments.
        value = "".join(rng.choices(fragments, k=rng.randint(3, 9)))
        template, kind = rng.choice(list(templates.items()))
        prefix = "é " * rng.randrange(5)
        (match,) = extractor.describe(f"{prefix}{template.format(value)} then", "")
        start = len(prefix) + template.index("{")
        assert (match["kind"], match["start"], match["end"]) == (
            kind,
            start,
            start + len(value),
        )
        expected = _reference_features(value, DICTIONARY)
        assert match["numbers"][1:] == pytest.approx(
            [float(expected[name]) for name in FEATURES[1:]]
        )


def test_detects_exactly_the_secret_tokens_in_sample_documents(spark, tables, scanner):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    token_re = re.compile(r'token = "([0-9a-fA-F]{40})"')
    expected = [
        (d.doc_id, *m.span(1))
        for d in docs.collect()
        for m in token_re.finditer(d.text)
    ]
    detected = scanner.scan(docs).where("is_secret").select("doc_id", "start", "end")
    assert expected and sorted(detected.collect()) == sorted(expected)
