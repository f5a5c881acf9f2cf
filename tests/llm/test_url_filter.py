import math
import random
from collections import Counter, defaultdict

from pytest import approx

from desklens.llm.queries import URL_RULES
from desklens.llm.url_filter import UrlModel, UrlRule, classify_urls
from tests.llm.samples import with_conflicting_columns, words
from tests.support import make_dataframe

LABELLED_URL_SCHEMA = "url string, rejected boolean"


def _log_likelihood(url: str, train_urls: set[str], order: int) -> float:
    def extract_ngrams(text: str) -> list[tuple[str, str]]:
        padded = "\x02" * order + text.lower() + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    transition_counts = defaultdict(Counter)
    for context, character in (
        ngram for text in train_urls for ngram in extract_ngrams(text)
    ):
        for start in range(order + 1):
            transition_counts[context[start:]][character] += 1
    total = 0.0
    for context, character in extract_ngrams(url):
        prob = 1 / 256
        for start in range(order, -1, -1):
            if counts := transition_counts[context[start:]]:
                smoothing = 16 * len(counts)
                prob = (counts[character] + smoothing * prob) / (
                    counts.total() + smoothing
                )
        total += math.log(prob)
    return total / (len(url) + 1)


def _make_synthetic_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate synthetic labelled URLs with 10% label noise."""
    rng, rows = random.Random(seed), []
    for word in words(rng, count):
        is_spam = rng.random() < 0.3
        topic = rng.choice(
            ["casino-win", "cheap-pills"] if is_spam else ["library", "museum"]
        )
        url = f"https://{word}-{topic}.example/{rng.randrange(99)}"
        rows.append((url, is_spam != (rng.random() < 0.1)))
    return rows


def test_scores_match_reference_smoothed_markov_models(spark):
    train_rows = _make_synthetic_urls(1, 60)
    labelled_df = make_dataframe(
        spark,
        LABELLED_URL_SCHEMA,
        [*train_rows, *train_rows[:5], (None, True), ("x", None)],
    )
    model = UrlModel.fit(labelled_df, order=3, holdout_share=0)
    urls = [url for url, _ in _make_synthetic_urls(2, 20)] + [
        "",
        "HTTP://É😀\n",
        "a/" * 5000,
    ]
    scores = dict(
        model.score(make_dataframe(spark, "url string", zip(urls)))[
            "url", "score"
        ].collect()
    )
    allowed, blocked = (
        {url for url, rejected in train_rows if rejected == label}
        for label in (False, True)
    )
    expected = {
        url: _log_likelihood(url, blocked, 3) - _log_likelihood(url, allowed, 3)
        for url in urls
    }
    assert scores == approx(expected, abs=1e-5)


def test_model_is_accurate_and_calibrated_on_unseen_urls(spark):
    model = UrlModel.fit(
        make_dataframe(spark, LABELLED_URL_SCHEMA, _make_synthetic_urls(3, 3000))
    )
    urls, labels = zip(*_make_synthetic_urls(4, 1000))
    pages_df = make_dataframe(spark, "page_id long, url string", list(enumerate(urls)))
    predictions = sorted(classify_urls(pages_df, [], model).collect())
    assert (
        sum((row.verdict == "block") == labels[row.page_id] for row in predictions)
        > 850
    )
    for verdict in ("allow", "block"):
        rows = [row for row in predictions if row.verdict == verdict]
        calibration_error = sum(
            row.block_probability - labels[row.page_id] for row in rows
        ) / len(rows)
        assert abs(calibration_error) < 0.07


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://É.com/fr/\n://b": ("É.com", "/fr/\n://b", "com/fr/", "allow"),
        "://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://a.org:80/": ("a.org:80", "/", None),
        "example.org/es/": ("", "", None),
        None: ("", "", None),
    }
    rows = [*enumerate(cases), *enumerate(cases), (None, None)]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, "page_id long, url string", rows)
    )
    actual = classify_urls(pages_df, URL_RULES).collect()
    expected = list(cases.values())
    assert Counter(row.page_id for row in actual) == Counter(id_ for id_, _ in rows)
    for row in actual:
        expected_fields = expected[-1 if row.page_id is None else row.page_id]
        assert row[1 : 1 + len(expected_fields)] == expected_fields
        assert row.rule or row.verdict == (
            "block" if row.block_probability > 0.5 else "allow"
        )


def test_host_only_rule_matches_urls_with_or_without_path(spark):
    urls = [
        "https://spam.example",
        "https://a.SPAM.example?q",
        "https://spam.example/x",
    ]
    pages_df = make_dataframe(spark, "page_id long, url string", list(enumerate(urls)))
    classified_df = classify_urls(
        pages_df, [UrlRule.parse("block", "Spam.example")]
    ).select("rule", "verdict")
    assert classified_df.collect() == [("spam.example", "block")] * 3
