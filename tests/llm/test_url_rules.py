"""Tests for URL rule tables. All hosts and rules are synthetic."""

import random
import re

import pytest

from desklens.llm.url_rules import RuleTable
from tests.llm.samples import with_conflicting_columns
from tests.support import make_dataframe, get_physical_plan

RULE_SCHEMA = "verdict string, prefix string"


def _collect_rule_matches(spark, rules_df, urls) -> dict:
    matched_df = RuleTable.of(rules_df).match(
        make_dataframe(spark, "url string", list(zip(urls)))
    )
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", get_physical_plan(matched_df)
    )
    return {row.url: tuple(row.rule) for row in matched_df.collect()}


def test_rule_matching_agrees_with_brute_force(spark, as_if_large):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "B", "ab", "É", ""], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/X", "/😀"], k=rng.randint(0, 3)))

    def normalise_host(host: str) -> str:
        return host.replace("B", "b")

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(150)
    ]
    rules = [rule for rule in rules if rule[1]]
    url_parts = [generate_host_and_path() for _ in range(600)]
    expected = {}
    for host, path in url_parts:
        matching_rules = [
            (len(suffix + prefix), verdict, normalise_host(suffix) + prefix)
            for verdict, suffix, prefix in rules
            if f".{normalise_host(host)}".endswith(f".{normalise_host(suffix)}")
            and path.startswith(prefix)
        ]
        if matching_rules:
            _, verdict, rule_name = max(matching_rules)
            expected[f"http://{host}{path}?q"] = rule_name, verdict

    rows = [(verdict, host + path) for verdict, host, path in rules] * 2
    rules_df = make_dataframe(
        spark, RULE_SCHEMA, [*rows, (None, "a"), ("block", None), ("block", "")]
    )
    urls = [f"http://{host}{path}?q" for host, path in url_parts]
    edge_case_urls = [None, "", "a/x", "http://" + "c." * 100_000 + "c/"]
    assert (
        _collect_rule_matches(
            spark, with_conflicting_columns(rules_df), urls + edge_case_urls
        )
        == expected
    )
    assert 100 < len(expected) < len(set(urls))


def test_matches_against_100k_rules_skewed_to_one_host(spark):
    prefix_expr = (
        "if(id % 2 = 0, concat('site', id, '.example'), concat('big.example/', id))"
    )
    rules_df = spark.range(100_000).selectExpr(
        "'block' AS verdict", f"{prefix_expr} AS prefix"
    )
    expected = {
        "https://www.site99998.example": ("site99998.example", "block"),
        "https://big.example/77702": ("big.example/777", "block"),
    }
    unmatched_urls = ["https://site1.example/", "https://big.example/2"]
    assert (
        _collect_rule_matches(spark, rules_df, [*expected, *unmatched_urls]) == expected
    )


def test_empty_rule_table_matches_no_urls(spark):
    assert (
        _collect_rule_matches(
            spark, make_dataframe(spark, RULE_SCHEMA, []), ["http://a.example/"]
        )
        == {}
    )


@pytest.mark.parametrize(
    "rule", [("block", "http://a.example"), ("block", "/x"), ("deny", "a")]
)
def test_error_message_identifies_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match=" ".join(rule)):
        RuleTable.of(make_dataframe(spark, RULE_SCHEMA, [("allow", "b.example"), rule]))
