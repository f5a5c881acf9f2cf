"""Match URLs against a rule table of any size, such as a public blocklist.

Two equi-joins avoid comparing a URL with every rule for its host. The first looks up the rule path
lengths for each suffix of the URL's host. The suffix plus the path truncated to each length is the
join key for the second: the exact name of the only rule of that length that can match.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklens.operators.scale.lookup import Lookup
from desklens.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"


def with_host_and_path(urls_df: DataFrame) -> DataFrame:
    """Add the lowercased ``host`` and the ``path`` of ``url``. Both are empty if it lacks ``://``."""
    host, path = (
        F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return urls_df.withColumns({"host": _ascii_lower(host), "path": path})


@dataclass(frozen=True)
class RuleTable:
    """Rule lookups: ``verdicts`` by name, path ``lengths`` by host, and the max labels per host."""

    verdicts: Lookup
    lengths: Lookup
    most_labels: int

    @classmethod
    def of(cls, rules_df: DataFrame) -> "RuleTable":
        """Build a rule table from rows of ``verdict`` and ``prefix`` (a host with an optional path).

        Rows with a null value or an empty prefix are dropped, duplicates count once, and block
        overrides allow for the same prefix. Other columns are ignored, and an empty table matches
        no URL. Raises ``ValueError`` for a rule with no host, a scheme or an unknown verdict.
        """
        host = F.substring_index("prefix", "/", 1)
        path = F.substr("prefix", F.length(host) + 1)
        non_empty_df = (
            rules_df.select("verdict", "prefix").dropna().where("prefix != ''")
        )
        parsed_df = non_empty_df.withColumns({"host": _ascii_lower(host), "path": path})

        is_invalid = (
            ~F.col("verdict").isin(ALLOW, BLOCK) | (host == "") | host.endswith(":")
        )
        invalid_rule, max_labels = parsed_df.agg(
            F.min(F.when(is_invalid, F.concat_ws(" ", "verdict", "prefix"))),
            F.max(F.size(F.split("host", r"\."))),
        ).first()
        if invalid_rule is not None:
            raise ValueError(
                f"a rule allows or blocks a host, without a scheme: {invalid_rule!r}"
            )

        verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
        by_name = parsed_df.groupBy(F.concat("host", "path").alias("name"))
        by_host = parsed_df.groupBy(F.col("host").alias("suffix"))
        return cls(
            Lookup.store(by_name.agg(verdict.alias("verdict"))),
            Lookup.store(by_host.agg(F.collect_set(F.length("path")).alias("lengths"))),
            max_labels or 1,
        )

    def match(self, urls_df: DataFrame) -> DataFrame:
        """Return each distinct matched ``url``, its ``rows`` count and its longest matching ``rule``.

        Ties go to a blocking rule, then to the name that sorts last.
        """
        url_counts_df = materialize(
            urls_df.groupBy("url").agg(F.count("*").alias("rows"))
        )
        suffixes_sql = f"transform(sequence(1, {self.most_labels}), n -> substring_index(host, '.', -n))"
        suffix = F.explode(F.array_distinct(F.expr(suffixes_sql)))
        suffixes_df = with_host_and_path(url_counts_df).withColumn("suffix", suffix)
        host_matches_df = self.lengths.attach(suffixes_df, ["suffix"], "url", "inner")

        names = F.transform(
            "lengths", lambda length: F.concat("suffix", F.left("path", length))
        )
        candidates_df = host_matches_df.select(
            "url", "rows", F.explode(F.array_distinct(names)).alias("name")
        )
        matches_df = self.verdicts.attach(candidates_df, ["name"], "url", "inner")
        precedence = F.struct(F.length("name"), F.col("verdict") == BLOCK, "name")
        best_rule = F.max_by(F.struct("name", "verdict"), precedence)
        return matches_df.groupBy("url", "rows").agg(best_rule.alias("rule"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
