"""Synthetic sample texts for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a a a a",
    "no\u00a0break\u2003space\u3000 here\x85 \x1c too ",
    "it's 12,5% — naïve cafe\u0301 😀 語。\r\nI'LL 've ''s\n\n\n  end\x00",
    "<|endoftext|> is plain text",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket count digest document group head id key label line node place row rows shard "
    "size spans start value words _hot _range"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(count)
    ]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    lengths = (rng.randint(5, 14) for _ in range(num_sentences))
    return " ".join(" ".join(words(rng, count)).capitalize() + "." for count in lengths)


def documents(spark: SparkSession, rows) -> DataFrame:
    return make_dataframe(spark, "doc_id long, text string", list(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))
