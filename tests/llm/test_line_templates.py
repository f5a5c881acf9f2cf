import math
import random
import re
from collections import Counter, defaultdict

from desklens.llm.line_templates import TemplateSettings, drop_recurring_lines
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


def _reference_drop_template_lines(
    texts: list[str], settings: TemplateSettings
) -> list[str]:
    parsed = {}
    for doc_id, text in enumerate(texts):
        for line_index, line in enumerate(text.split("\n")):
            if tokens := line.split():
                masked = [
                    "<*>" if re.search("[0-9]", token) else token for token in tokens
                ]
                tokens = tokens if 3 * masked.count("<*>") > 2 * len(tokens) else masked
                group_key = len(tokens), *tokens[: settings.leading_tokens]
                parsed[doc_id, line_index] = [
                    (group_key, *indexed_token) for indexed_token in enumerate(tokens)
                ]
    support = Counter(key for token_keys in parsed.values() for key in token_keys)
    docs_by_template = defaultdict(set)
    for line_key, token_keys in parsed.items():
        min_support = sorted(map(support.get, token_keys))[
            -math.ceil(len(token_keys) * settings.similarity)
        ]
        parsed[line_key] = docs_by_template[
            tuple(key for key in token_keys if support[key] >= min_support)
        ]
        parsed[line_key].add(line_key[0])

    def should_keep_line(doc_id: int, line_index: int) -> bool:
        doc_ids = parsed.get((doc_id, line_index), ())
        return len(doc_ids) < settings.min_documents or doc_id == min(doc_ids)

    return [
        "\n".join(
            line
            for line_index, line in enumerate(text.split("\n"))
            if should_keep_line(doc_id, line_index)
        )
        for doc_id, text in enumerate(texts)
    ]


def test_drop_recurring_lines_matches_reference(spark):
    rng = random.Random(1)

    def random_line() -> str:
        tokens = rng.choices(
            ["a", "b", "c", "x1", "22"], [9, 4, 2, 1, 1], k=rng.randrange(8)
        )
        return rng.choice([" ", " ", "  ", "\t"]).join(tokens) + rng.choice(
            ["", " ", "\r"]
        )

    texts = [
        "\n".join(random_line() for _ in range(rng.randrange(12))) for _ in range(150)
    ]
    settings = TemplateSettings(min_documents=3, leading_tokens=2, similarity=0.75)
    cleaned_rows = sorted(
        drop_recurring_lines(documents(spark, enumerate(texts)), settings).collect()
    )
    assert (
        texts
        != [row.text for row in cleaned_rows]
        == _reference_drop_template_lines(texts, settings)
    )


def test_drops_templates_with_variable_fields_and_preserves_prose_and_tables(spark):
    rng = random.Random(2)
    bodies = [
        f"One of the {generate_prose(rng, 1)}\n\n{n} {n * 7} {n * 9}" for n in range(30)
    ]
    texts = [
        f"Page {n} of 30\n{body}\nThis post was written by {name} on 2026-01-{n} for you"
        for n, (body, name) in enumerate(zip(bodies, words(rng, 30)))
    ]
    docs_df = documents(spark, enumerate(texts))
    cleaned_df = drop_recurring_lines(
        docs_df, TemplateSettings(keep_first=False), count_col="dropped"
    )
    assert sorted(cleaned_df.collect()) == [
        (n, body, 2) for n, body in enumerate(bodies)
    ]


def test_preserves_edge_case_rows(spark):
    duplicate_rows = [(50, "the same row")] * 6
    long_text = "\n".join(["only in one document"] * 50_000)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_rows,
        (51, long_text),
        (52, "footer"),
    ]
    ids = [53, 53, 54, None, None]
    rows_with_footer = [(id_, f"{word}\nfooter") for id_, word in zip(ids, "vwxyz")]
    docs_df = with_conflicting_columns(
        documents(spark, unchanged_rows + rows_with_footer)
    )
    cleaned_df = drop_recurring_lines(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = Counter([*unchanged_rows, *zip(ids, "vwxyz")])
    assert Counter(row[:2] for row in cleaned_df.collect()) == expected
