"""End-to-end tests for the predefined corpus queries and the corpus pipeline."""

import random
import re
import zlib
from hashlib import sha256
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from desklens.llm import bpe, queries, queries_sql
from desklens.llm.secret_scan import MASK
from tests.llm.samples import documents, generate_prose, with_conflicting_columns, words
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
BUILT_IN_ONLY_QUERIES = (
    queries.url_verdicts,
    queries.template_line_removal,
    queries.minimax_shards,
    queries.quality_verdicts,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(bpe.resolve_tokenizer_path(bpe.DEFAULT_TOKENIZER)))


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.warc_round_trip, queries.source_divergence],
)
def test_query_matches_reference_sql(spark, tables, query):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
    expected = connection.sql(
        getattr(queries_sql, query.__name__.upper())
    ).to_arrow_table()
    assert_same_rows(query(spark, tables), expected)


def test_digests_and_checksums_match_reference_tokenizer(
    spark, small_tables, tokenizer
):
    docs = queries.read_corpus_table(spark, small_tables, "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    ids = {
        id_: np.array(tokenizer.encode(text).ids, "<u4") for id_, text in texts.items()
    }
    assert sorted(queries.bpe_round_trip(spark, small_tables).collect()) == [
        (
            id_,
            len(ids[id_]),
            sha256(ids[id_]).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for id_, text in sorted(texts.items())
    ]
    chunks = queries.packed_sequences(spark, small_tables).collect()
    for chunk in chunks:
        ids_with_eos = np.append(ids[chunk.doc_id], np.uint32(1))
        assert chunk.ids_crc32 == zlib.crc32(
            ids_with_eos[chunk.start :][: chunk.length]
        )
    total_tokens = sum(len(token_ids) + 1 for token_ids in ids.values())
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert total_tokens > 0.97 * 2048 * len({chunk.sequence_id for chunk in chunks})


@pytest.mark.parametrize("query", BUILT_IN_ONLY_QUERIES)
def test_built_in_queries_avoid_python_udfs_and_accept_empty_tables(
    spark, empty_tables, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        result = query(spark, empty_tables)
    assert not re.search(
        "Python|Pandas|Arrow|RDD", " ".join([*plans, get_physical_plan(result)])
    )
    assert result.collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_neighbours,
        queries.bpe_round_trip,
        queries.warc_round_trip,
        queries.near_duplicates,
        queries.secret_findings,
        queries.packed_sequences,
        queries.importance_resampling,
        queries.best_fit_sequences,
        queries.source_divergence,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    rng = random.Random(1)
    bodies = [generate_prose(rng, 12) for _ in range(8)]
    # Fake credential generated for this test.
    secret = rng.randbytes(20).hex()
    texts = [f"{body}\nViewed {i * 17} times today." for i, body in enumerate(bodies)]
    texts[3] = f'api_key = "{secret}" {texts[3]}'
    texts += [f"{bodies[5]} Thanks.", bodies[6], bodies[7].upper(), "too short", None]
    rows = [(id_, text, None, None, None) for id_, text in enumerate(texts)]
    table = make_arrow_table(SCHEMAS["documents"], rows + rows[:2])
    pq.write_table(table, tmp_path / "documents.parquet")

    chunks = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    token_ids = np.frombuffer(
        b"".join(chunk.token_ids for chunk in chunks), "<u4"
    ).tolist()
    expected = [texts[0], *bodies[1:3], f'api_key = "{MASK}" {bodies[3]}', *bodies[4:]]
    assert token_ids == [
        id_ for text in expected for id_ in [*tokenizer.encode(text).ids, 1]
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_conflicting_columns_nulls_and_long_text(spark, name, stage):
    rng = random.Random(2)
    texts = [f"{generate_prose(rng, 12)}\nViewed {i} times today." for i in range(8)]
    # Fake credential generated for this test.
    texts += [
        f'{generate_prose(rng, 15_000)} api_key = "{rng.randbytes(20).hex()}".',
        None,
    ]
    rows = [(n, text, None, None, text and len(text)) for n, text in enumerate(texts)]
    rows += [(None, "", None, None, 0)]
    docs = with_conflicting_columns(make_dataframe(spark, SCHEMAS["documents"], rows))
    result = stage(spark, docs, "unused")
    output_rows = result.collect()
    assert {row.doc_id for row in output_rows} >= set(range(9))
    if name != "packing":
        assert result.dtypes == docs.dtypes and {row.key for row in output_rows} == {
            "extra"
        }
        assert all(
            row.n_chars == len(row.text) for row in output_rows if row.text is not None
        )
        is_edited = any(row.text not in texts for row in output_rows)
        assert is_edited == (name in ("line_dedup", "secret_scan"))


def test_boilerplate_removal_drops_documents_with_little_remaining_text(spark):
    rng = random.Random(3)
    article = "\n".join(generate_prose(rng, 4) for _ in range(6))
    unique = " ".join(words(rng, 50))
    suffixes = [
        "",
        "",
        "\nEdited by a reader.",
        "\n" + unique.partition(" ")[2],
        "\n" + unique,
    ]
    texts = [*(article + suffix for suffix in suffixes), "Short but whole.", " ", None]
    result = corpus_pipeline.remove_boilerplate(
        spark, documents(spark, enumerate(texts)), "unused"
    )
    assert sorted(result.collect()) == [
        (0, article),
        (4, unique),
        (5, "Short but whole."),
    ]
