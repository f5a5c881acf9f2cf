"""End-to-end tests for the corpus jobs, from CLI arguments to output files."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from desklens import cli
from desklens.llm import jobs, warc
from tests.llm.samples import documents, generate_prose, with_conflicting_columns
from tests.support import make_arrow_table, make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"


@pytest.fixture
def stored(tmp_path):
    def write_table(name: str, schema: str, rows) -> str:
        pq.write_table(make_arrow_table(schema, list(rows)), tmp_path / name)
        return str(tmp_path / name)

    return write_table


def _run_cli(*args) -> None:
    cli.main(list(map(str, args)), jobs.JOBS)


def _read_output_rows(output_dir: str, name: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(Path(output_dir, name), columns=[*columns])
            .to_pydict()
            .values()
        )
    )


def test_audits_and_cleans_documents_without_overwriting_output(stored, folder):
    bodies = [generate_prose(random.Random(seed), 12) for seed in range(2)] + ["short"]
    docs_path = stored(
        "docs", DOCUMENT_SCHEMA, enumerate(f"{body}\nRead more." for body in bodies)
    )
    path_args = "--documents", docs_path, "--output-dir", folder
    _run_cli("audit-quality", *path_args)
    _run_cli("remove-boilerplate", *path_args, "--min-documents", 3)
    verdicts = _read_output_rows(folder, "quality_ledger", "doc_id", "kept")
    assert verdicts == [(0, True), (1, True), (2, False)]
    cleaned_rows = _read_output_rows(folder, "cleaned_documents", "doc_id", "text")
    assert cleaned_rows == list(enumerate([f"{bodies[0]}\nRead more.", *bodies[1:]]))
    with pytest.raises(AnalysisException, match="already exists"):
        _run_cli("audit-quality", *path_args)


def test_packed_sequences_contain_tokenized_documents_in_order(stored, folder):
    docs_path = stored(
        "docs",
        DOCUMENT_SCHEMA,
        enumerate([generate_prose(random.Random(1), 9), None, "The end."]),
    )
    path_args = "--documents", docs_path, "--output-dir", folder
    _run_cli("tokenize", *path_args)
    _run_cli("pack-sequences", *path_args, "--window", 100, "--end-id", 50256)
    tokenized = _read_output_rows(folder, "tokenized_documents", "doc_id", "token_ids")
    sequences = _read_output_rows(
        folder, "sequences", "sequence_id", "token_ids", "piece_lengths"
    )
    assert len(sequences) > 2 and {len(ids) for _, ids, _ in sequences} == {400}
    assert b"".join(
        ids[: 4 * sum(lengths)] for _, ids, lengths in sequences
    ) == b"".join(ids + (50256).to_bytes(4, "little") for _, ids in tokenized)


def test_applies_url_rules_from_cli(stored, folder):
    urls = [
        "http://a.example.org/x",
        "http://example.org/private/1",
        "http://both.net/",
    ]
    pages_path = stored("pages", "page_id long, url string", enumerate(urls))
    rule_args = (
        "--allow",
        "Example.org",
        "both.net",
        "--block",
        "example.org/private/",
        "both.net",
    )
    _run_cli("filter-urls", "--pages", pages_path, "--output-dir", folder, *rule_args)
    assert _read_output_rows(folder, "url_verdicts", "page_id", "rule", "verdict") == [
        (0, "example.org", "allow"),
        (1, "example.org/private/", "block"),
        (2, "both.net", "block"),
    ]
    with pytest.raises(ValueError, match="without a scheme"):
        _run_cli(
            "filter-urls",
            "--pages",
            pages_path,
            "--output-dir",
            folder,
            "--block",
            "http://both.net",
        )


def test_combines_blocklist_table_with_cli_rules(stored, folder):
    urls = ["http://a.spam.example", "http://spam.example/help/1"]
    pages_path = stored("pages", "page_id long, url string", enumerate(urls))
    blocklist_path = stored(
        "blocklist", "verdict string, prefix string", [("block", "spam.example")]
    )
    rule_args = "--rule-table", blocklist_path, "--allow", "spam.example/help/"
    _run_cli("filter-urls", "--pages", pages_path, "--output-dir", folder, *rule_args)
    assert _read_output_rows(folder, "url_verdicts", "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
    ]


def test_saved_index_supports_search_and_recall_measurement(stored, folder, capsys):
    angles = np.radians([0, 10, 30, 70])
    points = enumerate(np.column_stack([np.cos(angles), np.sin(angles)]))
    vectors_path = stored("vectors", "vec_id long, embedding array<double>", points)
    _run_cli(
        "index-embeddings",
        "--embeddings",
        vectors_path,
        "--output-dir",
        folder,
        "--shard-rows",
        2,
    )
    search_args = (
        "--index",
        f"{folder}/graph_index",
        "--queries",
        vectors_path,
        "--neighbours",
        1,
    )
    _run_cli("search-embeddings", *search_args, "--output-dir", folder)
    assert _read_output_rows(folder, "neighbours", "query_id", "vec_id") == [
        (0, 1),
        (1, 0),
        (2, 1),
        (3, 2),
    ]
    _run_cli("measure-recall", *search_args)
    assert "|4|4|4|1.0|" in capsys.readouterr().out.replace(" ", "")


def test_shards_contain_all_rows_in_order_and_colocate_duplicate_texts(spark, folder):
    texts = [f"{number % 30:02}" for number in range(60)]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (60, None), (60, None)])
    )
    shard_sizes = jobs.shard_documents(
        spark, docs_df.repartition(3), folder, shards=3
    ).collect()
    assert shard_sizes == [(0, 20, 200), (1, 20, 200), (2, 22, 216)]

    part_files = sorted(Path(folder, "shards").glob("shard=*/*.parquet"))
    rows = [
        (path.parent.name, row) for path in part_files for row in _read_part_file(path)
    ]
    paired_ids = [id_ for number in range(30) for id_ in (number, number + 30)]
    assert [row["doc_id"] for _, row in rows] == [*paired_ids, 60, 60]
    assert Counter(shard for shard, _ in rows) == {
        "shard=0": 20,
        "shard=1": 20,
        "shard=2": 22,
    }
    assert list(rows[0][1]) == docs_df.drop("shard").columns
    assert (
        jobs.shard_documents(
            spark, docs_df.limit(0), f"{folder}/none", shards=3
        ).collect()
        == []
    )


def _read_part_file(path: Path) -> list[dict]:
    return pq.ParquetFile(path).read().to_pylist()


def test_makes_archives_seekable_without_overwriting_output(spark, tmp_path, folder):
    pages_df = make_dataframe(
        spark, "page_id long, url string, html string", [(1, "http://a.org/", "<p>")]
    )
    warc.write_archives(pages_df, str(tmp_path / "crawl"))
    command = (
        "normalise-archives",
        "--archives",
        tmp_path / "crawl",
        "--output-dir",
        folder,
    )
    _run_cli(*command)
    assert _read_output_rows(folder, "archive_report", "records", "error") == [
        (1, None)
    ]
    assert (
        warc.read_records(warc.read_index(spark, f"{folder}/seekable")).first().payload
        == b"<p>"
    )
    with pytest.raises(FileExistsError):
        _run_cli(*command)
