import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest

from desklens.llm import queries, warc
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_dataframe


def _record(record_id: int, payload: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: http://example.org/{record_id}\r\n"
    return (
        f"{header}Content-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def _uri_to_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_each_record_is_written_as_gzip_member_at_indexed_offset(
    spark, tmp_path, folder
):
    payloads = [
        b"",
        b"\r\n\r\n",
        _record(9, b"nested"),
        random.Random(1).randbytes(2_500_000),
        b"z",
    ]
    records = [
        _record(record_id, payload) for record_id, payload in enumerate(payloads)
    ]
    (tmp_path / "a crawl").mkdir()
    (tmp_path / "a crawl" / "one 100%.warc.gz").write_bytes(
        gzip.compress(b"".join(records))
    )
    archives_df = warc.list_archives(spark, str(tmp_path / "a crawl"))
    (report,) = warc.normalise_archives(
        archives_df.union(archives_df), folder
    ).collect()
    compressed = _uri_to_path(report.archive).read_bytes()
    assert report[2:] == (5, len(compressed), None)
    assert gzip.decompress(compressed) == b"".join(records)

    assert warc.normalise_archives(archives_df, folder).collect() == [report]
    index_df = warc.read_index(spark, folder)
    entries = sorted(index_df.collect())
    assert [
        gzip.decompress(compressed[e.offset : e.offset + e.length]) for e in entries
    ] == records
    fetched = sorted(warc.read_records(index_df.where("url RLIKE '[134]$'")).collect())
    assert [row.payload for row in fetched] == [payloads[1], payloads[3], payloads[4]]


def test_corrupt_archive_keeps_complete_records_and_reports_error(
    spark, tmp_path, folder
):
    valid_record = _record(1, b"fine")
    large_record = _record(2, random.Random(2).randbytes(300_000))
    # Synthetic archives, most deliberately corrupted: (content, record count, error expected).
    cases = {
        "cut_stream": (gzip.compress(valid_record + large_record)[:-1000], 1, True),
        "cut_record": (gzip.compress(valid_record + large_record[:-1000]), 1, True),
        "no_length": (gzip.compress(valid_record + b"WARC/1.1\r\n\r\n"), 1, True),
        "not_warc": (gzip.compress(b"<html>"), 0, True),
        "not_gzip": (valid_record, 0, True),
        "two_members": (gzip.compress(valid_record) * 2, 2, False),
        "empty": (b"", 0, False),
    }
    for name, (content, _, _) in cases.items():
        (tmp_path / name).write_bytes(content)
    paths_df = make_dataframe(
        spark, "archive string", [(None,), *((str(tmp_path / name),) for name in cases)]
    )
    reports = warc.normalise_archives(paths_df, folder).collect()
    outcomes = {
        Path(row.source).name: (row.records, bool(row.error)) for row in reports
    }
    assert outcomes == {name: expected[1:] for name, expected in cases.items()}
    payloads = (
        warc.read_records(warc.read_index(spark, folder)).select("payload").collect()
    )
    assert payloads == [(b"fine",)] * 5


def test_pages_round_trip_and_revisits_reference_original_response(
    spark, tmp_path, folder
):
    shared_html, short_html = "é" * 50, "x" * 99
    revisits = [
        (8, None, shared_html),
        (8, None, shared_html),
        (None, "u", shared_html),
    ]
    responses = [
        (7, "http://a/\r\nWARC-Type: revisit", shared_html),
        (1, "u", short_html),
        (2, "u", short_html),
    ]
    responses += [
        (10 + n, "http://é/", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "ab" * 10**6])
    ]
    pages_df = make_dataframe(
        spark, "page_id long, url string, html string", revisits + responses
    )
    archives_df = warc.write_archives(
        with_conflicting_columns(pages_df), str(tmp_path / "whole")
    )
    warc.normalise_archives(archives_df, folder)
    header_names = (
        "WARC-Type",
        "Page-ID",
        "WARC-Record-ID",
        "WARC-Refers-To",
        "warc-payload-digest",
    )
    records_df = warc.read_records(warc.read_index(spark, folder))
    header_columns = (warc.header("warc_headers", name) for name in header_names)
    rows = records_df.select(*header_columns, "payload").collect()

    response_counts = Counter(
        (int(row[1]), row.payload.decode()) for row in rows if row[0] == "response"
    )
    assert response_counts == Counter(
        (page_id, html or "") for page_id, _, html in responses
    )
    assert len({row[2] for row in rows}) == len(rows)
    (original_id,) = (row[2] for row in rows if row[1] == "7")
    digest = f"sha256:{hashlib.sha256(shared_html.encode()).hexdigest()}"
    assert [row[3:] for row in rows if row[0] == "revisit"] == [
        (original_id, digest, b"")
    ] * 3
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path / "whole"))


def test_round_trip_query_handles_revisits_and_very_long_url(spark, tmp_path):
    long_url = "http://example.org/" + "é" * 1_100_000
    shared_html = "é" * 50
    short_html = "x" * 99
    pages = [
        (7, long_url, shared_html),
        (3, None, shared_html),
        (9, "a", shared_html),
        (1, "b", short_html),
    ]
    pages += [(2, "c", short_html), (4, "d", None)]
    pages_df = make_dataframe(spark, "page_id long, url string, html string", pages)
    pages_df.coalesce(1).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        type_and_ref = ("revisit", 3) if page_id > 4 else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert sorted(queries.warc_round_trip(spark, str(tmp_path)).collect()) == expected


@pytest.mark.parametrize("job", [warc.write_archives, warc.normalise_archives])
def test_filesystem_unsupported_by_arrow_fails_before_reading_rows(spark, folder, job):
    unreadable_df = spark.range(1).selectExpr("raise_error('read') AS archive")
    with patch.object(warc, "qualified", return_value="hadooponly://bucket/crawl"):
        with pytest.raises(
            OSError, match="Arrow cannot open hadooponly://bucket/crawl"
        ):
            job(unreadable_df, folder)
