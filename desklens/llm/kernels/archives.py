"""Write, normalise and read individual WARC files, streaming one record at a time."""

import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

INDEX_SUFFIX = ".index.jsonl"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP = zlib.MAX_WBITS | 16
_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RECORD_TYPES = {
    "archive": pa.string(),
    "offset": pa.int64(),
    "warc_headers": pa.string(),
    "http_headers": pa.string(),
    "payload": pa.binary(),
}


def write_batches(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to one archive, compressed as a single gzip stream."""
    pages = (page for batch in batches for page in _iter_rows(batch))
    first_page = next(pages, None)
    if first_page is None:
        return
    archive = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    compressor = zlib.compressobj(level, wbits=_GZIP)
    with _atomic_write(archive) as output:
        for count, page in enumerate(chain([first_page], pages), 1):
            output.write(
                compressor.compress(
                    _build_page_record(f"{archive}#{count}", date, *page)
                )
            )
        output.write(compressor.flush())
    yield pa.record_batch({"archive": [archive], "records": [count]})


def normalise_archive(source: str, target: str, level: int) -> dict:
    """Decompress ``source`` once and write each record to ``target`` as its own gzip member."""
    num_records = offset = 0
    with _atomic_write(target + INDEX_SUFFIX) as index, _atomic_write(target) as output:
        fs, path = resolve_uri(source)
        with fs.open_input_stream(
            path, compression=None, buffer_size=_CHUNK_BYTES
        ) as raw:
            stream = io.BufferedReader(gzip.GzipFile(fileobj=raw, mode="rb"), 1 << 16)
            while True:
                try:
                    record = _compress_next_record(stream, level)
                except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                    return {
                        "records": num_records,
                        "bytes": offset,
                        "error": str(error),
                    }
                if record is None:
                    return {"records": num_records, "bytes": offset, "error": None}
                headers, member = record
                entry = {
                    "file": posixpath.basename(target),
                    "offset": offset,
                    "length": len(member),
                    "record_type": headers.get("warc-type"),
                    "record_id": headers.get("warc-record-id"),
                    "url": headers.get("warc-target-uri"),
                }
                output.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                num_records, offset = num_records + 1, offset + len(member)


def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read and decompress the gzip member at each ``archive``, ``offset`` and ``length``."""
    buffer, buffered_bytes = [], 0
    entries = (entry for batch in batches for entry in _iter_rows(batch))
    for archive, members in groupby(entries, itemgetter(0)):
        fs, path = resolve_uri(archive)
        with io.BufferedReader(
            _SeekableReader(fs.open_input_file(path)), _CHUNK_BYTES
        ) as stream:
            for _, offset, length in members:
                stream.seek(offset)
                record = zlib.decompress(stream.read(length), _GZIP)
                buffer.append((archive, offset, *_parse_record(record)))
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield _to_record_batch(buffer)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer)


class _SeekableReader(io.RawIOBase):
    """Adapt an Arrow file for buffered read-ahead, so adjacent records share one request."""

    def __init__(self, file: pa.NativeFile):
        self.readinto = file.readinto
        self.seek = file.seek
        self.tell = file.tell
        self.readable = file.readable
        self.seekable = file.seekable
        self.close = file.close


def _build_page_record(
    location: str,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    has_duplicates: bool,
    original_page_id: int | None,
) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    is_revisit = has_duplicates and page_id != original_page_id
    original_urn = (
        _record_id(f"{digest} of page {original_page_id}") if has_duplicates else None
    )
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if is_revisit else payload)
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            original_urn if has_duplicates and not is_revisit else _record_id(location)
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_HEADER_CHARS.sub(
            lambda m: quote(m[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = original_urn
        headers["Refers-To-Page-ID"] = original_page_id
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b%b" % (lines.encode(), block, _BLANK_LINE)


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _compress_next_record(
    stream: BinaryIO, level: int
) -> tuple[dict[str, str], bytes] | None:
    """Return the next record's headers and gzip member, or None at the end of the stream.

    The Content-Length header determines where the record ends.
    """
    line = stream.readline(_CHUNK_BYTES)
    while line in (b"\r\n", b"\n"):
        line = stream.readline(_CHUNK_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("a record does not begin with a WARC version")
    raw_headers = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        raw_headers += (line := stream.readline())
        if not line:
            raise ValueError("a record's headers do not end")
    fields = (
        field.partition(":")
        for field in raw_headers.decode(errors="replace").split("\n")
    )
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")

    compressor = zlib.compressobj(level, wbits=_GZIP)
    remaining = int(headers["content-length"])
    parts = [compressor.compress(raw_headers)]
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise ValueError("a record is shorter than its Content-Length")
        parts.append(compressor.compress(chunk))
        remaining -= len(chunk)
    return headers, b"".join(
        [*parts, compressor.compress(_BLANK_LINE), compressor.flush()]
    )


def _parse_record(record: bytes) -> tuple[str, str | None, bytes]:
    """Split a record into its WARC headers, HTTP headers (if any) and payload."""
    warc_headers, block = _split_headers(record[: -len(_BLANK_LINE)])
    if re.search(r"\ncontent-type:\s*application/http", warc_headers.lower()):
        return warc_headers, *_split_headers(block)
    return warc_headers, None, block


def _split_headers(message: bytes) -> tuple[str, bytes]:
    headers, *body = re.split(rb"\n\r?\n", message, maxsplit=1)
    return headers.rstrip().decode(errors="replace"), b"".join(body)


def _to_record_batch(records: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(list, zip(*records))), schema=pa.schema(_RECORD_TYPES)
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    for start in range(0, len(batch), 256):
        yield from zip(*batch.slice(start, 256).to_pydict().values())


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    try:
        return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
    except (pa.ArrowException, OSError) as error:
        raise OSError(
            f"archives are streamed through Arrow, without Hadoop's connectors and credentials,"
            f" and Arrow cannot open {uri}: {error}"
        ) from error


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it, so a failed task exposes no partial output."""
    fs, path = resolve_uri(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as output:
        yield output
    fs.move(temp_path, path)
