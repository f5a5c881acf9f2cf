"""Executor-side ``mapInArrow`` functions for listing folders and staging files.

Tasks access storage through PyArrow. Paths that PyArrow cannot open are returned to the driver
instead of failing the task, since Hadoop may support a scheme or have credentials that it lacks.

This module is pickled by value for the executors, so it must not import from ``desklens``.
"""

import posixpath
import re
import shutil
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

# Listing entry kinds: a file, a folder not yet listed, or a folder that executors cannot access.
FILE = "file"
FOLDER = "folder"
UNREACHABLE = "unreachable"
COPIES, STAND_INS = "copies", "stand-ins"
STAND_IN_TEXT = b"\n"

# Maximum folders a task lists per input folder. The rest are deferred to other tasks.
_FOLDERS_PER_DESCENT = 32
_ENTRY = pa.schema({"file_name": pa.string(), "size": pa.int64(), "kind": pa.string()})

_opened: dict[str, tuple[FileSystem, str]] = {}


def list_folders(
    root: str, ignored: re.Pattern, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the contents of each input folder, given as a ``file_name`` relative to ``root``."""
    for batch in batches:
        for start_folder in batch["file_name"].to_pylist():
            pending_folders = [start_folder]
            for _ in range(_FOLDERS_PER_DESCENT):
                if pending_folders:
                    entries = _list_entries(root, pending_folders.pop(), ignored)
                    pending_folders += [
                        name for name, _, kind in entries if kind == FOLDER
                    ]
                    yield _to_record_batch(
                        [entry for entry in entries if entry[2] != FOLDER]
                    )
            yield _to_record_batch([(name, None, FOLDER) for name in pending_folders])


def write_counterparts(
    root: str, staging: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write missing staged files (see :func:`get_staged_file_name`) and yield any that failed."""
    for batch in batches:
        failed_files = []
        for file in batch.to_pylist():
            try:
                _write_staged_file(root, staging, file)
            except (OSError, pa.ArrowException):
                failed_files.append(file)
        yield pa.RecordBatch.from_pylist(failed_files, batch.schema)


def get_staged_file_name(file: dict, starts_with_bom: bool) -> str | None:
    """Return the name of a file's staged copy or placeholder, or None if it needs no staging."""
    escaped_name = re.sub("(^|/)", r"\1x", file["file_name"])
    if file["is_unread"] or file["may_be_mark"] and starts_with_bom:
        return f"{STAND_INS}/{escaped_name}"
    return f"{COPIES}/{escaped_name}" if file["is_skipped"] else None


def _list_entries(root: str, folder: str, ignored: re.Pattern) -> list[tuple]:
    try:
        fs, root_path = _locate(root)
        entries = fs.get_file_info(FileSelector(posixpath.join(root_path, folder)))
    except (OSError, pa.ArrowException):
        return [(folder, None, UNREACHABLE)]
    kind_by_type = {FileType.File: FILE, FileType.Directory: FOLDER}
    return [
        (posixpath.join(folder, entry.base_name), entry.size, kind_by_type[entry.type])
        for entry in entries
        if entry.type in kind_by_type and not ignored.fullmatch(entry.base_name)
    ]


def _write_staged_file(root: str, staging: str, file: dict) -> None:
    (source_fs, source_dir), (target_fs, staging_dir) = _locate(root), _locate(staging)
    with source_fs.open_input_file(
        posixpath.join(source_dir, file["file_name"])
    ) as src:
        staged_name = get_staged_file_name(file, src.read(len(BOM_UTF8)) == BOM_UTF8)
        if (
            staged_name is None
            or target_fs.get_file_info(f"{staging_dir}/{staged_name}").is_file
        ):
            return
        parent_dir = posixpath.dirname(f"{staging_dir}/{staged_name}")
        temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
        target_fs.create_dir(parent_dir)
        with target_fs.open_output_stream(temp_path, compression=None) as dst:
            if staged_name.startswith(STAND_INS):
                dst.write(STAND_IN_TEXT)
            else:
                src.seek(0)
                shutil.copyfileobj(src, dst)
    target_fs.move(temp_path, f"{staging_dir}/{staged_name}")


def _to_record_batch(entries: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(_ENTRY.names, entry)) for entry in entries], _ENTRY
    )


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path, cached per task."""
    if uri not in _opened:
        _opened[uri] = FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", uri), safe=":/@")
        )
    return _opened[uri]
