"""Filesystem helpers for any storage backend accessible through the Hadoop FileSystem API."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the filesystem scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it doesn't exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def remove_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _locate(spark, folder)
    fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, path: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    (fs, source_path), (_, target_path) = _locate(spark, source), _locate(spark, path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(
            f"could not publish {path}; is another run using this folder?"
        )


def make_folders(spark: SparkSession, *folders: str) -> None:
    for folder in folders:
        fs, hadoop_path = _locate(spark, folder)
        fs.mkdirs(hadoop_path)


def walk(
    spark: SparkSession, path: str, ignored: re.Pattern
) -> Iterator[tuple[str, int]]:
    """Recursively yield each file's full path and size, skipping ``ignored`` files and folders."""
    fs, hadoop_path = _locate(spark, path)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        entry_path = status.getPath().toString()
        if ignored.fullmatch(entry_path.rpartition("/")[2]):
            continue
        if status.isDirectory():
            yield from walk(spark, entry_path, ignored)
        else:
            yield entry_path, status.getLen()


def file_starts_with(spark: SparkSession, path: str, start: bytes) -> bool:
    with _open_input_stream(spark, path) as stream:
        return bytes(stream.readNBytes(len(start))) == start


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    with _open_atomic_output_stream(spark, path) as stream:
        stream.write(content)


def copy_file(spark: SparkSession, source: str, path: str) -> None:
    with _open_input_stream(spark, source) as src, _open_atomic_output_stream(
        spark, path
    ) as dst:
        src.transferTo(dst)


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    write_bytes(spark, path, json.dumps(content, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    with _open_input_stream(spark, path) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def _open_input_stream(spark: SparkSession, path: str):
    fs, hadoop_path = _locate(spark, path)
    try:
        return closing(fs.open(hadoop_path))
    except Py4JJavaError as error:
        if fs.exists(hadoop_path):
            raise
        raise FileNotFoundError(path) from error


@contextmanager
def _open_atomic_output_stream(spark: SparkSession, path: str):
    """Yield a stream to a temporary file that is renamed to ``path`` once the write succeeds."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.getParent().suffix(unique_name("/.draft"))
    with closing(fs.create(temp_path, False)) as stream:
        yield stream
    move(spark, temp_path.toString(), path)
