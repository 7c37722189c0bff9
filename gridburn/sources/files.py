"""File system operations not covered by Spark's readers and writers.

Driver code uses the session's Hadoop file systems. Executor tasks have no JVM access and use Arrow
file systems instead, so paths passed to them must be fully qualified.
"""

import hashlib
import io
import json
import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_READ_BUFFER_BYTES = 1 << 18
# On these stores an object becomes visible atomically on close, and a rename would only copy it.
_OBJECT_STORE_SCHEMES = ("s3:", "s3a:", "gs:")


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so that it resolves identically on every node."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toString()


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, fs_path = hadoop_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(fs_path))


def is_smaller_than(spark: SparkSession, path: str, size: int) -> bool:
    """Return whether the files under a path total less than `size` bytes. Stops listing once the limit is reached."""
    fs, fs_path = hadoop_path(spark, path)
    listing = fs.listFiles(fs_path, True)
    while size > 0 and listing.hasNext():
        size -= listing.next().getLen()
    return size > 0


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file."""
    fs, fs_path = hadoop_path(spark, path)
    stream = fs.open(fs_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, document: dict) -> None:
    """Atomically create a small JSON file. Raise `FileExistsError` if it already exists."""
    if not create_once(
        spark, qualify_path(spark, path), json.dumps(document, indent=2).encode()
    ):
        raise FileExistsError(f"{path} was written by another run")


def create_once(spark: SparkSession, path: str, content: bytes) -> bool:
    """Atomically create a small file if it does not exist, and return whether this call created it.

    Only one concurrent writer succeeds. The no-overwrite primitive depends on the file system: a hard
    link on mounted disks, a conditional write on object stores, and a rename everywhere else.
    """
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{generate_unique_name()}.part"
    if path.startswith("file:"):
        return _link_if_absent(
            _resolve_arrow_path(temp_path)[1], _resolve_arrow_path(path)[1], content
        )
    fs, target_path = hadoop_path(spark, path)
    write_path = (
        target_path
        if path.startswith(_OBJECT_STORE_SCHEMES)
        else hadoop_path(spark, temp_path)[1]
    )
    try:
        stream = fs.create(write_path, False)
        stream.write(content)
        stream.close()
        return write_path is target_path or (
            not fs.exists(target_path) and fs.rename(write_path, target_path)
        )
    except Py4JJavaError:
        if fs.exists(target_path):
            return False
        raise
    finally:
        if write_path is not target_path:
            fs.delete(write_path, False)


def _link_if_absent(temp_path: str, name: str, content: bytes) -> bool:
    os.makedirs(os.path.dirname(name), exist_ok=True)
    with open(temp_path, "xb") as file:
        file.write(content)
    try:
        os.link(temp_path, name)
    except FileExistsError:
        return False
    finally:
        os.remove(temp_path)
    return True


def fingerprint(spark: SparkSession, paths: Sequence[str], *settings: object) -> str:
    """Hash `settings` and the path, size and modification time of every file under `paths` visible to Spark.

    Resumable jobs store their results in a folder named after this hash, so they never reuse results
    computed from different inputs or settings.
    """
    listing = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return digest(
        listing.agg(
            F.expr("bit_xor(xxhash64(path, length, modificationTime))")
        ).first()[0],
        *settings,
    )


def digest(*values: object) -> str:
    """Return a short hash of the given values."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def _resolve_arrow_path(path: str) -> tuple[arrow_fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return arrow_fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    scheme, _, remainder = path.partition("://")
    authority, _, relative_path = remainder.partition("/")
    fs, root = arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs, f"{root.rstrip('/')}/{relative_path}"


def exists_in_task(path: str) -> bool:
    """Return whether a file exists."""
    fs, fs_path = _resolve_arrow_path(path)
    return fs.get_file_info(fs_path).is_file


def list_in_task(folder: str) -> list[arrow_fs.FileInfo]:
    """List the files and subfolders of a folder, non-recursively."""
    fs, fs_path = _resolve_arrow_path(folder)
    entries = fs.get_file_info(arrow_fs.FileSelector(fs_path))
    return [
        entry
        for entry in entries
        if entry.type in (arrow_fs.FileType.File, arrow_fs.FileType.Directory)
    ]


def walk_in_task(path: str) -> Iterator[tuple[str, int]]:
    """Return the path and size of a single file, or of every file under a folder, recursively."""
    fs, fs_path = _resolve_arrow_path(path)
    root_info = fs.get_file_info(fs_path)
    entries = (
        [root_info]
        if root_info.is_file
        else fs.get_file_info(arrow_fs.FileSelector(fs_path, recursive=True))
    )
    return (
        (path + entry.path.removeprefix(fs_path), entry.size)
        for entry in entries
        if entry.is_file
    )


def open_in_task(path: str) -> BinaryIO:
    """Open a file for random access, buffered to avoid a separate request for each small read."""
    fs, fs_path = _resolve_arrow_path(path)
    return io.BufferedReader(fs.open_input_file(fs_path), _READ_BUFFER_BYTES)


@contextmanager
def create_in_task(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `path` on success.

    Each attempt uses its own hidden temporary file, so task retries and speculative execution are safe.
    """
    fs, fs_path = _resolve_arrow_path(path)
    folder = fs_path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    fs.create_dir(folder)
    try:
        with fs.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        fs.move(temp_path, fs_path)
    except Exception:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise
