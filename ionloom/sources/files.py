"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

_SKIPPED_FOLDERS = ("_temporary", "_drafts", "_replaced")
_MAX_THREADS, _NAMES_PER_THREAD = 32, 8
_STATUS = re.compile(
    r"FileStatus\{path=(.*?); isDirectory=(?:true|false; length=(\d+).*?); modification_time=(-?\d+)",
    re.DOTALL,
)


class FileState(NamedTuple):
    size: int
    modified_ms: int


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up `org.apache.<name>` in one call. Chained attribute access would search the classpath once per package."""
    return getattr(spark._jvm, f"org.apache.{name}")


def get_hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _get_java_class(spark, "hadoop.fs.Path")(path)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_system = hadoop_path.getFileSystem(hadoop_conf)
    if ":" in path.rpartition("/")[2] and file_system.getScheme() == "file":
        # The checksummed local file system cannot handle colons in file names.
        uri = file_system.getUri()
        file_system = _get_java_class(spark, "hadoop.fs.RawLocalFileSystem")()
        file_system.initialize(uri, hadoop_conf)
    return file_system, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = get_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read only the first line of a plain or gzipped (`*.gz`) text file."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    java_io = spark._jvm.java.io
    stream = file_system.open(hadoop_path)
    try:
        if path.endswith(".gz"):
            stream = spark._jvm.java.util.zip.GZIPInputStream(stream)
        reader = java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
        return (reader.readLine() or "").removeprefix("\N{BYTE ORDER MARK}")
    finally:
        stream.close()


def literal_path(path: str) -> str:
    """Escape glob characters in `path` so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, resolving mount points to the underlying file system if it exists."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    path_exists = file_system.exists(hadoop_path)
    return (
        file_system.resolvePath(hadoop_path)
        if path_exists
        else file_system.makeQualified(hadoop_path)
    ).toString()


def _entries(
    spark: SparkSession, folders: list[str]
) -> list[tuple[str, FileState | None]]:
    """List the direct children of `folders` as (path, state) pairs. The state is None for subfolders.

    Paths are passed to and from the JVM as a single string, so the number of Py4J calls is independent of the file count.
    """
    file_system, _ = get_hadoop_path(spark, folders[0])
    path_strings = _get_java_class(spark, "commons.lang3.StringUtils").split(
        "\0".join(folders), "\0", -1
    )
    hadoop_paths = _get_java_class(spark, "hadoop.util.StringUtils").stringToPath(
        path_strings
    )
    statuses = _get_java_class(spark, "commons.lang3.ArrayUtils").toString(
        file_system.listStatus(hadoop_paths)
    )
    return [
        (path, FileState(int(size), int(modified_ms)) if size else None)
        for path, size, modified_ms in _STATUS.findall(statuses)
    ]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    file_system, hadoop_path = get_hadoop_path(spark, folder)
    paths = _get_java_class(spark, "hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = _get_java_class(spark, "commons.lang3.ArrayUtils").toString(paths)[
        1:-1
    ]
    return [
        path.rpartition("/")[2]
        for path in re.split(r",(?=[\w+.-]+:/)", joined_paths)
        if path
    ]


def list_file_states_recursive(
    spark: SparkSession,
    folders: list[str],
    skips: Callable[[str], bool] = _SKIPPED_FOLDERS.__contains__,
) -> dict[str, FileState]:
    """Recursively list the files under `folders`, excluding dot-prefixed entries and subfolders matched by `skips`.

    By default, folders containing uncommitted or replaced output are skipped. Unlike Spark's file listing, this
    includes all other names that start with an underscore.
    """
    file_states = {}
    while folders:
        entries = [
            (path, path.rpartition("/")[2], state)
            for path, state in _entries(spark, folders)
        ]
        visible_entries = [entry for entry in entries if not entry[1].startswith(".")]
        file_states |= {path: state for path, _, state in visible_entries if state}
        folders = [
            path
            for path, name, state in visible_entries
            if not state and not skips(name)
        ]
    return file_states


def list_file_states(
    spark: SparkSession, folder: str, extension: str
) -> dict[str, FileState]:
    """Return the `list_file_states_recursive` result for `folder`, filtered by extension and sorted by path."""
    file_states = list_file_states_recursive(
        spark, [resolve_uri(spark, folder)] if exists(spark, folder) else []
    )
    return {
        path: file_states[path]
        for path in sorted(file_states)
        if path.endswith(f".{extension}")
    }


def list_files(spark: SparkSession, folder: str, extension: str) -> list[str]:
    return list(list_file_states(spark, folder, extension))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    file_system, target_path = get_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        get_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def run_in_parallel(operation: Callable[[str], None], names: Collection[str]) -> None:
    """Apply a file operation to each name in a thread pool, since object store calls are I/O-bound.

    Exceptions propagate only after all running operations have finished.
    """
    with ThreadPoolExecutor(
        min(len(names) // _NAMES_PER_THREAD + 1, _MAX_THREADS)
    ) as pool:
        list(pool.map(operation, names))


def remove_job_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by the current job."""
    file_system, hadoop_path = get_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def list_scan_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return one row per file that a scan of `paths` would read. Selecting only `_metadata` does not open the files."""
    return spark.read.load(
        [literal_path(path) for path in paths], "binaryFile", recursiveFileLookup=True
    )


def digest(value: object) -> str:
    """Return a truncated SHA-256 hash of `repr(value)`, used to fingerprint settings or file states."""
    return hashlib.sha256(repr(value).encode()).hexdigest()[:32]
