"""Discover run files and identify the source file of each scanned row.

The *source* of a run is either a single file named after the run, or a `run_id=<run>` partition folder of
part files, as written by this library's jobs.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom.functions.columns import run_name_from_path
from ionloom.sources import files
from ionloom.sources.task_files import copy_file
from ionloom.staging import create_local_df, new_scratch_path

_RUN_PARTITION_PATTERN = re.compile(r"(.*/(?:run_id|file_id)=([^/]+))/part-[^/]+")
_ESCAPED_COPY_MARKER = "/escaped-copy="


def parse_run_id(path: str) -> str:
    """Parse the run ID from a file's partition folder, falling back to the file name up to the first dot."""
    match = _RUN_PARTITION_PATTERN.fullmatch(path)
    return unquote(match[2]) if match else path.rpartition("/")[2].split(".")[0]


def get_source_path(path: str) -> str:
    match = _RUN_PARTITION_PATTERN.fullmatch(path)
    return match[1] if match else path


def find_run_files(spark: SparkSession, folder: str, extension: str) -> dict[str, str]:
    """Map each `*.<extension>` file under `folder` to its run ID. Raises if two sources have the same run ID."""
    return map_files_to_runs(
        files.list_files(spark, folder, extension), folder, extension
    )


def map_files_to_runs(
    paths: Iterable[str], folder: str, extension: str
) -> dict[str, str]:
    """Map already listed files to their run IDs, with the same validation as `find_run_files`."""
    run_by_path = {path: parse_run_id(path) for path in paths}
    sources_by_run = defaultdict(set)
    for path, run in run_by_path.items():
        sources_by_run[run].add(get_source_path(path))
    if not run_by_path:
        raise FileNotFoundError(f"no run files (*.{extension}) below {folder}")
    if duplicates := {
        run: sorted(sources)
        for run, sources in sources_by_run.items()
        if len(sources) > 1
    }:
        raise ValueError(f"several files give the same run name: {duplicates}")
    return run_by_path


def prepare_readable_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return paths that Spark's file readers can load.

    Spark silently skips files whose names start with an underscore and fails on names containing a colon,
    so executors first copy those files to the shared scratch folder under escaped names.
    """
    readable_paths, copies = [], []
    scratch_root, _, folder_name = new_scratch_path(spark, "copies").rpartition("/")
    folder = f"{files.resolve_uri(spark, scratch_root)}/{folder_name}"
    for path in paths:
        name = path.rpartition("/")[2]
        if name.startswith("_") or ":" in name:
            original_path = path
            path = f"{folder}/{len(copies)}{_ESCAPED_COPY_MARKER}{quote(name)}"
            copies.append((original_path, path))
        readable_paths.append(files.literal_path(path))
    if copies:
        copies_df = create_local_df(
            spark, copies, {"source": "string", "target": "string"}
        ).repartition(len(copies))
        copies_df.mapInArrow(_copy_file_batches, copies_df.schema).count()
    return readable_paths


def map_copies_to_originals(
    paths: Iterable[str], readable_paths: Iterable[str]
) -> dict[str, str]:
    """Map the `file_path` of each copy made by `prepare_readable_paths` to the original path.

    Keys match the `file_path` column added by `with_source_file_columns`.
    """
    copies = (
        (path, copy_path)
        for path, copy_path in zip(paths, readable_paths)
        if _ESCAPED_COPY_MARKER in copy_path
    )
    return {
        f"{copy_path.rpartition('/')[0]}/{path.rpartition('/')[2]}": path
        for path, copy_path in copies
    }


def with_source_file_columns(df: DataFrame) -> DataFrame:
    """Add `file_path`, `file_name` and `run_id` to a scan of paths returned by `prepare_readable_paths`."""
    uri = F.col("_metadata.file_path")
    stored_name = decode_percent_escapes(F.substring_index(uri, "/", -1))
    file_name = F.when(
        uri.contains(_ESCAPED_COPY_MARKER),
        decode_percent_escapes(F.substr(stored_name, F.lit(len(_ESCAPED_COPY_MARKER)))),
    ).otherwise(stored_name)
    folder = decode_percent_escapes(
        F.regexp_replace(F.replace(uri, F.lit(":///"), F.lit(":/")), "[^/]*$", "")
    )
    partition_value = F.nullif(
        F.regexp_extract(
            F.substring_index(uri, "/", -3), _RUN_PARTITION_PATTERN.pattern + "$", 2
        ),
        F.lit(""),
    )
    run_id = F.coalesce(
        F.when(
            uri.contains("/part-"),
            decode_percent_escapes(decode_percent_escapes(partition_value)),
        ),
        run_name_from_path(file_name),
    )
    return df.withColumns(
        {
            "file_path": F.concat(folder, file_name),
            "file_name": file_name,
            "run_id": run_id,
        }
    )


def decode_percent_escapes(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _copy_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for copy_args in batch.to_pylist():
            copy_file(**copy_args)
        yield batch
