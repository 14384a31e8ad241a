"""Readers for per-run delimited files: TSV fragment tables and CSV training tables."""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from ionloom.functions.columns import nan_to_null
from ionloom.schemas import Schema, to_ddl, get_subscore_columns, with_subscores
from ionloom.sources import files
from ionloom.sources.run_files import (
    find_run_files,
    prepare_readable_paths,
    get_source_path,
    with_source_file_columns,
)
from ionloom.sources.task_files import first_line, is_reachable
from ionloom.staging import create_local_df

_COMPRESSION_SUFFIXES = {"none": "", "gzip": ".gz"}
SEPARATORS = {
    file_format + suffix: sep
    for file_format, sep in (("tsv", "\t"), ("csv", ","))
    for suffix in _COMPRESSION_SUFFIXES.values()
}
# Escape quotes by doubling them, as spreadsheets do, and preserve leading and trailing whitespace.
TEXT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

Header = tuple[str, ...]


def get_text_extension(file_format: str, compression: str) -> str:
    """Return the extension for a "tsv" or "csv" file. Readers and writers infer format and compression from it."""
    if compression not in _COMPRESSION_SUFFIXES:
        raise ValueError(f"the compression must be none or gzip, got {compression!r}")
    return file_format + _COMPRESSION_SUFFIXES[compression]


def format_delimited_line(fields: Sequence[str], extension: str) -> str:
    """Format `fields` as a single delimited line, without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=SEPARATORS[extension]).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def read_run_tables(
    spark: SparkSession, folder: str, schema: Schema, extension: str = "tsv"
) -> DataFrame:
    """Read all runs under `folder` into one DataFrame, adding `file_name` and `run_id`.

    Headers must match `schema`, except for additional sub-score columns present in every file.
    """
    sources_by_header = _group_sources_by_header(spark, folder, extension)
    extra_subscores = sorted(
        set(get_subscore_columns(set.intersection(*map(set, sources_by_header))))
        - schema.keys()
    )
    for header, sources in sources_by_header.items():
        if [name for name in header if name not in extra_subscores] != list(schema):
            raise ValueError(
                f"the header of {sources[0]} is {list(header)}, expected {list(schema)}"
            )
    return _scan_by_header(
        spark,
        sources_by_header,
        with_subscores(schema, [*schema, *extra_subscores]),
        extension,
    )


def read_common_columns(
    spark: SparkSession, folder: str, schema: Schema, extension: str = "csv"
) -> DataFrame:
    """Read the columns common to all run files under `folder` into one DataFrame, adding `file_name` and `run_id`.

    Columns are matched by name. `schema` defines their order and types; additional sub-scores are read as
    doubles, and any other columns are appended as strings.
    """
    sources_by_header = _group_sources_by_header(spark, folder, extension)
    common_cols = set.intersection(*map(set, sources_by_header)) - {
        "",
        "file_path",
        "file_name",
        "run_id",
        "file_id",
    }
    if not common_cols:
        raise ValueError(f"the files below {folder} have no column in common")
    typed_fields = {
        name: data_type
        for name, data_type in with_subscores(
            schema, [*schema, *sorted(common_cols)]
        ).items()
        if name in common_cols
    }
    return _scan_by_header(
        spark,
        sources_by_header,
        typed_fields
        | dict.fromkeys(sorted(common_cols - typed_fields.keys()), "string"),
        extension,
    )


def read_table(
    spark: SparkSession, path: str, schema: Schema, extension: str = "tsv"
) -> DataFrame:
    """Read a delimited table that is not partitioned by run, from a single file or a folder of part files."""
    return nan_to_null(
        _build_csv_reader(spark, schema, extension).csv(
            files.literal_path(path), enforceSchema=False
        )
    )


def read_wide_table(
    spark: SparkSession, path: str, leading_schema: Schema, array_col: str
) -> tuple[DataFrame, list[str]]:
    """Read a wide TSV table, packing the columns after `leading_schema` into the double array `array_col`.

    Return the DataFrame and the original names of the packed columns.
    """
    if not (part_files := files.list_files(spark, path, "tsv")):
        raise FileNotFoundError(f"no *.tsv file at {path}")
    header = next(
        csv.reader([files.read_first_line(spark, part_files[0])], delimiter="\t"), []
    )
    if [name.lower() for name in header[: len(leading_schema)]] != list(leading_schema):
        raise ValueError(f"the header of {path} must begin with {list(leading_schema)}")
    value_fields = {
        f"_number{i}": "double" for i in range(len(header) - len(leading_schema))
    }
    df = _build_csv_reader(spark, {**leading_schema, **value_fields}, "tsv").csv(
        files.literal_path(path)
    )
    array_expr = (
        f"CAST(array({', '.join(value_fields)}) AS array<double>) AS {array_col}"
    )
    return df.selectExpr(*leading_schema, array_expr), header[len(leading_schema) :]


def _build_csv_reader(
    spark: SparkSession, schema: Schema, extension: str
) -> DataFrameReader:
    options = {
        **TEXT_OPTIONS,
        "sep": SEPARATORS[extension],
        "nanValue": "nan",
        "mode": "FAILFAST",
    }
    return spark.read.schema(to_ddl(schema)).options(**options)


def _group_sources_by_header(
    spark: SparkSession, folder: str, extension: str
) -> dict[Header, list[str]]:
    """Group run source paths by header. All part files of a run must have the same header."""
    header_by_source: dict[str, Header] = {}
    for line, sources in _group_sources_by_first_line(
        spark, list(find_run_files(spark, folder, extension))
    ):
        header = tuple(
            name.strip().lower()
            for name in next(csv.reader([line], delimiter=SEPARATORS[extension]), [])
        )
        for source in sources:
            if header_by_source.setdefault(source, header) != header:
                raise ValueError(f"the parts of {source} have different headers")
    sources_by_header = defaultdict(list)
    for source, header in sorted(header_by_source.items()):
        sources_by_header[header].append(source)
    return sources_by_header


def _group_sources_by_first_line(
    spark: SparkSession, paths: list[str]
) -> list[tuple[str, list[str]]]:
    """Read the first line of each file on the executors and return (line, source paths) pairs.

    If the file system is only accessible from the JVM, read the files sequentially on the driver instead.
    """
    if not is_reachable(paths[0]):
        return [
            (files.read_first_line(spark, path), [get_source_path(path)])
            for path in paths
        ]
    paths_df = create_local_df(
        spark,
        [(path, get_source_path(path)) for path in paths],
        {"path": "string", "source": "string"},
    )
    lines_df = paths_df.select(
        F.arrow_udf(_read_first_lines, "string")("path").alias("line"), "source"
    )
    return lines_df.groupBy("line").agg(F.collect_set("source")).collect()


def _read_first_lines(paths: pa.Array) -> pa.Array:
    return pa.array([first_line(path) for path in paths.to_pylist()], pa.string())


def _scan_by_header(
    spark: SparkSession,
    sources_by_header: dict[Header, list[str]],
    schema: Schema,
    extension: str,
) -> DataFrame:
    """Union one scan per distinct header, because a multi-file CSV scan matches columns by position."""
    dfs = []
    for header, sources in sources_by_header.items():
        # For duplicate column names, keep the first occurrence.
        col_names = (
            name if name in schema and name not in header[:i] else f"_unused{i}"
            for i, name in enumerate(header)
        )
        reader = _build_csv_reader(
            spark, {name: schema.get(name, "string") for name in col_names}, extension
        )
        df = with_source_file_columns(
            reader.csv(
                prepare_readable_paths(spark, sources), pathGlobFilter=f"*.{extension}"
            )
        )
        dfs.append(df.select("file_name", "run_id", *(f"`{name}`" for name in schema)))
    return nan_to_null(reduce(DataFrame.unionByName, dfs))
