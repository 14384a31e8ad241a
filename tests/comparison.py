"""Helpers for comparing Spark results with expected tables and inspecting job output."""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path}{'/*.parquet' if path.is_dir() else ''}'"
            )
        return connection.sql(statement).to_arrow_table()


def to_arrow_table(data: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    if isinstance(data, DataFrame):
        return data.toArrow()
    return (
        pa.Table.from_pandas(data, preserve_index=False)
        if isinstance(data, pd.DataFrame)
        else data
    )


def assert_same_rows(
    actual, expected, *, tolerance: float = 1e-9, check_types: bool = True
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order.

    Null and NaN are treated as distinct. Floating-point values are compared within `tolerance`.
    """
    actual, expected = to_arrow_table(actual), to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    if check_types:
        assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    expected = pa.table(
        [
            column.cast(dtype)
            for column, dtype in zip(expected.columns, actual.schema.types)
        ],
        expected.column_names,
    )

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in float_columns:
            is_equal = pc.less_equal(
                pc.abs(pc.subtract(actual_col, expected_col)),
                pc.multiply(pc.add(pc.abs(expected_col), 1), tolerance),
            )
        else:
            is_equal = pc.equal(actual_col, expected_col)
        is_mismatch = pc.invert(
            pc.coalesce(is_equal, pc.and_(actual_col.is_null(), expected_col.is_null()))
        )
        actual_mismatch, expected_mismatch = (
            table.filter(is_mismatch)[:1].to_pylist() for table in (actual, expected)
        )
        assert (
            not actual_mismatch
        ), f"{pc.sum(is_mismatch)} rows differ in {name}: {actual_mismatch} != {expected_mismatch}"


def read_text_table(table_dir: Path) -> pd.DataFrame:
    """Read the part files of an exported table in order, with every field as a string."""
    part_files = sorted(table_dir.glob("part-*"))
    separator = "\t" if part_files[0].suffix == ".tsv" else ","
    return pd.concat(
        [
            pd.read_csv(path, sep=separator, dtype=str, keep_default_na=False)
            for path in part_files
        ],
        ignore_index=True,
    )


def list_scanned_files(df: DataFrame) -> list[str]:
    """List the files that the physical plan will scan after pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    paths = []
    for scan in (leaves.apply(i) for i in range(leaves.size())):
        if scan.getClass().getSimpleName() == "FileSourceScanExec":
            paths += [
                file.urlEncodedPath()
                for partition in scan.inputRDD().partitions()
                for file in partition.files()
            ]
    return paths


def get_file_mtimes(root_dir: Path) -> dict[str, int]:
    """Return the modification time of every file under `root_dir`, keyed by relative path."""
    return {
        str(path.relative_to(root_dir)): path.stat().st_mtime_ns
        for path in root_dir.rglob("*")
        if path.is_file()
    }


def corrupt_files(paths: Iterable[Path]) -> None:
    """Corrupt files so that reading their rows fails, preserving size, timestamps and any Parquet footer."""
    paths = list(paths)
    assert paths
    for path in paths:
        file_stat = path.stat()
        content = path.read_bytes()
        footer_size = (
            int.from_bytes(content[-8:-4], "little") + 8
            if content.endswith(b"PAR1")
            else 0
        )
        path.write_bytes(
            content[len(content) - footer_size :].rjust(len(content), b"\xff")
        )
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
