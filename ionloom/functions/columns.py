"""Column expressions shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(df: DataFrame, column_names: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with null in the given columns (default: all double columns).

    Spark sorts NaN above every number and propagates it through sums, whereas nulls are ignored.
    """
    selected = (
        {name for name, dtype in df.dtypes if dtype == "double"}
        if column_names is None
        else set(column_names)
    )
    return df.selectExpr(
        *(
            f"nanvl(`{c}`, NULL) AS `{c}`" if c in selected else f"`{c}`"
            for c in df.columns
        )
    )


def aliased_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column or SQL expression with its key."""
    return [
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true if none of the given columns is null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array that is a single node in the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def is_in_integers(expression: str, values: Iterable[int]) -> Column:
    """Build an IN predicate for a SQL expression, passing all the integers to the JVM in a single call."""
    in_list = ", ".join(f"{value}L" for value in values)
    return F.expr(f"{expression} IN ({in_list})") if in_list else F.lit(False)


def run_name_from_path(path: Column) -> Column:
    """Extract the run name from a file path: the base name up to the first dot."""
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1)


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def unit_hash(seed: int, *column_names: str) -> Column:
    """Hash the seed and the given columns to a deterministic pseudo-random number in [0, 1)."""
    resolution = 1 << 40
    return (
        F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), *column_names), F.lit(resolution))
        / resolution
    )


def concat_distinct(column_name: str) -> Column:
    """Aggregate a column's distinct values into a semicolon-separated string, sorted by code point."""
    return F.array_join(F.sort_array(F.collect_set(column_name)), ";")
