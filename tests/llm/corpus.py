"""Helpers for building synthetic texts and small test DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "naïve 字 😀 x",
    "nul\x00byte",
    "It's  12 345,\n\nthey'll.\nGo  ",
]
# Names that the operators use for their own intermediate and output columns.
_CONFLICTING_COLUMN_NAMES = "id row content digest start end spans shard count score kept ids queue position found section a.b".split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows`, adding extra columns to expose column name collisions in operators."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).withColumns(
        dict.fromkeys(_CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def prose(rng: Random, n_words: int, alphabet: str = "abcdefghijklmnoé") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def perturb_words(rng: Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = prose(rng, 1)
    return " ".join(words)


def compute_degrees_and_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to its degree and the smallest ID in its connected component."""
    neighbours = {node: set() for node in ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    result = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in result:
                result[node] = (len(neighbours[node]), root)
                stack += neighbours[node]
    return result
