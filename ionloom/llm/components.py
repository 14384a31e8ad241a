"""Distributed connected components on Spark DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ionloom.staging import stage, stage_and_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each id (`node`) to the smallest id in its component (`root`). Roots themselves are omitted.

    `edges_df` must be materialised and have id columns `low` and `high`, with low < high. Each iteration
    links every node to its smallest neighbour, contracts the resulting trees into their roots, and continues
    with the edges between trees. Every two iterations at least halve the number of nodes. The minima are
    aggregated map-side and adaptive query execution can split every join, so a high-degree node never
    ends up in a single task.
    """
    roots_df, n_edges = None, True
    while n_edges:
        forest_df = _compress_paths(
            edges_df.groupBy(F.col("high").alias("node")).agg(
                F.min("low").alias("root")
            )
        )
        roots_df = (
            forest_df
            if roots_df is None
            else stage(
                _replace_with_parent(roots_df, "root", forest_df).unionByName(forest_df)
            )
        )
        contracted_df = _replace_with_parent(
            _replace_with_parent(edges_df, "low", forest_df), "high", forest_df
        ).filter(F.col("low") != F.col("high"))
        canonical_df = contracted_df.select(
            F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")
        )
        edges_df, n_edges = stage_and_count(canonical_df.distinct())
    return roots_df


def _compress_paths(forest_df: DataFrame) -> DataFrame:
    """Point every node at the root of its tree using pointer jumping, which halves all paths in each iteration."""
    forest_df, n_changed = stage(forest_df), True
    while n_changed:
        updated_df = _replace_with_parent(
            forest_df.withColumn("parent", F.col("root")), "root", forest_df
        )
        forest_df, n_changed = stage_and_count(
            updated_df, F.col("root") != F.col("parent")
        )
        forest_df = forest_df.drop("parent")
    return forest_df


def _replace_with_parent(df: DataFrame, column: str, forest_df: DataFrame) -> DataFrame:
    """Replace each id in `column` with its parent in `forest_df`, leaving ids without a parent unchanged."""
    parents_df = forest_df.select(
        F.col("node").alias(column), F.col("root").alias("target")
    )
    return (
        df.join(parents_df, column, "left")
        .withColumn(column, F.coalesce("target", column))
        .drop("target")
    )
