"""Hard negative mining: find rows with a different label that score almost as high against an anchor as a positive.

Anchors and candidates are both hash-partitioned by id into blocks of bounded size, so neither a frequent label
nor a frequent vector causes task skew. The anchors in each block are clustered by direction once. Each task
then pairs one anchor block with one candidate block and scans the shared lists from `angular_lists`, and its
top-k results per query are merged with those of the other blocks. The search runs twice: first for the
positives, then for the negatives within the score range derived from each positive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ionloom.llm.angular_lists import (
    HIGHEST,
    LOWEST,
    SearchQueries,
    Vectors,
    spherical_kmeans,
    search_top_k,
)
from ionloom.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_offsets
from ionloom.operators.ranking import top_n_per_group
from ionloom.staging import (
    BYTES_PER_TASK,
    get_shuffle_partitions,
    get_size_limit,
    stage,
)

# Largest norm of a scaled vector for which its components fit in 32 bits and all scores fit in 64 bits.
MAX_NORM = 2.0**31 - 1
_HIT_COLUMNS = ("anchor_id", "positive_id", "positive_score", "found_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Mining parameters. Each component x is quantised to the integer floor(scale * x), which makes scores exact.

    A negative must score between `lowest_percent` and `highest_percent` of its positive's score, inclusive.
    `anchors_per_cluster` trades sorting cost against pruning efficiency and does not affect the result.
    """

    n_positives: int = 5
    n_negatives: int = 5
    lowest_percent: int = 80
    highest_percent: int = 100
    scale: int = 256
    anchors_per_cluster: int = 64

    def __post_init__(self) -> None:
        if (
            min(
                self.n_positives, self.n_negatives, self.scale, self.anchors_per_cluster
            )
            < 1
        ):
            raise ValueError("counts and scale must be at least 1")
        if not 0 <= self.lowest_percent <= self.highest_percent <= 200:
            raise ValueError("the percentages must rise and lie between 0 and 200")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from rows of `vec_id`, `embedding` and integer `label`.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, then ascending id.
    An anchor's positives are the top-ranked other rows with the same label. Each positive's negatives are the
    top-ranked rows with a different label within its score range. The search is exact. Returns `anchor_id`,
    `positive_id`, the negative's 1-based `rank`, `negative_id`, `positive_score` and `negative_score`.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if the scaled
    vector's norm exceeds `MAX_NORM`. Rows are deduplicated by id, keeping the first by label and vector.
    Only vectors of the same dimension are compared, and zero or empty vectors score 0. A positive with no
    negatives in range produces no output. Other columns are used only by `is_anchor`. Empty input gives an
    empty result.
    """
    vectors = stage(_quantise_embeddings(embeddings, is_anchor, config.scale))
    grid = _TileGrid.over(vectors)
    anchors = stage(grid.clustered_anchors(config.anchors_per_cluster))

    unbounded_queries = F.array(
        _query_struct(F.lit(LOWEST), F.lit(HIGHEST), F.lit(0), F.lit(0))
    )
    positives = grid.best(
        anchors.withColumn("searches", unbounded_queries), np.equal, config.n_positives
    )
    min_score = -_percent_of("-score", config.lowest_percent)
    max_score = _percent_of("score", config.highest_percent)
    range_queries = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(
            _query_struct(min_score, max_score, F.col("found_id"), F.col("score"))
        ).alias("searches")
    )
    negatives = grid.best(
        stage(anchors.join(range_queries, "vec_id")), np.not_equal, config.n_negatives
    )
    return negatives.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return the valid rows, deduplicated by id, with their quantised `vector`."""
    scaled = F.transform(
        F.col("embedding").cast("array<double>"), lambda value: value * scale
    )
    scaled_df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        scaled.alias("scaled"),
        is_anchor.alias("is_anchor"),
    )
    # A null, NaN or infinite component propagates to the sum, which then fails the norm check.
    squared_norm = F.aggregate(
        "scaled", F.lit(0.0), lambda acc, value: acc + value * value
    )
    valid_df = scaled_df.dropna(subset=["vec_id", "label"]).filter(
        F.sqrt(squared_norm) + F.size("scaled") <= MAX_NORM
    )
    row = F.struct(
        "label",
        F.transform("scaled", lambda value: F.floor(value).cast("int")).alias("vector"),
    )
    deduped_df = valid_df.groupBy("vec_id").agg(
        F.min(row).alias("row"), F.bool_or("is_anchor").alias("is_anchor")
    )
    return deduped_df.select("vec_id", "row.*", "is_anchor")


def _percent_of(score_expr: str, percent: int) -> Column:
    """Return `percent` percent of a score, rounded down. Uses decimal arithmetic to avoid overflow."""
    return F.expr(f"floor(CAST({score_expr} AS decimal(19)) * {percent} / 100)")


def _query_struct(
    min_score: Column, max_score: Column, positive_id: Column, positive_score: Column
) -> Column:
    fields = {
        "floor": min_score,
        "ceiling": max_score,
        "positive_id": positive_id,
        "positive_score": positive_score,
    }
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))


@dataclass(frozen=True)
class _TileGrid:
    """Partitions the staged `rows` into tiles, so each task handles one anchor block and one candidate block."""

    rows: DataFrame
    n_anchor_blocks: int
    n_candidate_blocks: int

    @classmethod
    def over(cls, vectors: DataFrame) -> _TileGrid:
        spark = vectors.sparkSession
        row_bytes = 8 * (F.size("vector").cast("long") + 4)
        byte_totals = vectors.agg(
            F.sum(F.when(F.col("is_anchor"), row_bytes)), F.sum(row_bytes)
        ).first()
        n_anchor_blocks, n_candidate_blocks = (
            math.ceil((total or 1) / get_size_limit(spark, BYTES_PER_TASK))
            for total in byte_totals
        )
        return cls(
            vectors,
            n_anchor_blocks,
            max(n_candidate_blocks, get_shuffle_partitions(spark) // n_anchor_blocks),
        )

    def clustered_anchors(self, anchors_per_cluster: int) -> DataFrame:
        """Return the anchors with their `block` and their `cluster` within that block."""
        anchors = (
            self.rows.filter("is_anchor")
            .drop("is_anchor")
            .withColumn("block", _block_id(self.n_anchor_blocks))
        )

        def assign_clusters(block: pa.Table) -> pa.Table:
            cluster_ids = spherical_kmeans(
                _to_vectors(block).values,
                math.ceil(block.num_rows / anchors_per_cluster),
            )
            return block.append_column("cluster", pa.array(cluster_ids))

        anchors_with_size = anchors.withColumn("size", F.size("vector"))
        return anchors_with_size.groupBy("block", "size").applyInArrow(
            assign_clusters, f"{anchors_with_size.schema.toDDL()}, cluster long"
        )

    def best(self, anchors: DataFrame, label_predicate: Callable, k: int) -> DataFrame:
        """Return the global top `k` rows, with their `rank`, for each query in the clustered anchors' `searches`."""
        n_anchor_blocks = self.n_anchor_blocks
        n_candidate_blocks = self.n_candidate_blocks

        def replicate_to_tiles(
            df: DataFrame, first_tile: Column, step: int, n_tiles: int
        ) -> GroupedData:
            tiled_df = df.withColumn(
                "tile",
                F.explode(
                    F.sequence(
                        first_tile, first_tile + step * (n_tiles - 1), F.lit(step)
                    )
                ),
            )
            return tiled_df.repartition(
                n_anchor_blocks * n_candidate_blocks, "tile", "size"
            ).groupBy("tile", "size")

        def search(anchor_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            return _search_tile(anchor_table, candidate_table, label_predicate, k)

        candidates = self.rows.select(
            "vec_id", "label", "vector", F.size("vector").alias("size")
        )
        anchor_tiles = replicate_to_tiles(
            anchors, F.col("block") * n_candidate_blocks, 1, n_candidate_blocks
        )
        candidate_tiles = replicate_to_tiles(
            candidates,
            _block_id(n_candidate_blocks),
            n_candidate_blocks,
            n_anchor_blocks,
        )
        hits = anchor_tiles.cogroup(candidate_tiles).applyInArrow(
            search, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
        )
        return top_n_per_group(
            hits,
            ["anchor_id", "positive_id"],
            [F.desc("score"), "found_id"],
            k,
            place="rank",
        )


def _block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))


def _to_vectors(table: pa.Table) -> Vectors:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    matrix = values.reshape(table.num_rows, len(values) // table.num_rows)
    return Vectors(table["vec_id"].to_numpy(), table["label"].to_numpy(), matrix)


def _search_tile(
    anchors: pa.Table, candidate_table: pa.Table, label_predicate: Callable, k: int
) -> pa.Table:
    results = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    if anchors.num_rows and candidate_table.num_rows:
        anchors = anchors.sort_by("cluster")
        candidates = _to_vectors(candidate_table)
        for start, end in pairwise(run_offsets(anchors["cluster"].to_numpy())):
            members, query_lists = (
                _to_vectors(anchors[start:end]),
                anchors["searches"][start:end].combine_chunks(),
            )
            min_scores, max_scores, *positive_fields = (
                field.to_numpy() for field in query_lists.flatten().flatten()
            )
            queries = SearchQueries(
                offsets_to_row_indices(
                    lengths_to_offsets(query_lists.value_lengths().to_numpy())
                ),
                min_scores,
                max_scores,
            )
            hits = search_top_k(members, queries, candidates, label_predicate, k)
            query_columns = np.stack([members.ids[queries.member], *positive_fields])
            results.append(
                np.vstack([query_columns[:, hits.search], hits.ids, hits.scores])
            )
    return pa.table(list(np.hstack(results)), _HIT_COLUMNS)
