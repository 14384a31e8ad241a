"""Compute exact link counts and clusters from similarity index buckets without materialising candidate pairs.

1. Identical rows are deduplicated into one weighted representative (`deduplicate_by_digest`).
2. An index assigns each representative to at most one bucket per index table.
3. The smallest id in a bucket is its leader, and all buckets with the same leader form a neighbourhood.
   Near-duplicates collide in most tables under the same few leaders, so their content is shuffled a few
   times rather than once per table.
4. Each neighbourhood is split into blocks of bounded size, and each pair of blocks (a tile) is compared as
   one matrix. A pair of rows is counted only under its smallest shared leader, so it is counted once.
5. Each tile returns one row per linked member: its link count in the tile and the smallest reachable id.

Tile comparison alone is quadratic in group size. Large groups therefore get a *core*: the rows within half
the distance threshold of the group's centre. By the triangle inequality any two core rows are linked, so
their links are counted by aggregation, and only rows outside the core need tiles. A sparse group, such as
pages generated from one template, has few central rows. Its core instead consists of subgroups (the `family`
column) that provably have no links between them. Each subgroup is processed recursively as its own bucket.
A subgroup holds at most half of its group, so an oversized bucket is split only as deeply as needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.llm.arrays import (
    list_to_ragged,
    offsets_to_row_indices,
    chunk_ranges,
    rebatch_by_group,
)
from ionloom.llm.components import connected_components
from ionloom.staging import stage_lookup_table, stage, estimate_task_count

# A verifier takes an array of contents and returns a function mapping row indices (`left`, `right`) to a link matrix.
Comparison = Callable[[np.ndarray, np.ndarray], np.ndarray]
Verifier = Callable[[pa.Array], Comparison]
Centrality = Callable[[pa.Array, np.ndarray], np.ndarray]

DIGEST_FIELD = "digest struct<high: long, low: long>"
BLOCK_ROWS = 1024
# Rows this close to a core's boundary are excluded from it, so rounding error never decides a link.
ROUNDING_MARGIN = 1e-9
_BLOCK_BYTES = 4 << 20
_TILE_KEY = ("leader", "left_block", "right_block")
_NO_BUCKET = np.iinfo(np.int64).max
# Finding a core shuffles every row once more, which pays off when tiling would replicate it more than twice.
_MAX_BLOCKS_WITHOUT_CORE = 2
# Finding subgroups explodes rows and shuffles the parts, which costs about as much as a dozen row shuffles.
_MAX_BLOCKS_WITHOUT_SUBGROUPS = 12
_CENTRE_SAMPLE_SIZE = 15


@dataclass(frozen=True)
class SimilarityMeasure:
    """A similarity measure derived from a distance metric.

    `central` takes an array of contents and the indices of a sample, and flags the contents within half the
    distance threshold of a centre computed from the sample alone. `families` takes the rows (`id`, `content`)
    of groups (`core`, `size`) and assigns some of them (`core`, `id`) to a subgroup, `family`, identified by its
    smallest id. No link connects two subgroups of a group, and no subgroup holds more than half of its rows.
    """

    verifier: Verifier
    central: Centrality
    families: Callable[[DataFrame], DataFrame] | None = None


def content_digest(content: Column) -> Column:
    """Return a 128-bit hash used to detect exact duplicates."""
    return F.struct(
        F.xxhash64(content).alias("high"), F.xxhash64(F.lit(1), content).alias("low")
    )


def to_keyed_content(df: DataFrame, key_col: str, content: Column) -> DataFrame:
    """Return `id`, `content` and `digest` for rows with a non-null key."""
    keyed = df.filter(F.col(key_col).isNotNull()).select(
        F.col(key_col).cast("long").alias("id"), content.alias("content")
    )
    return keyed.withColumn("digest", content_digest(F.col("content")))


def deduplicate_by_digest(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate staged (`id`, `digest`) rows into one row per id and one (`digest`, `id`, `copies`) row per content.

    If an id has several different contents, the one with the smallest digest is used.
    """
    members = df.groupBy("id").agg(F.min("digest").alias("digest"))
    return members, stage(
        members.groupBy("digest").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )


def verify_buckets(
    buckets: DataFrame,
    representatives: DataFrame,
    contents: DataFrame,
    measure: SimilarityMeasure,
    block_rows: int,
) -> DataFrame:
    """Compare representatives that share a bucket and return (`id`, `links`, `reaches`) rows.

    `buckets` has `id`, `n_bytes` (content size), `table` and `bucket`; `contents` comes from `to_keyed_content`.
    """

    def with_content(df: DataFrame) -> DataFrame:
        return contents.join(df.join(representatives, "id"), ["id", "digest"])

    memberships = _bucket_memberships(stage(buckets))
    oversized = _oversized_neighbourhoods(memberships, block_rows)
    needs_core = oversized.filter(F.col("outer_blocks") > _MAX_BLOCKS_WITHOUT_CORE)
    if needs_core.isEmpty():
        return _tile_links(
            with_content(memberships.withColumn("core", F.lit(None).cast("long"))),
            oversized,
            measure,
        )

    groups = stage(
        _explode_leaders(memberships)
        .join(needs_core, "leader")
        .groupBy("id", "n_bytes")
        .agg(F.min("hub").alias("core"))
    )
    sizes = stage_lookup_table(
        groups.groupBy("core").agg(
            F.count("*").alias("size"), _block_count(block_rows).alias("blocks")
        )
    )
    cores = _find_cores(with_content(groups.join(sizes, "core")), measure)
    inner_rows = cores.drop("copies")
    core_sizes = cores.groupBy("core").count()
    splittable = sizes.filter(F.col("blocks") > _MAX_BLOCKS_WITHOUT_SUBGROUPS)
    subgroup_links = []
    sparse_groups = stage_lookup_table(
        splittable.join(core_sizes, "core", "left").filter(
            "2 * zeroifnull(count) < size"
        )
    )
    if measure.families and not sparse_groups.isEmpty():
        subgroups = measure.families(
            with_content(groups.join(sparse_groups, "core")).select(
                "core", "size", "id", "content"
            )
        )
        assigned_counts = subgroups.groupBy("core").agg(F.count("*").alias("n_placed"))
        split_groups = stage_lookup_table(
            assigned_counts.join(sparse_groups, "core")
            .filter("n_placed > zeroifnull(count)")
            .select("core")
        )
        cores = cores.join(split_groups, "core", "anti")
        subgroups = subgroups.join(split_groups, "core")
        inner_rows = cores.drop("copies").unionByName(subgroups.drop("family"))
        if not subgroups.filter("family != id").isEmpty():
            sub_buckets = subgroups.join(groups, "id").selectExpr(
                "id", "n_bytes", "0 AS table", "family AS bucket"
            )
            subgroup_links.append(
                verify_buckets(
                    sub_buckets, representatives, contents, measure, block_rows
                )
            )
    memberships = stage(memberships.join(inner_rows, "id", "left"))
    block_counts = (
        _explode_leaders(memberships)
        .join(oversized.select("leader", "hub"), "leader")
        .groupBy("leader", "hub")
        .agg(
            _block_count(block_rows, ~_is_inner()).alias("outer_blocks"),
            _block_count(block_rows, _is_inner()).alias("inner_blocks"),
        )
    )
    tile_links = _tile_links(
        with_content(memberships), stage_lookup_table(block_counts), measure
    )
    return reduce(
        DataFrame.unionByName, [tile_links, _core_links(cores), *subgroup_links]
    )


def classes(
    members: DataFrame, representatives: DataFrame, verified: DataFrame
) -> DataFrame:
    """Return `id`, `n_links` and `class_id` for each member. Members with a null digest have no links."""
    edges = verified.filter(F.col("reaches") < F.col("id")).selectExpr(
        "reaches AS low", "id AS high"
    )
    classes_by_digest = (
        representatives.join(
            verified.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(connected_components(edges).withColumnRenamed("node", "id"), "id", "left")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "id").alias("class_id"),
        )
    )
    return members.join(classes_by_digest, "digest", "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    )


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given the edges (left, right)."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
    return labels


def _bucket_memberships(buckets: DataFrame) -> DataFrame:
    """For each id that shares a bucket, return the `tables` where it collides and the `leaders` of those buckets."""
    bucket_stats = buckets.groupBy("table", "bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("size")
    )
    with_leaders = buckets.join(
        stage(bucket_stats.filter("size > 1").drop("size")), ["table", "bucket"]
    )
    memberships = with_leaders.groupBy("id", "n_bytes").agg(
        F.collect_set(F.struct("table", "leader")).alias("seats")
    )
    return stage(
        memberships.selectExpr(
            "id", "n_bytes", "seats.table AS tables", "seats.leader AS leaders"
        )
    )


def _explode_leaders(memberships: DataFrame) -> DataFrame:
    return memberships.withColumn("leader", F.explode(F.array_distinct("leaders")))


def _block_count(block_rows: int, condition: Column | None = None) -> Column:
    """Return the number of blocks needed for a group's rows, optionally only those matching `condition`."""
    sizes = (
        F.col("n_bytes") if condition is None else F.when(condition, F.col("n_bytes"))
    )
    n_blocks = F.ceil(
        F.greatest(F.count(sizes) / block_rows, F.sum(sizes) / _BLOCK_BYTES)
    )
    return F.least(n_blocks, F.count(sizes)).cast("int")


def _is_inner() -> Column:
    return F.coalesce(F.col("core") == F.col("hub"), F.lit(False))


def _oversized_neighbourhoods(memberships: DataFrame, block_rows: int) -> DataFrame:
    """Return the leaders whose neighbourhood needs several blocks, initially counting all blocks as outer.

    Neighbourhoods that mostly overlap get the same `hub` key and therefore share a core. The hub is a low
    quantile of the members' smallest leaders, which makes it robust to a few outliers in a bucket.
    """
    hub = F.percentile_approx(F.array_min("leaders"), 0.125, 100)
    sizes = (
        _explode_leaders(memberships)
        .groupBy("leader")
        .agg(hub.alias("hub"), _block_count(block_rows).alias("outer_blocks"))
    )
    return stage_lookup_table(
        sizes.filter("outer_blocks > 1").withColumn("inner_blocks", F.lit(0))
    )


def _find_cores(groups: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return `id`, `core` and `copies` for the central rows. A group's sample is replicated to all its blocks."""
    own_block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    is_sample = F.pmod(F.xxhash64("id", "core"), F.col("size")) < _CENTRE_SAMPLE_SIZE
    target_blocks = F.when(
        is_sample, F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array(own_block))
    blocks = (
        groups.withColumn("block", F.explode(target_blocks))
        .withColumns({"is_sample": is_sample, "is_own": F.col("block") == own_block})
        .select("core", "block", "id", "copies", "is_sample", "is_own", "content")
        .repartition(estimate_task_count(groups), "core", "block")
        .sortWithinPartitions("core", "block", "id")
    )
    return stage(
        blocks.mapInArrow(
            partial(_central_rows, measure.central), "id long, core long, copies long"
        )
    )


def _central_rows(
    central: Centrality, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, "core", "block"):
        ids = batch["id"].to_numpy()
        for start, end in pairwise(offsets.tolist()):
            rows = batch.take(start + np.unique(ids[start:end], return_index=True)[1])
            is_sample, is_own = (
                rows[name].to_numpy(zero_copy_only=False)
                for name in ("is_sample", "is_own")
            )
            if is_sample.any():
                is_central = central(rows["content"], np.flatnonzero(is_sample))
                yield rows.select(["id", "core", "copies"]).filter(is_central & is_own)


def _core_links(cores: DataFrame) -> DataFrame:
    totals = stage_lookup_table(
        cores.groupBy("core").agg(
            F.sum("copies").alias("total"), F.min("id").alias("reaches")
        )
    )
    return cores.join(totals, "core").select(
        "id", (F.col("total") - F.col("copies")).alias("links"), "reaches"
    )


def _tile_links(
    memberships: DataFrame, block_counts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Count links between rows that share no core. Inner blocks are numbered last and paired only with outer blocks."""
    n_outer = F.coalesce("outer_blocks", F.lit(1))
    n_inner = F.coalesce("inner_blocks", F.lit(0))
    id_hash = F.xxhash64("id")
    block = F.when(_is_inner(), n_outer + F.pmod(id_hash, n_inner)).otherwise(
        F.pmod(id_hash, n_outer)
    )
    tiles = (
        _explode_leaders(memberships)
        .join(block_counts, "leader", "left")
        .withColumns(
            {
                "block": block.cast("int"),
                "partners": F.when(_is_inner(), n_outer).otherwise(n_outer + n_inner),
            }
        )
        .filter("partners > 0")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .select(
            F.least("block", "other").alias("left_block"),
            F.greatest("block", "other").alias("right_block"),
            *(
                "leader",
                "block",
                "id",
                "core",
                "copies",
                "n_bytes",
                "tables",
                "leaders",
                "content",
            ),
        )
        .repartition(estimate_task_count(memberships), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "id")
    )
    return stage(
        tiles.mapInArrow(
            partial(_compare_tiles, measure.verifier),
            "id long, links long, reaches long",
        )
    )


def _compare_tiles(
    verifier: Verifier, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, *_TILE_KEY):
        for start, end in chunk_ranges(
            np.add.reduceat(batch["n_bytes"].to_numpy(), offsets[:-1]),
            _BLOCK_BYTES // 4,
        ):
            rows = batch.slice(offsets[start], offsets[end] - offsets[start])
            yield _compare(
                rows,
                offsets[start : end + 1] - offsets[start],
                verifier(rows["content"]),
            )


def _compare(
    rows: pa.RecordBatch, tile_offsets: np.ndarray, comparison: Comparison
) -> pa.RecordBatch:
    ids, copies, block, leader, left_block, right_block = (
        rows[name].to_numpy() for name in ("id", "copies", "block", *_TILE_KEY)
    )
    tables, membership_offsets = list_to_ragged(rows["tables"])
    leaders = np.full((len(ids), tables.max() + 1), _NO_BUCKET)
    leaders[offsets_to_row_indices(membership_offsets), tables] = list_to_ragged(
        rows["leaders"]
    )[0]
    core = rows["core"].fill_null(0).to_numpy()
    has_core = rows["core"].is_valid().to_numpy(zero_copy_only=False)

    links = np.zeros_like(ids)
    min_reachable_ids = ids.copy()
    for start, end in pairwise(tile_offsets.tolist()):
        distinct = start + np.unique(ids[start:end], return_index=True)[1]
        left = distinct[block[distinct] == left_block[start]]
        right = distinct[block[distinct] == right_block[start]]
        linked = _is_first_shared_leader(leader[start], leaders[left], leaders[right])
        if left_block[start] == right_block[start]:
            linked &= left[:, None] < right
        if has_core[left].any():
            linked &= ~(
                has_core[left, None]
                & has_core[right]
                & (core[left, None] == core[right])
            )
        if not linked.any():
            continue
        linked &= comparison(left, right)
        links[left] += linked @ copies[right]
        links[right] += copies[left] @ linked
        left_idx, right_idx = np.nonzero(linked)
        labels = label_components(
            end - start, left[left_idx] - start, right[right_idx] - start
        )
        min_reachable_ids[start:end] = ids[start + labels]
    return pa.record_batch(
        {"id": ids, "links": links, "reaches": min_reachable_ids}
    ).filter(links > 0)


def _is_first_shared_leader(
    leader: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that share a bucket under `leader` and none under a smaller leader."""
    mask = (left == leader).astype(np.float32) @ (right == leader).astype(
        np.float32
    ).T > 0
    for table in np.flatnonzero((left < leader).any(0) & (right < leader).any(0)):
        smaller_leader_rows = np.flatnonzero(left[:, table] < leader)
        mask[smaller_leader_rows] &= left[
            smaller_leader_rows, table, None
        ] != np.ascontiguousarray(right[:, table])
    return mask
