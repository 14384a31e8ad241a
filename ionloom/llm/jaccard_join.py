"""Similarity self-join of texts on the Jaccard similarity of their word shingles, using a MinHash LSH forest.

Each tree in the forest (Bawa, Condie and Ganesan, 2005) is a prefix trie over a few MinHash values,
stored as its sorted leaves and range-partitioned across tasks. The search for a text starts at its own
leaves and ascends, each step shortening the required prefix in one tree, round-robin. It stops once even
the least similar match possible for a text of that size would be found with the target recall.

That estimate assumes ideal hash functions, so recall is also calibrated on the corpus. Every text is hashed
together with a *probe*, the smallest subset of its shingles that still matches it, and the ascent continues
until the target fraction of all probes is actually found. The candidates under the resulting nodes are
verified against their full shingle sets. A large bucket of texts that are only loosely similar is first
split by their rarest shingles (prefix filtering), which loses no matches.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ionloom.llm import linking
from ionloom.llm.arrays import (
    ragged_to_binary,
    split_batches_by_bytes,
    binary_to_ragged,
    ragged_to_list,
    lengths_to_offsets,
    row_sums,
)
from ionloom.llm.components import connected_components
from ionloom.llm.linking import ROUNDING_MARGIN
from ionloom.llm.words import WHITE_SPACE, Words, ngram_hashes
from ionloom.staging import stage_lookup_table, stage, stage_result, estimate_task_count

log = logging.getLogger(__name__)

_LABEL_BYTES = 2
_COLUMN_BATCH_SIZE = 2048
_GROUP_SHINGLE_KEY = ["core", "shingle"]
# Smaller sets have few possible similarity values and may stop early; from this size on, all use the same step count.
_LARGE_SET_SIZE = 32


@dataclass(frozen=True)
class LSHForestConfig:
    """Match criteria and index parameters. `recall` is the minimum probability of finding any given matching pair."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    depth: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.trees <= 256):
            raise ValueError(
                "the threshold must be in (0, 1] and the number of trees from 1 to 256"
            )
        self.steps_for(self.threshold)

    def prefix_lengths(self, steps: int | np.ndarray) -> np.ndarray:
        """Return the prefix length that must match in each tree after `steps` round-robin ascent steps."""
        levels_ascended = (
            np.expand_dims(steps, -1) + np.arange(self.trees)[::-1]
        ) // self.trees
        return np.maximum(self.depth - levels_ascended, 1)

    def steps_for(self, similarity: float) -> int:
        """Return the fewest steps after which a pair with this similarity shares a node with the target probability."""
        lengths = self.prefix_lengths(np.arange((self.depth - 1) * self.trees + 1))
        meets_recall = 1 - np.prod(1 - similarity**lengths, axis=1) >= self.recall
        if not meets_recall.any():
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at {similarity}"
            )
        return int(meets_recall.argmax())

    def least_steps(self) -> np.ndarray:
        """Return the steps required for sets of 1, 2, ... shingles. The last entry applies to all larger sets."""
        return np.array(
            list(
                map(
                    self.steps_for,
                    [
                        *map(self.weakest_link, range(1, _LARGE_SET_SIZE)),
                        self.threshold,
                    ],
                )
            )
        )

    def weakest_link(self, n_shingles: int) -> float:
        """Return the lowest similarity at or above the threshold that a set of this size can have with another."""
        intersection_sizes = np.arange(1, n_shingles + 1)
        max_union_sizes = np.floor(intersection_sizes / self.threshold + 1e-9)
        return float(
            (intersection_sizes / max_union_sizes)[max_union_sizes >= n_shingles].min()
        )


def jaccard_clusters(
    documents: DataFrame,
    forest: LSHForestConfig = LSHForestConfig(),
    block_rows: int = linking.BLOCK_ROWS,
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) whose shingle sets have a Jaccard similarity of at least `forest.threshold`.

    Returns one row per id: `doc_id`, `class_id` (the smallest id in its connected component), `n_links` (the number
    of other documents it matches directly, including exact duplicates) and `kept` (whether it has that smallest id).

    Texts are tokenised on ASCII whitespace, with A to Z lower-cased. A text shorter than one shingle forms a
    single shingle; a null text or one without words matches nothing. Texts are never truncated, and the
    threshold is inclusive. Rows with a null id are dropped, and rows are deduplicated by id, keeping the
    text with the smallest digest. Other columns are ignored, and empty input gives an empty result.
    `block_rows` controls task size and does not affect recall.
    """
    texts = linking.to_keyed_content(documents, "doc_id", F.col("text").cast("string"))
    return stage_result(
        documents.sparkSession, lambda: _link_documents(texts, forest, block_rows)
    ).select(
        F.col("id").alias("doc_id"),
        "class_id",
        "n_links",
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def _link_documents(
    texts: DataFrame, forest: LSHForestConfig, block_rows: int
) -> DataFrame:
    schema = f"id long, {linking.DIGEST_FIELD}, n_bytes long, n_shingles long, shortfall long, paths binary"
    raw_signatures = texts.mapInArrow(partial(_compute_signatures, forest), schema)
    signatures = stage(
        raw_signatures.withColumn(
            "digest", F.when(F.col("n_shingles") > 0, F.col("digest"))
        )
    )
    members, representatives = linking.deduplicate_by_digest(signatures)
    shortfall_counts = dict(
        signatures.dropna(subset="shortfall").groupBy("shortfall").count().collect()
    )
    extra_steps = extra_levels_for_recall(shortfall_counts, forest.recall)

    path_bytes = 1 + _LABEL_BYTES * forest.depth
    sorted_leaves = (
        signatures.join(representatives, ["id", "digest"], "semi")
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1))))
        .select(
            F.substring("paths", F.col("tree") * path_bytes + 1, path_bytes).alias(
                "path"
            ),
            "id",
            "n_bytes",
            "n_shingles",
        )
        .repartitionByRange(estimate_task_count(signatures), "path", "id")
        .sortWithinPartitions("path")
    )
    buckets = sorted_leaves.mapInArrow(
        partial(_find_candidate_subtrees, forest, extra_steps),
        "id long, n_bytes long, table int, bucket binary",
    )
    measure = linking.SimilarityMeasure(
        partial(_make_verifier, forest),
        partial(_is_central, forest),
        partial(_split_by_prefix_filter, forest),
    )
    verified = linking.verify_buckets(
        buckets, representatives, texts, measure, block_rows
    )
    return linking.classes(members, representatives, verified)


def extra_levels_for_recall(shortfall_counts: Mapping[int, int], recall: float) -> int:
    """Return the extra ascent steps needed to reach `recall`, given a histogram of the extra steps each probe needs."""
    n_probes = sum(shortfall_counts.values())
    n_found = 0
    for steps, count in sorted(shortfall_counts.items()):
        n_found += count
        if n_found >= recall * n_probes:
            log.info(
                "the forest finds %d of %d probes after %d further steps",
                n_found,
                n_probes,
                steps,
            )
            return steps
    return 0


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = Words.of(texts, WHITE_SPACE)
    word_hashes = words.hashes()
    shingle_hashes = ngram_hashes(word_hashes, shingle_size)
    sets = []
    for start, n_words in zip(words.offsets.tolist(), words.counts.tolist()):
        if n_words < shingle_size:
            sets.append(
                ngram_hashes(word_hashes[start : start + n_words], max(n_words, 1))
            )
        else:
            shingles = np.sort(
                shingle_hashes[start : start + n_words - shingle_size + 1]
            )
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
    return sets


def _compute_signatures(
    forest: LSHForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's path in every tree: the tree index, followed by one truncated MinHash label per level.

    `shortfall` is the number of extra steps, beyond those required for the text's size, until it shares a node with
    its probe. It is null if removing even one shingle would drop the similarity below the threshold.
    """
    min_steps = forest.least_steps()
    multipliers = (
        np.random.default_rng(forest.seed).integers(
            1 << 32, size=forest.trees * forest.depth, dtype="u4"
        )
        | 1
    )
    for batch in split_batches_by_bytes(batches, "content"):
        sets = shingle_sets(batch["content"], forest.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        shingles, starts = (
            np.concatenate(sets).astype(np.uint32) | 1,
            lengths_to_offsets(sizes)[:-1][sizes > 0],
        )
        n_removable = sizes - np.ceil(
            sizes * forest.threshold - ROUNDING_MARGIN
        ).astype(np.int64)
        segment_starts = np.column_stack(
            [starts, starts + n_removable[sizes > 0]]
        ).ravel()
        segment_minima = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, segment_starts)
                for multiplier in multipliers
            ]
        ).T
        minhashes, probe_minhashes = np.zeros(
            (2, len(sets), len(multipliers)), np.uint32
        )
        minhashes[sizes > 0], probe_minhashes[sizes > 0] = (
            np.minimum(segment_minima[::2], segment_minima[1::2]),
            segment_minima[1::2],
        )
        shortfall = levels_to_common_ancestor(
            forest, minhashes, probe_minhashes
        ) - min_steps.take(sizes - 1, mode="clip")

        paths = np.empty(
            (len(sets), forest.trees, 1 + _LABEL_BYTES * forest.depth), np.uint8
        )
        paths[:, :, 0] = np.arange(forest.trees)
        paths[:, :, 1:] = (
            (minhashes >> 1)
            .astype(f"u{_LABEL_BYTES}")
            .view(np.uint8)
            .reshape(len(sets), forest.trees, -1)
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "digest": batch["digest"],
                "n_bytes": np.diff(binary_to_ragged(batch["content"])[1]),
                "n_shingles": sizes,
                "shortfall": pa.array(np.maximum(shortfall, 0), mask=n_removable == 0),
                "paths": ragged_to_binary(
                    paths.ravel(), np.arange(len(sets) + 1) * paths[0].size
                ),
            }
        )


def levels_to_common_ancestor(
    forest: LSHForestConfig, signatures: np.ndarray, other_signatures: np.ndarray
) -> np.ndarray:
    """Return, per row, the fewest steps until two signatures share a node, or more than the maximum if they never do."""
    matches = (signatures == other_signatures).reshape(-1, forest.trees, forest.depth)
    unmatched_levels = forest.depth - np.logical_and.accumulate(matches, axis=2).sum(
        axis=2
    )
    return np.maximum(
        (unmatched_levels * forest.trees - np.arange(forest.trees)[::-1]).min(axis=1), 0
    )


def _find_candidate_subtrees(
    forest: LSHForestConfig, further: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the sorted leaves that share their required prefix with a neighbour, and emit their subtree as the bucket."""
    prefix_lengths_by_size = forest.prefix_lengths(forest.least_steps() + further)
    subtree_depths = prefix_lengths_by_size[-1]
    for batch in batches:
        paths = binary_to_ragged(batch["path"])[0].reshape(batch.num_rows, -1)
        tree_ids = paths[:, 0].astype(np.int32)
        common_bytes = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(
            axis=1
        )
        # The first and last leaves have neighbours in other batches, which could match to any depth.
        common_depths = np.concatenate(
            [[forest.depth], (common_bytes - 1) // _LABEL_BYTES, [forest.depth]]
        )
        required_depths = prefix_lengths_by_size[
            np.minimum(batch["n_shingles"].to_numpy(), len(prefix_lengths_by_size)) - 1,
            tree_ids,
        ]
        is_candidate = (
            np.maximum(common_depths[:-1], common_depths[1:]) >= required_depths
        )

        prefix_bytes = _LABEL_BYTES * subtree_depths[tree_ids[is_candidate]]
        labels = paths[is_candidate, 1:]
        bucket_keys = ragged_to_binary(
            labels[np.arange(labels.shape[1]) < prefix_bytes[:, None]],
            lengths_to_offsets(prefix_bytes),
        )
        leaves = batch.select(["id", "n_bytes"]).filter(is_candidate)
        yield leaves.append_column(
            "table", pa.array(tree_ids[is_candidate])
        ).append_column("bucket", bucket_keys)


def _make_verifier(forest: LSHForestConfig, texts: pa.Array) -> linking.Comparison:
    sets = shingle_sets(texts, forest.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rows = np.union1d(left, right)
        intersection_sizes = _overlaps(
            [sets[row] for row in rows],
            np.searchsorted(rows, left),
            np.searchsorted(rows, right),
        )
        return (
            intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
            >= forest.threshold
        )

    return compare


def _is_central(
    forest: LSHForestConfig, texts: pa.Array, sample: np.ndarray
) -> np.ndarray:
    """Flag texts within half the maximum Jaccard distance of the centre, the set of shingles in most sampled texts."""
    sets = shingle_sets(texts, forest.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    sample_shingles, counts = np.unique(
        np.concatenate([sets[row] for row in sample]), return_counts=True
    )
    centre = sample_shingles[2 * counts > len(sample)]
    intersection_sizes = row_sums(
        np.isin(np.concatenate(sets), centre).astype(np.int64),
        lengths_to_offsets(sizes),
    )
    return (
        intersection_sizes / (sizes + len(centre) - intersection_sizes)
        > (1 + forest.threshold) / 2 + ROUNDING_MARGIN
    )


def _split_by_prefix_filter(forest: LSHForestConfig, groups: DataFrame) -> DataFrame:
    """Split loosely similar groups by prefix filtering: a text shares a `family` with every text containing one of its keys.

    For threshold t, a text's *prefix keys* are its rarest shingles, just over (1 - t) / (1 + t) of them. If neither of
    two texts contains a key of the other, they share less than 2t / (1 + t) of each and cannot match. If a component
    covers most of its group, only its texts with no shared keys are assigned a family, each as a singleton.
    """
    keyed_texts = _with_prefix_keys(forest, groups)
    prefix_keys = keyed_texts.select(
        "core", F.explode(F.slice("rare", 1, F.col("n_keys"))).alias("shingle")
    ).distinct()
    postings = keyed_texts.select("core", "id", F.explode("rare").alias("shingle"))
    min_id_per_key = (
        postings.groupBy(*_GROUP_SHINGLE_KEY)
        .agg(F.min("id").alias("low"))
        .join(prefix_keys, _GROUP_SHINGLE_KEY, "semi")
    )
    edges = (
        postings.join(stage_lookup_table(min_id_per_key), _GROUP_SHINGLE_KEY)
        .filter("low < id")
        .selectExpr("low", "id AS high")
        .distinct()
    )
    roots = connected_components(stage(edges)).withColumnRenamed("node", "id")

    with_roots = keyed_texts.join(roots, "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    with_counts = with_roots.join(
        stage_lookup_table(
            roots.groupBy("root").agg((F.count("*") + 1).alias("n_members"))
        ),
        "root",
        "left",
    )
    is_small_component = 2 * F.zeroifnull("n_members") <= F.col("size")
    family_id = F.when(is_small_component, F.col("root")).when(
        F.col("n_keys") == 0, F.col("id")
    )
    return stage(with_counts.select("core", "id", family_id.alias("family")).dropna())


def _with_prefix_keys(forest: LSHForestConfig, groups: DataFrame) -> DataFrame:
    """Return the texts with no prefix key that occurs in most of their group, along with their shared `rare` shingles.

    `rare` is sorted by ascending document frequency. A text's prefix keys are the first `n_keys` entries, plus the
    shingles unique to that text.
    """

    def compute_shingles(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes([pa.record_batch({"text": texts})], "text")
        sets = [
            shingles
            for batch in batches
            for shingles in shingle_sets(batch["text"], forest.shingle_words)
        ]
        return ragged_to_list(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets(list(map(len, sets))),
        )

    shingled_texts = stage(
        groups.dropDuplicates(["id"]).withColumn(
            "content", F.arrow_udf(compute_shingles, "array<long>")("content")
        )
    )
    postings = shingled_texts.selectExpr(
        "core",
        "size",
        "id",
        "size(content) AS n_shingles",
        "explode(content) AS shingle",
    )
    shared_shingles = stage_lookup_table(
        postings.groupBy(*_GROUP_SHINGLE_KEY)
        .agg(F.count("*").alias("n_users"))
        .filter("n_users > 1")
    )
    rare_shingles = F.sort_array(
        F.collect_list(
            F.when(
                2 * F.col("n_users") <= F.col("size"), F.struct("n_users", "shingle")
            )
        )
    )
    prefix_length = (
        F.floor(
            F.col("n_shingles")
            * ((1 - forest.threshold) / (1 + forest.threshold) + ROUNDING_MARGIN)
        )
        + 1
    )
    n_keys = F.greatest(
        prefix_length - (F.col("n_shingles") - F.count("*")), F.lit(0)
    ).cast("int")
    grouped_by_text = postings.join(shared_shingles, _GROUP_SHINGLE_KEY).groupBy(
        "core", "size", "id", "n_shingles"
    )
    return stage(
        grouped_by_text.agg(
            rare_shingles["shingle"].alias("rare"), n_keys.alias("n_keys")
        ).filter("size(rare) >= n_keys")
    )


def _overlaps(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying incidence matrices over their shared shingles."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_repeat = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    row_indices = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order[is_shared]]
    column_indices = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, column_indices.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(column_indices, [start, start + _COLUMN_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(sets), column_indices[batch_slice][-1] - start + 1), np.float32
        )
        incidence[row_indices[batch_slice], column_indices[batch_slice] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps
