"""Exact maximum inner product search within a task, using one sorted candidate list per cluster of anchors.

If every cluster member lies within angle r of the centroid, a candidate c at angle a from the centroid
scores at most |u| |c| cos(max(a - r, 0)) against any member u. Candidates are sorted by this upper bound
once per cluster. All members scan the list together, and each stops early once the bound shows that no
remaining candidate can enter its top k (Abuzaid et al. 2019).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from ionloom.llm.arrays import concat_ranges

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
_KMEANS_ITERATIONS = 8
_INITIAL_SCAN_SIZE = 64
_SCORE_BATCH_SIZE = 1 << 18
# Absorbs rounding error in the angles, which is largest near 0, so that an upper bound is never too low.
_BOUND_TOLERANCE = 1e-6
_FLOAT64_EXACT_LIMIT = 2.0**52


@dataclass(frozen=True)
class Vectors:
    """Integer vectors, one per row of `values`, with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    @cached_property
    def doubles(self) -> np.ndarray:
        return self.values.astype(np.float64)

    @cached_property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.doubles, axis=1)

    def angles_to(self, direction: np.ndarray) -> np.ndarray:
        """Return each vector's angle to a unit vector. Zero vectors are treated as orthogonal to everything."""
        return np.arccos(
            np.clip(self.doubles @ direction / np.maximum(self.norms, 1), -1, 1)
        )


@dataclass(frozen=True)
class SearchQueries:
    """A batch of queries, each for one cluster `member` and accepting scores from `floor` to `ceiling` inclusive."""

    member: np.ndarray
    floor: np.ndarray
    ceiling: np.ndarray


@dataclass(frozen=True)
class SearchResults:
    """The top candidates per query (indexed by `search`) in rank order, and the number of scores computed."""

    search: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    n_scored: int


def normalise_rows(values: np.ndarray) -> np.ndarray:
    return values / np.maximum(
        np.linalg.norm(values, axis=-1, keepdims=True), np.finfo(np.float64).tiny
    )


def spherical_kmeans(values: np.ndarray, n_clusters: int) -> np.ndarray:
    """Assign each row to a cluster using spherical k-means, initialised from evenly spaced rows."""
    unit_vectors = normalise_rows(values.astype(np.float64))
    centroids = unit_vectors[
        np.linspace(0, len(unit_vectors) - 1, n_clusters).astype(int)
    ]
    batches = np.array_split(
        unit_vectors, 1 + len(unit_vectors) * n_clusters // _SCORE_BATCH_SIZE
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, unit_vectors)
        centroids = normalise_rows(sums)
    return assignments


def rank_candidates_by_bound(
    members: Vectors, candidates: Vectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate indices and their score upper bounds for a unit-norm member, sorted by descending bound."""
    centroid = normalise_rows(normalise_rows(members.doubles).sum(axis=0))
    radius = members.angles_to(centroid).max(where=members.norms > 0, initial=0)
    bounds = candidates.norms * (
        np.cos(np.maximum(candidates.angles_to(centroid) - radius, 0))
        + _BOUND_TOLERANCE
    )
    order = np.argsort(-bounds)
    return order, bounds[order]


def search_top_k(
    members: Vectors,
    queries: SearchQueries,
    candidates: Vectors,
    label_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    k: int,
) -> SearchResults:
    """Return each query's top `k` candidates that pass `label_filter`, excluding self-matches. Smaller ids win ties."""
    order, bounds = rank_candidates_by_bound(members, candidates)
    # The threshold a candidate must beat: initially the floor, then the k-th best hit once there are k hits.
    threshold = queries.floor.copy()
    threshold_id = np.full(len(queries.floor), HIGHEST)
    top_hits = np.empty((3, 0), np.int64)
    active = np.flatnonzero(queries.floor <= queries.ceiling)
    offset, n_scored = 0, 0
    while offset < len(order):
        active = active[
            members.norms[queries.member[active]] * bounds[offset] >= threshold[active]
        ]
        if not len(active):
            break
        batch = order[
            offset : offset
            + max(_INITIAL_SCAN_SIZE, min(offset, _SCORE_BATCH_SIZE // len(active)))
        ]
        active_members, inverse = np.unique(queries.member[active], return_inverse=True)
        scores = _inner_products(members, active_members, candidates, batch)[inverse]
        row, column = np.nonzero(
            (scores >= threshold[active, None])
            & (scores <= queries.ceiling[active, None])
        )

        query_idx = active[row]
        hit_scores = scores[row, column]
        candidate_idx = batch[column]
        member_idx = queries.member[query_idx]
        ids = candidates.ids[candidate_idx]
        keep = (hit_scores > threshold[query_idx]) | (ids <= threshold_id[query_idx])
        keep &= label_filter(
            members.labels[member_idx], candidates.labels[candidate_idx]
        ) & (ids != members.ids[member_idx])
        top_hits, ranks = _top_k_per_query(
            np.hstack([top_hits, np.stack([query_idx, ids, hit_scores])[:, keep]]), k
        )
        full_queries, kth_id, kth_score = top_hits[:, ranks == k - 1]
        threshold[full_queries], threshold_id[full_queries] = kth_score, kth_id
        offset = offset + len(batch)
        n_scored = n_scored + len(active_members) * len(batch)
    return SearchResults(*top_hits, n_scored)


def _inner_products(
    left: Vectors, left_idx: np.ndarray, right: Vectors, right_idx: np.ndarray
) -> np.ndarray:
    """Compute exact inner products, using the much faster float64 when it can represent them and int64 otherwise."""
    if left.norms[left_idx].max() * right.norms[right_idx].max() < _FLOAT64_EXACT_LIMIT:
        return (left.doubles[left_idx] @ right.doubles[right_idx].T).astype(np.int64)
    return (
        left.values[left_idx].astype(np.int64)
        @ right.values[right_idx].astype(np.int64).T
    )


def _top_k_per_query(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` hits in order, and their 0-based ranks. Each hit is a (query, id, score) column."""
    query_idx, ids, scores = hits
    hit_counts = np.bincount(query_idx)
    ranks = concat_ranges(np.zeros_like(hit_counts), hit_counts)
    return hits[:, np.lexsort((ids, -scores, query_idx))[ranks < k]], ranks[ranks < k]
