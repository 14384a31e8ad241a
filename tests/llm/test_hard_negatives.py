import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ionloom.llm.angular_lists import (
    HIGHEST,
    LOWEST,
    SearchQueries,
    Vectors,
    spherical_kmeans,
    rank_candidates_by_bound,
    search_top_k,
)
from ionloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from ionloom.staging import BYTES_PER_TASK
from tests.conftest import configured
from tests.llm.corpus import table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
ANCHOR_CONDITION = "vec_id % 5 = 0"


def brute_force_triplets(rows, config=MiningConfig()) -> list[tuple]:
    quantised_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in quantised_rows if row[0] % 5 == 0
    ):
        candidates = [
            (vec_id, vector, label)
            for vec_id, vector, label in quantised_rows
            if vec_id != anchor_id and len(vector) == len(anchor_vector)
        ]
        ranked = sorted(
            (-math.sumprod(anchor_vector, vector), vec_id, label == anchor_label)
            for vec_id, vector, label in candidates
        )
        for positive_id, positive_score in [
            (vec_id, -score) for score, vec_id, is_positive in ranked if is_positive
        ][: config.n_positives]:
            negatives = [
                (vec_id, -score)
                for score, vec_id, is_positive in ranked
                if not is_positive
            ]
            lower_bound, upper_bound = (
                config.lowest_percent * positive_score,
                config.highest_percent * positive_score,
            )
            hard_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if lower_bound <= 100 * score <= upper_bound
            ]
            for rank, (negative_id, score) in enumerate(
                hard_negatives[: config.n_negatives], 1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return sorted(triplets)


def make_vectors(values) -> Vectors:
    return Vectors(np.arange(len(values)), np.zeros(len(values), int), np.array(values))


@pytest.mark.parametrize(
    ("task_bytes", "mining"),
    [
        (1 << 20, MiningConfig()),
        (5000, MiningConfig(3, 4, 33, 110, scale=16, anchors_per_cluster=4)),
    ],
)
def test_triplets_match_brute_force_with_ties_and_skewed_vectors_and_labels(
    spark, task_bytes, mining
):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(600, 6)) * rng.choice(
        [0.01, 0.5, 3, 1e6], size=(600, 1), p=[0.3, 0.3, 0.38, 0.02]
    )
    values[rng.random(600) < 0.33], values[:12] = values[20], 0
    labels = np.where(rng.random(600) < 0.4, -1, rng.integers(0, 90, 600))
    rows = [
        (int(vec_id) - 100, *row)
        for vec_id, *row in zip(rng.permutation(600), values.tolist(), labels.tolist())
    ]
    rows += [(1000 + n, [1.0, n / 20], n % 2) for n in range(8)] + [
        (2000 + n, [], n % 2) for n in range(4)
    ]
    ignored_rows = [
        (None, [1.0] * 6, 1),
        (3000, None, 1),
        (3005, [1.0] * 6, None),
        *rows[:50],
    ]
    ignored_rows += [
        (4000 + 5 * n, [1.0] * 5 + [invalid_value], 1)
        for n, invalid_value in enumerate([None, math.nan, -math.inf, 1e300])
    ]

    with configured(spark, {BYTES_PER_TASK: task_bytes}):
        actual = mine_hard_negatives(
            table(spark, rows + ignored_rows, EMBEDDINGS_SCHEMA),
            F.expr(ANCHOR_CONDITION),
            mining,
        ).collect()
    assert sorted(map(tuple, actual)) == brute_force_triplets(rows, mining) != []


@settings(deadline=None)
@given(*[st.lists(st.tuples(*[st.integers(-9, 9)] * 3), min_size=1, max_size=8)] * 2)
def test_scores_never_exceed_upper_bounds(members, candidates):
    members = make_vectors(members)
    candidates = make_vectors(candidates)
    order, bounds = rank_candidates_by_bound(members, candidates)
    assert (
        members.values @ candidates.values[order].T <= np.outer(members.norms, bounds)
    ).all()


def test_top_k_search_stops_early_and_stays_exact_for_tight_cluster():
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(20, 16)) * 60
    candidates = make_vectors(
        (
            centroids[np.arange(20_000) // 1000] + rng.normal(size=(20_000, 16)) * 5
        ).astype(int)
    )
    cluster_ids = spherical_kmeans(candidates.values[::50], 20)
    member_ids = np.arange(0, 20_000, 50)[cluster_ids == cluster_ids[0]]
    members = Vectors(
        member_ids, candidates.labels[member_ids], candidates.values[member_ids]
    )

    queries = SearchQueries(
        np.arange(len(member_ids)),
        np.full(len(member_ids), LOWEST),
        np.full(len(member_ids), HIGHEST),
    )
    hits = search_top_k(members, queries, candidates, np.equal, 5)
    rankings = np.argsort(-members.values @ candidates.values.T, kind="stable")
    assert hits.ids.tolist() == [
        vec_id
        for member_id, ranking in zip(member_ids, rankings)
        for vec_id in ranking[ranking != member_id][:5]
    ]
    assert hits.n_scored < 0.25 * len(member_ids) * 20_000


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 1), (2, [1.0], 2)], [(0, [1.0], 1), (1, [1.0], 1)]]
)
def test_returns_no_triplets_without_anchors_or_negatives(spark, rows):
    assert mine_hard_negatives(
        table(spark, rows, EMBEDDINGS_SCHEMA), F.expr(ANCHOR_CONDITION)
    ).isEmpty()
