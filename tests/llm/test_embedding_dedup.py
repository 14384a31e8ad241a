import math

import numpy as np
import pytest

from ionloom.llm.embedding_dedup import (
    QuantisationConfig,
    embedding_components,
    fit_codebook,
    learn_rotation,
)
from tests.conftest import configured
from tests.llm.corpus import compute_degrees_and_components, collect_records, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def test_links_have_no_false_positives_and_high_recall(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.normal(size=(400, 64)))
    dense_cluster = rotate_vectors(
        np.repeat(base_vectors[:1], 300, axis=0), rng.uniform(0.93, 1, (300, 1)), rng
    )
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors[1:200], rng.uniform(0.87, 0.95, (199, 1)), rng),
            dense_cluster,
            base_vectors[300:310],
        ]
    )
    scales = 10.0 ** rng.choice([-200, 0, 0, 0, 3, 200], len(vectors))
    edge_cases = [
        None,
        [],
        [0.0] * 64,
        [math.nan] * 64,
        [math.inf] * 64,
        [1.0, None],
    ] * 2 + [[*base_vectors[0], 0.0], [1.0]]
    rows = list(enumerate([*(vectors * scales[:, None]).tolist(), *edge_cases]))

    actual = collect_records(
        embedding_components(
            table(spark, [*rows, rows[5], (None, rows[0][1])], EMBEDDINGS_SCHEMA),
            block_rows=100,
        )
    )
    expected = compute_degrees_and_components(
        range(len(rows)), np.argwhere(np.triu(vectors @ vectors.T >= 0.9, 1)).tolist()
    )
    assert sorted(row["vec_id"] for row in actual) == sorted(expected)
    assert all(row["n_links"] <= expected[row["vec_id"]][0] for row in actual)
    assert sum(row["n_links"] for row in actual) >= 0.995 * sum(
        degree for degree, _ in expected.values()
    )
    assert sum(row["component_id"] != expected[row["vec_id"]][1] for row in actual) <= 2
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert not collect_records(
        embedding_components(table(spark, [], EMBEDDINGS_SCHEMA))
    )


def test_learned_rotation_is_orthogonal_and_reduces_quantisation_error():
    centred = np.random.default_rng(1).normal(size=(500, 16)) * np.geomspace(
        1, 0.05, 16
    )
    initial, learned = (
        learn_rotation(centred, iterations, np.random.default_rng(2))
        for iterations in (0, 20)
    )
    np.testing.assert_allclose(learned.T @ learned, np.eye(16), atol=1e-9)
    assert np.abs(centred @ learned).sum() > np.abs(centred @ initial).sum()
    assert np.abs((centred @ learned > 0).mean(axis=0) - 0.5).max() < 0.1


@pytest.mark.parametrize(
    ("dimensions", "offset", "n_vectors"),
    [(3, 0, 1000), (64, 0, 10**7), (64, 1.5, 10**4), (200, 0, 10**4)],
)
def test_held_out_pairs_at_threshold_collide_in_at_least_one_hash_table(
    dimensions, offset, n_vectors
):
    rng = np.random.default_rng(3)
    sample, held_out = normalize_rows(
        rng.normal(size=(2, 1000, dimensions)).reshape(2000, -1) + offset
    ).reshape(2, 1000, -1)
    codebook = fit_codebook(sample, n_vectors, QuantisationConfig(iterations=5))
    (keys, _), (neighbour_keys, _) = codebook.encode(held_out), codebook.encode(
        rotate_vectors(held_out, 0.9, rng)
    )
    assert (keys == neighbour_keys).any(axis=1).mean() >= 0.98


def test_links_are_independent_of_batching_and_high_dimensional_outliers(spark):
    rng = np.random.default_rng(4)
    base_vectors = normalize_rows(rng.normal(size=(300, 32)))
    rows = list(
        enumerate(
            np.vstack([base_vectors, rotate_vectors(base_vectors, 0.901, rng)]).tolist()
        )
    )

    def find_linked_ids(rows) -> set[int]:
        records = collect_records(
            embedding_components(
                table(spark, rows, EMBEDDINGS_SCHEMA), QuantisationConfig(recall=0.95)
            )
        )
        return {row["vec_id"] for row in records if row["n_links"]}

    expected = find_linked_ids(rows)
    outliers = [(-1, [1.0] * 100_000), (-2, [1.0] * 700), (-3, [2.0] * 700)]
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        },
    ):
        assert find_linked_ids([*rows, *outliers]) == expected | {-2, -3} and len(
            expected
        ) > 0.9 * len(rows)
